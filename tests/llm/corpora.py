"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtime.operators.frames import create_local_df

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "spans",
    "score",
    "label",
    "row",
    "count",
    "length",
    "ids",
    "kept",
    "bucket",
    "a.b",
)


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 3000) -> str:
    """Generate text with a long-tailed word distribution and some non-ASCII words."""
    syllables = ("ta", "ré", "mi", "so", "lu", "ße", "ko", "an", "ix", "um")
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_texts() -> dict[int, str | None]:
    """Return null, empty, blank, tiny, duplicate, periodic, Unicode and very long texts.

    The ids include negative values and both bigint limits.
    """
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 90)
    return {
        -(2**63): None,
        -5: "",
        -4: " \t\n ",
        -3: "x",
        -2: duplicate_text,
        -1: duplicate_text,
        2**40: "ab" * 700,
        2**40 + 1: "\0" * 450,
        2**40 + 2: "İSTANBUL Ⱥ 😀 “quoted” é 漢字  x  <|endoftext|>  it's\r\n" * 3,
        2**63 - 1: generate_text(rng, 30_000),
    }


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns from the texts."""
    return create_local_df(spark, texts.items(), "doc_id bigint, text string")


def make_dirty_corpus(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Create a documents DataFrame with data quality issues.

    Adds conflicting columns, duplicate rows, a duplicate id with empty text, and a null id.
    """
    last_row = list(texts.items())[-1]
    rows = [
        *texts.items(),
        *list(texts.items())[:2],
        (last_row[0], ""),
        (None, "without an id"),
    ]
    df = create_local_df(spark, rows, "doc_id bigint, text string")
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
