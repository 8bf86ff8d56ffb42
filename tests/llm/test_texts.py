"""Test the helpers shared by all corpus operators."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbtime.llm.arrays import compress_array, decompress_array
from curbtime.llm.documents import sample_labelled_documents, deduplicate_by_id
from curbtime.llm.tables import materialise_bucketed
from curbtime.llm.texts import letter_words, iter_slices, spaced_words, to_valid_text
from curbtime.operators.frames import create_local_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    documents,
    make_edge_case_texts,
    make_dirty_corpus,
)

TEXTS = st.lists(st.text("aZ9 \n\t.-éİ漢😀“ \0", max_size=30), min_size=1, max_size=5)


@given(TEXTS)
@settings(deadline=None)
def test_word_offsets_match_regex_spans(texts):
    for split, pattern in (
        (spaced_words, r"[^ \t-\r]+"),
        (letter_words, r"[\pL\pN\pM]+"),
    ):
        words = split(pa.array(["sliced away", *texts])[1:])
        spans = list(zip(*words.offsets(), strict=True))
        for i, text in enumerate(texts):
            text_spans = spans[words.bounds[i] : words.bounds[i + 1]]
            assert text_spans == [
                match.span() for match in regex.finditer(pattern, text)
            ]


def test_array_compression_round_trips():
    for values in (np.arange(-5, 900), np.array([0.1, np.inf]), np.empty(0, np.uint8)):
        assert (
            decompress_array(compress_array(values), values.dtype).tolist()
            == values.tolist()
        )


def test_slices_cover_batch_and_end_after_long_text():
    texts = pa.array(["a" * 4, "b" * 4, "c" * 50, "", "d"])
    assert list(iter_slices(texts, 10)) == [slice(0, 3), slice(3, 5)]
    assert len(list(iter_slices(texts, 10, row_bytes=10))) == 5


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    invalid_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert invalid_df.select(to_valid_text()).first()[0] == "a�b"


def test_deduplicate_by_id_keeps_max_text_and_all_columns(spark):
    texts = make_edge_case_texts()
    deduplicated_df = deduplicate_by_id(make_dirty_corpus(spark, texts))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(deduplicated_df).items()
    } == texts


def test_labelled_sample_respects_limit_and_excludes_unmatched_labels(spark):
    docs = documents(spark, {doc_id: str(doc_id) for doc_id in range(20)})
    rows = [(doc_id, 0) for doc_id in range(1, 500)] + [(0, None), (1, 1), (None, 1)]
    labels = create_local_df(spark, rows, "doc_id bigint, toxic int")
    assert sample_labelled_documents(docs, labels, "toxic", 7).count() == 7
    full_sample = collect_by_id(sample_labelled_documents(docs, labels, "toxic", 100))
    assert {doc_id: row.label for doc_id, row in full_sample.items()} == {
        k: k == 1 for k in range(1, 20)
    }


def test_bucketed_table_groups_without_shuffle_and_leaves_catalog_empty(spark):
    grouped_df = materialise_bucketed(spark.range(50), "id").groupBy("id").count()
    assert len(grouped_df.collect()) == 50
    assert "Exchange" not in grouped_df._jdf.queryExecution().executedPlan().toString()
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
