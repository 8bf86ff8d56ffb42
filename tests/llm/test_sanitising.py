"""Test PII detection, disclosure scores and redaction. All addresses and numbers are synthetic."""

import math
import random
import re
import time
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbtime.llm.identifiers import IDENTIFIERS, EntityType
from curbtime.llm.sanitising import Sanitiser
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    documents,
    make_edge_case_texts,
    generate_text,
    make_dirty_corpus,
)

TEXT_FRAGMENTS = (
    "a",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    "_",
    "0",
    "255",
    "256",
    "1.2.3",
    "4" + "1" * 15,
)


def detect_spans(text: str) -> list[tuple]:
    return [
        mention[:3]
        for entity_type in IDENTIFIERS
        for mention in entity_type.mentions(text)
    ]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, max_examples=500)
def test_mentions_match_reference_patterns(text):
    assert detect_spans(text) == brute_force.find_pii_spans(text)


def test_long_character_runs_scan_in_linear_time():
    start_time = time.process_time()
    assert (
        detect_spans("a" * 300_000 + "@ " + "7" * 300_000 + ".1.1 1.1.1." + "9" * 5000)
        == []
    )
    assert time.process_time() - start_time < 5


def test_prefilter_has_no_false_negatives(spark):
    rng = random.Random(0)
    texts = {
        doc_id: "é" + "".join(rng.choices(TEXT_FRAGMENTS, k=12))
        for doc_id in range(500)
    }
    rows = collect_by_id(Sanitiser(threshold=2.0).sanitise(documents(spark, texts)))
    for doc_id, text in texts.items():
        assert [span[:3] for span in rows[doc_id].spans] == brute_force.find_pii_spans(
            text
        )


@pytest.fixture(scope="module")
def letters(spark):
    return documents(
        spark,
        {
            1: "Ask Zyxa of Marlbury at z@example.org; the hapax. Zyxa!",
            2: "the Z@EXAMPLE.ORG is zyxa, Marlbury",
            3: "the market",
            **{doc_id: "the margin is at the end of ask" for doc_id in range(4, 41)},
        },
    )


def test_disclosure_is_mutual_information_over_information_content(letters):
    scores = {
        row.term: row.disclosure for row in Sanitiser().disclosure(letters).collect()
    }
    assert scores == pytest.approx(
        {"zyxa": 1, "zyx*": 1, "marlbury": 1, "mar*": 0, "the": 0, "the*": 0}
    )
    low_support_row = (
        Sanitiser(min_support=1).disclosure(letters).where("term = 'ask'").first()
    )
    assert low_support_row.disclosure == pytest.approx(
        math.log(40 * 1 / (2 * 38)) / math.log(40 / 2)
    )


def test_generalises_or_redacts_quasi_identifiers_and_preserves_clean_texts(
    letters, salted_joins
):
    rows = collect_by_id(Sanitiser().sanitise(letters))
    assert (
        rows[1].sanitised == "Ask [REMOVED] of mar* at [EMAIL]; the hapax. [REMOVED]!"
    )
    assert rows[2].sanitised == "the [EMAIL] is [REMOVED], mar*"
    assert all(
        row.sanitised == row.text and not row.spans
        for doc_id, row in rows.items()
        if doc_id > 2
    )


@pytest.mark.parametrize("near", [0, 2, 19])
def test_redacts_quasi_identifier_at_any_distance_from_mention(spark, near):
    filler = "and so on " * 100
    texts = {doc_id: f"a@b.cd {filler}zyxa" for doc_id in range(near, 20)}
    texts |= {doc_id: f"a@b.cd zyxa {filler}" for doc_id in range(near)}
    texts |= {doc_id: filler for doc_id in range(20, 200)}
    rows = collect_by_id(Sanitiser().sanitise(documents(spark, texts)))
    for doc_id, text in texts.items():
        assert rows[doc_id].sanitised == text.replace("a@b.cd", "[EMAIL]").replace(
            "zyxa", "[REMOVED]"
        )


def test_occurrences_inside_mentions_do_not_prevent_term_redaction(spark):
    texts = {
        doc_id: "ask zyxa@example.org" if doc_id < 20 else "ask"
        for doc_id in range(200)
    }
    texts |= {doc_id: "ask Zyxa zyxa@example.org" for doc_id in range(2)}
    rows = collect_by_id(Sanitiser().sanitise(documents(spark, texts)))
    assert (rows[0].sanitised, rows[2].sanitised) == (
        "ask [REMOVED] [EMAIL]",
        "ask [EMAIL]",
    )


@pytest.mark.parametrize("threshold", [0.55, 0.9])
def test_pair_pruning_matches_exhaustive_scoring(
    spark, salted_joins, monkeypatch, threshold
):
    monkeypatch.setattr("curbtime.llm.sanitising._COMMON_TERMS", 300, raising=False)
    rng, texts, entities = random.Random(2), {}, {}
    for doc_id in range(200):
        people = {int(rng.expovariate(0.1)) for _ in range(rng.randrange(4))}
        topics = [
            *people,
            *(int(rng.expovariate(0.05)) for _ in range(rng.randrange(2))),
        ]
        words = [f"w{int(rng.expovariate(0.02))}x" for _ in range(30)]
        words += [f"n{topic}{rng.choice('ab')}" for topic in topics]
        entities[doc_id] = [f"p{person}@example.org" for person in people]
        texts[doc_id] = " ".join([*entities[doc_id], *words])
    terms = {
        doc_id: {
            term for word in re.findall(r"\w+", text) for term in (word, f"{word[:3]}*")
        }
        for doc_id, text in texts.items()
    }
    doc_freqs = Counter(
        item for doc_id in texts for item in (*entities[doc_id], *terms[doc_id])
    )
    cooccurrences = Counter(
        pair for doc_id in texts for pair in product(entities[doc_id], terms[doc_id])
    )
    disclosing_pairs = {
        (entity, term)
        for (entity, term), support in cooccurrences.items()
        if support >= 2
        and 1 + math.log(support / doc_freqs[term], len(texts) / doc_freqs[entity])
        >= threshold
    }

    rows = collect_by_id(
        Sanitiser(threshold=threshold).sanitise(documents(spark, texts))
    )
    assert sum(span.kind == "term" for row in rows.values() for span in row.spans) > 50
    for doc_id, text in texts.items():
        expected = [
            word.span()
            for word in re.finditer(r"(?<= )[wn]\w+", text)
            if disclosing_pairs.intersection(
                product(entities[doc_id], (word[0], f"{word[0][:3]}*"))
            )
        ]
        assert [
            span[1:3] for span in rows[doc_id].spans if span.kind == "term"
        ] == expected


def test_supports_custom_entity_types(letters):
    sanitiser = Sanitiser(kinds=[EntityType("town", "Marlbury", "Marlbury")])
    assert collect_by_id(sanitiser.sanitise(letters))[2].sanitised.endswith(
        "is [REMOVED], [TOWN]"
    )


def test_handles_edge_cases_and_overlapping_mentions(spark):
    long_text = generate_text(random.Random(1), 20_000)
    texts = make_edge_case_texts() | {
        8: f"😀 +4222222222222 {long_text} 10.0.0.1",
        9: "9@9.99",
    }
    result_df = Sanitiser().sanitise(make_dirty_corpus(spark, texts))
    assert set(result_df.columns) == {
        "doc_id",
        "text",
        "sanitised",
        *CONFLICTING_COLUMNS,
    }
    expected = texts | {8: f"😀 [PHONE] {long_text} [IP]", 9: "[EMAIL]"}
    assert {
        doc_id: row.sanitised for doc_id, row in collect_by_id(result_df).items()
    } == expected


@pytest.mark.parametrize("texts", [{}, {1: "hi a@b.cd", 2: "hi a@b.cd"}])
def test_redacts_no_terms_when_entity_has_zero_information_content(spark, texts):
    rows = Sanitiser().sanitise(documents(spark, texts)).collect()
    assert [row.sanitised for row in rows] == ["hi [EMAIL]"] * len(texts)
