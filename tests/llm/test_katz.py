"""Test the sharded Katz model against an in-memory reference and check its normalisation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from curbtime.llm.katz import KatzModel, good_turing_discounts
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_texts,
    generate_text,
    make_dirty_corpus,
)


def test_good_turing_discounted_mass_equals_singleton_count():
    counts = [0, 2000, 500, 220, 120, 75, 50]
    discounts = good_turing_discounts(counts)
    assert discounts[1] == pytest.approx((0.5 - 0.15) / 0.85)
    assert sum(
        r * n * (1 - discounts[r]) for r, n in enumerate(counts)
    ) == pytest.approx(2000)
    assert good_turing_discounts([0, 3, 0, 9, 0, 0, 0]).tolist() == [
        1,
        0.5,
        1,
        1,
        1,
        1,
        1,
    ]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(0)
    skewed_texts = {
        doc_id: f"OF THE {generate_text(rng, 30)} of the always so"
        for doc_id in range(150)
    }
    return skewed_texts | make_edge_case_texts()


@pytest.fixture(scope="module")
def learned(texts) -> list[str | None]:
    return [text for doc_id, text in texts.items() if doc_id % 4]


@pytest.fixture(scope="module")
def trigrams(spark, texts):
    return KatzModel.fit(
        make_dirty_corpus(spark, texts),
        F.col("doc_id") % 4 != 0,
        order=3,
        block_bytes=5000,
    )


def test_corpus_scores_match_reference_model(texts, learned, trigrams):
    reference = brute_force.KatzBackoffModel(learned, 3)
    counts = Counter(token for text in learned for token in brute_force.tokens(text))
    rows = collect_by_id(trigrams[1])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        freqs = [counts[token] for token in brute_force.tokens(text)]
        base_score = sum(math.log10((count + 0.1) / smoothed_total) for count in freqs)
        expected = (
            len(freqs),
            sum(map(bool, freqs)),
            counts.total(),
            base_score,
            reference.score(text),
        )
        assert rows[doc_id][1:] == pytest.approx(expected, rel=1e-9)


def test_reloaded_model_scores_with_normalised_distributions(
    spark, learned, trigrams, output
):
    trigrams[0].save(output)
    model = KatzModel.load(output)
    reference = brute_force.KatzBackoffModel(learned, 3)
    words = [*reference.after[()], b"unknown"]
    for history in [
        (b"of", b"the"),
        (b"the", b"always"),
        (b"never", b"of"),
        (b"not", b"seen"),
    ]:
        assert math.fsum(
            reference.probability(history, word) for word in words
        ) == pytest.approx(1)

    unseen_texts = {
        doc_id: f"never of the {word.decode()} always"
        for doc_id, word in enumerate(words[-300:])
    }
    scores = {
        doc_id: row.score
        for doc_id, row in collect_by_id(
            model.score(documents(spark, unseen_texts))
        ).items()
    }
    assert scores == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in unseen_texts.items()},
        rel=1e-9,
    )


def test_model_without_training_data_scores_zero(spark):
    _, scores = KatzModel.fit(
        documents(spark, {1: "a b", 2: None}), F.lit(None).cast("boolean")
    )
    assert sorted(scores.collect()) == [(1, 3, 0, 0, 0, 0), (2, 1, 0, 0, 0, 0)]


def test_empty_corpus_returns_no_rows_and_empty_model(spark):
    model, scores = KatzModel.fit(documents(spark, {}))
    assert scores.collect() == []
    assert model.score(documents(spark, {1: "a"})).collect() == [(1, 2, 0, 0, 0, 0)]
