"""Test the quality classifier's random indexing, MLP training and held-out accuracy."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from curbtime.llm import quality
from curbtime.llm.learning import sigmoid
from curbtime.llm.network import MlpClassifier
from curbtime.operators.frames import create_local_df
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_text,
    make_dirty_corpus,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_context_sums_match_brute_force(spark):
    texts = {
        doc_id: generate_text(random.Random(doc_id), doc_id) + "!?" * (doc_id % 2)
        for doc_id in range(25)
    }
    dimensions = quality.index_dimensions(5)
    expected = np.zeros((quality.NUM_HASH_BUCKETS, quality.DIMENSIONS))
    for text in texts.values():
        buckets, _ = quality.hash_words_to_buckets(pa.array([text]))
        for i, bucket in enumerate(buckets):
            for neighbour in [*buckets[max(i - 2, 0) : i], *buckets[i + 1 : i + 3]]:
                np.add.at(expected[bucket], dimensions[:, neighbour], [1, -1, 1, -1])
    assert (
        quality.context_sums(documents(spark, texts).repartition(3), 5) == expected
    ).all()


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(1500, 2))
    targets = (features.prod(axis=1) > 0).astype(float)
    model = MlpClassifier.fit(features[:1000], targets[:1000], seed=1)
    assert (
        np.mean((model.probabilities(features[1000:]) > 0.5) == targets[1000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 1))
    targets = (rng.random(20_000) < sigmoid(2 * features[:, 0])).astype(float)
    model = MlpClassifier.fit(features, targets, seed=1)
    *hidden, weights, bias = model.layers
    overconfident = replace(model, layers=(*hidden, 3 * weights, 3 * bias))
    assert overconfident.calibrated(features, targets).temperature == pytest.approx(
        3, rel=0.1
    )


def test_detects_held_out_low_quality_texts_and_scores_edge_cases(spark):
    # Synthetic low-quality text: all caps, menu separators and repeated words.
    corruptions = (
        lambda word: word.upper() + "!!",
        lambda word: word + " |",
        lambda w: f"{w} " * 4,
    )
    rng, texts = random.Random(2), {}
    for doc_id in range(900):
        words = generate_text(rng, rng.randrange(30, 200)).split()
        texts[doc_id] = " ".join(
            words if doc_id % 4 else map(corruptions[doc_id % 3], words)
        )
    labels = create_local_df(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(700)], LABEL_SCHEMA
    )
    docs = make_dirty_corpus(spark, texts | make_edge_case_texts())
    rows = docs.select(
        "doc_id", quality.QualityModel.fit(docs, labels).score()
    ).collect()
    assert len(rows) == docs.count() and all(0 <= score <= 1 for _, score in rows)
    scores = dict(rows)
    assert (
        np.mean(
            [(scores[doc_id] > 0.5) == (doc_id % 4 > 0) for doc_id in range(700, 900)]
        )
        > 0.97
    )
    assert scores[-5] == pytest.approx(scores[-(2**63)])


def test_score_defaults_to_one_half_without_labels(spark):
    model = quality.QualityModel.fit(
        documents(spark, {}), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert documents(spark, {}).select(model.score()).collect() == []
    assert documents(spark, {1: "any text"}).select(model.score()).first()[
        0
    ] == pytest.approx(0.5)
