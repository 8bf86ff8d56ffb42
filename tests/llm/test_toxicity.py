"""Test the CRF against brute-force enumeration and the toxicity model on held-out texts."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from curbtime.llm.crf import ChainCrf, forward_backward
from curbtime.llm.texts import letter_words
from curbtime.llm.toxicity import SpanTagger, ToxicityModel
from curbtime.operators.frames import create_local_df
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    make_edge_case_texts,
    generate_text,
    make_dirty_corpus,
)

# Synthetic insults that share a stem and differ by suffix.
INSULTS = ("grobnak", "grobnish", "grobnel", "grobnu")
LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_marginals_match_brute_force_enumeration():
    emissions = np.random.default_rng(0).normal(0, 3, 15)
    bounds = np.array([0, 1, 1, 8, 15])
    marginals = forward_backward(emissions, 1.7, bounds).marginals()
    for start, end in pairwise(bounds):
        tags = np.array(list(product([0, 1], repeat=end - start)))
        weights = np.exp(
            tags @ emissions[start:end] + 1.7 * (tags[:, 1:] * tags[:, :-1]).sum(1)
        )
        assert marginals[start:end] == pytest.approx(weights @ tags / weights.sum())


def test_long_chain_with_extreme_emissions_does_not_overflow():
    emissions = np.repeat([900.0, -900.0], 200_000)
    marginals = forward_backward(
        emissions, 8.0, np.array([0, len(emissions)])
    ).marginals()
    assert np.allclose(marginals, emissions > 0)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    data = rng.integers(6, size=(2, 20)), rng.random(20) < 0.5, np.array([0, 7, 20])

    def loss(params):
        return ChainCrf(params[:-2], *params[-2:]).loss(*data)

    params = rng.normal(size=8)
    numerical_grad = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(8)
    ]
    assert loss(params)[1] == pytest.approx(numerical_grad, abs=1e-5)


@pytest.fixture(scope="module")
def corpus() -> dict[int, str]:
    """Build a corpus where every fifth text is toxic and one toxic text has 60 near-duplicates."""
    rng, texts = random.Random(2), {}
    for doc_id in range(500):
        words = generate_text(rng, rng.randrange(20, 200)).split()
        for _ in range(3 * (doc_id % 5 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts[doc_id] = " ".join(words)
    base_text = f"{generate_text(rng, 150)} bystander {texts[0]}"
    return texts | {
        doc_id: replace_random_words(rng, base_text, 2) for doc_id in range(-300, 0, 5)
    }


@pytest.fixture(scope="module")
def model(spark, corpus) -> ToxicityModel:
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in corpus if doc_id < 400]
    return ToxicityModel.fit(
        make_dirty_corpus(spark, corpus), create_local_df(spark, labels, LABEL_SCHEMA)
    )


def assess_toxicity(docs, model):
    return docs.select("doc_id", model.assess().alias("found")).select(
        "doc_id", "found.*"
    )


def test_classifies_held_out_texts(spark, corpus, model):
    held_out = {doc_id: text for doc_id, text in corpus.items() if doc_id >= 400}
    rows = collect_by_id(assess_toxicity(documents(spark, held_out), model))
    assert {doc_id for doc_id, row in rows.items() if row.score >= 0.5} == set(
        range(400, 500, 5)
    )


def test_spans_cover_seen_and_unseen_insults_but_not_cooccurring_words(spark, model):
    text = f"😀 İ ré GROBNAK, bystander {generate_text(random.Random(3), 20_000)} “grobnoid”"
    (row,) = assess_toxicity(documents(spark, {1: text}), model).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "GROBNAK",
        "grobnoid",
    ]


def test_scores_every_edge_case_row(spark, model):
    docs = make_dirty_corpus(spark, make_edge_case_texts())
    rows = assess_toxicity(docs, model).collect()
    assert len(rows) == docs.count()
    assert all(0 <= row.score < 0.5 and row.spans == [] for row in rows)
    assert {row.score for row in rows if row.doc_id in (-(2**63), -5, -4)} == {0.0}


def test_model_fitted_on_empty_data_flags_nothing(spark):
    empty_model = ToxicityModel.fit(
        documents(spark, {}), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert assess_toxicity(documents(spark, {}), empty_model).collect() == []
    assert assess_toxicity(documents(spark, {1: "grobnak"}), empty_model).collect() == [
        (1, 0.0, [])
    ]


def test_tagger_learns_context_from_token_labels(spark):
    rows = [
        ([f"w{i}", "zap", target], [False, target == "you", target == "you"])
        for i, target in product(range(30), ("you", "process"))
    ] + [([f"w{i}", "thank", "you"], [False] * 3) for i in range(30)]
    rows += [(None, [True]), (["so", None], [True, True]), (["so"], [True, True])]
    tagger = SpanTagger.fit(
        create_local_df(spark, rows, "words array<string>, tags array<boolean>")
    )
    words = letter_words(pa.array(["so zap you", "so zap process", "so thank you"]))
    assert np.flatnonzero(tagger.marginals(words) > 0.5).tolist() == [1, 2]
