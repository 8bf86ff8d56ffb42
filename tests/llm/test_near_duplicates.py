"""Test dart signatures, connected components and near-duplicate clustering."""

import random

import numpy as np
import pyarrow as pa
import pytest

from curbtime.llm.components import connected_components
from curbtime.llm.darts import dart_signatures
from curbtime.llm.near_duplicates import NearDuplicateDetector
from curbtime.llm.shingles import ShingleBags, find_spanning_edges
from curbtime.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_texts,
    generate_text,
    make_dirty_corpus,
)


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1.0], [3.0]),
        ([0.3, 2.5, 40.0], [0.9, 2.5, 31.0]),
        ([1.0] * 9000, [1.0, 2.0] * 4500),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second):
    elements = np.tile(np.arange(len(first), dtype=np.uint64), 2)
    offsets = np.array([0, 1, 1, 2]) * len(first)
    first_sig, empty_sig, second_sig = dart_signatures(
        elements, np.array(first + second), offsets, 5000
    )
    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert np.mean(first_sig == second_sig) == pytest.approx(similarity, abs=0.025)
    assert first_sig.all() and not empty_sig.any()


def test_signatures_are_independent_of_batching():
    texts = [generate_text(random.Random(i), i * 7) for i in range(30)]
    batched = dart_signatures(*ShingleBags.of_texts(pa.array(texts), 5), 64)
    unbatched = [
        dart_signatures(*ShingleBags.of_texts(pa.array([text]), 5), 64)[0]
        for text in texts
    ]
    assert (batched == unbatched).all()


def test_near_duplicate_tile_returns_only_spanning_tree_edges():
    rng = random.Random(0)
    original = generate_text(rng, 400)
    bags = ShingleBags.of_texts(
        pa.array([replace_random_words(rng, original, 1) for _ in range(50)]), 5
    )
    assert len(find_spanning_edges(bags, np.arange(50), np.arange(50), 0.8)[0]) == 49


def test_connected_components_of_chain_and_star_split_across_tasks(spark):
    edges = [(node, node + 1) for node in range(120)] + [
        (500, leaf) for leaf in range(200, 260)
    ]
    random.Random(1).shuffle(edges)
    edges_df = create_local_df(
        spark, [*edges, (7, None), (900, 900)], "a bigint, b bigint"
    )
    expected = dict.fromkeys(range(121), 0) | dict.fromkeys(
        [500, *range(200, 260)], 200
    )
    assert dict(
        connected_components(edges_df, links_per_task=40).collect()
    ) == expected | {900: 900}


def test_clusters_match_brute_force(spark, salted_joins):
    rng = random.Random(2)
    original, passage, mutated = (generate_text(rng, 150, 10**6) for _ in range(3))
    texts = {
        doc_id: replace_random_words(rng, original, doc_id % 6) for doc_id in range(100)
    }
    texts |= {
        doc_id: f"{passage} {generate_text(rng, doc_id - 90, 10**6)}"
        for doc_id in range(100, 150)
    }
    for doc_id in range(200, 220):
        texts[doc_id] = mutated = replace_random_words(rng, mutated, 2)
    # Pairs exactly at the threshold, just below it, and with equal shingles but different counts.
    texts |= {300: "a b c d e f g h", 301: "A b c d e f g h i", 302: "k l m n o p q"}
    texts |= {
        303: "k l m n o p q r",
        304: "z " * 10,
        305: "z " * 100,
    } | make_edge_case_texts()

    clusters = dict(
        NearDuplicateDetector(tile_shingles=3000)
        .classes(make_dirty_corpus(spark, texts))
        .collect()
    )
    assert clusters == brute_force.cluster_near_duplicates(texts)
    assert [clusters[doc_id] for doc_id in (219, 301, 303, 305, -4)] == [
        200,
        300,
        303,
        305,
        -(2**63),
    ]


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicateDetector().drop(documents(spark, {})).collect() == []
