"""Test winnowing against a brute-force reference and check its detection guarantee."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbtime.llm.fingerprints import Winnowing, jaccard_similarity, matching_positions
from curbtime.llm.rolling import kgram_hashes, rightmost_minima
from curbtime.operators.frames import create_local_df
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_text,
    make_dirty_corpus,
)


def winnow_positions(hashes: list[int], window: int) -> list[int]:
    windows = (hashes[i : i + window] for i in range(max(len(hashes) - window + 1, 1)))
    return sorted(
        {i + len(w) - 1 - w[::-1].index(min(w)) for i, w in enumerate(windows)}
    )


@given(st.lists(st.integers(0, 3), min_size=9, max_size=60), st.integers(1, 9))
@settings(deadline=None)
def test_ties_select_rightmost_hash(hashes, window):
    assert rightmost_minima(np.array(hashes), window)[1].tolist() == winnow_positions(
        hashes, window
    )


def test_rolling_hash_matches_individual_kgram_hashes():
    code_points = np.random.default_rng(0).integers(0x10FFFF, size=200, dtype=np.uint32)
    expected = [kgram_hashes(code_points[i : i + 7], 7)[0] for i in range(194)]
    assert kgram_hashes(code_points, 7).tolist() == expected


def test_fingerprints_match_window_minima_on_edge_cases(spark):
    winnowing = Winnowing()
    docs = make_dirty_corpus(
        spark, make_edge_case_texts() | {7: "between k and the guarantee"}
    )
    rows = docs.select("text", winnowing.fingerprint()).collect()
    assert len(rows) == docs.count()
    for text, fingerprint in rows:
        if not text:
            assert fingerprint == ([], [], "")
            continue
        code_points = np.array(list(map(ord, text)), np.uint32)
        hashes = kgram_hashes(code_points, min(winnowing.k, len(text)))
        assert fingerprint.positions == winnow_positions(
            hashes.tolist(), winnowing.window
        )
        assert (
            fingerprint.hashes == hashes[fingerprint.positions].view(np.int64).tolist()
        )
    assert len({fp.encoded for _, fp in rows}) == len({text or "" for text, _ in rows})
    assert documents(spark, {}).select(winnowing.fingerprint()).collect() == []


def test_always_locates_shared_passage_of_guaranteed_length(spark):
    rng = random.Random(0)
    winnowing = Winnowing()
    rows = [(None, "")]
    for _ in range(100):
        passage = generate_text(rng, 40)[: winnowing.guarantee]
        rows.append(
            tuple(
                f"{generate_text(rng, 30)}{n}{passage}{n}{generate_text(rng, 9)}"
                for n in (1, 2)
            )
        )
    pairs_df = create_local_df(spark, rows, "one string, other string")
    fingerprint_cols = F.col("prints.one"), F.col("prints.other")
    fingerprints_df = pairs_df.withColumn(
        "prints", winnowing.fingerprints("one", "other")
    )
    for left, right, similarity, positions in fingerprints_df.select(
        "one",
        "other",
        jaccard_similarity(*fingerprint_cols),
        matching_positions(*fingerprint_cols),
    ).collect():
        assert (similarity == 1) if left is None else (0 < similarity < 1 and positions)
        assert all(
            left[a : a + winnowing.k] == right[b : b + winnowing.k]
            for a, b in positions
        )
