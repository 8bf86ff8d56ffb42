"""Test one-bit quantized nearest-neighbour search against exact inner products."""

import math

import numpy as np
import pyarrow as pa
import pytest

from curbtime.llm.neighbours import OneBitIndex, Quantizer
from curbtime.operators.frames import create_local_df
from tests.llm import brute_force

SCHEMA = "vec_id bigint, embedding array<double>"


def found(result_df) -> dict[int, list]:
    by_query = {}
    for row in sorted(result_df.collect()):
        by_query.setdefault(row.query_id, []).append(
            (row.vec_id, pytest.approx(row.score))
        )
        assert row.rank == len(by_query[row.query_id])
    return by_query


def test_estimates_are_unbiased_with_calibrated_errors(spark):
    vectors = (
        np.random.default_rng(0).normal(3, 1, (400, 100))
        * np.linspace(0.5, 2, 400)[:, None]
    )
    quantizer = Quantizer.fit(
        create_local_df(spark, enumerate(vectors.tolist()), SCHEMA), seed=1
    )
    codes = pa.Table.from_struct_array(quantizer.encode(pa.array(vectors.tolist())))
    queries = quantizer.centre + np.random.default_rng(1).normal(size=(200, 100))
    ((_, estimate, error),) = quantizer.estimates(codes, queries)
    z_scores = (estimate - queries @ vectors.T) / error
    assert abs(z_scores.mean()) < 0.05
    assert 0.85 < z_scores.std() < 1.1
    assert len(codes["bits"][0].as_py()) == 32


def test_recall_across_blocks_with_duplicate_vectors(spark):
    matrix = np.random.default_rng(2).normal(size=(3000, 32))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = create_local_df(spark, vectors.items(), SCHEMA)
    result_df = OneBitIndex.build(df).search(
        df.where("vec_id % 5 = 0"), block_values=32 * 500
    )
    actual = found(result_df)
    exact = brute_force.find_nearest_neighbours(vectors, range(0, 3000, 5), 20)
    assert (
        np.mean(
            [pair in actual[query_id] for query_id in exact for pair in exact[query_id]]
        )
        > 0.99
    )
    assert actual[0] == exact[0]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (3, [2.0]),
        (2, [0.0, 2.0]),
        (None, [9.0, 9.0]),
    ]
    df = create_local_df(spark, [*rows, *enumerate(invalid_vectors, 10)], SCHEMA)
    df = df.selectExpr("*", "0 AS score", "0 AS code", "0 AS row")
    assert found(OneBitIndex.build(df).search(df)) == {
        1: [(2, 2.0), (3, 2.0)],
        2: [(1, 2.0), (3, 0.0)],
        3: [(1, 2.0), (2, 0.0)],
    }


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    df = create_local_df(spark, rows, SCHEMA)
    assert OneBitIndex.build(df).search(df).collect() == []
