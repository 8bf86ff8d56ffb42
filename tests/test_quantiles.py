"""Tests comparing exact quantiles with NumPy and pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from curbtime.operators.frames import create_local_df
from curbtime.operators.quantiles import exact_quantiles, grouped_summary
from tests.rows import numbers

PROBABILITIES = [0, 0.01, 0.25, 1 / 3, 0.5, 0.9, 1]


@pytest.fixture(scope="module")
def samples() -> pd.DataFrame:
    rng, size = np.random.default_rng(1), 30_000
    return pd.DataFrame(
        {
            "smooth": rng.normal(40.75, 0.03, size),
            "hot": np.where(rng.random(size) < 1 / 3, 0.1, rng.normal(size=size)),
            "few": rng.integers(0, 3, size).astype(float),
            "gappy": np.where(
                rng.random(size) < 0.5, np.nan, rng.standard_cauchy(size)
            ),
        }
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"accuracy": 50, "max_collected": 10}],
    ids=["at once", "narrowing repeatedly"],
)
def test_quantiles_match_numpy(spark, samples, options):
    df = spark.createDataFrame(samples).repartition(5)
    actual = exact_quantiles(df, list(samples), PROBABILITIES, **options)
    for name in samples:
        assert actual[name] == pytest.approx(
            np.nanquantile(samples[name], PROBABILITIES), 1e-12
        )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], [None, None, None]),
        ([None, math.nan], [None, None, None]),
        ([7], [7, 7, 7]),
        ([1, 2, 2, 3, 4, 7, 11, 16, 40, 100], [2.25, 5.5, 14.75]),
        ([-math.inf, -0.0, 0.0, 5, math.inf], [0, 0, 5]),
    ],
)
def test_quartiles_of_small_inputs(spark, values, expected):
    assert exact_quantiles(numbers(spark, values), ["x"], [0.25, 0.5, 0.75]) == {
        "x": expected
    }


def test_quantile_at_integer_rank_is_not_interpolated(spark):
    df = numbers(spark, [value * 1e6 for value in range(91)])
    assert exact_quantiles(df, ["x"], [0.7]) == {"x": [63e6]}


def test_rejects_out_of_range_probabilities(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(numbers(spark, [1]), ["x"], [50])


@pytest.mark.parametrize("block_width", [3, 4096])
def test_grouped_summary_matches_pandas(spark, block_width):
    rng = np.random.default_rng(2)
    keys = np.minimum(rng.geometric(0.3, 600), 12).tolist()
    rows = list(zip(keys, rng.integers(-40, 40, 600).tolist(), strict=True))
    rows += [(1, None), (20, None), (21, 5), (22, -30), (22, 30), (22, None), (None, 1)]
    summary_df = grouped_summary(
        create_local_df(spark, rows, "k int, x bigint"), ["k"], "x", block_width
    )

    stat_columns = ["row_count", "value_count", "mean", "std", "median"]
    groups = pd.DataFrame(rows, columns=["k", "x"]).groupby("k").x
    expected = groups.agg(["size", "count", *stat_columns[2:]])
    np.testing.assert_allclose(
        summary_df.orderBy("k").toPandas()[stat_columns], expected, atol=1e-9
    )
