"""Tests for profiles, histograms and correlations on small inputs or without a SQL equivalent."""

import numpy as np
import pytest

from curbtime.operators import correlations, distributions, patterns
from curbtime.operators.frames import create_local_df
from curbtime.queries import profiling as queries
from curbtime.queries.profiling_sql import COLUMN_COUNTS
from tests.comparing import assert_same_rows, run_sql
from tests.rows import column, numbers, trip, make_trip_table


def test_data_dictionary(spark, awkward_dir):
    dictionary = queries.data_dictionary(spark, awkward_dir).toArrow()
    counts = dictionary.drop_columns(["sample_value", "description"])
    assert_same_rows(counts, run_sql(COLUMN_COUNTS, awkward_dir))
    first_row = run_sql(
        "SELECT * FROM trips ORDER BY id LIMIT 1", awkward_dir
    ).to_pylist()[0]
    for row in dictionary.to_pylist():
        assert row["description"]
        value = first_row[row["column_name"]]
        assert row["sample_value"] == (None if value is None else str(value))


def test_approx_profile_matches_exact_profile(spark, awkward_dir):
    approx_df = queries.approx_column_profile(spark, awkward_dir)
    exact_df = queries.summary_statistics(spark, awkward_dir)
    common_columns = ["column_name", "value_count", "min_value", "max_value"]
    assert_same_rows(approx_df.select(common_columns), exact_df.select(common_columns))


def _get_nonempty_bins(spark, durations, axis: str) -> dict[int, int]:
    df = numbers(spark, durations, "bigint").toDF("trip_duration")
    bins = (
        distributions.duration_histograms({"all": df})
        .where(f"axis = '{axis}'")
        .collect()
    )
    assert len(bins) in (0, 100)
    return {row.bin_no: row.trips for row in bins if row.trips}


def test_values_on_bin_edge_fall_in_upper_bin(spark):
    edge_values = [61 + 7 * step for step in range(101)]
    assert _get_nonempty_bins(spark, edge_values, "minutes") == dict.fromkeys(
        range(99), 1
    ) | {99: 2}
    log_edge_values = [10**power - 1 for power in range(6)]
    assert _get_nonempty_bins(spark, log_edge_values, "log") == dict.fromkeys(
        [0, 20, 40, 60, 80, 99], 1
    )


def test_histograms_with_constant_or_no_valid_values(spark):
    assert _get_nonempty_bins(spark, [61, 61, None], "log") == {50: 2}
    assert _get_nonempty_bins(spark, [-5, -1], "log") == {}


def test_density_of_continuous_values_matches_exact_kde(spark):
    values = np.append(np.random.default_rng(4).lognormal(6, 0.5, 3000), 50_000)
    density_pdf = distributions.density(numbers(spark, values.tolist()), "x").toPandas()
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    distances = (density_pdf.value.to_numpy()[:, None] - values) / bandwidth
    expected = np.exp(-(distances**2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    np.testing.assert_allclose(
        density_pdf.density, expected, atol=1e-6 * expected.max()
    )


@pytest.mark.parametrize("values", [[], [3], [3, 3]])
def test_density_is_empty_without_variance(spark, values):
    assert distributions.density(numbers(spark, values), "x").count() == 0


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [(1, 3, 7, None), (2, 2, 7, None), (3, 1, 7, 1), (None, 9, 8, None)]
    df = create_local_df(spark, rows, "a int, b int, c int, d int")
    matrix = {row[:2]: row[2:] for row in correlations.correlation_matrix(df).collect()}
    assert len(matrix) == 16
    assert matrix["a", "b"] == matrix["b", "a"] == (3, pytest.approx(-1))
    assert (matrix["a", "c"], matrix["c", "c"], matrix["d", "d"]) == (
        (3, None),
        (4, 1),
        (1, None),
    )


def test_weekday_profile_includes_days_without_trips(spark):
    profile_df = patterns.weekday_profile(make_trip_table(spark, trip("a"))).orderBy(
        "day_of_week"
    )
    assert column(profile_df, "trips") == [1, *[None] * 6]


def test_histogram_without_grouping_columns(spark):
    counts_df = distributions.value_counts(
        numbers(spark, [0.0, 1.0, 1.0, 3.0, None]), "x"
    )
    bins = sorted(distributions.histogram(counts_df, bins=3).collect())
    assert bins == [(0, 0, 1, 1), (1, 1, 2, 2), (2, 2, 3, 1)]
