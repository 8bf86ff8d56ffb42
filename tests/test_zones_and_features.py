"""Tests for zones, fitted statistics and feature tables."""

import numpy as np
import pytest

from curbtime.operators import features
from curbtime.queries import zones as queries
from curbtime.queries.zones_sql import ROUTE_DURATIONS
from curbtime.sources.tables import load
from tests.comparing import run_sql
from tests.rows import column


def _get_coordinates(pdf, prefix: str) -> np.ndarray:
    return pdf[[f"{prefix}_latitude", f"{prefix}_longitude"]].to_numpy()


def _compute_squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centers) ** 2).sum(axis=2)


def test_approx_route_percentiles_are_within_error_bounds(spark, awkward_dir):
    durations_pdf = run_sql(ROUTE_DURATIONS, awkward_dir).to_pandas()
    groups = durations_pdf.groupby(
        ["pickup_cluster", "dropoff_cluster", "time_of_day"]
    ).trip_duration
    rows = queries.approx_route_percentiles(spark, awkward_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        durations = groups.get_group(row[:3])
        assert row.trips == len(durations)
        for quantile, estimate in ((0.5, row.p50_seconds), (0.9, row.p90_seconds)):
            assert (durations < estimate).mean() <= quantile + 0.01
            assert (durations <= estimate).mean() >= quantile - 0.01


def test_interactions_with_missing_input_columns_are_skipped(trips):
    df = features.with_temporal_features(trips.drop("vendor_id"))
    added_columns = features.with_interactions(df).columns[len(df.columns) :]
    assert added_columns == ["passenger_rush_interaction"]


def test_temporal_features_parse_string_pickup_timestamps(spark):
    df = spark.sql("SELECT '2016-01-01 06:00:00' AS pickup_datetime")
    row = features.with_temporal_features(df).first()
    assert (row.pickup_weekday, row.pickup_week, row.is_holiday) == (4, 53, 1)
