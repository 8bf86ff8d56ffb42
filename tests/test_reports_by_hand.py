"""Tests for reports on synthetic rows with hand-computed results, covering ties, bounds and nulls."""

import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from curbtime.cli import discover_queries
from curbtime.schema import TABLES
from curbtime.sources.tables import get_table_path
from tests.rows import trip

KM_PER_DEGREE = 6371 * math.pi / 180
MONDAY, TUESDAY, SATURDAY = 7, 8, 12


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given rows and returns the sorted result."""

    def run_query(name: str, **tables: list) -> list:
        for table, rows in tables.items():
            schema = to_arrow_schema(TABLES[table])
            records = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in rows
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), get_table_path(tmp_path, table)
            )
        result_df = discover_queries()[name](spark, str(tmp_path))
        return [tuple(row) for row in result_df.orderBy(*result_df.columns).collect()]

    return run_query


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row, abs=1e-7) for row in rows]


def at(day: int, hour: int) -> datetime:
    return datetime(2016, 3, day, hour)


def north(
    trip_id: str,
    km: float = 3,
    seconds: int | None = 600,
    start=at(MONDAY, 9),
    **changes,
):
    """Build a trip heading due north, so that its great-circle distance equals ``km``."""
    dropoff = {
        "dropoff_longitude": -73.98,
        "dropoff_latitude": 40.75 + km / KM_PER_DEGREE,
    }
    return trip(
        trip_id, trip_duration=seconds, pickup_datetime=start, **dropoff | changes
    )


def test_plausibility_filter(run):
    trips = [
        north("near", 0.099, 60),
        north("just far enough", 0.101, 60),
        north("slow", 0.99, 3600),
        north("just slow enough", 9.9, 360),
        north("fast", 10.1, 360),
        north("unknown", 3, None),
    ]
    assert run("plausibility_filter", trips=trips * 2) == approx_rows(
        ("just far enough", 60, 0.101, 6.06), ("just slow enough", 360, 9.9, 99)
    )


def test_rush_hour_effect(run):
    trips = [
        north("a", 3, 400, at(MONDAY, 6)),
        north("b", 5, 800, at(MONDAY, 10)),
        north("c", 3, 900, at(MONDAY, 19)),
        north("d", 3, 300, at(SATURDAY, 22)),
        north("e", 1, 360, at(SATURDAY, 8)),
    ]
    assert run("rush_hour_effect", trips=[*trips, trips[0]]) == approx_rows(
        ("medium", "night", 1, 300, 36, -50),
        ("medium", "off_peak", 2, 600, 24, 0),
        ("medium", "rush", 1, 900, 12, 50),
        ("short", "weekend", 1, 360, 10, None),
    )


def test_zone_demand_peaks(run):
    pickup_times = [
        at(SATURDAY, 1),
        at(SATURDAY, 1),
        at(TUESDAY, 0),
        at(MONDAY, 23),
        at(MONDAY, 4),
    ]
    trips = [
        north(str(i), 3, 100 * i, pickup_time)
        for i, pickup_time in enumerate(pickup_times, 1)
    ]
    centers = [
        (8, "pickup", 40.7, -74.0),
        (5, "pickup", 40.7, -74.0),
        (1, "dropoff", 40.75, -74.0),
    ]
    assert run("zone_demand_peaks", trips=trips, zone_centers=centers) == approx_rows(
        (5, 1, 5, 1, 2, 40, 150), (5, 2, 0, 4, 1, 20, 500), (5, 3, 0, 23, 1, 20, 400)
    )


def test_airport_trip_profile(run):
    def make_pickup_near_jfk(offset_km: float) -> dict:
        return {
            "pickup_longitude": -73.7781,
            "pickup_latitude": 40.6413 + offset_km / KM_PER_DEGREE,
        }

    jfk_dropoff = {"dropoff_longitude": -73.7781, "dropoff_latitude": 40.6413}
    trips = [
        north("a", seconds=100, **make_pickup_near_jfk(0)),
        north("b", seconds=300, **make_pickup_near_jfk(2.99)),
        north("outside", **make_pickup_near_jfk(3.01)),
        north("round trip", seconds=None, **make_pickup_near_jfk(1), **jfk_dropoff),
    ]
    assert run("airport_trip_profile", trips=trips) == approx_rows(
        ("JFK", "from", 9, 3, 200, 100 * math.sqrt(2), 200),
        ("JFK", "to", 9, 1, None, None, None),
    )


def test_feature_drift_report(run):
    trips = [trip(str(count), passenger_count=count) for count in (1, 2, 3, 7)]
    unlabelled_trips = [trip("new", passenger_count=5, store_and_fwd_flag="y")] * 2
    rows = run("feature_drift_report", trips=trips, unlabelled_trips=unlabelled_trips)
    report = {row[0]: row[1:] for row in rows}
    assert [
        report[name] for name in ("passenger_count", "hour", "store_and_fwd_flag")
    ] == approx_rows(
        (3, 2, 1, 1, 5, None, 3),
        (3, 9, 0, 1, 9, None, None),
        (3, 0, 0, 0, None, None, None),
    )


def test_column_histograms(run):
    latitudes = [0.0, 0.06, 0.06, 0.0599, 1.0, None, math.nan, math.inf]
    trips = [
        trip(str(value), pickup_latitude=value, trip_duration=None)
        for value in latitudes
    ]
    rows = run("column_histograms", trips=trips)
    assert len(rows) == 6 * 50
    nonempty_bins = [
        row for row in rows if row[0] in ("pickup_latitude", "vendor_id") and row[-1]
    ]
    assert nonempty_bins == approx_rows(
        ("pickup_latitude", 0, 0, 0.02, 1),
        ("pickup_latitude", 2, 0.04, 0.06, 1),
        ("pickup_latitude", 3, 0.06, 0.08, 2),
        ("pickup_latitude", 49, 0.98, 1, 1),
        ("vendor_id", 25, 1, 1.02, 8),
    )


def make_rush_hour_catalog(*model_names: str) -> dict[str, list]:
    """Build a catalog of models predicting 10 minutes (4 hours in rush hour), plus one without trees."""
    split = {
        "feature": "is_rush_hour",
        "threshold": 0.0,
        "left_child": 1,
        "right_child": 2,
    }
    leaves = [
        {"leaf_value": 2 * (math.log1p(s) - 1), "cover": 1} for s in (600, 14_400)
    ]
    model_rows = [
        (name, "boosting", 0.9, 1.0, 0.5, ["is_rush_hour"])
        for name in (*model_names, "absent")
    ]
    tree_rows = [
        (i, name, [split | {"cover": 2}, *leaves]) for i, name in enumerate(model_names)
    ]
    return {"saved_models": model_rows, "model_trees": tree_rows}


REQUESTS = [
    (request_id, None, 40.75, -73.98, 40.77, -73.96, pickup_time)
    for request_id, pickup_time in [
        (1, at(MONDAY, 8)),
        (2, at(SATURDAY, 8)),
        (2, at(SATURDAY, 8)),
        (3, None),
    ]
]
