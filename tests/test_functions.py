"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from curbtime.city import ANALYSIS_PROFILE, SERVING_PROFILE, TRAINING_PROFILE
from curbtime.functions import aggregates, draws, durations, geo, labels, temporal
from curbtime.operators.frames import create_local_df
from tests.rows import column, numbers

COORDINATE_SCHEMA = (
    "pickup_latitude double, pickup_longitude double, "
    "dropoff_latitude double, dropoff_longitude double"
)


def test_midtown_to_jfk_distance_and_direction_per_profile(spark):
    route_df = create_local_df(
        spark, [(40.7580, -73.9855, 40.6413, -73.7781)], COORDINATE_SCHEMA
    )
    profiles = (ANALYSIS_PROFILE, TRAINING_PROFILE, SERVING_PROFILE)
    actual = route_df.select(
        geo.trip_distance_km(),
        *(
            geo.manhattan_distance(*geo.trip_endpoints(), profile)
            for profile in profiles
        ),
        *(geo.direction(*geo.trip_endpoints(), profile) for profile in profiles),
    ).first()
    expected = (21.7734, 30.5827, 30.7009, 0.3241, 126.5147, 2.0833, 126.5147)
    assert tuple(actual) == pytest.approx(expected, abs=1e-4)


def test_geo_functions_handle_identical_antipodal_and_missing_points(spark):
    rows = [
        (40.7, -74.0, 40.7, -74.0),
        (12.0, 10.0, -12.0, -170.0),
        (math.nan, -74.0, 40.7, -74.0),
    ]
    routes_df = create_local_df(spark, rows, COORDINATE_SCHEMA)
    assert column(routes_df, geo.trip_distance_km()) == [
        0,
        pytest.approx(math.pi * 6371),
        None,
    ]
    assert column(routes_df, geo.direction(*geo.trip_endpoints(), ANALYSIS_PROFILE))[
        ::2
    ] == [0, None]


def test_westward_bearing_is_negative_or_over_180(spark):
    route_df = create_local_df(
        spark, [(40.7769, -73.8740, 40.7580, -73.9855)], COORDINATE_SCHEMA
    )
    bearings_df = route_df.select(
        *(
            geo.direction(*geo.trip_endpoints(), p)
            for p in (SERVING_PROFILE, ANALYSIS_PROFILE)
        )
    )
    assert tuple(bearings_df.first()) == pytest.approx((-102.5791, 257.4209), abs=1e-4)


def test_medium_distance_band_includes_both_bounds(spark):
    bands = column(
        numbers(spark, [1.99, 2, 10, 10.01, None]), geo.distance_band(F.col("x"))
    )
    assert bands == ["short", "medium", "medium", "long", None]


@pytest.mark.parametrize(
    ("profile", "expected"),
    [
        (ANALYSIS_PROFILE, [False, True]),
        (TRAINING_PROFILE, [True, False]),
        (SERVING_PROFILE, [True, True]),
    ],
)
def test_rush_hour_on_monday_at_nine_and_saturday_at_eight(spark, profile, expected):
    timestamps_df = numbers(
        spark, [datetime(2016, 3, 7, 9), datetime(2016, 3, 12, 8)], "timestamp_ntz"
    )
    assert column(timestamps_df, temporal.is_rush_hour(F.col("x"), profile)) == expected


def test_time_of_day_buckets_include_last_hour(spark):
    hours = (0, 6, 7, 12, 13, 18, 19, 23)
    timestamps_df = numbers(
        spark, [datetime(2016, 1, 1, hour, 59) for hour in hours], "timestamp_ntz"
    )
    expected = [
        name for name in ("night", "morning", "afternoon", "evening") for _ in range(2)
    ]
    assert column(timestamps_df, temporal.time_of_day(F.col("x"))) == expected


def test_holiday_calendar_can_be_overridden(spark):
    timestamps_df = numbers(
        spark, [datetime(2016, 7, 4, 23), datetime(2017, 7, 4)], "timestamp_ntz"
    )
    assert column(timestamps_df, temporal.is_holiday(F.col("x"))) == [True, False]
    assert column(
        timestamps_df, temporal.is_holiday(F.col("x"), [date(2017, 7, 4)])
    ) == [False, True]


def test_format_duration_short_matches_python_rounding(spark):
    seconds_df = spark.range(60, 20_000, numPartitions=1)
    expected = [
        f"{s / 60:.1f}m" if s < 3600 else f"{s / 3600:.1f}h" for s in range(60, 20_000)
    ]
    assert column(seconds_df, labels.format_duration_short(F.col("id"))) == expected
    edge_cases_df = numbers(spark, [2.5, -5000, 4e6, None])
    assert column(edge_cases_df, labels.format_duration_short(F.col("x"))) == [
        "2s",
        "-5000s",
        "1111.1h",
        None,
    ]


def test_format_duration_long(spark):
    expected = {
        None: "N/A",
        math.nan: "N/A",
        -math.inf: "N/A",
        -90: "1 min 30 sec",
        59.9: "59 sec",
        3600: "1h 0min",
        3725: "1h 2min",
    }
    actual = column(numbers(spark, expected), labels.format_duration_long(F.col("x")))
    assert actual == list(expected.values())


def test_duration_validation_and_clamping(spark):
    seconds_df = numbers(spark, [None, math.nan, math.inf, -0.5, 0, 120, 7200, 2e4])
    x = F.col("x")
    assert column(seconds_df, durations.is_showable(x)) == [False] * 4 + [True] * 4
    assert column(seconds_df, durations.is_unusual(x))[4:] == [True, False, False, True]
    assert column(seconds_df, durations.clamp_duration(x))[4:] == [
        60,
        120,
        7200,
        10_800,
    ]
    assert column(seconds_df, durations.clamp_duration(x))[0] is None


def test_draws_are_uniform_and_independent(spark):
    a, b, c = (draws.uniform(*pair, "id") for pair in (("a", 1), ("b", 1), ("a", 2)))
    stats = (
        spark.range(100_000)
        .agg(F.avg(a), F.var_pop(a), F.corr(a, b), F.corr(a, c))
        .first()
    )
    assert tuple(stats) == pytest.approx((1 / 2, 1 / 12, 0, 0), abs=0.01)


def test_constant_column_statistics_across_partitions(spark):
    x = F.col("x")
    stats_df = (
        spark.range(1001, numPartitions=7)
        .withColumn("x", F.lit(40.7501))
        .agg(
            aggregates.sample_std(x),
            aggregates.sample_skewness(x),
            aggregates.sample_kurtosis(x),
            aggregates.pearson_corr(x, F.col("id")),
            aggregates.regression_metrics(x, F.col("id"))["r2"],
        )
    )
    assert tuple(stats_df.first()) == (0, 0, 0, None, None)


def test_regression_metrics(spark):
    predictions_df = create_local_df(
        spark, [(0.0, -3.0), (10.0, 14.0)], "y double, p double"
    )
    metrics = aggregates.regression_metrics(F.col("y"), F.col("p"))
    actual = dict(
        zip(metrics, predictions_df.agg(*metrics.values()).first(), strict=True)
    )
    assert actual == pytest.approx(
        {
            "rmse": math.sqrt(12.5),
            "mae": 3.5,
            "r2": 0.5,
            "mape": 40,
            "rmsle": math.log(15 / 11) / math.sqrt(2),
            "bias": 0.5,
        }
    )
