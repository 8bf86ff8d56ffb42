"""Test cleaning rules, outlier removal, imputation, downcasting and scaling on small DataFrames."""

import math
from datetime import datetime

import pytest

from curbtime.operators import cleaning, narrowing
from curbtime.operators.frames import create_local_df
from curbtime.operators.imputation import fit_fill_values, impute
from curbtime.operators.outliers import box_plot_report, fit_outlier_bounds
from curbtime.operators.scaling import Scaler
from tests.comparing import assert_same_rows
from tests.rows import column, numbers, trip, make_trip_table

SKEWED_VALUES = [1, 2, 2, 3, 4, 7, 11, 16, 40, 100]


def test_duration_bounds_are_inclusive_and_only_validation_keeps_nulls(spark):
    durations = (59, 60, 10800, 10801, None)
    df = make_trip_table(spark, *(trip(str(d), trip_duration=d) for d in durations))
    assert set(column(cleaning.clean(df), "trip_duration")) == {60, 10800}
    assert set(column(cleaning.valid(df), "trip_duration")) == {60, 10800, None}


def test_cleaning_is_idempotent(trips):
    assert_same_rows(cleaning.clean(cleaning.clean(trips)), cleaning.clean(trips))


def test_rejected_row_is_counted_only_under_first_failed_rule(spark):
    invalid_trip = trip("a", pickup_latitude=0.0, trip_duration=5)
    df = make_trip_table(spark, invalid_trip, invalid_trip, trip("b"), trip("c"))
    valid_df, report_df = cleaning.validate(df)
    assert sorted(column(valid_df, "id")) == ["b", "c"]
    assert report_df.first().asDict() == {
        "initial_rows": 4,
        "duplicates": 1,
        "missing_values": 0,
        "invalid_coordinates": 1,
        "invalid_duration": 0,
        "final_rows": 2,
        "retention_rate": 0.5,
        "data_quality_score": 50,
    }


def test_deduplication_without_key_compares_all_columns(spark):
    df = make_trip_table(spark, trip("a"), trip("a", vendor_id=2))
    assert cleaning.validate(df)[1].first().duplicates == 0
    assert cleaning.clean(df).count() == 2


def test_reports_handle_empty_input(spark):
    empty_df = make_trip_table(spark)
    assert [row[2:] for row in cleaning.cleaning_funnel(empty_df).collect()] == [
        (0, 0, None)
    ] * 5
    assert cleaning.validate(empty_df)[1].first().retention_rate is None


def test_validation_error_lists_missing_columns(trips):
    with pytest.raises(ValueError, match="pickup_datetime, dropoff_latitude"):
        cleaning.validate(trips.drop("pickup_datetime", "dropoff_latitude"))


def test_outlier_bounds_remove_only_extreme_values(spark):
    df = numbers(spark, [*SKEWED_VALUES, None, math.nan])
    bounds = fit_outlier_bounds(df, "iqr", ["x", "unknown"])
    assert bounds.remove_outliers(df).count() == 11
    assert bounds.report(df)["outliers_by_column"] == {"x": 1}
    assert fit_outlier_bounds(df, "zscore").report(df)["outliers_removed"] == 0


def test_multi_column_outlier_is_counted_once_in_total(spark):
    rows = [(n, 1, 1, 5) for n in range(20)] + [(10**6, 90, 90, 5)]
    df = create_local_df(spark, rows, "row_id int, a int, b int, constant int")
    for method in ("iqr", "zscore"):
        report = fit_outlier_bounds(df, method).report(df)
        assert report["outliers_by_column"] == {"a": 1, "b": 1, "constant": 0}
        assert (report["outliers_removed"], report["retention_rate"]) == (1, 20 / 21)


def test_box_plot_report(spark):
    df = create_local_df(
        spark, [(value, None) for value in SKEWED_VALUES], "x int, blank double"
    )
    x_stats, blank_stats = box_plot_report(df, ["x", "blank"]).collect()
    assert tuple(x_stats) == ("x", 2.25, 5.5, 14.75, 12.5, -16.5, 33.5, 1, 16, 2, 20)
    assert tuple(blank_stats) == ("blank", *[None] * 8, 0, None)


@pytest.mark.parametrize(
    ("strategy", "fill"), [("mean", 4), ("median", 3), ("mode", 1)]
)
def test_imputation_strategies(spark, strategy, fill):
    dst_gap_time = datetime(2016, 3, 13, 2, 30)
    pairs = [(3, "a"), (3, "a"), (1, "B"), (1, "B"), (12, "c")]
    rows = [(*pair, dst_gap_time, None) for pair in pairs]
    schema = "x double, text string, time timestamp_ntz, blank int"
    df = create_local_df(spark, [*rows, (math.nan, None, None, None)], schema)
    assert tuple(impute(df, strategy).collect()[-1]) == (fill, "B", dst_gap_time, None)


def test_drops_missing_values_and_reuses_fill_values(spark):
    assert column(impute(numbers(spark, [1, None, math.nan]), "drop"), "x") == [1]
    fill_values = fit_fill_values(numbers(spark, [1, 2], "int"), ["x"], "median")
    assert column(fill_values.apply(numbers(spark, [None, 9], "int")), "x") == [1.5, 9]


def test_downcasting_at_type_boundaries(spark):
    rows = [
        (-128, 128, 2**31 - 1, 2**31, 40.123456, 1e5 + 0.003, 1e300, None),
        (127, *[None] * 7),
    ]
    schema = "a long, b long, c long, d long, e double, f double, g double, h int"
    df = create_local_df(spark, rows, schema)
    expected = [
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "float",
        "double",
        "double",
        "tinyint",
    ]
    assert [dtype for _, dtype in narrowing.downcast_columns(df).dtypes] == expected


@pytest.mark.parametrize(
    ("scaler_type", "center", "spread"),
    [("robust", 5.5, 12.5), ("standard", 18.6, 29.326439)],
)
def test_reloaded_scaler_scales_new_rows(spark, tmp_path, scaler_type, center, spread):
    schema = "x double, constant double, blank double"
    df = create_local_df(spark, [(value, 0.1, None) for value in SKEWED_VALUES], schema)
    Scaler(scaler_type).fit(df, df.columns).save(spark, str(tmp_path / "scaler.json"))
    scaler = Scaler.load(spark, str(tmp_path / "scaler.json"))
    scaled_df = scaler.transform(
        create_local_df(spark, [(50, 0.1, 1), (math.nan, 2.1, None)], schema)
    )
    assert [tuple(row) for row in scaled_df.collect()] == [
        (pytest.approx((50 - center) / spread), 0, None),
        (None, 2, None),
    ]
    assert scaler.scales["x"].std == pytest.approx(30.912781)


def test_unfitted_scaler_and_unknown_methods_raise(spark):
    df = numbers(spark, SKEWED_VALUES)
    with pytest.raises(ValueError, match="neither fitted nor loaded"):
        Scaler().transform(df)
    for call in (
        lambda: Scaler("x"),
        lambda: impute(df, "x"),
        lambda: fit_outlier_bounds(df, "x"),
    ):
        with pytest.raises(ValueError, match="unknown"):
            call()
