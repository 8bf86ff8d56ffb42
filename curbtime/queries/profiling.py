"""Queries that profile trip columns, distributions, correlations and temporal patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtime.operators import (
    cleaning,
    correlations,
    distributions,
    outliers,
    patterns,
    profiling,
)
from curbtime.operators.features import (
    MODEL_FEATURES,
    MODEL_INPUTS,
    with_label,
    with_model_features,
)
from curbtime.plans.explore import explore
from curbtime.schema import (
    COORDINATES,
    DURATION,
    LABEL,
    MEASURES,
    PICKUP_TIME,
    TRIP_COLUMN_DESCRIPTIONS,
)
from curbtime.sources.outputs import OutputFolder
from curbtime.sources.tables import load


def explore_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the exploration reports and return the data quality scorecard."""
    trips = load(spark, data_dir, "trips")
    unlabelled_df = load(spark, data_dir, "unlabelled_trips")
    return explore(trips, unlabelled_df, OutputFolder.at(spark, output, "exploration"))


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric column of the raw trips."""
    return profiling.summary_statistics(load(spark, data_dir, "trips"))


def duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for raw trip durations in seconds, minutes and hours."""
    seconds_per_unit = {"seconds": 1, "minutes": 60, "hours": 3600}
    unit_map = F.create_map(
        *(F.lit(item) for pair in seconds_per_unit.items() for item in pair)
    )
    stat_columns = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")
    return (
        profiling.summary_statistics(load(spark, data_dir, "trips"), [DURATION])
        .select("*", F.explode(unit_map).alias("unit", "size"))
        .select(
            "unit",
            "value_count",
            *((F.col(name) / F.col("size")).alias(name) for name in stat_columns)
        )
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric trip columns in a single scan using approximate percentiles."""
    return profiling.approx_profile(load(spark, data_dir, "trips"))


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per trip column in a single scan, without shuffling rows."""
    return profiling.null_report(load(spark, data_dir, "trips"))


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each trip column with its type, counts, example value and description."""
    return profiling.data_dictionary(
        load(spark, data_dir, "trips"), TRIP_COLUMN_DESCRIPTIONS
    )


def outlier_box_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics and outlier counts for the measure columns."""
    return outliers.box_plot_report(load(spark, data_dir, "trips"), MEASURES)


def duration_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration histograms in minutes and on a log scale, before and after cleaning."""
    trips = load(spark, data_dir, "trips")
    datasets = {"raw": trips, "clean": cleaning.clean(trips, [DURATION])}
    return distributions.duration_histograms(datasets)


def column_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram for each numeric column of the raw trips."""
    return distributions.column_histograms(load(spark, data_dir, "trips"), bins=bins)


def duration_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the smoothed probability density of cleaned trip durations."""
    clean_df = cleaning.clean(load(spark, data_dir, "trips"), [DURATION])
    return distributions.density(clean_df, DURATION).withColumnRenamed(
        "value", "seconds"
    )


def target_transform_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean, spread and skewness of cleaned durations in seconds and on a log scale."""
    labelled_df = with_label(cleaning.clean(load(spark, data_dir, "trips"), [DURATION]))
    column_renames = {"column_name": "target", "value_count": "trips"}
    return profiling.moments(labelled_df, [DURATION, LABEL]).withColumnsRenamed(
        column_renames
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric trip columns, pickup hour and weekday."""
    trips = patterns.with_hour_and_weekday(load(spark, data_dir, "trips"))
    return correlations.correlation_matrix(trips)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw trip variables by their correlation with duration."""
    trips = patterns.with_hour_and_weekday(load(spark, data_dir, "trips"))
    return correlations.target_correlations(trips, DURATION)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift in each model feature between cleaned labelled and unlabelled trips."""
    train_df, test_df = (
        with_model_features(cleaning.clean(load(spark, data_dir, table), MODEL_INPUTS))
        for table in ("trips", "unlabelled_trips")
    )
    return profiling.feature_drift(train_df, test_df, MODEL_FEATURES)


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, duration in minutes and distance by hour, before and after cleaning."""
    return patterns.hourly_profile(load(spark, data_dir, "trips"))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and mean duration in minutes by day of week."""
    return patterns.weekday_profile(load(spark, data_dir, "trips"))


def weekday_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean duration in minutes by weekday and hour, for a heatmap."""
    return patterns.weekday_hour_pivot(load(spark, data_dir, "trips"))


def temporal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean duration of valid trips by hour, weekday, rush hour and weekend."""
    valid_df = cleaning.valid(load(spark, data_dir, "trips"), [PICKUP_TIME, DURATION])
    return patterns.temporal_patterns(valid_df)


def rush_hour_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of rush hour, night and weekend on travel time by distance band."""
    clean_df = cleaning.clean(
        load(spark, data_dir, "trips"), [PICKUP_TIME, *COORDINATES, DURATION]
    )
    return patterns.rush_hour_effect(clean_df)
