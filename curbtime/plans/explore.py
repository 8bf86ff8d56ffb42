"""Exploratory data analysis reports for raw trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.operators import (
    cleaning,
    correlations,
    outliers,
    patterns,
    places,
    profiling,
)
from curbtime.operators.distributions import duration_histograms
from curbtime.schema import DURATION, MEASURES, TRIP_COLUMN_DESCRIPTIONS
from curbtime.session import map_concurrently
from curbtime.sources.outputs import OutputFolder
from curbtime.sources.storage import checkpoint_table

MAP_POINTS = 50_000


def explore(
    trips: DataFrame, unlabelled_trips: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write one CSV report per topic concurrently and return the data quality scorecard."""
    trips_with_time = patterns.with_hour_and_weekday(trips)
    datasets = {"raw": trips, "clean": cleaning.clean(trips, [DURATION])}
    reports = {
        "data_dictionary": lambda: profiling.data_dictionary(
            trips, TRIP_COLUMN_DESCRIPTIONS
        ),
        "summary_statistics": lambda: profiling.summary_statistics(trips),
        "outlier_box_report": lambda: outliers.box_plot_report(trips, MEASURES),
        "duration_histograms": lambda: duration_histograms(datasets),
        "map_sample": lambda: places.sample_map_points(trips, MAP_POINTS),
        "correlation_matrix": lambda: correlations.correlation_matrix(trips_with_time),
        "target_correlations": lambda: correlations.target_correlations(
            trips_with_time, DURATION
        ),
        "null_report": lambda: profiling.null_report(trips),
        "hourly_profile": lambda: patterns.hourly_profile(trips),
        "weekday_profile": lambda: patterns.weekday_profile(trips),
        "weekday_hour_pivot": lambda: patterns.weekday_hour_pivot(trips),
    }
    map_concurrently(
        output.spark, lambda name: output.report(name, reports[name]()), reports
    )

    scores = profiling.quality_scorecard(trips)
    scorecard = checkpoint_table(
        scores.select(
            F.col("row_count").alias("train_rows"),
            F.lit(unlabelled_trips.count()).cast("long").alias("test_rows"),
            *scores.columns[1:],
        )
    )
    output.report("scorecard", scorecard)
    return scorecard
