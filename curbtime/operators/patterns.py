"""Trip demand and duration aggregated by pickup time.

All grouping keys have low cardinality, so partial aggregation keeps the shuffles small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbtime.city import ANALYSIS_PROFILE, TRAINING_PROFILE
from curbtime.functions import durations, geo, temporal
from curbtime.functions.logic import first_match, flag
from curbtime.operators import cleaning
from curbtime.operators.frames import create_local_df, alias_columns
from curbtime.schema import COORDINATES, DURATION, PICKUP_TIME


def with_hour_and_weekday(trips: DataFrame) -> DataFrame:
    """Add the pickup ``hour`` and ``day_of_week`` (Monday = 0)."""
    return trips.withColumns(
        {"hour": F.hour(PICKUP_TIME), "day_of_week": F.weekday(PICKUP_TIME)}
    )


def _trips_with_pickup_time(trips: DataFrame) -> DataFrame:
    return with_hour_and_weekday(trips.where(F.col(PICKUP_TIME).isNotNull()))


def _mean_minutes() -> Column:
    return durations.to_minutes(F.avg(DURATION))


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Compute trip count and mean minutes per pickup hour, before and after cleaning."""
    raw_stats_df = (
        _trips_with_pickup_time(trips)
        .groupBy("hour")
        .agg(F.count("*").alias("trips"), _mean_minutes().alias("mean_minutes"))
    )
    clean_stats_df = (
        _trips_with_pickup_time(
            cleaning.clean(trips, [PICKUP_TIME, *COORDINATES, DURATION])
        )
        .groupBy("hour")
        .agg(
            F.count("*").alias("clean_trips"),
            _mean_minutes().alias("clean_mean_minutes"),
            F.avg(geo.trip_distance_km()).alias("clean_mean_km"),
        )
    )
    return raw_stats_df.join(clean_stats_df, "hour", "left").fillna({"clean_trips": 0})


def weekday_profile(trips: DataFrame) -> DataFrame:
    """Compute trip count and mean minutes per day of week; both are null for days without trips."""
    weekdays_df = create_local_df(
        trips.sparkSession,
        enumerate(temporal.DAY_NAMES),
        "day_of_week int, day_name string",
    )
    stats_df = (
        _trips_with_pickup_time(trips)
        .groupBy("day_of_week")
        .agg(F.count("*").alias("trips"), _mean_minutes().alias("mean_minutes"))
    )
    return weekdays_df.join(stats_df, "day_of_week", "left")


def weekday_hour_pivot(trips: DataFrame) -> DataFrame:
    """Pivot mean minutes into one row per day of week, with hour columns ``h00`` to ``h23``."""
    return (
        _trips_with_pickup_time(trips.where(F.col(DURATION).isNotNull()))
        .groupBy("day_of_week")
        .pivot("hour", list(temporal.HOURS))
        .agg(_mean_minutes())
        .toDF("day_of_week", *(f"h{hour:02}" for hour in temporal.HOURS))
    )


def temporal_patterns(trips: DataFrame) -> DataFrame:
    """Compute trip count and mean seconds by hour, weekday, rush hour and weekend in one scan."""
    time = F.col(PICKUP_TIME)
    dimensions = {
        "hour": F.hour(time),
        "weekday": F.weekday(time),
        "rush": flag(temporal.is_rush_hour(time, ANALYSIS_PROFILE)),
        "weekend": flag(temporal.is_weekend(time)),
    }
    return (
        trips.where(time.isNotNull())
        .select(DURATION, *alias_columns(dimensions))
        .unpivot(DURATION, list(dimensions), "dimension", "dimension_value")
        .groupBy("dimension", "dimension_value")
        .agg(F.count("*").alias("trips"), F.avg(DURATION).alias("mean_duration"))
    )


def rush_hour_effect(trips: DataFrame) -> DataFrame:
    """Compute mean duration and speed per distance band and time band.

    ``change_pct`` compares the mean duration with off-peak trips in the same distance band.
    """
    time = F.col(PICKUP_TIME)
    distance_km = F.col("km")
    time_bands = {
        "night": temporal.is_night(time),
        "weekend": temporal.is_weekend(time),
        "rush": temporal.is_rush_hour(time, TRAINING_PROFILE),
    }
    band_stats_df = (
        trips.withColumn("km", geo.trip_distance_km())
        .groupBy(
            geo.distance_band(distance_km).alias("distance_band"),
            first_match(time_bands.items(), "off_peak").alias("time_band"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.avg(DURATION).alias("mean_duration"),
            geo.speed_kmh(F.sum(distance_km), F.sum(DURATION)).alias("speed_kmh"),
        )
    )
    mean = F.col("mean_duration")
    off_peak_mean = F.max(F.when(F.col("time_band") == "off_peak", mean))
    ratio = F.try_divide(mean, off_peak_mean.over(Window.partitionBy("distance_band")))
    return band_stats_df.withColumn("change_pct", (ratio - 1) * 100)


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Aggregate trips, passengers and mean minutes by hour and vendor, in batch or streaming."""
    time = F.col(PICKUP_TIME)
    hour_start = temporal.at_hour(time, F.hour(time)).alias("hour_start")
    return trips.groupBy(hour_start, "vendor_id").agg(
        F.count("*").alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        _mean_minutes().alias("mean_minutes"),
    )
