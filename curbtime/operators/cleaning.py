"""Row-level data quality rules for trips, with counts of the rows each rule removes.

*Clean* trips are suitable for training: complete, inside the city, with a plausible duration and
passenger count. *Valid* trips pass looser rules that allow missing values to be imputed later.
Both are deduplicated.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from curbtime import city
from curbtime.functions import geo
from curbtime.functions.aggregates import percent
from curbtime.functions.logic import all_of, first_match, null_to_false
from curbtime.operators.batches import map_arrow_batches
from curbtime.operators.frames import columns_of_type, nan_to_null, require_columns
from curbtime.schema import COORDINATES, DURATION, PICKUP_TIME
from curbtime.sources.storage import materialize_table

REQUIRED_COLUMNS = (PICKUP_TIME, *COORDINATES)

# Named conditions that a row must meet. A rejected row is attributed to the first rule it fails.
type Rules = Mapping[str, Column]


def has_values(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a condition that is true when none of the columns is null or NaN."""
    float_cols = columns_of_type(df, FloatType, DoubleType)
    return all_of(
        (
            F.col(name).isNotNull() & ~F.isnan(name)
            if name in float_cols
            else F.col(name).isNotNull()
        )
        for name in columns
    )


def training_rules(trips: DataFrame) -> Rules:
    """Return the rules for clean trips, omitting the duration rule if that column is absent."""
    require_columns(trips, [*REQUIRED_COLUMNS, "passenger_count"])
    rules = {
        "nulls": has_values(trips, trips.columns),
        "box": geo.trip_within_bbox(city.CITY_BBOX),
    }
    if DURATION in trips.columns:
        rules["duration"] = F.col(DURATION).between(*city.DURATION_RANGE_SECONDS)
    rules["passengers"] = F.col("passenger_count").between(*city.PASSENGER_COUNT_RANGE)
    return rules


def validation_rules(trips: DataFrame) -> Rules:
    """Return the rules for valid trips. A missing duration is allowed."""
    require_columns(trips, REQUIRED_COLUMNS)
    rules = {
        "missing_values": has_values(trips, REQUIRED_COLUMNS),
        "invalid_coordinates": geo.trip_within_bbox(city.METRO_BBOX),
    }
    if DURATION in trips.columns:
        duration = F.col(DURATION)
        rules["invalid_duration"] = duration.isNull() | duration.between(
            *city.DURATION_RANGE_SECONDS
        )
    return rules


def deduplicate(
    df: DataFrame, columns: Sequence[str] | None = None, key: str = "id"
) -> DataFrame:
    """Drop duplicate rows. Nulls compare equal, and NaN is converted to null.

    Rows with the same ``key`` are assumed to be identical, so callers can pass ``columns`` to
    select and shuffle only those and the key. Each task deduplicates locally before the shuffle.
    Streaming queries keep only the keys in state.
    """
    normalized_df = nan_to_null(df if columns is None else df.select(key, *columns))
    if not df.isStreaming:
        return normalized_df.distinct()

    # On its own, streaming dropDuplicates would shuffle every duplicate to its key's partition.
    def deduplicate_batch(batch: pa.Table) -> pa.Table:
        return batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return map_arrow_batches(
        normalized_df, deduplicate_batch, normalized_df.schema
    ).dropDuplicates([key])


def clean(trips: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return deduplicated clean trips, with only ``id`` and ``columns`` if columns are given."""
    return deduplicate(trips.where(all_of(training_rules(trips).values())), columns)


def valid(trips: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return deduplicated valid trips, with only ``id`` and ``columns`` if columns are given."""
    return deduplicate(trips.where(all_of(validation_rules(trips).values())), columns)


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Add ``distance_km`` and ``speed_kmh``, and keep trips where both are in plausible ranges."""
    return (
        trips.withColumn("distance_km", geo.trip_distance_km())
        .withColumn("speed_kmh", geo.speed_kmh(F.col("distance_km"), F.col(DURATION)))
        .where(F.col("distance_km").between(*city.DISTANCE_RANGE_KM))
        .where(F.col("speed_kmh").between(*city.SPEED_RANGE_KMH))
    )


def _evaluate_rules(df: DataFrame, rules: Rules, key_cols: Sequence[str]) -> DataFrame:
    """Group by ``key_cols`` and the first failed rule (``_failed``), counting ``_copies``."""
    failed_rule = first_match(
        (name, ~null_to_false(rule)) for name, rule in rules.items()
    )
    grouped = nan_to_null(df).groupBy(*key_cols, failed_rule.alias("_failed"))
    return grouped.agg(F.count("*").alias("_copies"))


def count_rule_outcomes(
    df: DataFrame, rules: Rules, key: str | None = None
) -> DataFrame:
    """Count every row once: as a duplicate, under the first rule it fails, or as retained.

    Returns one row with ``initial_rows``, ``duplicates``, a count per rule and ``final_rows``.
    Duplicates are identified by ``key`` if given, otherwise by comparing all columns.
    """
    return _aggregate_rule_counts(
        _evaluate_rules(df, rules, df.columns if key is None else [key]), rules
    )


def _aggregate_rule_counts(evaluated_df: DataFrame, rules: Rules) -> DataFrame:
    initial_rows = F.coalesce(F.sum("_copies"), F.lit(0))
    return evaluated_df.agg(
        initial_rows.alias("initial_rows"),
        (initial_rows - F.count("*")).alias("duplicates"),
        *(F.count_if(F.col("_failed") == name).alias(name) for name in rules),
        F.count_if(F.col("_failed").isNull()).alias("final_rows"),
    )


def cleaning_funnel(trips: DataFrame, key: str | None = None) -> DataFrame:
    """Return one row per cleaning step, in order, with counts of removed and remaining rows."""
    rules = training_rules(trips)
    steps = []
    rows_left = F.col("initial_rows")
    for step_no, name in enumerate(["duplicates", *rules], start=1):
        rows_left = rows_left - F.col(name)
        steps.append(
            F.struct(
                F.lit(step_no).alias("step_no"),
                F.lit(name).alias("step"),
                F.col(name).alias("rows_removed"),
                rows_left.alias("rows_left"),
                percent(rows_left, F.col("initial_rows")).alias("retained_pct"),
            )
        )
    return count_rule_outcomes(trips, rules, key).select(F.inline(F.array(*steps)))


def _with_retention(counts_df: DataFrame) -> DataFrame:
    rate = F.try_divide("final_rows", "initial_rows")
    return counts_df.withColumns(
        {"retention_rate": rate, "data_quality_score": rate * 100}
    )


def validate(trips: DataFrame, key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Return the valid trips and a one-row report of removed row counts and the retention rate."""
    return valid(trips), _with_retention(
        count_rule_outcomes(trips, validation_rules(trips), key)
    )


def validate_and_materialize(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Like ``validate``, but materialized so that both results share one scan and one shuffle."""
    rules = validation_rules(trips)
    evaluated_df = materialize_table(_evaluate_rules(trips, rules, trips.columns))
    valid_df = evaluated_df.where(F.col("_failed").isNull()).select(*trips.columns)
    return valid_df, _with_retention(_aggregate_rule_counts(evaluated_df, rules))
