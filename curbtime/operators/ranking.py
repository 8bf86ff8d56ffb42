"""Ranking, top-N and latest-record operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A metric whose name contains one of these is an error metric, so lower is better.
ERROR_METRICS = ("rmse", "mae", "mape", "rmsle")
_SALT_BUCKETS = 1024


def first_rows(df: DataFrame, n: int, key: str = "id") -> DataFrame:
    """Return the first ``n`` rows ordered by ``key``, since DataFrames have no inherent order."""
    return df.orderBy(key).limit(n)


def with_rank(df: DataFrame, rank_col: str, *order_by: Column | str) -> DataFrame:
    """Sort rows and add a 1-based rank. Runs in a single partition, so the input must be small."""
    return df.withColumn(
        rank_col, F.row_number().over(Window.orderBy(*order_by))
    ).orderBy(rank_col)


def top_features(importances: DataFrame, n: int | None = 20) -> DataFrame:
    """Rank a ``(feature, importance)`` table and keep the top ``n`` rows, or all for ``None``."""
    ranked = with_rank(importances, "feature_rank", F.desc("importance"), "feature")
    return ranked if n is None else ranked.where(F.col("feature_rank") <= n)


def rank_models(scores: DataFrame, metric: str, model_col: str = "model") -> DataFrame:
    """Add ``model_rank`` and ``is_best`` to a table of one row per model, breaking ties by name."""
    if metric not in scores.columns:
        raise ValueError(f"unknown metric {metric!r}; the table has {scores.columns}")
    is_error_metric = any(error_metric in metric for error_metric in ERROR_METRICS)
    order_by = (
        F.asc_nulls_last(metric) if is_error_metric else F.desc_nulls_last(metric)
    )
    ranked = with_rank(scores, "model_rank", order_by, model_col)
    return ranked.withColumn("is_best", F.col("model_rank") == 1)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, ordered by ``order_by``.

    Groups are salted and first reduced to the top rows per salt bucket, so no single task has to
    sort an entire skewed group.
    """

    def take_top_n(input_df: DataFrame, *partition_by: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return (
            input_df.withColumn("_place", rank)
            .where(F.col("_place") <= n)
            .drop("_place")
        )

    return take_top_n(
        take_top_n(df, *keys, F.pmod(F.xxhash64(*order_by), F.lit(_SALT_BUCKETS))),
        *keys,
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Map-side aggregation reduces the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    return (
        df.groupBy(*keys).agg(latest_row).select(*keys, "_winner.*").select(*df.columns)
    )
