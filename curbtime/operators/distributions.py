"""Histograms and kernel density estimates for distribution charts."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.functions import durations
from curbtime.functions.logic import is_finite
from curbtime.operators.frames import (
    create_local_df,
    numeric_columns,
    unpivot_numeric_columns,
    union_tagged,
)
from curbtime.operators.joins import lookup_join
from curbtime.schema import DURATION
from curbtime.sources.storage import checkpoint_table

# In bin widths. Prevents floating-point error from putting an edge value in the lower bin.
_EDGE_TOLERANCE = 1e-10

# Both in bandwidths. Values in the same cell are merged. Beyond the cutoff, a Gaussian kernel
# underflows to 0 in double precision.
_KERNEL_CELL_WIDTH = 0.001
_KERNEL_CUTOFF = 39


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` of each finite ``value``, checkpointed for reuse in later passes."""
    values_df = df.select(*by, F.col(column).cast("double").alias("value"))
    return checkpoint_table(
        values_df.where(is_finite(F.col("value"))).groupBy(*by, "value").count()
    )


def histogram(
    counts_df: DataFrame, by: Sequence[str] = (), bins: int = 50
) -> DataFrame:
    """Bucket each group of a ``value_counts`` result into equal-width bins from its min to max.

    Returns ``bin_no``, ``lower_edge``, ``upper_edge`` and ``count``, including empty bins. Bins
    are left-inclusive, and the last also includes the maximum. A constant group's range is
    padded by 0.5 on each side. Without ``by``, all rows form one group.
    """
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, got {bins}")
    if not by:
        return histogram(counts_df.withColumn("_all", F.lit(0)), ["_all"], bins).drop(
            "_all"
        )
    value, low, width, bin_no = map(F.col, ("value", "_low", "_width", "bin_no"))
    counts_df = counts_df.where(value.isNotNull())
    padding = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges_df = counts_df.groupBy(*by).agg(
        (F.min(value) - padding).alias("_low"),
        (F.max(value) - F.min(value) + 2 * padding).alias("_width"),
    )
    ranges_df = checkpoint_table(ranges_df)
    raw_bin_no = F.floor((value - low) / width * bins + _EDGE_TOLERANCE)
    bin_counts_df = (
        lookup_join(counts_df, ranges_df, by, "inner")
        .groupBy(*by, F.least(raw_bin_no, F.lit(bins - 1)).cast("int").alias("bin_no"))
        .agg(F.sum("count").alias("count"))
    )
    return (
        ranges_df.withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .join(bin_counts_df, [*by, "bin_no"], "left")
        .select(
            *by,
            bin_no,
            (low + width * bin_no / bins).alias("lower_edge"),
            (low + width * (bin_no + 1) / bins).alias("upper_edge"),
            F.coalesce("count", F.lit(0)).alias("count"),
        )
    )


def column_histograms(
    df: DataFrame, columns: Sequence[str] | None = None, bins: int = 50
) -> DataFrame:
    """Compute a ``histogram`` per ``column_name``, for all numeric columns by default.

    Missing and infinite values are excluded per column, so a column with no finite values yields
    no rows. Takes two scans in total and shuffles only minimums, maximums and counts.
    """
    numeric = numeric_columns(df)
    columns = numeric if columns is None else list(columns)
    if invalid_columns := [name for name in columns if name not in numeric]:
        raise ValueError(f"the table has no numeric columns named {invalid_columns}")
    unpivoted_df = unpivot_numeric_columns(df, columns).where(is_finite(F.col("value")))
    return histogram(
        unpivoted_df.withColumn("count", F.lit(1)), ["column_no"], bins
    ).select(
        F.get(F.lit(columns).cast("array<string>"), "column_no").alias("column_name"),
        "bin_no",
        "lower_edge",
        "upper_edge",
        F.col("count").alias("value_count"),
    )


def duration_histograms(
    datasets: Mapping[str, DataFrame], bins: int = 100
) -> DataFrame:
    """Compute trip duration histograms per ``dataset`` and ``axis`` (``minutes`` or ``log``)."""
    durations_df = union_tagged(
        {name: df.select(DURATION) for name, df in datasets.items()}, "dataset"
    )
    axes = F.create_map(
        F.lit("minutes"),
        durations.to_minutes(F.col("value")),
        F.lit("log"),
        durations.to_log(F.col("value")),
    )
    counts_df = value_counts(durations_df, DURATION, ["dataset"]).select(
        "dataset", F.explode(axes).alias("axis", "value"), "count"
    )
    return histogram(counts_df, ["dataset", "axis"], bins).withColumnRenamed(
        "count", "trips"
    )


def density(df: DataFrame, column: str, num_points: int = 1000) -> DataFrame:
    """Compute a Gaussian KDE on a uniform grid padded by half the data range on each side.

    Returns ``point_no``, ``value`` and ``density``, or no rows for fewer than two distinct values.
    The bandwidth follows Scott's rule, s * n^(-1/5). Values are first binned into narrow cells, so
    the kernel is evaluated per cell instead of per row, and only at grid points within the cutoff.
    """
    spark = df.sparkSession
    value, weight = F.col("value"), F.col("count")
    counts_df = value_counts(df, column)
    mean_expr = F.try_divide(F.sum(value * weight), F.sum(weight))
    n, mean, min_value, max_value = counts_df.agg(
        F.sum(weight), mean_expr, F.min(value), F.max(value)
    ).first()
    if min_value == max_value:
        return create_local_df(spark, [], "point_no int, value double, density double")
    sum_of_squares = counts_df.agg(F.sum(F.pow(value - mean, 2) * weight)).first()[0]
    bandwidth = math.sqrt(sum_of_squares / (n - 1)) * n**-0.2
    start = min_value - (max_value - min_value) / 2
    step = 2 * (max_value - min_value) / (num_points - 1)

    cutoff = _KERNEL_CUTOFF * bandwidth
    first_point = F.greatest(F.floor((value - cutoff - start) / step), F.lit(0))
    last_point = F.least(F.ceil((value + cutoff - start) / step), F.lit(num_points - 1))
    grid_value = F.col("point_no") * step + start
    kernel = F.exp(-0.5 * F.pow((grid_value - value) / bandwidth, 2))
    density_df = (
        counts_df.groupBy(
            F.floor((value - min_value) / (_KERNEL_CELL_WIDTH * bandwidth))
        )
        .agg(mean_expr.alias("value"), F.sum(weight).alias("count"))
        .withColumn("point_no", F.explode(F.sequence(first_point, last_point)))
        .groupBy("point_no")
        .agg(
            (F.sum(kernel * weight) / (n * bandwidth * math.sqrt(math.tau))).alias(
                "density"
            )
        )
    )
    grid_df = spark.range(0, num_points, 1, 1).toDF("point_no")
    return grid_df.join(density_df, "point_no", "left").select(
        F.col("point_no").cast("int"),
        grid_value.alias("value"),
        F.coalesce("density", F.lit(0.0)).alias("density"),
    )
