"""Distributed exact quantiles, computed without collecting an entire column.

Spark's ``percentile`` gathers every distinct value of a group in one task, and
``percentile_approx`` is neither exact nor interpolated. These operators return the exact value
at position q * (n - 1), with linear interpolation, for tables of any size.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from curbtime.operators.frames import (
    as_number,
    coalesce_for_sketching,
    create_local_df,
    alias_columns,
    unpivot_numeric_columns,
)
from curbtime.sources.storage import checkpoint_table

QUARTILES = (0.25, 0.5, 0.75)
SKETCH_ACCURACY = 10_000
MAX_COLLECTED_VALUES = 200_000
_MERGE_PARTITIONS = 128


@dataclass(frozen=True)
class _ValueRange:
    """A closed range of one column's values that contains target ranks."""

    column: str
    shares: Sequence[
        float
    ]  # Relative positions of the target ranks in the range, from 0 to 1.
    low: float = -math.inf
    high: float = math.inf
    values_before: int = 0


@dataclass(frozen=True)
class _Sketch:
    """The value count of a range, and lower and upper bounds bracketing each target rank."""

    size: int
    brackets: Sequence[tuple[float, float]]


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    *,
    accuracy: int = SKETCH_ACCURACY,
    max_collected: int = MAX_COLLECTED_VALUES,
) -> dict[str, list[float | None]]:
    """Return each column's quantiles, ignoring null and NaN; all ``None`` if it has no values.

    The first scan sketches every column to bracket the target ranks. The second counts exactly how
    many values precede each bracket and collects those inside. If the brackets hold more than
    ``max_collected`` values, both scans repeat on the brackets alone, narrowing them about 1000x
    per iteration. No input rows are shuffled, and sketch error does not affect the result.
    """
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(
            f"probabilities must lie between 0 and 1, got {list(probabilities)}"
        )
    # Use fractions so that a position such as 0.7 * 10 is an exact integer.
    fractions = [
        Fraction(probability).limit_denominator(10**9) for probability in probabilities
    ]
    positions: dict[str, list[Fraction]] = {}
    value_by_rank: dict[tuple[str, int], float] = {}

    ranges = [_ValueRange(column, probabilities) for column in dict.fromkeys(columns)]
    while ranges:
        sketches = _compute_sketches(df, ranges, accuracy)
        for value_range, sketch in zip(ranges, sketches, strict=True):
            if sketch.size:
                positions.setdefault(
                    value_range.column, [q * (sketch.size - 1) for q in fractions]
                )
        next_ranges = []
        for idx, buckets in _count_buckets(
            df, ranges, sketches, accuracy, max_collected
        ).items():
            column, start = ranges[idx].column, ranges[idx].values_before
            target_ranks = {
                fn(pos) for pos in positions[column] for fn in (math.floor, math.ceil)
            }
            for bucket in buckets:
                ranks = [
                    rank for rank in target_ranks if start <= rank < start + bucket.size
                ]
                if bucket.least == bucket.greatest:
                    value_by_rank.update(
                        {(column, rank): bucket.least for rank in ranks}
                    )
                elif ranks:
                    relative_ranks = [
                        (rank - start) / (bucket.size - 1) for rank in ranks
                    ]
                    next_ranges.append(
                        _ValueRange(
                            column, relative_ranks, bucket.least, bucket.greatest, start
                        )
                    )
                start += bucket.size
        ranges = next_ranges

    def interpolate(column: str, pos: Fraction) -> float:
        lower = value_by_rank[column, math.floor(pos)]
        upper = value_by_rank[column, math.ceil(pos)]
        return lower if lower == upper else lower + (upper - lower) * float(pos % 1)

    quantiles = {
        name: [interpolate(name, pos) for pos in targets]
        for name, targets in positions.items()
    }
    return {name: quantiles.get(name, [None] * len(probabilities)) for name in columns}


def _bracket_margin(accuracy: int) -> float:
    """Return the relative margin on each side of a rank: a few times the sketch's rank error."""
    return 3 / accuracy


def _compute_sketches(
    df: DataFrame, ranges: Sequence[_ValueRange], accuracy: int
) -> list[_Sketch]:
    margin = _bracket_margin(accuracy)
    sketches, stat_exprs = {}, []
    for idx, value_range in enumerate(ranges):
        value, name = as_number(value_range.column), f"sketch_{idx}"
        value_in_range = F.when(value.between(value_range.low, value_range.high), value)
        # A KLL sketch of size k has a normalized rank error of about 2 / k.
        sketches[name] = F.kll_sketch_agg_double(value_in_range, 2 * accuracy)
        edges = [
            min(max(q + offset, 0.0), 1.0)
            for q in value_range.shares
            for offset in (-margin, margin)
        ]
        size = F.kll_sketch_get_n_double(name)
        stat_exprs += [
            size,
            F.when(size > 0, F.kll_sketch_get_quantile_double(name, F.lit(edges))),
        ]
    # Merge in two stages so that no single task receives the sketches of all partitions.
    partial_sketches = (
        coalesce_for_sketching(df)
        .groupBy(F.spark_partition_id() % _MERGE_PARTITIONS)
        .agg(*alias_columns(sketches))
    )
    merge_exprs = {
        name: F.kll_merge_agg_double(name, 2 * accuracy) for name in sketches
    }
    row = partial_sketches.agg(*alias_columns(merge_exprs)).select(*stat_exprs).first()
    return [
        _Sketch(size, list(zip(edges[::2], edges[1::2], strict=True)) if size else [])
        for size, edges in zip(row[::2], row[1::2], strict=True)
    ]


def _split_range(
    value_range: _ValueRange, sketch: _Sketch
) -> Iterator[tuple[float, float]]:
    """Split a range into closed intervals: one per bracket edge, plus the gaps around them."""
    low = value_range.low
    for edge in sorted({edge for bracket in sketch.brackets for edge in bracket}):
        if low < edge:
            yield low, math.nextafter(edge, -math.inf)
        yield edge, edge
        if edge == value_range.high:
            return
        low = math.nextafter(edge, math.inf)
    yield low, value_range.high


def _count_buckets(
    df: DataFrame,
    ranges: Sequence[_ValueRange],
    sketches: Sequence[_Sketch],
    accuracy: int,
    max_collected: int,
) -> dict[int, list[Row]]:
    """Return each range's sorted buckets with their ``size``, ``least`` and ``greatest``.

    Distinct values inside the brackets each get their own bucket if they are few enough to collect.
    The same applies to all values of a range too small for the margin to cover a whole rank.
    """
    bracket_fraction = 2 * (_bracket_margin(accuracy) + 1 / accuracy)
    estimated_count = sum(
        sketch.size * len(sketch.brackets) * bracket_fraction for sketch in sketches
    )
    columns = list(dict.fromkeys(value_range.column for value_range in ranges))
    intervals = []
    for idx, (value_range, sketch) in enumerate(zip(ranges, sketches, strict=True)):
        for low, high in _split_range(value_range, sketch):
            in_bracket = any(
                lower <= low and high <= upper for lower, upper in sketch.brackets
            )
            by_value = sketch.size <= accuracy or (
                in_bracket and estimated_count <= max_collected
            )
            intervals.append(
                (columns.index(value_range.column), idx, low, high, by_value)
            )
    schema = "column_no int, span_no int, low double, high double, by_value boolean"

    value = F.col("value")
    buckets = (
        unpivot_numeric_columns(df, columns)
        .join(
            F.broadcast(create_local_df(df.sparkSession, intervals, schema)),
            "column_no",
        )
        .where(value.between(F.col("low"), F.col("high")))
        .groupBy("span_no", "low", F.when(F.col("by_value"), value))
        .agg(
            F.count("*").alias("size"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
    )
    buckets_by_range = defaultdict(list)
    for bucket in sorted(buckets.collect(), key=lambda bucket: bucket.least):
        buckets_by_range[bucket.span_no].append(bucket)
    return buckets_by_range


def grouped_summary(
    df: DataFrame, keys: Sequence[str], column: str, block_width: int = 4096
) -> DataFrame:
    """Return ``row_count``, ``value_count``, ``mean``, sample ``std`` and exact ``median`` by group.

    Intended for integer values such as seconds. Rows are pre-aggregated to a count per value, and
    values are ranked within blocks of ``block_width``. A task therefore sorts at most one block of
    a group, or one total per block, even if the groups are heavily skewed. Rows with a null key
    are excluded.
    """
    value, weight = F.col("_value"), F.col("_weight")
    counts = checkpoint_table(
        df.groupBy(*keys, F.col(column).alias("_value")).agg(
            F.count("*").alias("_rows")
        )
    ).withColumns(
        {
            "_weight": F.when(value.isNotNull(), F.col("_rows")).otherwise(0),
            "_block": F.coalesce(F.floor(value / block_width), F.lit(0)),
        }
    )

    group_window = Window.partitionBy(*keys)
    value_count = F.sum(weight).over(group_window)
    blocks = (
        counts.groupBy(*keys, "_block")
        .agg(
            F.sum(weight).alias("_weight"),
            F.sum(value.cast("double") * weight).alias("_total"),
        )
        .select(
            *keys,
            "_block",
            (F.sum(weight).over(group_window.orderBy("_block")) - weight).alias(
                "_before"
            ),
            value_count.alias("value_count"),
            F.try_divide(F.sum("_total").over(group_window), value_count).alias("mean"),
        )
    )

    block_window = Window.partitionBy(*keys, "_block").orderBy(value)
    ranked = counts.join(blocks, [*keys, "_block"]).withColumn(
        "_through", F.col("_before") + F.sum(weight).over(block_window)
    )
    n = F.col("value_count")
    cumulative_count = F.col("_through")
    is_median_value = (2 * cumulative_count >= n) & (
        2 * (cumulative_count - weight) <= n
    )
    sum_of_squares = F.sum(F.pow(value - F.col("mean"), 2) * weight)
    return ranked.groupBy(*keys, "value_count").agg(
        F.sum("_rows").alias("row_count"),
        F.first("mean").alias("mean"),
        F.when(n > 1, F.sqrt(sum_of_squares / (n - 1))).alias("std"),
        F.avg(F.when(is_median_value, value)).alias("median"),
    )
