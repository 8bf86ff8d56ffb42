"""DataFrame utilities shared by all layers."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructType

from curbtime.functions.logic import not_nan
from curbtime.sources.storage import get_file_size

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20

# Partition sizing for iterative training: target MIN_LEARNER_ROWS per partition until there are
# SMALL_LEARNER_PARTITIONS partitions, then let each grow up to MAX_LEARNER_ROWS.
MIN_LEARNER_ROWS = 25_000
MAX_LEARNER_ROWS = 1_000_000
SMALL_LEARNER_PARTITIONS = 8

# 24 tasks divide evenly across 2, 3, 4, 6, 8, 12 or 24 cores. Each task needs roughly
# MIN_EVEN_ROWS rows to amortize its startup overhead.
EVEN_PARTITIONS = 24
MIN_EVEN_ROWS = 100_000

MAX_SKETCHES = 16_384


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    """Return the names of columns matching any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names, in schema order."""
    return columns_of_type(df, NumericType)


def present_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Filter ``names`` to the columns present in the DataFrame, preserving order."""
    return [name for name in names if name in df.columns]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"the table lacks required columns: {', '.join(missing)}")


def alias_columns(
    columns: Mapping[str, Column], names: Iterable[str] | None = None
) -> list[Column]:
    """Alias each expression to its key, selecting only ``names`` if given."""
    return [columns[name].alias(name) for name in (columns if names is None else names)]


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN with null in the given columns, or all floating-point columns by default."""
    float_columns = (
        columns_of_type(df, FloatType, DoubleType) if columns is None else columns
    )
    return df.withColumns({name: not_nan(F.col(name)) for name in float_columns})


def as_number(name: str) -> Column:
    """Cast a column to double, replacing NaN with null."""
    return not_nan(F.col(name).cast("double"))


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``(column_no, value)`` rows so that one small aggregation covers all columns."""
    values = F.array(*map(as_number, columns)).cast("array<double>")
    return df.select(*id_columns, F.posexplode(values).alias("column_no", "value"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Apply ``union_all`` with a leading ``tag_column`` that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on disk for the duration of the ``with`` block.

    Lineage is preserved, so partitions can be recomputed after executor loss. A DataFrame that
    the caller has already cached stays cached on exit.
    """
    level = df.storageLevel
    if level.useMemory or level.useDisk:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-row work.

    Spark sizes partitions by bytes, which leaves cores idle when rows are small but expensive.
    Input that is already large enough to be read in parallel is not shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = [] if df.isStreaming else df.inputFiles()
    if not 0 < len(files) < num_cores:
        return df
    is_small = (
        sum(get_file_size(spark, file) for file in files) < num_cores * MIN_SPLIT_BYTES
    )
    return df.repartition(num_cores) if is_small else df


def learner_partitions(rows: int) -> int:
    """Return a partition count for iterative training that scans the data hundreds of times.

    It depends only on the row count, so training is reproducible on any number of cores.
    """
    small_partition_count = min(
        math.ceil(rows / MIN_LEARNER_ROWS), SMALL_LEARNER_PARTITIONS
    )
    return max(1, small_partition_count, math.ceil(rows / MAX_LEARNER_ROWS))


def even_partitions(rows: int) -> int:
    """Round up ``learner_partitions`` for large inputs so that tasks divide evenly across cores.

    A stage waits for its last task: on 12 cores, 16 tasks take as long as 24 of the same size.
    """
    if rows >= EVEN_PARTITIONS * MIN_EVEN_ROWS:
        return EVEN_PARTITIONS * math.ceil(learner_partitions(rows) / EVEN_PARTITIONS)
    half = EVEN_PARTITIONS // 2
    return half if rows >= half * MIN_EVEN_ROWS else learner_partitions(rows)


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition and sort within partitions by unique keys, for reproducible seeded training.

    Spark ML samples by row position. A deterministic layout makes fits repeatable and ensures
    that a partition recomputed after executor loss yields the same sample.
    """
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def content_digest(df: DataFrame) -> str:
    """Return a content checksum that is independent of row order, column order and partitioning."""
    row_hash = F.xxhash64(F.to_json(F.struct(*sorted(df.columns)))).cast(
        "decimal(28, 0)"
    )
    return "{}:{}".format(*df.agg(F.count("*"), F.sum(row_hash)).first())


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the partition count without a shuffle, since each partition yields a sketch to merge."""
    return df.coalesce(MAX_SKETCHES)
