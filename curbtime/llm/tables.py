"""Materialise intermediate tables in shared storage so that jobs can recover from executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from curbtime.sources.storage import create_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row can hold megabytes of packed numbers, so check page size after 1 row, not the default 100.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialise(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to scratch Parquet, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    path = create_scratch_path(spark)
    with _shuffle_cleanup_enabled(spark):
        df.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like ``materialise``, but bucketed so that grouping or joining on ``key`` avoids a shuffle.

    Spark stores bucketing metadata in the catalog, so the table is registered there and dropped
    once its plan is resolved.
    """
    spark = df.sparkSession
    table_name = f"curbtime_{uuid.uuid4().hex}"
    writer = df.write.options(**_PARQUET_OPTIONS).bucketBy(
        get_shuffle_partitions(spark), key
    )
    with _shuffle_cleanup_enabled(spark):
        writer.saveAsTable(
            table_name, format="parquet", path=create_scratch_path(spark)
        )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
