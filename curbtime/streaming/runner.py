"""Helpers for reading tables as streams and running streaming queries."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from curbtime.session import is_local
from curbtime.sources.outputs import OutputFolder
from curbtime.sources.storage import is_write_complete
from curbtime.sources.tables import load, read_table, get_table_path

FILES_PER_BATCH = 1000

# Duplicates and late rows can arrive at any time, so state is never evicted. Use RocksDB to keep
# it on disk, with changelog checkpointing to upload only the changes after each micro-batch.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read Parquet files as a stream as they land in a folder."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark ignores files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path)


def replay(
    data_dir: str, name: str, output: OutputFolder, batches: int = 3
) -> DataFrame:
    """Replay an input table as a stream of micro-batches, for backfills and dry runs.

    A table with enough files is streamed in place. One with fewer than ``batches`` files is first
    split into that many under ``replay`` in the output folder, and these are reused on restart.
    """
    spark = output.spark
    path = get_table_path(data_dir, name)
    df = load(spark, data_dir, name)
    if len(df.inputFiles()) < max(batches, 2):
        path = output.path(f"replay/{name}")
        if not is_write_complete(spark, path):
            rows_per_file = math.ceil(df.count() / batches)
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                path, mode="overwrite"
            )
    file_count = len(read_table(spark, path, df.schema).inputFiles())
    return read_stream(
        spark, path, df.schema, min(math.ceil(file_count / batches), FILES_PER_BATCH)
    )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for any config keys the session has not set."""
    defaults = dict(_ROCKSDB_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run(
    writer: DataStreamWriter, output: OutputFolder, interval: str | None = None
) -> None:
    """Run a streaming query, resuming from its ``checkpoint`` in the output folder.

    Without a trigger ``interval``, it processes all available data and terminates. With one, such
    as ``"1 minute"``, it runs until stopped.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_state_store_defaults(output.spark):
        query = writer.trigger(**trigger).start(
            checkpointLocation=output.path("checkpoint")
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append(
    stream: DataFrame, output: OutputFolder, name: str, interval: str | None = None
) -> DataFrame:
    """Append a stream to a Parquet table exactly once, and return the stored table."""
    path = output.path(name)
    run(stream.writeStream.format("parquet").option("path", path), output, interval)
    return output.spark.read.schema(stream.schema).parquet(path)
