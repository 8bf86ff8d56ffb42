"""Shared scratch storage and small sidecar files on any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from typing import Any
from urllib.parse import unquote

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from curbtime.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as the checkpoint directory if needed.

    On a cluster it must be configured with ``spark.checkpoint.dir``. Local sessions fall back to
    a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None)
    if context.getCheckpointDir() is None:
        if not folder and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="curbtime-"))
    return (folder or context.getCheckpointDir()).rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/curbtime/{prefix}-{uuid.uuid4().hex}"


def create_scratch_path(spark: SparkSession) -> str:
    """Create a scratch folder, deleted when Spark exits, and return a table path inside it."""
    folder = new_shared_path(spark, "scratch")
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return f"{folder}/table"


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder for reuse across branches of a query plan."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def drop_checkpoint(spark: SparkSession, rows: RDD) -> None:
    """Delete the files of an RDD checkpoint that this run created and no longer needs."""
    if path := rows.getCheckpointFile():
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def materialize_table(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    Prefer this to ``checkpoint_table`` for large tables that benefit from column pruning.
    """
    path = create_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file listed by ``DataFrame.inputFiles``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def is_write_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{table_path}/_SUCCESS")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON document as a single file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a document written by ``write_json``; return ``None`` if it is missing or truncated."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def invalidate_json(spark: SparkSession, path: str) -> None:
    """Overwrite a metadata file with ``null`` before the files it describes are rewritten."""
    if exists(spark, path):
        write_json(spark, path, None)
