"""Spark session builders and a helper for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

APP_NAME = "curbtime"

# The JVM won't JIT-compile methods above this size, which codegen can exceed on very wide tables.
_COMMON_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": 8000}


def get_cluster_session() -> SparkSession:
    """Return a session configured by ``spark-submit`` and the cluster defaults."""
    return (
        SparkSession.builder.appName(APP_NAME)
        .config(map=_COMMON_SETTINGS)
        .getOrCreate()
    )


def get_local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Return a local-mode session tuned for many short jobs."""
    settings = {
        **_COMMON_SETTINGS,
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.codegen.cache.maxEntries": 2000,
        # Every stage allocates a full broadcast block, however small its task binary is.
        "spark.broadcast.blockSize": "256k",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName(APP_NAME).master(f"local[{cores}]")
    return builder.config(map=settings).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def map_concurrently[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Each call submits its own Spark jobs; overlapping them keeps executors busy while one call
    is planning or waiting on a straggler task. Threads inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
