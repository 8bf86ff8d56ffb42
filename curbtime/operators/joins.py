"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtime.functions.logic import null_to_false
from curbtime.operators.frames import coalesce_for_sketching

# Lookup rows hold a key and a few numeric values, so this amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 250_000
MAX_SALTS = 8192
_SALT = "_salt"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a narrow lookup table with unique keys: a broadcast join if small, otherwise salted.

    The lookup table is counted first, so it should be materialized or checkpointed.
    """
    if lookup.count() <= max_broadcast_rows:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, hot_key_condition(rows, keys), how)


def hot_key_condition(
    rows: DataFrame, keys: Sequence[str], min_share: float = 0.001
) -> Column:
    """Build a predicate that matches every key with at least ``min_share`` of the rows.

    Finds at most ``1 / min_share`` candidates in one pass without a shuffle. False positives
    replicate a few extra lookup rows in ``salted_join`` but do not affect the result.
    """
    key_hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    key_hashes_df = coalesce_for_sketching(rows.selectExpr(f"{key_hash_sql} AS key"))
    (hot_hashes,) = key_hashes_df.freqItems(["key"], min_share).first()
    return (
        F.expr(f"{key_hash_sql} IN ({', '.join(map(str, hot_hashes))})")
        if hot_hashes
        else F.lit(False)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    is_hot: Column,
    how: str = "inner",
) -> DataFrame:
    """Perform a shuffle join, salting hot keys to distribute their rows across tasks.

    Only lookup rows for hot keys are replicated. ``is_hot`` must depend only on the join keys, and
    ``how`` must not keep unmatched lookup rows. The salt is a hash of the row and its partition ID,
    so duplicates from different partitions are spread out and task retries assign the same salts.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(
        null_to_false(is_hot), min(4 * shuffle_partitions, MAX_SALTS)
    ).otherwise(1)
    salted_df = rows.withColumn(
        _SALT, F.pmod(F.hash(F.spark_partition_id(), *rows.columns), num_salts)
    )
    replicated_lookup_df = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup_df, [*keys, _SALT], how).drop(_SALT)
