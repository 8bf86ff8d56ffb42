"""Tests for skewed joins, per-group ranking and batch UDFs."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from curbtime.operators import joins, ranking
from curbtime.operators.batches import map_batches
from curbtime.operators.frames import cached, create_local_df
from tests.comparing import assert_same_rows
from tests.rows import column, numbers


@pytest.fixture(scope="module")
def skewed(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 100 > 1 THEN id END AS key"
    return spark.range(9000).selectExpr(key_expr, "id")


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(5000).selectExpr("id AS key", "id * 2 AS doubled")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(skewed, lookup, how):
    joined_df = joins.lookup_join(skewed, lookup, ["key"], how, max_broadcast_rows=10)
    assert_same_rows(joined_df, skewed.join(lookup, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, lookup):
    is_hot = joins.hot_key_condition(skewed, ["key"], min_share=0.1)
    assert lookup.where(is_hot).count() <= 10
    joined_df = joins.salted_join(skewed, lookup.hint("merge"), ["key"], is_hot)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len({partition_id for key, partition_id in key_partitions if key == 7}) > 1


def test_top_n_per_group_and_latest_per_key(spark):
    df = spark.range(5000).selectExpr("id % 2 AS parity", "id", "-id AS negative")
    top_n_df = ranking.top_n_per_group(df, ["parity"], ["id"], 3)
    assert sorted(column(top_n_df, "id")) == [*range(6)]
    assert sorted(column(ranking.latest_per_key(df, ["parity"], ["id"]), "id")) == [
        4998,
        4999,
    ]


def test_rank_models_sorts_errors_ascending_and_other_metrics_descending(spark):
    rows = [("b", 1.0, 0.5), ("a", 1.0, 0.4), ("c", 2.0, 0.9), ("d", None, None)]
    scores_df = create_local_df(spark, rows, "model string, val_rmse double, r2 double")
    assert column(ranking.rank_models(scores_df, "val_rmse"), "model") == list("abcd")
    assert column(ranking.rank_models(scores_df, "r2").where("is_best"), "model") == [
        "c"
    ]
    with pytest.raises(ValueError, match="unknown metric"):
        ranking.rank_models(scores_df, "luck")


@pytest.mark.parametrize("batch_rows", [700, 12_000])
def test_every_row_is_in_exactly_one_bounded_batch(spark, batch_rows):
    batch_stats_df = map_batches(
        spark.range(25_000, numPartitions=2),
        lambda batch: pd.DataFrame({"rows": [len(batch)], "total": [batch.id.sum()]}),
        "rows bigint, total bigint",
        batch_rows,
    )
    stats = batch_stats_df.agg(F.max("rows"), F.sum("rows"), F.sum("total")).first()
    assert tuple(stats) == (batch_rows, 25_000, sum(range(25_000)))


def test_map_batches_preserves_nullable_bigint_precision(spark):
    df = numbers(spark, [2**62 + 1, None], "bigint").coalesce(1)
    assert column(map_batches(df, lambda batch: batch), "x") == [2**62 + 1, None]
    assert map_batches(df) is df


def test_cached_restores_storage_level_on_exit(spark):
    df = spark.range(123)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
