"""Tests for sampling, splits and folds: sizes, uniformity and determinism."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from curbtime.operators import cleaning, sampling
from curbtime.operators.frames import create_local_df
from curbtime.queries import sampling as queries
from curbtime.queries.common_sql import IN_CITY, DEDUPLICATED
from curbtime.sources.tables import load
from tests.comparing import assert_same_rows, run_sql
from tests.rows import column, numbers


@pytest.fixture(scope="module")
def population(spark):
    return spark.range(40_000).selectExpr(
        "concat('id', id) AS id", "int(id % 4) AS kind"
    )


def _count_by_column(df, col_name) -> dict:
    return dict(df.groupBy(col_name).count().collect())


def test_splits_and_folds_match_expected_proportions(population):
    split_counts = _count_by_column(
        sampling.with_split(population, sampling.THREE_WAY_SHARES), "split"
    )
    assert split_counts == pytest.approx(
        {"train": 28_000, "val": 6_000, "test": 6_000}, abs=400
    )
    val_df = sampling.with_split(population).where("split = 'val'")
    fold_counts = _count_by_column(sampling.with_fold(val_df), "fold")
    assert fold_counts == pytest.approx(dict.fromkeys(range(5), 1_600), abs=180)


def test_split_and_fold_are_stable_after_filter_and_repartition(population):
    def assign_split_and_fold(df):
        return sampling.with_fold(sampling.with_split(df))

    subset_df = population.where("kind = 1").repartition(3)
    assert_same_rows(
        assign_split_and_fold(subset_df),
        assign_split_and_fold(population).where("kind = 1"),
    )


def test_rejects_invalid_split_fractions_and_fold_counts(population):
    with pytest.raises(ValueError, match="add up to 1"):
        sampling.with_split(population, {"train": 0.5, "val": 0.2})
    with pytest.raises(ValueError, match="at least 2"):
        sampling.with_fold(population, 1)


def test_fold_and_split_queries_cover_each_clean_trip_once(spark, awkward_dir):
    clean_ids_df = cleaning.clean(load(spark, awkward_dir, "trips")).select("id")
    assert_same_rows(
        queries.kfold_assign(spark, awkward_dir).select("id"), clean_ids_df
    )
    assert_same_rows(
        queries.three_way_split(spark, awkward_dir).select("id"), clean_ids_df
    )


@pytest.mark.parametrize(
    ("values", "edges", "bins"),
    [
        ([1, 1, 1, 1, 2, 3, 4, 5], [1, 1.5, 3.25, 5], [0, 0, 0, 0, 1, 1, 2, 2]),
        ([4, 4, None], [4], [0, 0, None]),
        ([None], [], [None]),
    ],
)
def test_quantile_edges_are_deduplicated(spark, values, edges, bins):
    df = numbers(spark, values, "int")
    assert sampling.quantile_edges(df, "x", 4) == edges
    binned_df = sampling.with_bin_edges(
        sampling.with_bin(df, "x", edges, "bin"), edges, "bin"
    )
    assert column(binned_df, "bin") == bins
    assert not binned_df.where("x NOT BETWEEN lower_edge AND upper_edge").count()


def test_uniform_sample_has_exact_size_and_is_unbiased_and_deterministic(population):
    sample_df = sampling.uniform_sample(population, 1000)
    assert _count_by_column(sample_df, "kind") == pytest.approx(
        dict.fromkeys(range(4), 250), abs=55
    )
    assert sample_df.distinct().count() == 1000
    duplicated_df = population.union(population).repartition(7)
    assert_same_rows(sampling.uniform_sample(duplicated_df, 1000), sample_df)
    assert (
        sampling.uniform_sample(population, 1000, seed=1).intersect(sample_df).count()
        < 60
    )


def test_map_point_sample_returns_all_eligible_rows_of_small_table(spark, awkward_dir):
    expected_sql = f"""SELECT id, COLUMNS('itude$'), trip_duration / 60 AS trip_duration_min
        FROM {DEDUPLICATED} WHERE {IN_CITY}"""
    assert_same_rows(
        queries.map_point_sample(spark, awkward_dir), run_sql(expected_sql, awkward_dir)
    )


def test_stratified_sample_fills_each_quota_regardless_of_row_order(population):
    stratum = F.when(F.length("id") > 4, F.col("kind") % 2).when(F.length("id") == 3, 2)
    df = population.withColumn("stratum", stratum)
    sample_df = sampling.stratified_sample(df, "stratum", 400)
    assert _count_by_column(sample_df, "stratum") == {0: 400, 1: 400, 2: 10}
    assert _count_by_column(sample_df, "kind") == pytest.approx(
        dict.fromkeys(range(4), 202), abs=40
    )
    assert_same_rows(
        sampling.stratified_sample(df.repartition(5), "stratum", 400), sample_df
    )


def test_stratified_sample_treats_duplicates_as_separate_rows(spark):
    rows = (
        [("hot", 0)] * 2000 + [(f"id{n}", 0) for n in range(4000)] + [("twin", 1)] * 2
    )
    df = create_local_df(spark, rows, "id string, stratum int")
    id_counts = Counter(column(sampling.stratified_sample(df, "stratum", 600), "id"))
    assert id_counts.total() == 602
    assert id_counts.pop("hot") == pytest.approx(200, abs=45)
    assert id_counts.pop("twin") == 2
    assert set(id_counts.values()) == {1}
