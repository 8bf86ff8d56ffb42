"""Test blockwise boosting on binned examples against Spark ML."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from curbtime.models import binning, trees
from curbtime.models.examples import TrainingSet
from curbtime.models.settings import BoostingSettings
from curbtime.models.trees import BoostedRegressor
from tests.rows import make_grid_examples, collect_predictions


@pytest.fixture
def blockwise(monkeypatch):
    monkeypatch.setattr(trees, "MIN_BLOCKWISE_ROWS", 1)


def test_large_table_uses_blockwise_boosting(spark, monkeypatch, output):
    monkeypatch.setattr(
        GBTRegressor, "_fit_java", lambda *_: pytest.fail("fitted row by row")
    )
    df = spark.range(500_000).selectExpr("id", "id % 2 AS a", "3 * (id % 2) AS y")
    settings = BoostingSettings(rounds=1, max_depth=3, row_share=1.0)
    BoostedRegressor.fit(TrainingSet(df, ["a"], "y"), settings, seed=1).save(output)
    assert trees.load_trees(output, ["a"]).first().nodes == [
        ("a", 0.5, 1, 2, None, 500_000),
        (None, None, None, None, 0.0, 250_000),
        (None, None, None, None, 3.0, 250_000),
    ]


def test_model_matches_spark_ml_without_subsampling(spark, monkeypatch):
    examples = make_grid_examples(spark)
    settings = BoostingSettings(3, 5, 0.3, row_share=1.0, min_leaf_rows=40)
    expected = BoostedRegressor.fit(examples, settings, seed=1)
    monkeypatch.setattr(trees, "MIN_BLOCKWISE_ROWS", 1)
    monkeypatch.setattr(binning, "_BLOCK_ROWS", 700)
    fitted = BoostedRegressor.fit(examples, settings, seed=1)
    np.testing.assert_allclose(
        *(collect_predictions(m, examples) for m in (fitted, expected)), 1e-9
    )
    np.testing.assert_allclose(fitted.importances(), expected.importances(), atol=1e-9)


def test_seed_determines_row_and_feature_subsampling(spark, blockwise, output):
    examples = make_grid_examples(spark)
    settings = BoostingSettings(8, 1, 1e-6, row_share=0.8, feature_share=0.4)

    def fit_roots(seed, training_set=examples, fit_settings=settings):
        BoostedRegressor.fit(training_set, fit_settings, seed).save(output)
        saved_trees = sorted(trees.load_trees(output, examples.features).collect())
        return [(tree.nodes[0].feature, tree.nodes[0].cover) for tree in saved_trees]

    features, covers = zip(*(roots := fit_roots(seed=1)), strict=True)
    assert len(set(features)) > 2 and len(set(covers)) > 4
    assert covers == pytest.approx([0.8 * 6000] * 8, rel=0.03)
    assert fit_roots(1, examples.over(examples.examples.repartition(3))) == roots
    assert fit_roots(-1, fit_settings=replace(settings, rounds=2)) != roots[:2]


def test_frequent_value_does_not_skew_other_bins():
    sample = np.append(np.zeros(9000), np.arange(1, 1001))
    edges = binning._compute_bin_edges(sample, max_bins=11)
    assert np.bincount(edges.searchsorted(sample)).tolist() == [9000] + [100] * 10


@pytest.mark.parametrize(
    ("rows", "partitions"),
    [(500_000, 3), (1_500_000, 6), (92_000_000, 24), (10**9, 264)],
)
def test_block_partition_count_scales_with_row_count(rows, partitions):
    assert binning.num_block_partitions(rows) == partitions
