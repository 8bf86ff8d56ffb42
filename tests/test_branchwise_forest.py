"""Test branchwise forests, which build lower subtrees from grouped rows, against Spark ML."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from curbtime.models import binning, branchwise, trees
from curbtime.models.examples import TARGET_COL, FEATURES_COL, TrainingSet
from curbtime.models.settings import ForestSettings
from curbtime.models.trees import ForestRegressor
from tests.rows import make_grid_examples, collect_predictions


def test_each_tree_uses_independent_full_bootstrap_on_large_table(
    spark, monkeypatch, output
):
    monkeypatch.setattr(
        RandomForestRegressor, "_fit_java", lambda *_: pytest.fail("row by row")
    )
    df = spark.range(500_000).selectExpr("id", "id % 8 AS a", "id % 8 AS y")
    ForestRegressor.fit(TrainingSet(df, ["a"], "y"), ForestSettings(trees=3), 1).save(
        output
    )
    saved_trees = [tree.nodes for tree in trees.load_trees(output, ["a"]).collect()]
    assert len({nodes[0].cover for nodes in saved_trees}) == 3
    for nodes in saved_trees:
        leaves = [node for node in nodes if node.feature is None]
        assert sorted(3 * leaf.leaf_value for leaf in leaves) == pytest.approx(range(8))
        assert (
            sum(leaf.cover for leaf in leaves)
            == nodes[0].cover
            == pytest.approx(500_000, 0.01)
        )


@pytest.mark.parametrize(("branch_rows", "depth"), [(2000, 7), (1, 3), (2000, 0)])
def test_tree_matches_spark_ml_without_bootstrap(
    spark, monkeypatch, branch_rows, depth
):
    def assign_unit_weights(_, __, blocks):
        return [
            (codes, targets, np.ones(len(targets))) for _, (codes, targets) in blocks
        ]

    monkeypatch.setattr(trees, "MIN_BLOCKWISE_ROWS", 1)
    monkeypatch.setattr(binning, "_BLOCK_ROWS", 700)
    monkeypatch.setattr(branchwise, "MAX_BRANCH_ROWS", branch_rows)
    monkeypatch.setattr(branchwise, "_LEVELS_AT_ONCE", 2)
    monkeypatch.setattr(branchwise, "_bootstrap", assign_unit_weights)
    examples = make_grid_examples(spark)
    fitted = ForestRegressor.fit(
        examples, ForestSettings(2, depth, min_leaf_rows=20), seed=1
    )
    column_params = {
        "featuresCol": FEATURES_COL,
        "labelCol": TARGET_COL,
        "predictionCol": "_output",
    }
    single_tree = RandomForestRegressor(
        numTrees=1,
        bootstrap=False,
        maxDepth=depth,
        minInstancesPerNode=20,
        **column_params,
    )
    expected = ForestRegressor([single_tree.fit(examples.vectors()[0])])
    assert fitted.parts[0].totalNumNodes == 2 * expected.parts[0].totalNumNodes
    np.testing.assert_allclose(
        *(collect_predictions(m, examples) for m in (fitted, expected)), 1e-9
    )
    np.testing.assert_allclose(fitted.importances(), expected.importances(), atol=1e-9)


def test_bootstrap_samples_rows_with_replacement():
    block = (0, 0, False), (None, np.zeros(1_000_000))
    ((_, _, weights),) = branchwise._bootstrap(1, 0, [block])
    stats = weights.mean(), weights.var(), (weights == 0).mean()
    assert stats == pytest.approx((1, 1, np.exp(-1)), rel=0.01)
