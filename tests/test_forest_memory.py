"""Test that forest training limits how many copies of the training data are held at once."""

import time

import pytest
from pyspark import SparkContext
from pyspark.ml.regression import RandomForestRegressor

from curbtime.models import trees
from curbtime.models.examples import TrainingSet
from curbtime.models.settings import ForestSettings


@pytest.mark.parametrize(("partitions", "at_once"), [(1, 8), (4, 2), (16, 1)])
def test_concurrent_subforest_fits_are_limited_on_large_table(
    spark, monkeypatch, partitions, at_once
):
    active_seeds, concurrency_samples = set(), []

    def fake_fit(estimator, _):
        active_seeds.add(estimator.getSeed())
        time.sleep(0.25 * at_once)
        concurrency_samples.append(len(active_seeds))
        active_seeds.remove(estimator.getSeed())
        return estimator.getNumTrees()

    monkeypatch.setattr(RandomForestRegressor, "fit", fake_fit)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    monkeypatch.setattr(trees, "MAX_LEARNER_ROWS", 10)
    df = spark.range(10 * partitions).selectExpr("id", "id AS a", "id AS y")
    forest = trees.ForestRegressor.fit(
        TrainingSet(df, ["a"], "y"), ForestSettings(), seed=1
    )
    assert (max(concurrency_samples), sum(forest.parts)) == (at_once, 100)
