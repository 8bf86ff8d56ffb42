"""Test the per-round RMSE of large models against Spark ML."""

import pytest
from pyspark.ml.regression import GBTRegressionModel

from curbtime.models import trees
from curbtime.models.settings import BoostingSettings
from tests.rows import make_grid_examples


@pytest.mark.parametrize("depth", [0, 7])
def test_batched_rmse_by_round_matches_spark_ml(spark, monkeypatch, depth):
    monkeypatch.setattr(trees, "MIN_BLOCKWISE_ROWS", 1)
    examples = make_grid_examples(spark)
    fitted = trees.BoostedRegressor.fit(examples, BoostingSettings(3, depth), seed=1)
    expected = fitted.parts[0].evaluateEachIteration(examples.vectors()[0], "squared")
    monkeypatch.delattr(GBTRegressionModel, "evaluateEachIteration")
    assert [rmse**2 for rmse in fitted.rmse_by_round(examples)] == pytest.approx(
        expected, 1e-12
    )
