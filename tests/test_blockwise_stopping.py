"""Test early stopping and checkpoint cleanup in long blockwise boosting runs."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from curbtime.models import blockwise, trees
from curbtime.models.examples import TrainingSet
from curbtime.models.settings import BoostingSettings
from curbtime.models.trees import BoostedRegressor


@pytest.fixture
def train(spark, monkeypatch) -> TrainingSet:
    monkeypatch.setattr(trees, "MIN_BLOCKWISE_ROWS", 1)
    monkeypatch.setattr(
        GBTRegressor, "_fit_java", lambda *_: pytest.fail("fitted row by row")
    )
    df = spark.range(400).selectExpr("id", "id % 2 AS a", "id DIV 2 % 2 AS b")
    return TrainingSet(df.withColumn("y", F.expr("10 * a + 2 * b")), ["a", "b"], "y")


@pytest.mark.parametrize("rounds", [2, 4, 50])
def test_early_stopping_keeps_rounds_up_to_lowest_validation_error(train, rounds):
    validation_set = train.over(
        train.examples.withColumn("y", F.expr("10 * a + 0.5 + b"))
    )
    settings = BoostingSettings(rounds, 1, 0.3, row_share=1.0)
    fitted = BoostedRegressor.fit(train, settings, seed=1, stop_on=validation_set)
    assert fitted.rmse_by_round(train) == pytest.approx([1, 0.7, 0.49][:rounds])


def test_checkpoints_preserve_residuals_and_are_cleaned_up(spark, train, monkeypatch):
    monkeypatch.setattr(blockwise, "_ROUNDS_PER_CHECKPOINT", 2)
    train.vectors()
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    fitted = BoostedRegressor.fit(
        train, BoostingSettings(8, 1, 0.1, row_share=1.0), seed=1
    )
    assert fitted.rmse_by_round(train) == pytest.approx([0.9**i for i in range(8)])
    assert set(checkpoint_dir.iterdir()) <= existing_paths
