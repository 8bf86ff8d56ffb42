"""Test how boosting partitions training data across a cluster."""

import pytest
from pyspark.ml.regression import GBTRegressor

from curbtime.models.examples import TrainingSet
from curbtime.models.settings import BoostingSettings
from curbtime.models.trees import BoostedRegressor
from curbtime.operators import frames


@pytest.mark.parametrize(
    ("rows", "partitions"),
    [
        (1, 1),
        (150_000, 6),
        (1_199_999, 8),
        (2_400_000, 24),
        (24_000_001, 48),
        (10**9, 1008),
    ],
)
def test_partitions_fill_task_waves_within_row_limit(rows, partitions):
    assert frames.even_partitions(rows) == partitions
    assert rows / partitions <= frames.MAX_LEARNER_ROWS


def test_boosting_uses_more_than_eight_partitions_for_large_table(spark, monkeypatch):
    def fake_fit(_, vectors):
        return vectors.rdd.getNumPartitions(), vectors.count()

    monkeypatch.setattr(GBTRegressor, "fit", fake_fit)
    df = spark.range(1_200_000).selectExpr("id", "id AS a", "id AS y")
    fitted = BoostedRegressor.fit(
        TrainingSet(df, ["a"], "y"), BoostingSettings(1, 1), seed=1
    )
    assert fitted.parts == [(12, 1_200_000)]
