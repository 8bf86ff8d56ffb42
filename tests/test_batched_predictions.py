"""Test batched predictions from models trained on large tables against Spark ML."""

import numpy as np
import pytest
from pyspark.ml import Transformer

from curbtime.models import trees
from curbtime.models.settings import BoostingSettings, ForestSettings
from curbtime.models.trees import BoostedRegressor, ForestRegressor
from tests.rows import make_grid_examples, collect_predictions


@pytest.mark.parametrize(
    ("kind", "settings"),
    [
        (BoostedRegressor, BoostingSettings(3, 3)),
        (ForestRegressor, ForestSettings(3, 8)),
    ],
)
def test_fitted_and_reloaded_models_score_in_batches(
    spark, monkeypatch, output, kind, settings
):
    monkeypatch.setattr(trees, "MIN_BLOCKWISE_ROWS", 1)
    monkeypatch.setattr(trees, "_TREES_PER_PART", 2)
    examples = make_grid_examples(spark)
    fitted = kind.fit(examples, settings, seed=1)
    fitted.save(output)
    expected = collect_predictions(kind(fitted.parts), examples)
    with monkeypatch.context() as patch:
        patch.setattr(trees, "MAX_BROADCAST_NODES", 1)
        assert collect_predictions(kind.load(output), examples) == expected

    monkeypatch.delattr(Transformer, "transform")
    for model in (fitted, kind.load(output)):
        np.testing.assert_allclose(
            collect_predictions(model, examples), expected, rtol=1e-13
        )
