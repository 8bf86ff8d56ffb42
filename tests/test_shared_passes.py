"""Tests for fitting multiple boosting models in shared passes over one large table."""

from dataclasses import replace

import pytest

from curbtime.models import trees
from curbtime.models.duration_model import (
    DurationModel,
    fit_group,
    group_compatible_models,
)
from curbtime.models.settings import BoostingSettings
from tests.rows import make_grid_examples, collect_predictions

SETTINGS = {
    "gradient_boosting": BoostingSettings(1, 2),
    "boosting_deep": BoostingSettings(2, 3, 0.3),
    "boosting_light": BoostingSettings(3, 1, 0.2, feature_share=0.6, min_leaf_rows=20),
}


@pytest.fixture
def examples(spark, monkeypatch):
    monkeypatch.setattr(trees, "MIN_BLOCKWISE_ROWS", 1)
    return make_grid_examples(spark)


def test_group_fit_matches_individual_fits(examples):
    models = [DurationModel(name, settings) for name, settings in SETTINGS.items()]
    fit_group(models, examples)
    for model in models:
        standalone = model.unfitted().fit(examples).regressor
        assert model.regressor.tree_count == model.settings.rounds
        assert collect_predictions(model.regressor, examples) == collect_predictions(
            standalone, examples
        )


def test_model_groups_are_size_limited_and_require_same_binning_and_sampling():
    base_settings = SETTINGS["boosting_light"]
    incompatible_settings = replace(base_settings, max_bins=16), replace(
        base_settings, row_share=0.5
    )
    models = [
        DurationModel(settings=settings)
        for settings in (*[base_settings] * 5, *incompatible_settings)
    ]
    models += [DurationModel(settings=base_settings, seed=1), DurationModel("ridge")]
    assert list(map(len, group_compatible_models(models))) == [4, 1, 1, 1, 1, 1]
