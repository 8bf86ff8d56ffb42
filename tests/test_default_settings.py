"""Test the default hyperparameters that training queries use when given only a data directory."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from curbtime.models import trees
from curbtime.models.settings import DEFAULT_SETTINGS, BoostingSettings
from curbtime.queries import training


@pytest.fixture
def learners(monkeypatch) -> list:
    """Record Spark ML estimators instead of fitting them. The stub models always predict 0."""
    estimators = []

    def fake_fit(estimator, _):
        estimators.append(estimator)
        prediction_col = estimator.getPredictionCol()
        return SimpleNamespace(
            getNumTrees=1, transform=lambda df: df.withColumn(prediction_col, F.lit(0))
        )

    for estimator_class in (GBTRegressor, RandomForestRegressor):
        monkeypatch.setattr(estimator_class, "fit", fake_fit)
    for regressor in (trees.BoostedRegressor, trees.ForestRegressor):
        monkeypatch.setattr(
            regressor, "rmse_of_smaller", lambda _, __, sizes: [1.0] * len(sizes)
        )
    return estimators


def _get_hyperparameters(estimator) -> tuple:
    if isinstance(estimator, RandomForestRegressor):
        return estimator.getMaxDepth(), estimator.getMinInstancesPerNode()
    sampling_rates = estimator.getSubsamplingRate(), float(
        estimator.getFeatureSubsetStrategy()
    )
    return (
        estimator.getMaxIter(),
        estimator.getMaxDepth(),
        2 * estimator.getStepSize(),
        *sampling_rates,
    )


def test_comparison_fits_every_model_at_full_size_six_times(spark, data_dir, learners):
    assert training.compare_models_cross_validated(spark, data_dir).count() == 5
    forests = [
        estimator
        for estimator in learners
        if isinstance(estimator, RandomForestRegressor)
    ]
    assert set(map(_get_hyperparameters, forests)) == {(15, 4)}
    assert sum(forest.getNumTrees() for forest in forests) == 6 * 100
    gbt_params = [
        (100, 6, 0.1, 0.8, 1.0),
        (500, 5, 0.05, 0.8, 0.8),
        (500, 8, 0.05, 0.8, 0.8),
    ]
    assert sorted(
        _get_hyperparameters(est) for est in learners if est not in forests
    ) == sorted(gbt_params * 6)


def test_custom_settings_are_passed_to_estimator_unchanged(spark, data_dir, learners):
    custom_settings = {"boosting_deep": BoostingSettings(35, 7, 0.25, 0.5, 0.75)}
    training.compare_models_cross_validated(spark, data_dir, custom_settings)
    assert set(map(_get_hyperparameters, learners)) == {(35, 7, 0.25, 0.5, 0.75)}


@pytest.mark.parametrize(
    "query", [training.train_with_early_stopping, training.train_on_engineered_features]
)
def test_training_defaults_to_500_rounds_at_low_learning_rate(
    spark, data_dir, monkeypatch, query
):
    def abort_fit(estimator, _):
        raise InterruptedError(_get_hyperparameters(estimator))

    monkeypatch.setattr(GBTRegressor, "fit", abort_fit)
    with pytest.raises(InterruptedError) as exc_info:
        query(spark, data_dir)
    assert exc_info.value.args == ((500, 5, 0.05, 0.8, 0.8),)


def _assert_trials_cover_ranges(trials, ranges: dict[str, tuple]) -> None:
    assert len(trials) == 50
    for name, (low, high) in ranges.items():
        normalized = (trials[name] - low) / (high - low)
        assert 0 <= normalized.min() < 0.05 and 0.95 < normalized.max() <= 1


def test_forest_tuning_covers_search_space_and_fits_reported_settings(
    spark, data_dir, learners
):
    trials = training.tune_random_forest(spark, data_dir).toPandas()
    size_ranges = {"trees": (50, 300), "max_depth": (5, 30)}
    _assert_trials_cover_ranges(
        trials, size_ranges | {"min_split_rows": (2, 20), "min_leaf_rows": (1, 10)}
    )
    assert (trials.min_split_rows <= 2 * trials.min_leaf_rows).all()
    for leaf_rows, group in trials.groupby("min_leaf_rows"):
        subforests = [
            est
            for est in learners
            if _get_hyperparameters(est) == (group.max_depth.max(), leaf_rows)
        ]
        assert (
            sum(subforest.getNumTrees() for subforest in subforests)
            == 5 * group.trees.max()
        )


def test_boosting_tuning_covers_search_space_and_fits_every_trial(
    spark, data_dir, learners
):
    trials = training.tune_boosting(spark, data_dir).toPandas()
    size_ranges = {"rounds": (100, 500), "max_depth": (3, 10), "max_leaves": (20, 100)}
    rate_ranges = {
        "learning_rate": (0.01, 0.3),
        "row_share": (0.6, 1),
        "feature_share": (0.6, 1),
    }
    _assert_trials_cover_ranges(
        trials, size_ranges | rate_ranges | {"min_leaf_rows": (5, 50)}
    )
    assert sorted(estimator.getMaxIter() for estimator in learners) == sorted(
        list(trials.rounds) * 5
    )


@pytest.mark.parametrize(
    ("leaves", "depth"), [(20, 4), (31, 5), (32, 5), (63, 5), (100, 6)]
)
def test_max_leaves_is_converted_to_depth(leaves, depth):
    assert replace(DEFAULT_SETTINGS["boosting_light"], max_leaves=leaves).depth == depth


def test_default_model_meets_validation_r2_threshold(spark, larger_dir, output):
    training.boosting_light_fit(spark, larger_dir, output.root)
    assert output.read_summary("scores")["val"]["r2"] >= 0.65
