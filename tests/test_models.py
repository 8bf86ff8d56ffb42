"""Tests for model training, persistence, cross-validation and hyperparameter tuning."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import SparkContext
from pyspark.sql import functions as F
from curbtime.models import trees, tuning
from curbtime.models.duration_model import DurationModel
from curbtime.models.examples import TrainingSet
from curbtime.models.linear import Moments
from curbtime.models.settings import (
    DEFAULT_SETTINGS,
    SEARCH_RANGES,
    BoostingSettings,
    ForestSettings,
    reduce_tree_count,
)
from curbtime.operators.features import MODEL_FEATURES
from curbtime.operators.sampling import with_fold
from curbtime.queries import streams, training
from curbtime.queries.features_sql import LABELLED_EXAMPLES, TRAINING_FEATURES
from curbtime.schema import LABEL, PREDICTION
from tests.comparing import assert_same_rows, run_sql
from tests.rows import SMALL_MODELS


def _build_design_matrix(examples: pd.DataFrame) -> np.ndarray:
    features = examples[list(MODEL_FEATURES)].fillna(0).to_numpy(float)
    return np.column_stack([features, np.ones(len(features))])


def _fit_reference_ridge(examples: pd.DataFrame, penalty: float) -> np.ndarray:
    """Fit coefficients and intercept by least squares, adding one row per penalized term."""
    penalty_rows = np.sqrt(penalty) * np.eye(
        len(MODEL_FEATURES), len(MODEL_FEATURES) + 1
    )
    labels = np.append(examples[LABEL], np.zeros(len(penalty_rows)))
    return np.linalg.lstsq(
        np.vstack([_build_design_matrix(examples), penalty_rows]), labels
    )[0]


@pytest.mark.parametrize(
    "query", [training.ridge_coefficients, streams.stream_ridge_refresh]
)
def test_ridge_matches_least_squares_reference(spark, awkward_dir, query):
    expected = _fit_reference_ridge(
        run_sql(LABELLED_EXAMPLES, awkward_dir).to_pandas(), penalty=1
    )
    coefficients = dict(
        query(spark, awkward_dir).select("feature", "coefficient").collect()
    )
    assert list(coefficients) == [*MODEL_FEATURES, "intercept"]
    np.testing.assert_allclose(list(coefficients.values()), expected, atol=1e-7)


def test_reloaded_ridge_predicts_new_trips(spark, awkward_dir):
    weights = _fit_reference_ridge(
        run_sql(LABELLED_EXAMPLES, awkward_dir).to_pandas(), penalty=10
    )
    predictions_pdf = training.model_save_and_reload(spark, awkward_dir).toPandas()
    scored_pdf = predictions_pdf.merge(
        run_sql(TRAINING_FEATURES, awkward_dir).to_pandas(), on="id"
    )
    np.testing.assert_allclose(
        scored_pdf[PREDICTION], _build_design_matrix(scored_pdf) @ weights, atol=1e-8
    )
    assert scored_pdf[PREDICTION].equals(scored_pdf.reloaded_log)


@given(st.lists(st.integers(1, 39), max_size=6, unique=True))
def test_moments_are_independent_of_partitioning(split_indices):
    matrix = np.random.default_rng(6).normal([-74, 40, 0], [0.01, 0.01, 5], (40, 3))
    merged = sum(
        map(Moments.of, np.split(matrix, sorted(split_indices))), Moments.empty(3)
    )
    np.testing.assert_allclose(merged.scatter, np.cov(matrix.T) * 39, rtol=1e-9)


@pytest.mark.parametrize("name", ["random_forest", "boosting_light"])
def test_fit_is_independent_of_parallelism(spark, monkeypatch, name):
    df = spark.range(0, 60_000, 1, 2).selectExpr(
        "id", "sin(id) AS a", "cos(3 * id) AS b"
    )
    df = df.withColumn("y", F.expr("a * b + a + sin(7 * id) / 5"))
    predictions = []
    for parallelism in (2, 16):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        model = DurationModel(name, SMALL_MODELS[name]).fit(
            TrainingSet(df, ["a", "b"], "y")
        )
        predictions.append(model.predict(df).toArrow())
    assert_same_rows(*predictions)


def test_boosting_stops_early_on_validation_set(spark):
    df = spark.range(400).selectExpr("id", "id % 2 AS a", "id DIV 2 % 2 AS b")
    train_set = TrainingSet(
        df.withColumn("y", F.expr("10 * a + 2 * b")), ["a", "b"], "y"
    )
    validation_set = train_set.over(df.withColumn("y", F.expr("10 * a + 0.5 + b")))
    model = DurationModel(
        "gradient_boosting", BoostingSettings(50, 1, 0.3, row_share=1.0)
    )
    assert (
        len(
            model.fit(train_set, stop_on=validation_set).regressor.rmse_by_round(
                train_set
            )
        )
        == 3
    )
    with pytest.raises(ValueError, match="round by round"):
        DurationModel("ridge").fit(train_set, stop_on=validation_set)


def test_boosting_round_shrinks_residual_by_learning_rate(spark):
    df = spark.range(400).selectExpr("id", "id % 2 AS a", "id DIV 2 % 2 AS b")
    examples = TrainingSet(
        df.withColumn("y", F.expr("10 * a + 2 * b")), ["a", "b"], "y"
    )
    settings = BoostingSettings(rounds=3, max_depth=1, learning_rate=0.1, row_share=1.0)
    model = DurationModel("gradient_boosting", settings).fit(examples)
    assert model.regressor.rmse_by_round(examples) == pytest.approx([1, 0.9, 0.81])


def test_distance_dominates_forest_feature_importance(spark, data_dir):
    importance_df = training.forest_feature_importance(
        spark, data_dir, SMALL_MODELS["random_forest"]
    )
    ranked_pdf = importance_df.orderBy("feature_rank").toPandas()
    assert list(ranked_pdf.feature_rank) == list(range(1, 27))
    assert (
        ranked_pdf.importance.is_monotonic_decreasing
        and ranked_pdf.importance.sum() == pytest.approx(1)
    )
    assert (
        ranked_pdf[ranked_pdf.feature.str.endswith("_distance")].importance.sum() > 0.5
    )


def test_comparison_ranks_by_cross_validated_error(spark, data_dir):
    settings = {name: SMALL_MODELS[name] for name in ("ridge", "random_forest")}
    comparison_df = training.compare_models_cross_validated(spark, data_dir, settings)
    best, runner_up = comparison_df.orderBy("model_rank").collect()
    assert (best.model, runner_up.model) == ("random_forest", "ridge")
    assert best.train_rmse < best.cv_rmse_mean < runner_up.cv_rmse_mean
    assert best.test_r2 > 0.6 and best.cv_r2_std > 0


@pytest.mark.parametrize("name", list(SEARCH_RANGES))
def test_trials_are_reproducible_and_cover_search_ranges(name):
    args = DEFAULT_SETTINGS[name], SEARCH_RANGES[name], 50, 50
    trials = tuning.sample_trials(*args, seed=42)
    assert trials == tuning.sample_trials(*args, seed=42)
    assert trials != tuning.sample_trials(*args, seed=1)
    for setting, (low, high) in SEARCH_RANGES[name].items():
        normalized_values = [
            (getattr(trial, setting) - low) / (high - low) for trial in trials
        ]
        assert 0 <= min(normalized_values) < 0.05 and 0.95 < max(normalized_values) <= 1


def test_deep_boosting_is_tuned_without_max_leaves(spark, data_dir):
    ranges = {"rounds": (1, 2), "max_depth": (2, 2)}
    trials_df = training.tune_boosting(
        spark, data_dir, trials=2, ranges=ranges, shapes=1, model_type="boosting_deep"
    )
    assert "max_leaves" not in trials_df.columns
    assert all(
        1 <= row.min_leaf_rows <= 10 and row.cv_rmse < 1 for row in trials_df.collect()
    )


def test_forest_tuning_saves_best_trial_settings(spark, data_dir, output):
    ranges = {"trees": (3, 6), "max_depth": (1, 4)}
    trials_df = training.tune_random_forest(
        spark, data_dir, output.root, 4, ranges=ranges, shapes=1
    )
    best, *_, worst = trials_df.orderBy("cv_rmse").collect()
    assert best.is_best and worst.max_depth == 1
    assert ForestSettings(**output.read_summary("best_settings")) == ForestSettings(
        *best[1:5]
    )


def test_reduce_tree_count_preserves_total_shrinkage():
    original = DEFAULT_SETTINGS["boosting_deep"]
    reduced = reduce_tree_count(original, 5)
    assert (1 - reduced.learning_rate) ** reduced.rounds == pytest.approx(
        0.9**200, rel=1e-9, abs=0
    )
    assert reduce_tree_count(original, 1) == original
