"""Queries that train, validate and tune duration models.

Each fit uses all of its input rows and the full default hyperparameters unless overridden. The
model comparison and both hyperparameter searches run tens to hundreds of fits, so they are slow.
"""

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtime.functions.draws import DEFAULT_SEED
from curbtime.models import backtest, evaluation, tuning
from curbtime.models.duration_model import DurationModel
from curbtime.models.examples import TrainingSet, labelled_examples
from curbtime.models.settings import (
    COMPARISON_SETTINGS,
    DEFAULT_MODEL,
    DEFAULT_SETTINGS,
    TREE_SETTINGS,
    BoostingSettings,
    ForestSettings,
    Ranges,
    Settings,
)
from curbtime.operators import cleaning
from curbtime.operators.features import MODEL_INPUTS
from curbtime.operators.frames import create_local_df
from curbtime.operators.sampling import DEFAULT_FOLDS
from curbtime.plans import engineered, predict, prepare, train
from curbtime.plans.release import Release
from curbtime.schema import PREDICTION
from curbtime.sources.outputs import OutputFolder
from curbtime.sources.storage import materialize_table
from curbtime.sources.tables import load


def _load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet(
        materialize_table(labelled_examples(load(spark, data_dir, "trips")))
    )


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge baseline on all clean trips and return its coefficients."""
    model = DurationModel("ridge").fit(
        labelled_examples(load(spark, data_dir, "trips"))
    )
    terms = model.regressor.terms(model.features)
    importance = F.when(F.col("feature") != "intercept", F.abs("coefficient"))
    coefficients = create_local_df(spark, terms, "feature string, coefficient double")
    return coefficients.withColumn("importance", importance)


def cross_validate_ridge(
    spark: SparkSession,
    data_dir: str,
    model_type: str = "ridge",
    folds: int = DEFAULT_FOLDS,
) -> DataFrame:
    """Return each fold's validation metrics with their mean and spread across folds."""
    model = DurationModel(model_type, COMPARISON_SETTINGS.get(model_type))
    return evaluation.cross_validate(
        model, _load_training_set(spark, data_dir), folds
    ).table(spark)


def model_save_and_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score valid unlabelled trips with a ridge model and with its saved and reloaded copy."""
    folder = OutputFolder.at(spark, output, "model")
    model = DurationModel("ridge", COMPARISON_SETTINGS["ridge"])
    model.fit(labelled_examples(load(spark, data_dir, "trips"))).save(folder)
    valid_trips = cleaning.valid(
        load(spark, data_dir, "unlabelled_trips"), MODEL_INPUTS
    )
    scored = DurationModel.load(folder).predict(
        model.predict_trips(valid_trips), "reloaded_log"
    )
    return scored.select("id", PREDICTION, "reloaded_log")


def _fit(
    spark: SparkSession, data_dir: str, output: str | None, model: DurationModel
) -> DataFrame:
    folder = OutputFolder.at(spark, output, model.model_type)
    return train.fit_and_predict(load(spark, data_dir, "trips"), model, folder)


def random_forest_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ForestSettings | None = None,
) -> DataFrame:
    """Fit a random forest on the training split and score all clean trips."""
    return _fit(spark, data_dir, output, DurationModel("random_forest", settings))


def gradient_boosting_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings | None = None,
) -> DataFrame:
    """Fit boosted trees without feature subsampling and score all clean trips."""
    return _fit(spark, data_dir, output, DurationModel("gradient_boosting", settings))


def boosting_deep_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings | None = None,
) -> DataFrame:
    """Fit deep boosted trees with row and feature subsampling and score all clean trips."""
    return _fit(spark, data_dir, output, DurationModel("boosting_deep", settings))


def boosting_light_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings | None = None,
) -> DataFrame:
    """Fit the default model (boosted trees with few leaves) and score all clean trips."""
    return _fit(spark, data_dir, output, DurationModel("boosting_light", settings))


def boosting_validation_curve(
    spark: SparkSession, data_dir: str, settings: BoostingSettings | None = None
) -> DataFrame:
    """Return the default model's training and validation error after each boosting round."""
    holdout = train.Holdout(load(spark, data_dir, "trips"))
    model = DurationModel(DEFAULT_MODEL, settings).fit(holdout.train)
    return evaluation.validation_curve(model, holdout.train, holdout.val)


def forest_feature_importance(
    spark: SparkSession, data_dir: str, settings: ForestSettings | None = None
) -> DataFrame:
    """Rank all model features by their impurity-based importance in a random forest."""
    holdout = train.Holdout(load(spark, data_dir, "trips"))
    return (
        DurationModel("random_forest", settings)
        .fit(holdout.train)
        .importances(spark, top=None)
    )


def train_and_rank_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Mapping[str, Settings] = DEFAULT_SETTINGS,
) -> DataFrame:
    """Prepare a training dataset, then train, save and rank all model types."""
    folder = OutputFolder.at(spark, output, "training")
    dataset = prepare.prepare_training_set(
        load(spark, data_dir, "trips"), folder.child("dataset")
    )
    return train.train_and_rank(dataset, folder, settings)


def publish_trained_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Mapping[str, Settings | None] = TREE_SETTINGS,
) -> DataFrame:
    """Train the tree models, publish them as a ``catalog``, and use it to score all requests."""
    release = Release(OutputFolder.at(spark, output, "release"))
    release.train(load(spark, data_dir, "trips"), settings)
    return release.answer(load(spark, data_dir, "trip_requests"))


def train_with_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings | None = None,
    model_type: str = DEFAULT_MODEL,
) -> DataFrame:
    """Boost for up to 500 small steps with early stopping and evaluate the model on each split."""
    model = DurationModel(model_type, settings or COMPARISON_SETTINGS.get(model_type))
    folder = OutputFolder.at(spark, output, "early-stopping")
    return train.fit_with_early_stopping(load(spark, data_dir, "trips"), model, folder)


def train_on_engineered_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings | None = None,
    model_type: str = DEFAULT_MODEL,
) -> DataFrame:
    """Fit the wide feature table and a model on the training split and score all valid trips."""
    folder = OutputFolder.at(spark, output, "engineered")
    return engineered.fit_and_predict(
        load(spark, data_dir, "trips"), folder, model_type, settings
    )


def monthly_retrain_backtest(
    spark: SparkSession,
    data_dir: str,
    model_type: str = "ridge",
    settings: Settings | None = None,
) -> DataFrame:
    """Retrain a model at the end of each month and report its error on every later month."""
    model = DurationModel(model_type, settings)
    return backtest.monthly_backtest(load(spark, data_dir, "trips"), model)


def compare_models_cross_validated(
    spark: SparkSession,
    data_dir: str,
    settings: Mapping[str, Settings] = COMPARISON_SETTINGS,
) -> DataFrame:
    """Rank the model types and report their training, test and 5-fold cross-validation metrics."""
    holdout = train.Holdout(load(spark, data_dir, "trips"))
    return evaluation.compare_models(holdout.train, holdout.val, settings)


def _report_search_results(
    spark: SparkSession, result: tuning.SearchResult, output: str | None
) -> DataFrame:
    OutputFolder.at(spark, output, "tuning").summary(
        "best_settings", asdict(result.best_settings)
    )
    return result.table(spark)


def tune_random_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trials: int = tuning.DEFAULT_TRIALS,
    seed: int = DEFAULT_SEED,
    ranges: Ranges | None = None,
    shapes: int | None = None,
) -> DataFrame:
    """Tune a random forest, save the best hyperparameters and return each trial's CV error."""
    examples = _load_training_set(spark, data_dir)
    result = tuning.tune(
        "random_forest", examples, trials, seed, ranges=ranges, shapes=shapes
    )
    return _report_search_results(spark, result, output)


def tune_boosting(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trials: int = tuning.DEFAULT_TRIALS,
    seed: int = DEFAULT_SEED,
    ranges: Ranges | None = None,
    shapes: int | None = None,
    model_type: str = "boosting_light",
) -> DataFrame:
    """Tune a boosting model, save the best hyperparameters and return each trial's CV error."""
    examples = _load_training_set(spark, data_dir)
    result = tuning.tune(
        model_type, examples, trials, seed, ranges=ranges, shapes=shapes
    )
    return _report_search_results(spark, result, output)


def predict_unlabelled_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings | None = None,
) -> DataFrame:
    """Predict each unlabelled trip's duration in seconds. Resumable when ``output`` is set."""
    trips = load(spark, data_dir, "trips")
    unlabelled = load(spark, data_dir, "unlabelled_trips")
    folder = OutputFolder.at(spark, output, "prediction")
    model = DurationModel(DEFAULT_MODEL, settings)
    return predict.predict_end_to_end(trips, unlabelled, folder, model)
