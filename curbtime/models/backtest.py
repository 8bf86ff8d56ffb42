"""Expanding-window backtest: retrain at each month end and evaluate on all later months."""

from collections.abc import Mapping, Sequence
from itertools import accumulate, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.functions.aggregates import regression_metrics
from curbtime.models.duration_model import DurationModel
from curbtime.models.examples import TrainingSet, feature_array, labelled_examples
from curbtime.models.linear import LinearRegressor, moments_by_group
from curbtime.models.settings import RidgeSettings
from curbtime.operators.frames import create_local_df, alias_columns, union_all
from curbtime.operators.joins import lookup_join
from curbtime.schema import LABEL, PICKUP_TIME, PREDICTION
from curbtime.session import map_concurrently
from curbtime.sources.storage import materialize_table

# Each month is encoded as its first day, in days since the Unix epoch.
_TRAINED = "trained_through"
_TESTED = "test_month"
_PREDICTIONS_SCHEMA = (
    f"{_TRAINED} int, {_TESTED} int, {LABEL} double, {PREDICTION} double"
)


def _linear_predictions(
    history: TrainingSet, settings: RidgeSettings
) -> list[DataFrame]:
    """Fit all monthly models in one scan, since moments are additive, and score in a second."""
    examples = history.examples
    features = history.features
    moments = moments_by_group(examples, [*features, LABEL], F.col(_TESTED))
    months = sorted(moments)
    cumulative_moments = zip(
        months, accumulate(moments[month] for month in months), strict=True
    )
    models = {
        month: LinearRegressor.solve(total, settings)
        for month, total in cumulative_moments
    }
    coefficients_df = create_local_df(
        examples.sparkSession,
        [
            (a, b, models[a].intercept, models[a].coefficients)
            for a, b in combinations(months, 2)
        ],
        f"{_TRAINED} int, {_TESTED} int, intercept double, coefficients array<double>",
    )
    values = feature_array(features)
    coefficients = F.col("coefficients")
    terms = (values[i] * coefficients[i] for i in range(len(features)))
    joined_df = lookup_join(examples, coefficients_df, [_TESTED], "inner")
    return [joined_df.withColumn(PREDICTION, sum(terms, F.col("intercept")))]


def _refitted_predictions(
    history: TrainingSet, model: DurationModel, months: Sequence[int]
) -> list[DataFrame]:
    """For each month except the last, refit on data through that month and score later months."""

    def predict_after(month: int) -> DataFrame:
        is_train = F.col(_TESTED) <= month
        fitted = model.unfitted().fit(history.over(history.examples.where(is_train)))
        return fitted.predict(history.examples.where(~is_train)).withColumn(
            _TRAINED, F.lit(month)
        )

    return map_concurrently(history.examples.sparkSession, predict_after, months[:-1])


def _build_report(
    predictions: DataFrame, trips_by_month: Mapping[int, int]
) -> DataFrame:
    cumulative_counts = zip(
        trips_by_month, accumulate(trips_by_month.values()), strict=True
    )
    train_sizes_df = create_local_df(
        predictions.sparkSession,
        cumulative_counts,
        f"{_TRAINED} int, train_rows bigint",
    )
    metrics = regression_metrics(F.col(LABEL), F.col(PREDICTION)) | {
        "test_rows": F.count("*")
    }
    metric_names = ["test_rows", "bias", "rmse", "mae"]
    metrics_df = predictions.groupBy(_TRAINED, _TESTED).agg(
        *alias_columns(metrics, metric_names)
    )
    month_cols = [
        F.date_from_unix_date(name).alias(name) for name in (_TRAINED, _TESTED)
    ]
    return metrics_df.join(train_sizes_df, _TRAINED).select(
        *month_cols, "train_rows", *metric_names
    )


def monthly_backtest(trips: DataFrame, model: DurationModel) -> DataFrame:
    """Return log-scale error metrics for each ``trained_through`` month and later ``test_month``.

    Each model trains on all clean trips through its cutoff month, with no minimum row count.
    Months without clean trips are omitted, and the result is empty if fewer than two remain.
    """
    month = F.unix_date(
        F.make_date(F.year(PICKUP_TIME), F.month(PICKUP_TIME), F.lit(1))
    )
    examples = labelled_examples(trips, model.profile, keep=[month.alias(_TESTED)])
    history = TrainingSet(materialize_table(examples), profile=model.profile)
    trips_by_month = dict(sorted(history.examples.groupBy(_TESTED).count().collect()))
    if isinstance(model.settings, RidgeSettings):
        prediction_dfs = _linear_predictions(history, model.settings)
    else:
        prediction_dfs = _refitted_predictions(history, model, list(trips_by_month))
    empty_df = create_local_df(trips.sparkSession, [], _PREDICTIONS_SCHEMA)
    predictions = union_all(
        [empty_df, *(df.select(empty_df.columns) for df in prediction_dfs)]
    )
    return _build_report(predictions, trips_by_month)
