"""Queries for cleaning, validating, imputing, downcasting and scaling trip data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbtime.operators import cleaning, narrowing
from curbtime.operators.frames import nan_to_null, union_all, union_tagged
from curbtime.operators.imputation import impute
from curbtime.operators.outliers import fit_outlier_bounds
from curbtime.operators.scaling import SCALER_TYPES, Scaler
from curbtime.plans.prepare import preprocess
from curbtime.schema import COORDINATES, DURATION, MEASURES
from curbtime.sources.outputs import OutputFolder
from curbtime.sources.storage import materialize_table
from curbtime.sources.tables import load


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned trips suitable for training."""
    return cleaning.clean(load(spark, data_dir, "trips"))


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that pass validation; optional columns may still contain nulls."""
    return cleaning.valid(load(spark, data_dir, "trips"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips removed and remaining after each cleaning rule, in order."""
    return cleaning.cleaning_funnel(load(spark, data_dir, "trips"), key="id")


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many labelled and unlabelled trips each validation check removes."""
    _, train_report = cleaning.validate(load(spark, data_dir, "trips"), key="id")
    _, test_report = cleaning.validate(
        load(spark, data_dir, "unlabelled_trips"), key="id"
    )
    return union_tagged({"train": train_report, "test": test_report}, "dataset")


def plausibility_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned trips with a plausible distance and speed."""
    clean_df = cleaning.clean(load(spark, data_dir, "trips"), [*COORDINATES, DURATION])
    return cleaning.filter_plausible_trips(clean_df).drop(*COORDINATES)


def _remove_outliers(
    trips: DataFrame, method: str, columns: Sequence[str], output: str | None
) -> DataFrame:
    bounds = fit_outlier_bounds(trips, method, columns)
    OutputFolder.at(trips.sparkSession, output, "outliers").summary(
        "report", bounds.report(trips)
    )
    return nan_to_null(bounds.remove_outliers(trips))


def remove_outliers_iqr(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    columns: Sequence[str] = MEASURES,
) -> DataFrame:
    """Drop trips outside [Q1 - 3 * IQR, Q3 + 3 * IQR] in any of the given columns."""
    return _remove_outliers(load(spark, data_dir, "trips"), "iqr", columns, output)


def remove_outliers_zscore(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    columns: Sequence[str] = MEASURES,
) -> DataFrame:
    """Drop trips with an absolute z-score above 3 in any of the given columns."""
    return _remove_outliers(load(spark, data_dir, "trips"), "zscore", columns, output)


def impute_missing_values(
    spark: SparkSession, data_dir: str, strategy: str = "mean"
) -> DataFrame:
    """Impute missing values, using ``strategy`` for numeric columns and the mode for others."""
    return impute(load(spark, data_dir, "trips"), strategy)


def narrow_column_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the trips downcast to the smallest types that fit, and report those types."""
    trips = load(spark, data_dir, "trips")
    types = narrowing.infer_narrow_types(trips)
    OutputFolder.at(spark, output, "narrow").table(
        "trips", narrowing.downcast_columns(trips, types)
    )
    return narrowing.type_report(trips, types)


def preprocess_training_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate labelled trips, remove extreme outliers and impute missing values."""
    return preprocess(
        load(spark, data_dir, "trips"), OutputFolder.at(spark, output, "preprocess")
    )


def preprocess_unlabelled_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate unlabelled trips and impute missing values, without removing outliers."""
    folder = OutputFolder.at(spark, output, "preprocess")
    return preprocess(
        load(spark, data_dir, "unlabelled_trips"), folder, remove_outliers=False
    )


def _load_valid_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_table(cleaning.valid(load(spark, data_dir, "trips"), MEASURES))


def _save_and_reload_scaler(scaler: Scaler, folder: OutputFolder) -> Scaler:
    path = folder.path(f"{scaler.scaler_type}_scaler.json")
    scaler.save(folder.spark, path)
    return Scaler.load(folder.spark, path)


def scale_robust(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a robust scaler on valid trips, then apply it to unlabelled trips."""
    columns = [name for name in MEASURES if name != DURATION]
    fitted_scaler = Scaler("robust").fit(_load_valid_measures(spark, data_dir), columns)
    scaler = _save_and_reload_scaler(
        fitted_scaler, OutputFolder.at(spark, output, "scaler")
    )
    unlabelled_df = load(spark, data_dir, "unlabelled_trips")
    return scaler.transform(cleaning.deduplicate(unlabelled_df, columns))


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the measure columns of valid trips to zero mean and unit variance."""
    valid_df = _load_valid_measures(spark, data_dir)
    return Scaler("standard").fit(valid_df, MEASURES).transform(valid_df)


def scaler_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and reload both scalers, and return their statistics per measure column."""
    valid_df = _load_valid_measures(spark, data_dir)
    folder = OutputFolder.at(spark, output, "scaler")
    scalers = (
        Scaler(scaler_type).fit(valid_df, MEASURES) for scaler_type in SCALER_TYPES
    )
    return union_all(
        _save_and_reload_scaler(scaler, folder).statistics(spark) for scaler in scalers
    )
