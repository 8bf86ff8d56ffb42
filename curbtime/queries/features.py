"""Queries that derive row-level features and labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtime.city import SERVING_PROFILE
from curbtime.functions import labels
from curbtime.models.scoring import request_features
from curbtime.operators import cleaning, features
from curbtime.operators.features import INTERACTIONS, MODEL_FEATURES, MODEL_INPUTS
from curbtime.operators.frames import alias_columns
from curbtime.plans import prepare
from curbtime.schema import COORDINATES, DURATION, PICKUP_TIME
from curbtime.sources.outputs import OutputFolder
from curbtime.sources.tables import load


def prepare_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training and validation sets, then read them back using their manifest."""
    folder = OutputFolder.at(spark, output, "dataset")
    return prepare.prepare_training_set(load(spark, data_dir, "trips"), folder).rows()


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model features, day of month and week of year for each unlabelled trip."""
    trips = cleaning.deduplicate(
        load(spark, data_dir, "unlabelled_trips"), MODEL_INPUTS
    )
    return features.with_model_features(trips).select(
        "id", *MODEL_FEATURES, "day", "weekofyear"
    )


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interactive predictor's features per request, filling missing values with 0."""
    features_df = request_features(
        load(spark, data_dir, "trip_requests"), SERVING_PROFILE
    )
    return features_df.select("request_id", *MODEL_FEATURES).fillna(
        0, list(MODEL_FEATURES)
    )


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar, holiday, rush-hour and cyclical features for each trip."""
    trips = cleaning.deduplicate(load(spark, data_dir, "trips"), [PICKUP_TIME])
    return features.with_temporal_features(trips).drop(PICKUP_TIME)


def geospatial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, direction, landmark, airport and speed features for each trip."""
    input_columns = [*COORDINATES, DURATION]
    trips = cleaning.deduplicate(load(spark, data_dir, "trips"), input_columns)
    return features.with_geospatial_features(trips).drop(*input_columns)


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interaction terms from distance, vendor, passenger count and temporal features."""
    input_columns = [PICKUP_TIME, "vendor_id", "passenger_count", *COORDINATES]
    return (
        cleaning.deduplicate(load(spark, data_dir, "trips"), input_columns)
        .transform(features.with_temporal_features)
        .transform(features.with_geospatial_features)
        .transform(features.with_interactions)
        .select("id", *(f"{left}_{right}_interaction" for left, right in INTERACTIONS))
    )


def extra_geo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute additional, experimental geospatial features for each cleaned trip."""
    clean_df = cleaning.clean(load(spark, data_dir, "trips"), COORDINATES)
    return features.with_extra_geometry(clean_df).drop(*COORDINATES)


def request_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request's planned pickup time as display labels."""
    requests = load(spark, data_dir, "trip_requests")
    deduplicated_df = cleaning.deduplicate(requests, [PICKUP_TIME], key="request_id")
    return deduplicated_df.select(
        "request_id", *alias_columns(labels.departure_labels(F.col(PICKUP_TIME)))
    )


def duration_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each trip's duration as short and long display labels."""
    seconds = F.col(DURATION)
    return cleaning.deduplicate(load(spark, data_dir, "trips"), [DURATION]).withColumns(
        {
            "short_label": labels.format_duration_short(seconds),
            "long_label": labels.format_duration_long(seconds),
        }
    )
