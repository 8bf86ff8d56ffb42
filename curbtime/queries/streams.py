"""Queries that replay stored tables through the streaming jobs and return the final result.

Rerunning a query with the same ``output`` folder resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from curbtime.models.catalog import Catalog
from curbtime.operators.frames import create_local_df
from curbtime.sources.outputs import OutputFolder
from curbtime.streaming import jobs
from curbtime.streaming.runner import replay


def stream_clean_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the features and label of each clean trip as trips arrive."""
    folder = OutputFolder.at(spark, output, "examples")
    return jobs.append_examples(replay(data_dir, "trips", folder), folder)


def stream_answer_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score requests as they arrive and append one response per request."""
    folder = OutputFolder.at(spark, output, "answers")
    requests = replay(data_dir, "trip_requests", folder)
    responses = jobs.append_answers(requests, Catalog.load(spark, data_dir), folder)
    return responses.select("request_id", "model_name", "seconds", "is_unusual")


def stream_hourly_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate trips, passengers and mean minutes by hour and vendor, including late data."""
    folder = OutputFolder.at(spark, output, "demand")
    return jobs.track_hourly_demand(replay(data_dir, "trips", folder), folder)


def stream_prediction_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the prediction and trip streams to compute daily bias and RMSE per model."""
    folder = OutputFolder.at(spark, output, "errors")
    predictions = replay(data_dir, "prediction_log", folder)
    return jobs.track_prediction_error(
        predictions, replay(data_dir, "trips", folder), folder
    )


def stream_ridge_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the ridge baseline on each micro-batch of trips and return its final coefficients."""
    folder = OutputFolder.at(spark, output, "ridge")
    model, trips_seen = jobs.refresh_ridge(replay(data_dir, "trips", folder), folder)
    rows = [(*term, trips_seen) for term in model.regressor.terms(model.features)]
    return create_local_df(
        spark, rows, "feature string, coefficient double, trips_seen bigint"
    )
