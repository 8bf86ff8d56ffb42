"""Queries that read, write and audit trip files."""

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from curbtime.operators import profiling
from curbtime.operators.batches import map_batches
from curbtime.operators.frames import nan_to_null, union_tagged
from curbtime.operators.ranking import first_rows
from curbtime.plans import ingest, sample
from curbtime.schema import DURATION, OUTCOME_COLUMNS, PICKUP_TIME
from curbtime.sources import deliveries
from curbtime.sources.outputs import OutputFolder
from curbtime.sources.tables import FORMATS, load, write_table


def ingest_trip_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived deliveries as files and ingest them into one typed table."""
    folder = OutputFolder.at(spark, output, "ingest")
    deliveries.restore_files(load(spark, data_dir, "trip_file_lines"), folder)
    return ingest.ingest(deliveries.read_restored_files(folder), folder)


def trip_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted lines and rejected lines by reason for each delivered file."""
    return deliveries.audit_files(load(spark, data_dir, "trip_file_lines"))


def merge_trip_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert deliveries into a table in batches and return the latest version of each trip."""
    archive = deliveries.ArchiveSource(load(spark, data_dir, "trip_file_lines"))
    batch_size = max(1, math.ceil(archive.files().count() / batches))
    current_trips = ingest.CurrentTrips(OutputFolder.at(spark, output, "current-trips"))
    current_trips.load(archive, files_per_batch=min(batch_size, ingest.FILES_PER_BATCH))
    return current_trips.read()


def load_train_and_test(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export both trip tables as CSV, reload them and report their shapes and null counts."""
    folder = OutputFolder.at(spark, output, "csv")
    paths = {
        "trips": folder.path("train.csv"),
        "unlabelled_trips": folder.path("test.csv"),
    }
    for table, path in paths.items():
        write_table(nan_to_null(load(spark, data_dir, table)), path, replace=True)
    train_df, test_df = sample.load_train_and_test(
        spark, *paths.values(), multiline=True
    )
    summaries = {
        "train": profiling.dataset_info(train_df),
        "test": profiling.dataset_info(test_df),
    }
    return union_tagged(summaries, "dataset")


def table_format_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the trips table through Parquet and CSV, and union the results."""
    folder = OutputFolder.at(spark, output, "formats")
    trips = nan_to_null(load(spark, data_dir, "trips"))
    trips_by_format = {
        suffix: folder.table(f"trips.{suffix}", trips) for suffix in FORMATS
    }
    return union_tagged(trips_by_format, "file_format")


def _positive_durations_in_minutes(batch: pd.DataFrame) -> pd.DataFrame:
    filtered_batch = batch[(batch[DURATION] > 0).fillna(False)]
    return filtered_batch[["id", PICKUP_TIME]].assign(
        trip_duration_min=filtered_batch[DURATION] / 60
    )


def apply_batch_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to positive trip durations and convert them to minutes with a pandas function."""
    trips = load(spark, data_dir, "trips").select("id", PICKUP_TIME, DURATION)
    schema = "id string, pickup_datetime timestamp_ntz, trip_duration_min double"
    return map_batches(trips, _positive_durations_in_minutes, schema)


def first_trips_preview(
    spark: SparkSession, data_dir: str, rows: int = 2000
) -> DataFrame:
    """Return the first trips ordered by id, dropping columns that leak the target duration."""
    return nan_to_null(
        first_rows(load(spark, data_dir, "trips").drop(*OUTCOME_COLUMNS), rows)
    )


def combine_trip_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union labelled and unlabelled trips, keeping duplicates and adding a ``dataset`` column."""
    tables = {"train": "trips", "test": "unlabelled_trips"}
    datasets = {
        dataset: load(spark, data_dir, table) for dataset, table in tables.items()
    }
    return nan_to_null(union_tagged(datasets, "dataset"))
