"""Tests for streaming jobs with restarts, replayed batches and late-arriving data."""

import math
import os
from datetime import date, datetime

import pytest
from curbtime.models.duration_model import DurationModel
from curbtime.models.examples import labelled_examples
from curbtime.operators.frames import create_local_df
from curbtime.schema import PREDICTION_LOG, TRIP_REQUESTS, TRIPS
from curbtime.sources.tables import load
from curbtime.streaming import jobs, runner
from tests.rows import column, trip, make_trip_table


class StreamInputFolder:
    """Input directory for a streaming file source."""

    def __init__(self, spark, path, schema) -> None:
        self.spark = spark
        self.path = str(path)
        self.schema = schema

    def after(self, df):
        """Append `df` as one Parquet file and return a streaming DataFrame over the directory."""
        df.coalesce(1).write.parquet(self.path, mode="append")
        return runner.read_stream(self.spark, self.path, self.schema, files_per_batch=1)


@pytest.fixture
def inbox(spark, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(spark, tmp_path / "trips", TRIPS)


def _delete_last_commit(output) -> None:
    """Delete the last checkpoint commit to simulate a crash after the batch wrote its output."""
    commits_dir = output.path("checkpoint/commits")
    last_batch_id = max(int(name) for name in os.listdir(commits_dir) if name.isdigit())
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        os.remove(os.path.join(commits_dir, name))


@pytest.mark.parametrize("files", [1, 6])
def test_table_is_replayed_exactly_once_in_multiple_batches(
    trips, tmp_path, output, files
):
    trips.repartition(files).write.parquet(str(tmp_path / "trips.parquet"))
    batch_sizes = []
    for _ in range(2):
        stream = runner.replay(str(tmp_path), "trips", output, batches=3)
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
        runner.run(writer, output)
    assert (len(batch_sizes), sum(batch_sizes)) == (3, trips.count())
    assert os.path.exists(output.path("replay")) == (files == 1)


def test_examples_are_appended_exactly_once(spark, inbox, output):
    jobs.append_examples(
        inbox.after(make_trip_table(spark, trip("a"), trip("a"))), output
    )
    _delete_last_commit(output)
    next_batch_df = make_trip_table(
        spark, trip("a"), trip("b"), trip("c", passenger_count=0)
    )
    assert sorted(
        column(jobs.append_examples(inbox.after(next_batch_df), output), "id")
    ) == ["a", "b"]


def test_hourly_demand_counts_late_trip_after_future_dated_trip(spark, inbox, output):
    future_time = datetime(2030, 1, 1)
    first_batch_df = make_trip_table(
        spark, trip("a"), trip("wrong", pickup_datetime=future_time)
    )
    jobs.track_hourly_demand(inbox.after(first_batch_df), output)
    _delete_last_commit(output)
    late_batch_df = make_trip_table(
        spark, trip("a"), trip("b", passenger_count=3, trip_duration=1200)
    )
    assert sorted(
        jobs.track_hourly_demand(inbox.after(late_batch_df), output).collect()
    ) == [
        (datetime(2016, 3, 7, 9), 1, 2, 4, 15.0),
        (future_time, 1, 1, 1, 10.0),
    ]


def test_predictions_join_trips_regardless_of_arrival_order(
    spark, inbox, tmp_path, output
):
    prediction_log = StreamInputFolder(spark, tmp_path / "log", PREDICTION_LOG)

    def run_job(errors: dict[int, tuple[str, float]], *trip_ids: str):
        rows = [
            (
                prediction_id,
                trip_id,
                "m",
                datetime(2016, 3, 7, 9),
                math.log(601) + error,
            )
            for prediction_id, (trip_id, error) in errors.items()
        ]
        prediction_stream = prediction_log.after(
            create_local_df(spark, rows, PREDICTION_LOG)
        )
        trip_stream = inbox.after(make_trip_table(spark, *map(trip, trip_ids)))
        return jobs.track_prediction_error(prediction_stream, trip_stream, output)

    run_job({1: ("a", 0.1), 2: ("b", 0.2), 3: ("never", 5.0)}, "a", "c")
    _delete_last_commit(output)
    (row,) = run_job({1: ("a", 0.1), 4: ("c", -0.6)}, "a", "b").collect()
    assert row[:3] == ("m", date(2016, 3, 7), 3)
    assert (row.bias, row.rmse) == pytest.approx((-0.1, math.sqrt(0.41 / 3)))


def test_incremental_ridge_refresh_matches_full_batch_fit(trips, inbox, output):
    _, initial_count = jobs.refresh_ridge(inbox.after(trips.limit(500)), output)
    _delete_last_commit(output)
    model, total_count = jobs.refresh_ridge(inbox.after(trips), output)
    examples_df = labelled_examples(trips)
    assert 0 < initial_count < total_count == examples_df.count()
    expected = DurationModel("ridge").fit(examples_df).regressor
    assert model.regressor.coefficients == pytest.approx(
        expected.coefficients, abs=1e-9
    )
    assert DurationModel.load(output.child("models/0")).regressor != model.regressor
