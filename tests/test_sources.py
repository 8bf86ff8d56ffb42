"""Tests for table I/O, sidecar files, file ingestion and the upsert table."""

import os
from datetime import datetime
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from curbtime.operators.frames import create_local_df
from curbtime.plans.ingest import CurrentTrips, ingest
from curbtime.schema import TRIP_FILE_LINES, TRIPS, UNLABELLED_TRIPS
from curbtime.sources import deliveries, storage
from curbtime.sources.tables import read_csv, read_table, write_table
from curbtime.sources.upserts import UpsertTable
from tests.comparing import assert_same_rows
from tests.rows import HEADER, column, trip, make_trip_line, make_trip_table


def _write_lines(path, *lines: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def test_read_csv_applies_columns_types_and_limit(spark, tmp_path):
    paths = [
        _write_lines(tmp_path / f"{name}.csv", HEADER, make_trip_line(name))
        for name in "abc"
    ]
    assert_same_rows(
        read_csv(spark, paths, TRIPS), make_trip_table(spark, *map(trip, "abc"))
    )
    projected_df = read_csv(
        spark,
        paths,
        TRIPS,
        columns=["vendor_id"],
        types={"vendor_id": DoubleType()},
        limit=2,
    )
    assert (projected_df.dtypes, column(projected_df, "vendor_id")) == (
        [("vendor_id", "double")],
        [1, 1],
    )


def test_csv_schema_inference_preserves_wall_clock_times(spark, tmp_path):
    dst_gap_time = datetime(2016, 3, 13, 2, 30)
    path = _write_lines(
        tmp_path / "a.csv", HEADER, make_trip_line("a", pickup_datetime=dst_gap_time)
    )
    assert read_table(spark, path).first().asDict() == trip(
        "a", pickup_datetime=dst_gap_time
    )


def test_read_csv_converts_nan_to_null(spark, tmp_path):
    lines = (
        make_trip_line("a", pickup_latitude=null_value)
        for null_value in ("", "nan", "NaN")
    )
    path = _write_lines(tmp_path / "a.csv", HEADER, *lines)
    assert column(read_csv(spark, path, TRIPS), "pickup_latitude") == [None] * 3


def test_read_csv_rejects_mismatched_headers_and_malformed_values(spark, tmp_path):
    valid_path = _write_lines(tmp_path / "good.csv", HEADER, *[make_trip_line("a")] * 5)
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, valid_path, UNLABELLED_TRIPS)
    bad_header_path = _write_lines(
        tmp_path / "renamed.csv",
        HEADER.replace("vendor_id", "maker"),
        make_trip_line("b"),
    )
    with pytest.raises(Exception, match="header"):
        read_csv(spark, [valid_path, bad_header_path], TRIPS).collect()
    malformed_path = _write_lines(
        tmp_path / "garbled.csv", HEADER, make_trip_line("a", vendor_id="two")
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, malformed_path, TRIPS).collect()


def test_csv_round_trip_preserves_special_characters(spark, output):
    # Synthetic data: all short strings of characters that CSV treats specially.
    characters = 'a ,"\\#\t\r\n\0\ufeff\u2028'
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(characters, repeat=length)
    ]
    df = create_local_df(
        spark, [(text, text) for text in texts], "first string, last string"
    )
    assert_same_rows(output.table("texts.csv", df), df)


def test_write_table_overwrites_only_when_requested(spark, tmp_path):
    path = str(tmp_path / "numbers")
    write_table(spark.range(3), path)
    with pytest.raises(Exception, match="already exists"):
        write_table(spark.range(5), path)
    with pytest.raises(ValueError, match="unknown format"):
        write_table(spark.range(5), path, "xml", replace=True)
    write_table(spark.range(5), path, replace=True)
    assert all(".snappy." in name for name in read_table(spark, path).inputFiles())
    assert read_table(spark, path).count() == 5


def test_truncated_sidecar_file_is_treated_as_missing(spark, tmp_path):
    path = tmp_path / "note.json"
    assert storage.read_json(spark, str(path)) is None
    storage.write_json(spark, str(path), {"é": 0.1 + 0.2})
    assert storage.read_json(spark, str(path)) == {"é": 0.1 + 0.2}
    assert (
        storage.read_json(spark, _write_lines(tmp_path / "cut.json", '{"a": ')) is None
    )


def _make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub SparkSession with no checkpoint directory set on its context."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_checkpoint_dir_is_required_outside_local_mode():
    cluster_session = _make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert storage.new_shared_path(cluster_session, "test").startswith(
        "hdfs:///scratch/"
    )
    assert cluster_session.sparkContext.getCheckpointDir() == "hdfs:///scratch"
    assert os.path.isdir(storage.get_shared_folder(_make_stub_session("local[2]", {})))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(_make_stub_session("yarn", {}))


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b c+d%.csv"):
        _write_lines(
            tmp_path / "landing" / name, *(f"{name}:{n}" for n in range(1, 2001))
        )
    source = deliveries.LandingFolder(spark, str(tmp_path / "landing"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    try:
        lines = source.lines().collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 4000
    assert all(line.line_text == f"{line.file_name}:{line.line_no}" for line in lines)
    listed_files = source.files().drop("bytes").collect()
    assert {(line.file_name, line.delivered_at) for line in lines} == set(listed_files)


def test_landing_source_reads_only_requested_files(spark, tmp_path):
    _write_lines(tmp_path / "landing" / "new one.csv", HEADER)
    # Deliberately invalid gzip file: reading it would fail because it is not compressed.
    _write_lines(tmp_path / "landing" / "old.csv.gz", HEADER)
    source = deliveries.LandingFolder(spark, str(tmp_path / "landing"))
    assert source.files().count() == 2
    assert column(source.lines(["new one.csv"]), "line_text") == [HEADER]
    os.utime(tmp_path / "landing" / "old.csv.gz", (0, 0))
    new_files_df = source.files().where("file_name = 'new one.csv'")
    assert column(source.lines_of(new_files_df), "line_text") == [HEADER]


def _make_delivery(file_name: str, day: int, *lines: str) -> list[tuple]:
    return [
        (file_name, line_no, datetime(2016, 4, day), text)
        for line_no, text in enumerate(lines, start=1)
    ]


def test_large_file_is_restored_as_multiple_part_files(spark, output):
    lines_df = create_local_df(
        spark, _make_delivery("big.csv", 1, *map(str, range(120))), TRIP_FILE_LINES
    )
    deliveries.restore_files(lines_df, output, lines_per_part=10)
    assert len(os.listdir(output.path("files/file_name=big.csv"))) == 12
    restored_df = deliveries.read_restored_files(output)
    assert_same_rows(restored_df.drop("delivered_at"), lines_df.drop("delivered_at"))


def test_ingest_quarantines_with_reasons_and_overwrites_output(spark, output):
    # The malformed lines are synthetic test data.
    long_quoted_field = '"' + 'x""' * 20_000 + '"'
    rows = _make_delivery(
        "headless.csv", 1, "id,pickup_datetime", "a,b"
    ) + _make_delivery(
        "mixed.csv",
        1,
        HEADER,
        make_trip_line("a", store_and_fwd_flag=long_quoted_field),
        "a,b",
        make_trip_line(""),
        make_trip_line("c", passenger_count="two"),
    )
    for _ in range(2):
        assert column(
            ingest(create_local_df(spark, rows, TRIP_FILE_LINES), output), "id"
        ) == ["a"]
    quarantine_df = read_table(spark, output.path("quarantine")).orderBy(
        "file_name", "line_no"
    )
    assert column(quarantine_df, "reason") == list(deliveries.VALIDATION_STATUSES[:4])
    (rejected,) = read_table(spark, output.path("rejected_files")).collect()
    assert (
        rejected.file_name == "headless.csv" and "pickup_longitude" in rejected.reason
    )


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def _crash_on_version_write(monkeypatch) -> None:
    """Make the next upsert fail while writing its version file, after its rows are written."""

    def fail_mid_write(spark, path, content):
        monkeypatch.undo()
        storage.invalidate_json(spark, path)
        raise SimulatedCrash

    monkeypatch.setattr(storage, "write_json", fail_mid_write)


@pytest.mark.parametrize(
    "pending_share", [0, 10], ids=["merged at once", "merged on read"]
)
def test_upsert_is_idempotent_after_partial_failure(
    spark, output, monkeypatch, pending_share
):
    schema = StructType.fromDDL("key int, total bigint")
    total = F.sum("total").alias("total")
    table = UpsertTable(
        output, schema, lambda df: df.groupBy("key").agg(total), pending_share
    )
    assert table.read().count() == 0
    table.upsert(create_local_df(spark, [(1, 10), (2, 20)], schema), 0)
    table.upsert(create_local_df(spark, [], schema), 1)
    initial_files = set(table.read().inputFiles())

    updates_df = create_local_df(spark, [(1, 1), (3, 3)], schema)
    _crash_on_version_write(monkeypatch)
    with pytest.raises(SimulatedCrash):
        table.upsert(updates_df, 2)
    assert dict(table.read().collect()) == {1: 10, 2: 20}
    for _ in range(2):
        table.upsert(updates_df, 2)
    assert dict(table.read().collect()) == {1: 11, 2: 20, 3: 3}
    assert (initial_files <= set(table.read().inputFiles())) == (pending_share > 0)
    with pytest.raises(ValueError, match="expected batch 3"):
        table.upsert(updates_df, 4)


def test_current_trips_resumes_after_crash_and_keeps_latest_records(
    spark, output, monkeypatch
):
    def make_archive(*files):
        rows = [row for file in files for row in file]
        return deliveries.ArchiveSource(create_local_df(spark, rows, TRIP_FILE_LINES))

    early_file = _make_delivery(
        "z.csv", 1, HEADER, make_trip_line("a", trip_duration=1), make_trip_line("b")
    )
    late_file = _make_delivery(
        "m.csv", 9, HEADER, make_trip_line("a"), make_trip_line("a", trip_duration="")
    )
    redelivered_file = _make_delivery(
        "z.csv", 20, HEADER, make_trip_line("b", trip_duration=2)
    )

    _crash_on_version_write(monkeypatch)
    with pytest.raises(SimulatedCrash):
        CurrentTrips(output).load(make_archive(late_file))
    current_trips = CurrentTrips(output)
    with pytest.raises(ValueError, match="needs m.csv"):
        current_trips.load(make_archive(early_file))
    assert current_trips.load(make_archive(early_file, late_file)) == 2
    assert current_trips.load(make_archive(early_file, late_file)) == 0
    assert dict(current_trips.read().select("id", "trip_duration").collect()) == {
        "a": None,
        "b": 600,
    }
    assert current_trips.load(make_archive(redelivered_file)) == 1
    assert sorted(current_trips.read().select("id", "trip_duration").collect()) == [
        ("a", None),
        ("b", 2),
    ]


def test_archive_scan_count_is_independent_of_batch_count(spark, output):
    files = [
        _make_delivery(f"{day}.csv", day, HEADER, make_trip_line(str(day)))
        for day in range(1, 6)
    ]
    lines_df = create_local_df(
        spark, [row for file in files for row in file], TRIP_FILE_LINES
    )
    lines_read = spark.sparkContext.accumulator(0)

    def count_lines(record_batches):
        for batch in record_batches:
            lines_read.add(len(batch))
            yield batch

    archive = deliveries.ArchiveSource(
        lines_df.mapInArrow(count_lines, TRIP_FILE_LINES)
    )
    for bytes_per_batch, num_batches in ((10**6, 1), (100, 5)):
        current_trips, lines_read.value = (
            CurrentTrips(output.child(str(num_batches))),
            0,
        )
        assert (
            current_trips.load(archive, bytes_per_batch=bytes_per_batch) == num_batches
        )
        assert (lines_read.value, current_trips.read().count()) == (
            2 * lines_df.count(),
            5,
        )
