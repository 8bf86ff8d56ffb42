"""Ingestion of provider CSV trip files, which may be malformed or use any column order.

Spark's CSV reader applies one schema to all files and cannot report why a line is invalid. Files
are therefore read as numbered lines with the ``schema.TRIP_FILE_LINES`` schema, and each line is
parsed against its own file's header.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

from curbtime.functions.logic import (
    all_of,
    any_of,
    first_match,
    null_to_false,
    is_finite,
)
from curbtime.operators.frames import create_local_df, alias_columns
from curbtime.operators.joins import lookup_join
from curbtime.schema import COORDINATES, PICKUP_TIME, TRIP_FILE_LINES, TRIPS
from curbtime.sources.outputs import OutputFolder
from curbtime.sources.storage import checkpoint_table, materialize_table

REQUIRED_COLUMNS = ("id", PICKUP_TIME, *COORDINATES)
ACCEPTED = "accepted"
VALIDATION_STATUSES = (
    "bad_header",
    "bad_field_count",
    "missing_id",
    "bad_value",
    ACCEPTED,
)
LINES_PER_PART = 1_000_000

# The format a raw value must match for each data type.
TYPE_PATTERNS = {
    IntegerType(): r"\A-?[0-9]+\z",
    LongType(): r"\A-?[0-9]+\z",
    DoubleType(): r"\A-?[0-9]+(\.[0-9]+)?\z",
    TimestampNTZType(): r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}

# Matches a quoted field (quotes escaped by doubling) or a field that does not start with a quote.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'


def split_fields(line: Column) -> Column:
    """Split a CSV record into fields, returning null if its quoting is malformed."""
    terminated = F.concat(line, F.lit(","))

    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    is_well_formed = terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z")
    fields = F.transform(
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),"), 1), unquote
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(is_well_formed, fields)


def _cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is empty, malformed or out of range."""
    if data_type not in TYPE_PATTERNS:
        return F.when(text != "", text)
    value = text.try_cast(data_type)
    is_valid = text.rlike(TYPE_PATTERNS[data_type])
    return F.when(
        is_valid & is_finite(value) if data_type == DoubleType() else is_valid, value
    )


def _split_records(lines: DataFrame) -> DataFrame:
    """Drop empty lines, strip a trailing carriage return and add a ``fields`` column."""
    text = F.col("line_text")
    trimmed = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return (
        lines.where(~text.isin("", "\r"))
        .withColumn("line_text", trimmed)
        .withColumn("fields", split_fields(text))
    )


def _layouts(lines: DataFrame) -> DataFrame:
    """Return each valid header's field count (``width``) and trip column indices (``places``)."""
    header = F.col("fields")
    indices = [(F.array_position(header, name) - 1).cast("int") for name in TRIPS.names]
    return (
        _split_records(lines.where(F.col("line_no") == 1))
        .where(all_of(F.array_contains(header, name) for name in REQUIRED_COLUMNS))
        .select(
            "file_name",
            F.array_size(header).alias("width"),
            F.array(*indices).alias("places"),
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed trip columns and a validation status.

    ``verdict`` holds the first failed check, or ``accepted``. Columns are matched by exact header
    name: unknown columns are ignored and missing ones are null. Values are not trimmed, and any
    parseable value is accepted, even if implausible.
    """
    records = _split_records(lines.where(F.col("line_no") > 1))
    raw_cols = {
        f"{name}_text": F.get("fields", F.get("places", i))
        for i, name in enumerate(TRIPS.names)
    }
    typed_cols = {
        field.name: _cast_field(F.col(f"{field.name}_text"), field.dataType)
        for field in TRIPS
    }
    cast_failures = (
        (F.col(f"{name}_text") != "") & F.col(name).isNull() for name in TRIPS.names
    )
    rejection_rules = {
        "bad_header": F.col("width").isNull(),
        "bad_field_count": ~null_to_false(F.array_size("fields") == F.col("width")),
        "missing_id": F.col("id").isNull(),
        "bad_value": any_of(cast_failures),
    }
    return (
        lookup_join(records, checkpoint_table(_layouts(lines)), ["file_name"])
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .select(
            *lines.columns,
            first_match(rejection_rules.items(), ACCEPTED).alias("verdict"),
            *typed_cols,
        )
    )


def rejected_files(lines: DataFrame) -> DataFrame:
    """Return files without a valid header, with a ``reason`` listing the missing columns."""
    headers = _split_records(lines.where(F.col("line_no") == 1)).select(
        "file_name", "fields"
    )
    header_fields = F.coalesce("fields", F.array().cast("array<string>"))
    missing_cols = F.array_except(F.lit(list(REQUIRED_COLUMNS)), header_fields)
    reason = F.concat(F.lit("the header lacks "), F.array_join(missing_cols, ", "))
    files = lines.select("file_name").distinct().join(headers, "file_name", "left")
    return files.where(F.array_size(missing_cols) > 0).select(
        "file_name", reason.alias("reason")
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's data lines, in total and by validation status (zeros if it has none)."""
    status = F.col("verdict")
    counts = {name: F.count_if(status == name) for name in VALIDATION_STATUSES}
    return (
        parse_lines(lines)
        .select("file_name", status)
        .unionByName(lines.select("file_name"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(F.count(status).alias("data_lines"), *alias_columns(counts))
    )


def restore_files(
    lines: DataFrame, output: OutputFolder, lines_per_part: int = LINES_PER_PART
) -> None:
    """Rebuild the source files from archived lines, overwriting any previous output.

    Each file is partitioned as ``files/file_name=<name>/part=<n>/`` so that large files are written
    in parallel; concatenating the parts in order gives the full text. Null lines are written as
    empty lines. So is a missing first line, so that a data line is never read as the header.
    """
    numbered = lines.where(F.col("line_no") >= 1).select(
        "file_name", "line_no", "line_text"
    )
    headerless = (
        numbered.groupBy("file_name")
        .agg(F.min("line_no").alias("first"))
        .where("first > 1")
    )
    blank_headers = headerless.select("file_name", F.lit(1).alias("line_no"))
    (
        numbered.unionByName(blank_headers, allowMissingColumns=True)
        .withColumn("part", F.floor((F.col("line_no") - 1) / lines_per_part))
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .select("file_name", "part", F.coalesce("line_text", F.lit("")).alias("value"))
        .write.partitionBy("file_name", "part")
        .options(lineSep="\n", partitionOverwriteMode="static")
        .mode("overwrite")
        .text(output.path("files"))
    )


def read_restored_files(output: OutputFolder) -> DataFrame:
    """Read the output of ``restore_files`` as numbered lines."""
    spark, path = output.spark, output.path("files")
    if spark.read.text(path).isEmpty():
        return create_local_df(spark, [], TRIP_FILE_LINES)
    reader = spark.read.schema("value string, file_name string, part bigint")
    return _add_line_numbers(
        reader.text(path, lineSep="\n"), F.col("file_name"), F.col("part")
    )


@dataclass(frozen=True)
class ArchiveSource:
    """Delivered files archived as a table of lines."""

    table: DataFrame

    def files(self) -> DataFrame:
        """List each file's ``file_name``, ``delivered_at`` and ``bytes``."""
        return self.table.groupBy("file_name").agg(
            F.max("delivered_at").alias("delivered_at"),
            F.zeroifnull(F.sum(F.octet_length("line_text"))).alias("bytes"),
        )

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Return the numbered lines joined to ``files``, a materialized file listing."""
        return lookup_join(
            self.table, files.drop("delivered_at"), ["file_name"], "inner"
        )


@dataclass(frozen=True)
class LandingFolder:
    """Delivered files in a landing folder, using modification time as the delivery time."""

    spark: SparkSession
    path: str

    def files(self) -> DataFrame:
        """List each file's ``file_name``, ``delivered_at`` and ``bytes`` without opening it."""
        return self.spark.read.load(self.path, "binaryFile").select(
            _get_input_file_name().alias("file_name"),
            _get_file_modification_time().alias("delivered_at"),
            F.col("length").alias("bytes"),
        )

    def lines(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read numbered lines from the named files (default: all). Other files are not opened."""
        return self._lines_where(
            F.lit(True) if names is None else _get_input_file_name().isin(list(names))
        )

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Return the numbered lines joined to ``files``, a materialized file listing.

        Files older than the oldest listed file are pruned from the scan.
        """
        (min_delivered_at,) = files.agg(F.min("delivered_at").cast("string")).first()
        recent_lines = self._lines_where(
            _get_file_modification_time()
            >= F.lit(min_delivered_at).cast("timestamp_ntz")
        )
        return ArchiveSource(recent_lines).lines_of(files)

    def _lines_where(self, predicate: Column) -> DataFrame:
        raw_lines = self.spark.read.text(self.path, lineSep="\n").where(predicate)
        return _add_line_numbers(raw_lines, _get_input_file_name(), F.lit(0))


def _get_input_file_name() -> Column:
    """Return the decoded input file name. Spark URI-encodes it, so + is literal, not a space."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def _get_file_modification_time() -> Column:
    """Return the input file's modification time as a ``timestamp_ntz`` in UTC."""
    millis = F.unix_millis("_metadata.file_modification_time")
    return F.timestamp_add(
        "MILLISECOND", millis, F.lit("1970-01-01").cast("timestamp_ntz")
    )


def _add_line_numbers(
    raw_lines: DataFrame, file_name: Column, part: Column
) -> DataFrame:
    """Assign per-file line numbers across input splits without shuffling the lines.

    Each task reads its file block in order, so a line's number is its position in the block plus
    the line count of the preceding blocks. Positions are materialized first so that both sides of
    the join see the same values.
    """
    block_keys = ["file_name", "part", "block_start"]
    lines = materialize_table(
        raw_lines.select(
            F.coalesce(file_name, F.lit("")).alias("file_name"),
            part.alias("part"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("position"),
            _get_file_modification_time().alias("delivered_at"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("part", "block_start")
    offsets = (
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("size"), F.max("position").alias("last"))
        .select(
            *block_keys,
            (F.sum("size").over(cumulative_window) - F.col("last")).alias("shift"),
        )
    )
    return (
        lookup_join(lines, checkpoint_table(offsets), block_keys)
        .withColumn("line_no", F.col("position") + F.col("shift"))
        .select(*TRIP_FILE_LINES.names)
    )
