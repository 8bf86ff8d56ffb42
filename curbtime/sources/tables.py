"""Readers and writers for Parquet and CSV tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from curbtime.operators.frames import columns_of_type, nan_to_null, present_columns
from curbtime.schema import PICKUP_TIME, TABLES

FORMATS = ("parquet", "csv")

# Files have a header row, and quotes inside quoted fields are escaped by doubling.
_CSV_DIALECT = {"header": True, "escape": '"'}
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "enforceSchema": False,
    "mode": "FAILFAST",
    # Match Python's representation; "NaN" is still recognized regardless of this option.
    "nanValue": "nan",
    # The default is the NUL character, which the parser would then drop from quoted text.
    "charToEscapeQuoteEscaping": '"',
}
# Set lineSep explicitly, since auto-detection would normalize line breaks inside quoted fields.
_CSV_MULTILINE_OPTIONS = {"multiLine": True, "lineSep": "\n"}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table listed in ``schema.TABLES`` using its stored schema."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(TABLES)}")
    return spark.read.parquet(get_table_path(data_dir, name))


def infer_format(path: str) -> str:
    """Return ``csv`` if the path ends in ``.csv`` or ``.csv.gz``, otherwise ``parquet``."""
    return (
        "csv" if path.rstrip("/").lower().endswith((".csv", ".csv.gz")) else "parquet"
    )


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
    *,
    columns: Sequence[str] | None = None,
    types: Mapping[str, DataType] | None = None,
    limit: int | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header into one DataFrame; a malformed value fails the job.

    Args:
        paths: Files, folders or glob patterns. Their rows are concatenated.
        schema: Expected schema, whose columns must match the header in order. If omitted, types
            are inferred in an extra pass and pickup and dropoff times are timezone-naive.
        columns: Columns to select. Other columns are not parsed.
        types: Per-column overrides for the schema's data types.
        limit: Maximum number of rows to return.
        multiline: Allow line breaks inside quoted fields. Requires LF line endings and makes
            files non-splittable, which suits the output of ``write_table``.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    options = (
        _CSV_READ_OPTIONS | _CSV_MULTILINE_OPTIONS if multiline else _CSV_READ_OPTIONS
    )
    types = dict(types or {})
    if schema is None:
        inferred = spark.read.options(**options).csv(paths, inferSchema=True)
        timestamp_cols = present_columns(inferred, [PICKUP_TIME, "dropoff_datetime"])
        types = {
            name: TABLES["trips"][name].dataType for name in timestamp_cols
        } | types
        schema = inferred.schema
    else:
        # This validates only the first file's header; Spark checks the others as it reads them.
        header = spark.read.options(**options).csv(paths).columns
        if header != schema.names:
            raise ValueError(
                f"the header names {header}, but the schema has {schema.names}"
            )
    fields = [
        StructField(field.name, types.get(field.name, field.dataType))
        for field in schema
    ]
    df = nan_to_null(spark.read.options(**options).csv(paths, StructType(fields)))
    if columns is not None:
        df = df.select(*columns)
    return df if limit is None else df.limit(limit)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read a table, inferring the format from the path's extension."""
    if infer_format(path) == "csv":
        return read_csv(spark, path, schema, multiline=multiline)
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def write_table(
    df: DataFrame, path: str, file_format: str | None = None, *, replace: bool = False
) -> None:
    """Write a folder of Snappy Parquet or CSV files, inferring the format from the path by default.

    CSV cannot distinguish empty strings from nulls, so empty strings are written as null. Fails
    if the table already exists, unless ``replace`` is set.
    """
    file_format = file_format or infer_format(path)
    if file_format not in FORMATS:
        raise ValueError(f"unknown format {file_format!r}; expected one of {FORMATS}")
    mode = "overwrite" if replace else "errorifexists"
    if file_format == "parquet":
        df.write.parquet(path, mode=mode, compression="snappy")
        return
    string_cols = {
        name: F.nullif(F.col(name), F.lit(""))
        for name in columns_of_type(df, StringType)
    }
    df.withColumns(string_cols).write.options(**_CSV_WRITE_OPTIONS).mode(mode).csv(path)
