"""DuckDB reference SQL for the queries in ``files``."""

from curbtime.queries.common_sql import (
    COORDINATE_NAMES,
    RAW,
    RAW_UNLABELLED,
    TRIP_TYPES,
    UNLABELLED_NAMES,
    expand_template,
    flag,
)

_PARSE_EXPRS = {
    "string": "@_text",
    "int": "CASE WHEN regexp_full_match(@_text, '-?[0-9]+') THEN TRY_CAST(@_text AS INT) END",
    "bigint": "CASE WHEN regexp_full_match(@_text, '-?[0-9]+') THEN TRY_CAST(@_text AS BIGINT) END",
    "double": r"""CASE WHEN regexp_full_match(@_text, '-?[0-9]+(\.[0-9]+)?')
        AND isfinite(TRY_CAST(@_text AS DOUBLE)) THEN TRY_CAST(@_text AS DOUBLE) END""",
    "timestamp_ntz": """CASE
        WHEN strftime(try_strptime(@_text, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = @_text
        THEN try_strptime(@_text, '%Y-%m-%d %H:%M:%S') END""",
}
_TYPED_COLUMNS = ", ".join(
    expand_template(f"{_PARSE_EXPRS[dtype]} AS @", [name])
    for name, dtype in TRIP_TYPES.items()
)
_TRIP_COLUMNS = expand_template("@", TRIP_TYPES)
_CSV_FIELD_PATTERN = """("(?:[^"]|"")*"|[^",][^,]*|),"""

_PARSED_CTE = rf"""
WITH lines AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS record FROM trip_file_lines
), records AS (
    SELECT file_name, line_no, delivered_at,
        CASE WHEN regexp_full_match(record || ',', '(?:{_CSV_FIELD_PATTERN})*') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(record || ',', '{_CSV_FIELD_PATTERN}', 1)
        ] END AS fields
    FROM lines WHERE record <> ''
), headers AS (
    SELECT file_name, fields AS header FROM records
    WHERE line_no = 1
        AND list_has_all(fields, ['id', 'pickup_datetime', {expand_template("'@'", COORDINATE_NAMES)}])
), texts AS (
    SELECT *, {expand_template("nullif(fields[list_position(header, '@')], '') AS @_text", TRIP_TYPES)}
    FROM records LEFT JOIN headers USING (file_name) WHERE line_no > 1
), parsed AS (
    SELECT *, CASE
        WHEN header IS NULL THEN 'bad_header'
        WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_field_count'
        WHEN id IS NULL THEN 'missing_id'
        WHEN {expand_template("(@_text IS NOT NULL AND @ IS NULL)", TRIP_TYPES, " OR ")} THEN 'bad_value'
        ELSE 'accepted' END AS verdict
    FROM (SELECT *, {_TYPED_COLUMNS} FROM texts)
)"""

INGEST_TRIP_FILES = f"{_PARSED_CTE} SELECT file_name, {_TRIP_COLUMNS} FROM parsed WHERE verdict = 'accepted'"

_PARSE_STATUSES = (
    "bad_header",
    "bad_field_count",
    "missing_id",
    "bad_value",
    "accepted",
)
TRIP_FILE_AUDIT = f"""{_PARSED_CTE}
SELECT file_name, count(verdict) AS data_lines,
    {expand_template("count(*) FILTER (verdict = '@') AS @", _PARSE_STATUSES)}
FROM (SELECT DISTINCT file_name FROM trip_file_lines) LEFT JOIN parsed USING (file_name)
GROUP BY file_name"""

MERGE_TRIP_DELIVERIES = f"""{_PARSED_CTE}
SELECT {_TRIP_COLUMNS}, file_name FROM parsed WHERE verdict = 'accepted'
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1"""

_EMPTY_STRING_TO_NULL = expand_template(
    "nullif(@, '') AS @", ("id", "store_and_fwd_flag")
)


def _shape_report_sql(
    dataset: str,
    table: str,
    column_names,
    num_integer_columns: int,
    num_timestamp_columns: int,
) -> str:
    return f"""
    SELECT '{dataset}' AS dataset, count(*) AS row_count, {len(column_names)} AS column_count,
        {num_integer_columns} AS integer_columns, 4 AS float_columns, {num_timestamp_columns} AS timestamp_columns,
        2 AS text_columns, {expand_template(flag("count(@) < count(*)"), column_names, " + ")} AS columns_with_nulls,
        {expand_template("count(*) - count(@)", column_names, " + ")} AS null_cells
    FROM (SELECT * REPLACE ({_EMPTY_STRING_TO_NULL}) FROM {table})"""


LOAD_TRAIN_AND_TEST = f"""{_shape_report_sql("train", RAW, TRIP_TYPES, 3, 2)}
UNION ALL {_shape_report_sql("test", RAW_UNLABELLED, UNLABELLED_NAMES, 2, 1)}"""

TABLE_FORMAT_ROUNDTRIP = f"""
SELECT 'parquet' AS file_format, * FROM {RAW}
UNION ALL SELECT 'csv', * REPLACE ({_EMPTY_STRING_TO_NULL}) FROM {RAW}"""

APPLY_BATCH_FUNCTION = """
SELECT id, pickup_datetime, trip_duration / 60 AS trip_duration_min
FROM trips WHERE trip_duration > 0"""

FIRST_TRIPS_PREVIEW = (
    f"SELECT {expand_template('@', UNLABELLED_NAMES)} FROM {RAW} ORDER BY id LIMIT 2000"
)

COMBINE_TRIP_TABLES = f"""
SELECT 'train' AS dataset, * FROM {RAW}
UNION ALL BY NAME SELECT 'test' AS dataset, * FROM {RAW_UNLABELLED}"""
