"""DuckDB reference SQL for the queries in ``cleaning``."""

from curbtime.queries.common_sql import (
    CLEAN,
    COMPLETE,
    COORDINATE_NAMES,
    IN_CITY,
    IN_METRO,
    MEASURE_NAMES,
    NUMBER_NAMES,
    DEDUPLICATED,
    DEDUPLICATED_UNLABELLED,
    RAW,
    TRIP_KM,
    TRIP_TYPES,
    UNLABELLED_NAMES,
    VALID,
    VALID_UNLABELLED,
    unpivot_sql,
    expand_template,
)

CLEAN_TRIPS = f"SELECT * FROM {CLEAN}"

VALID_TRIPS = f"SELECT * FROM {VALID}"

CLEANING_FUNNEL = f"""
WITH single AS {DEDUPLICATED},
complete AS (SELECT * FROM single WHERE {COMPLETE}),
boxed AS (SELECT * FROM complete WHERE {IN_CITY}),
timed AS (SELECT * FROM boxed WHERE trip_duration BETWEEN 60 AND 10800),
steps(step_no, step, rows_left) AS (
    SELECT 0, 'all', count(*) FROM trips
    UNION ALL SELECT 1, 'duplicates', count(*) FROM single
    UNION ALL SELECT 2, 'nulls', count(*) FROM complete
    UNION ALL SELECT 3, 'box', count(*) FROM boxed
    UNION ALL SELECT 4, 'duration', count(*) FROM timed
    UNION ALL SELECT 5, 'passengers', count(*) FROM timed WHERE passenger_count BETWEEN 1 AND 6
)
SELECT step_no, step, lag(rows_left) OVER (ORDER BY step_no) - rows_left AS rows_removed,
    rows_left, 100e0 * rows_left / nullif(max(rows_left) OVER (), 0) AS retained_pct
FROM steps QUALIFY rows_removed IS NOT NULL"""


def _validation_report_sql(
    dataset: str, table: str, deduplicated_sql: str, duration_column: str | None
) -> str:
    return f"""
    SELECT '{dataset}' AS dataset, (SELECT count(*) FROM {table}) AS initial_rows,
        (SELECT count(*) FROM {table}) - count(*) AS duplicates,
        count(*) FILTER (fault = 1) AS missing_values,
        count(*) FILTER (fault = 2) AS invalid_coordinates,
        {"count(*) FILTER (fault = 3)" if duration_column else "NULL"} AS invalid_duration,
        count(*) FILTER (fault IS NULL) AS final_rows
    FROM (
        SELECT CASE
            WHEN pickup_datetime IS NULL OR {expand_template("@ IS NULL", COORDINATE_NAMES, " OR ")} THEN 1
            WHEN NOT ({IN_METRO}) THEN 2
            WHEN {duration_column or "NULL"} NOT BETWEEN 60 AND 10800 THEN 3 END AS fault
        FROM {deduplicated_sql})"""


VALIDATION_REPORT = f"""
SELECT *, final_rows / nullif(initial_rows, 0) AS retention_rate,
    100 * retention_rate AS data_quality_score
FROM ({_validation_report_sql("train", "trips", DEDUPLICATED, "trip_duration")}
    UNION ALL {_validation_report_sql("test", "unlabelled_trips", DEDUPLICATED_UNLABELLED, None)})"""

PLAUSIBILITY_FILTER = f"""
SELECT id, trip_duration, {TRIP_KM} AS distance_km, 3600 * distance_km / trip_duration AS speed_kmh
FROM {CLEAN} WHERE distance_km BETWEEN 0.1 AND 100 AND speed_kmh BETWEEN 1 AND 100"""

_QUARTILES = "quantile_cont(@::DOUBLE, [0.25, 0.5, 0.75]) AS @_q"
_WITHIN_IQR_BOUNDS = """coalesce(@ BETWEEN @_q[1] - 3 * (@_q[3] - @_q[1])
    AND @_q[3] + 3 * (@_q[3] - @_q[1]), true)"""


def _iqr_filter_sql(table: str) -> str:
    return f"""
    SELECT t.* FROM {table} t, (SELECT {expand_template(_QUARTILES, MEASURE_NAMES)} FROM {table})
    WHERE {expand_template(_WITHIN_IQR_BOUNDS, MEASURE_NAMES, " AND ")}"""


REMOVE_OUTLIERS_IQR = _iqr_filter_sql(RAW)

REMOVE_OUTLIERS_ZSCORE = f"""
SELECT t.* FROM {RAW} t,
    (SELECT {expand_template("avg(@) AS @_mean, stddev_samp(@) AS @_std", MEASURE_NAMES)} FROM {RAW})
WHERE {expand_template("coalesce(abs(@ - @_mean) / nullif(@_std, 0) <= 3, true)", MEASURE_NAMES, " AND ")}"""


def _impute_sql(source_sql: str, column_names, statistic: str) -> str:
    statistic_template = (
        f"coalesce(@::DOUBLE, (SELECT {statistic}(@::DOUBLE) FROM gappy)) AS @"
    )
    mode_template = """coalesce(@, (SELECT @ FROM gappy WHERE @ IS NOT NULL
        GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)) AS @"""
    select_exprs = (
        expand_template(
            statistic_template if name in NUMBER_NAMES else mode_template, [name]
        )
        for name in column_names
    )
    return f"WITH gappy AS ({source_sql}) SELECT {', '.join(select_exprs)} FROM gappy"


IMPUTE_MISSING_VALUES = _impute_sql(RAW, TRIP_TYPES, "avg")

PREPROCESS_TRAINING_TRIPS = _impute_sql(_iqr_filter_sql(VALID), TRIP_TYPES, "median")

PREPROCESS_UNLABELLED_TRIPS = _impute_sql(VALID_UNLABELLED, UNLABELLED_NAMES, "median")

_NARROW_INTEGER_EXPR = """CASE WHEN min(@) < -2147483648 OR max(@) > 2147483647 THEN 'bigint'
    WHEN min(@) < -32768 OR max(@) > 32767 THEN 'int'
    WHEN min(@) < -128 OR max(@) > 127 THEN 'smallint' ELSE 'tinyint' END, false"""
_NARROW_TYPE_EXPRS = {
    "int": _NARROW_INTEGER_EXPR,
    "bigint": _NARROW_INTEGER_EXPR,
    "double": "if(max(abs(@::FLOAT::DOUBLE - @)) > 0.0005, 'double', 'float'), false",
    "string": "'string', 2 * count(DISTINCT @) < count(*)",
    "timestamp_ntz": "'timestamp_ntz', count(*) < 0",
}
_TYPE_REPORT_ROWS = " UNION ALL ".join(
    expand_template(
        f"SELECT '@', '{dtype}', {_NARROW_TYPE_EXPRS[dtype]} FROM raw", [name]
    )
    for name, dtype in TRIP_TYPES.items()
)
NARROW_COLUMN_TYPES = f"""
WITH raw AS {RAW}
SELECT * FROM ({_TYPE_REPORT_ROWS}) report(column_name, source_type, narrow_type, is_category)"""

_SCALED_COLUMNS = MEASURE_NAMES[:-1]
SCALE_ROBUST = f"""
SELECT id, {expand_template("(@ - @_q[2]) / coalesce(nullif(@_q[3] - @_q[1], 0), 1) AS @", _SCALED_COLUMNS)}
FROM {DEDUPLICATED_UNLABELLED}, (SELECT {expand_template(_QUARTILES, _SCALED_COLUMNS)} FROM {VALID})"""

SCALE_STANDARD = f"""
SELECT id, {expand_template("(@ - @_mean) / coalesce(nullif(@_std, 0), 1) AS @", MEASURE_NAMES)}
FROM {VALID},
    (SELECT {expand_template("favg(@) AS @_mean, stddev_pop(@) AS @_std", MEASURE_NAMES)} FROM {VALID})"""

SCALER_STATISTICS = f"""
WITH valid AS {VALID}
SELECT scaler_type, column_name, if(scaler_type = 'robust', median(x), avg(x)) AS center,
    CASE WHEN count(x) > 0 THEN coalesce(nullif(if(scaler_type = 'robust',
        quantile_cont(x, 0.75) - quantile_cont(x, 0.25), stddev_pop(x)), 0), 1) END AS spread,
    avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, max(x) AS max_value
FROM {unpivot_sql("valid", MEASURE_NAMES)}, (VALUES ('robust'), ('standard')) kinds(scaler_type)
GROUP BY scaler_type, column_name"""
