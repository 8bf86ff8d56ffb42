"""DuckDB reference SQL for the exact (non-approximate) queries in ``profiling``."""

from curbtime.queries.common_sql import (
    AT_NIGHT,
    CLEAN,
    CLEAN_UNLABELLED,
    DISTANCE_BAND,
    HOUR,
    IN_CITY,
    IN_CORE_RUSH,
    IN_RUSH,
    MEASURE_NAMES,
    NUMBER_NAMES,
    ON_WEEKEND,
    RAW,
    TRAINING_FORMULAS,
    TRIP_KM,
    TRIP_TYPES,
    VALID,
    WEEKDAY,
    unpivot_sql,
    expand_template,
    flag,
    select_list,
)

EXPLORE_TRIPS = f"""
SELECT count(*) AS train_rows, (SELECT count(*) FROM unlabelled_trips) AS test_rows,
    11 * count(*) AS total_cells, {expand_template("count(*) - count(@)", TRIP_TYPES, " + ")} AS null_cells,
    count(*) FILTER ({IN_CITY}) AS rows_in_box, train_rows - rows_in_box AS rows_outside_box,
    100 - 100e0 * null_cells / nullif(total_cells, 0) AS completeness,
    100e0 * rows_in_box / nullif(train_rows, 0) AS validity, 100e0 AS consistency,
    (completeness + validity + consistency) / 3 AS overall
FROM {RAW}"""

_SUMMARY_AGGREGATES = """count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3, max(x) AS max_value"""

# Center the values first: DuckDB's skewness and kurtosis lose precision on values far from 0.
_CENTERED = "x - avg(x) OVER (PARTITION BY column_name) AS centered"

SUMMARY_STATISTICS = f"""
WITH raw AS {RAW}
SELECT column_name, {_SUMMARY_AGGREGATES}, count(*) - count(x) AS missing,
    round_even(10000e0 * missing / count(*), 0) / 100 AS missing_pct,
    count(DISTINCT x) AS unique_count,
    CASE WHEN count(x) >= 3 THEN if(min(x) = max(x), 0, skewness(centered)) END AS skewness,
    CASE WHEN count(x) >= 4 THEN if(min(x) = max(x), 0, kurtosis(centered)) END AS kurtosis
FROM (SELECT *, {_CENTERED} FROM {unpivot_sql("raw", NUMBER_NAMES)}) GROUP BY column_name"""

DURATION_SUMMARY = f"""
SELECT unit, {_SUMMARY_AGGREGATES}
FROM (
    SELECT unit, trip_duration / size AS x
    FROM trips, (VALUES ('seconds', 1), ('minutes', 60), ('hours', 3600)) units(unit, size))
GROUP BY unit"""

_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type, count({name}) AS non_null_count,
        count(*) - count({name}) AS null_count,
        round_even(10000e0 * null_count / count(*), 0) / 100 AS null_pct,
        count(DISTINCT {name}) AS unique_count
    FROM raw"""
    for name, data_type in TRIP_TYPES.items()
)
COLUMN_COUNTS = f"""
WITH raw AS {RAW}
SELECT * EXCLUDE (unique_count),
    row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS null_rank, unique_count
FROM ({_COUNTS})"""

NULL_REPORT = f"SELECT * EXCLUDE (data_type, unique_count) FROM ({COLUMN_COUNTS})"

OUTLIER_BOX_REPORT = f"""
WITH raw AS {RAW}, cells AS {unpivot_sql("raw", MEASURE_NAMES)},
boxes AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3, q3 - q1 AS iqr,
        q1 - 1.5 * iqr AS lower_bound, q3 + 1.5 * iqr AS upper_bound
    FROM cells GROUP BY column_name
)
SELECT boxes.*, min(x) FILTER (x >= lower_bound) AS whisker_low,
    max(x) FILTER (x <= upper_bound) AS whisker_high,
    count(*) FILTER (x < lower_bound OR x > upper_bound) AS outlier_count,
    CASE WHEN count(x) > 0 THEN 100e0 * outlier_count / count(*) END AS outlier_pct
FROM boxes JOIN cells USING (column_name)
GROUP BY boxes.column_name, q1, median, q3, iqr, lower_bound, upper_bound"""

DURATION_HISTOGRAMS = f"""
WITH durations AS (
    SELECT 'raw' AS dataset, trip_duration AS seconds FROM trips
    UNION ALL SELECT 'clean', trip_duration FROM {CLEAN}
), points AS (
    SELECT *, 'minutes' AS axis, seconds / 60 AS x FROM durations WHERE seconds IS NOT NULL
    UNION ALL SELECT *, 'log', ln(1 + seconds) FROM durations WHERE seconds >= 0
), extents AS (
    SELECT dataset, axis, min(seconds) AS shortest, max(seconds) AS longest,
        min(x) - if(shortest = longest, 0.5, 0) AS low,
        max(x) + if(shortest = longest, 0.5, 0) AS high
    FROM points GROUP BY dataset, axis
), binned AS (
    SELECT dataset, axis, least(99, CASE WHEN shortest = longest THEN 50
        WHEN axis = 'minutes' THEN 100 * (seconds - shortest) // (longest - shortest)
        ELSE floor(round(100 * (x - low) / (high - low), 10)) END)::INT AS bin_no, x
    FROM points JOIN extents USING (dataset, axis)
)
SELECT dataset, axis, bin_no, low + (high - low) * bin_no / 100 AS lower_edge,
    low + (high - low) * (bin_no + 1) / 100 AS upper_edge, count(x) AS trips
FROM (SELECT *, unnest(range(100))::INT AS bin_no FROM extents)
LEFT JOIN binned USING (dataset, axis, bin_no) GROUP BY ALL"""

COLUMN_HISTOGRAMS = f"""
WITH points AS (
    FROM ({expand_template("SELECT '@' column_name, @::DOUBLE x FROM trips", NUMBER_NAMES, " UNION ALL ")})
    WHERE isfinite(x)
), extents AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS low,
        max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM points GROUP BY column_name
), binned AS (
    SELECT column_name, least(49, floor(round(50 * (x - low) / (high - low), 10)))::INT AS bin_no, x
    FROM points JOIN extents USING (column_name)
)
SELECT column_name, bin_no, low + (high - low) * bin_no / 50 AS lower_edge,
    low + (high - low) * (bin_no + 1) / 50 AS upper_edge, count(x) AS value_count
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM extents)
LEFT JOIN binned USING (column_name, bin_no) GROUP BY ALL"""

DURATION_DENSITY = f"""
WITH durations AS (SELECT trip_duration::DOUBLE AS x FROM {CLEAN}),
shape AS (
    SELECT min(x) AS low, max(x) - min(x) AS span, stddev_samp(x) * pow(count(*), -0.2) AS width
    FROM durations HAVING span > 0
), grid AS (
    SELECT point_no::INT AS point_no, low - span / 2 + 2 * span * point_no / 999 AS seconds, width
    FROM shape, range(1000) AS points(point_no)
)
SELECT point_no, seconds,
    avg(exp(-pow((seconds - x) / width, 2) / 2) / (width * sqrt(2 * pi()))) AS density
FROM grid, durations GROUP BY ALL"""

TARGET_TRANSFORM_COMPARE = f"""
WITH targets AS (SELECT *, ln(1 + trip_duration) AS log_trip_duration FROM {CLEAN})
SELECT column_name AS target, count(*) AS trips, avg(x) AS mean, stddev_samp(x) AS std,
    skewness(centered) AS skewness
FROM (SELECT *, {_CENTERED} FROM {unpivot_sql("targets", ("trip_duration", "log_trip_duration"))})
GROUP BY column_name"""

CORRELATION_MATRIX = f"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, {expand_template("@::DOUBLE AS @", NUMBER_NAMES)},
        {HOUR}::DOUBLE AS "hour", {WEEKDAY}::DOUBLE AS day_of_week
    FROM {RAW}
), cells AS (
    FROM numbered UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS pair_count,
    if(isnan(corr(a.x, b.x)), NULL, corr(a.x, b.x)) AS correlation
FROM cells a JOIN cells b USING (row_no) GROUP BY ALL"""

TARGET_CORRELATIONS = f"""
SELECT column_a AS feature, correlation,
    CASE WHEN abs(correlation) > 0.5 THEN 'strong' WHEN abs(correlation) > 0.3 THEN 'moderate'
        ELSE 'weak' END AS strength,
    if(correlation > 0, 'positive', 'negative') AS direction,
    row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, column_a)::INT AS feature_rank
FROM ({CORRELATION_MATRIX}) WHERE column_b = 'trip_duration' AND column_a <> column_b"""


def _feature_moments_sql(prefix: str, trips_sql: str) -> str:
    return f"""(WITH features AS (SELECT {select_list(TRAINING_FORMULAS)} FROM {trips_sql})
    SELECT column_name AS feature, count(x) AS {prefix}_count, favg(x) AS {prefix}_mean,
        stddev_samp(x) AS {prefix}_std
    FROM {unpivot_sql("features", TRAINING_FORMULAS)} GROUP BY column_name)"""


FEATURE_DRIFT_REPORT = f"""
SELECT *, (test_mean - train_mean) / nullif(train_std, 0) AS mean_shift
FROM {_feature_moments_sql("train", CLEAN)}
JOIN {_feature_moments_sql("test", CLEAN_UNLABELLED)} USING (feature)"""

HOURLY_PROFILE = f"""
SELECT * REPLACE (coalesce(clean_trips, 0) AS clean_trips)
FROM (
    SELECT {HOUR} AS "hour", count(*) AS trips, avg(trip_duration / 60) AS mean_minutes
    FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL
) LEFT JOIN (
    SELECT {HOUR} AS "hour", count(*) AS clean_trips,
        avg(trip_duration / 60) AS clean_mean_minutes, avg({TRIP_KM}) AS clean_mean_km
    FROM {CLEAN} GROUP BY ALL
) USING ("hour")"""

WEEKDAY_PROFILE = f"""
SELECT day_of_week::INT AS day_of_week, dayname(DATE '2016-01-04' + day_of_week::INT) AS day_name,
    nullif(count(id), 0) AS trips, avg(trip_duration / 60) AS mean_minutes
FROM range(7) AS days(day_of_week) LEFT JOIN trips ON {WEEKDAY} = day_of_week GROUP BY ALL"""

_HOUR_PIVOT_COLUMNS = ", ".join(
    f"avg(trip_duration / 60) FILTER ({HOUR} = {hour}) AS h{hour:02}"
    for hour in range(24)
)
WEEKDAY_HOUR_PIVOT = f"""
SELECT {WEEKDAY} AS day_of_week, {_HOUR_PIVOT_COLUMNS}
FROM trips WHERE pickup_datetime IS NOT NULL AND trip_duration IS NOT NULL GROUP BY day_of_week"""

TEMPORAL_PATTERNS = f"""
SELECT dimension, dimension_value, count(*) AS trips, avg(trip_duration) AS mean_duration
FROM (
    SELECT trip_duration, unnest(['hour', 'weekday', 'rush', 'weekend']) AS dimension,
        unnest([{HOUR}, {WEEKDAY}, {flag(IN_CORE_RUSH)}, {flag(ON_WEEKEND)}]) AS dimension_value
    FROM {VALID})
GROUP BY ALL"""

RUSH_HOUR_EFFECT = f"""
WITH bands AS (
    SELECT {DISTANCE_BAND} AS distance_band,
        CASE WHEN {AT_NIGHT} THEN 'night' WHEN {ON_WEEKEND} THEN 'weekend'
            WHEN {IN_RUSH} THEN 'rush' ELSE 'off_peak' END AS time_band,
        count(*) AS trips, avg(trip_duration) AS mean_duration,
        3600 * sum({TRIP_KM}) / sum(trip_duration) AS speed_kmh
    FROM {CLEAN} GROUP BY ALL
)
SELECT band.*, 100 * (band.mean_duration / calm.mean_duration - 1) AS change_pct
FROM bands band
LEFT JOIN bands calm ON calm.distance_band = band.distance_band AND calm.time_band = 'off_peak'"""
