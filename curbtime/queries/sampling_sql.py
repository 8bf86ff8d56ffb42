"""DuckDB reference SQL for the queries in ``sampling`` that involve no randomness."""

DURATION_QUANTILE_BINS = """
WITH sorted AS (
    SELECT list(trip_duration ORDER BY trip_duration) AS seconds, count(*) - 1 AS steps
    FROM trips WHERE trip_duration IS NOT NULL
), tenths AS (
    SELECT seconds[tenth * steps // 10 + 1] AS below, seconds[tenth * steps // 10 + 2] AS above,
        tenth * steps % 10 / 10 AS fraction
    FROM sorted, range(11) AS numbers(tenth)
), merged AS (
    SELECT list_sort(list_distinct(list(below + coalesce(above - below, 0) * fraction))) AS edges
    FROM tenths
), binned AS (
    SELECT id, trip_duration, edges, CASE WHEN trip_duration IS NOT NULL
        THEN len([edge FOR edge IN edges[2:-2] IF edge < trip_duration])::INT END AS duration_bin
    FROM (SELECT DISTINCT id, trip_duration FROM trips), merged
)
SELECT id, trip_duration, duration_bin, edges[duration_bin + 1] AS lower_edge,
    coalesce(edges[duration_bin + 2], lower_edge) AS upper_edge
FROM binned"""
