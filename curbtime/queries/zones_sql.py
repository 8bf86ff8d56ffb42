"""DuckDB reference SQL for the queries in ``zones``, using the saved zone centers."""

from curbtime.queries.common_sql import (
    AIRPORT_RADII,
    CLEAN,
    DROPOFF,
    HOUR,
    IN_CITY,
    DEDUPLICATED,
    DEDUPLICATED_UNLABELLED,
    PICKUP,
    PLACES,
    TIME_OF_DAY,
    VALID,
    VALID_UNLABELLED,
    WEEKDAY,
    expand_template,
    km,
)
from curbtime.queries.features_sql import (
    GEOSPATIAL_COLUMNS,
    INTERACTION_COLUMNS,
    TEMPORAL_COLUMNS,
)

_TRIP_ENDS = ("pickup", "dropoff")
_CLUSTER_COLUMNS = expand_template(
    """(SELECT first(zone_id ORDER BY
            (@_latitude - latitude) * (@_latitude - latitude)
            + (@_longitude - longitude) * (@_longitude - longitude), zone_id)
        FROM zone_centers
        WHERE trip_end = '@' AND @_latitude IS NOT NULL AND @_longitude IS NOT NULL
    ) AS @_cluster""",
    _TRIP_ENDS,
)

ZONES_ASSIGN = f"SELECT id, {_CLUSTER_COLUMNS} FROM {DEDUPLICATED}"

ENGINEER_FEATURES_APPLY = f"""
SELECT *, {TEMPORAL_COLUMNS}, {GEOSPATIAL_COLUMNS}, {_CLUSTER_COLUMNS}, {INTERACTION_COLUMNS}
FROM {VALID_UNLABELLED}"""

_KEY_COLUMNS = (
    f"id, {HOUR} AS pickup_hour, {WEEKDAY} AS pickup_weekday, {_CLUSTER_COLUMNS}"
)
_DURATION_AGGREGATES = "avg(trip_duration) AS @_mean_duration, stddev_samp(trip_duration) AS @_std_duration"
_TARGET_STATS_CTES = f"""
WITH keyed AS (SELECT {_KEY_COLUMNS}, trip_duration FROM {VALID}),
by_hour AS (
    SELECT pickup_hour, {expand_template(_DURATION_AGGREGATES, ["hour"])}, median(trip_duration) AS hour_median_duration
    FROM keyed GROUP BY ALL
), by_weekday AS (
    SELECT pickup_weekday, {expand_template(_DURATION_AGGREGATES, ["weekday"])} FROM keyed GROUP BY ALL
), by_route AS (
    SELECT pickup_cluster, dropoff_cluster, {expand_template(_DURATION_AGGREGATES, ["route"])},
        count(trip_duration) AS route_count
    FROM keyed GROUP BY ALL
)"""

TIME_TARGET_STATS = f"""{_TARGET_STATS_CTES}
SELECT id, pickup_hour, pickup_weekday, COLUMNS('^(hour|weekday)_')
FROM keyed JOIN by_hour USING (pickup_hour) JOIN by_weekday USING (pickup_weekday)"""

ROUTE_TARGET_STATS = f"""{_TARGET_STATS_CTES}
SELECT id, pickup_cluster, dropoff_cluster, COLUMNS('^route_')
FROM keyed JOIN by_route USING (pickup_cluster, dropoff_cluster)"""

TARGET_STATS_FOR_UNLABELLED = f"""{_TARGET_STATS_CTES}
SELECT id, pickup_cluster, dropoff_cluster, COLUMNS('^(hour|weekday|route)_')
FROM (SELECT {_KEY_COLUMNS} FROM {DEDUPLICATED_UNLABELLED})
LEFT JOIN by_hour USING (pickup_hour)
LEFT JOIN by_weekday USING (pickup_weekday)
LEFT JOIN by_route USING (pickup_cluster, dropoff_cluster)"""

ROUTE_DURATIONS = f"""
SELECT {_CLUSTER_COLUMNS}, {TIME_OF_DAY} AS time_of_day, trip_duration FROM {CLEAN}"""

ZONE_DEMAND_PEAKS = f"""
SELECT pickup_cluster, row_number() OVER (
        PARTITION BY pickup_cluster ORDER BY count(*) DESC, day_of_week, "hour")::INT AS peak_rank,
    day_of_week, "hour", count(*) AS trips,
    100e0 * count(*) / sum(count(*)) OVER (PARTITION BY pickup_cluster) AS share_pct,
    avg(trip_duration) AS mean_duration
FROM (SELECT {_CLUSTER_COLUMNS}, {WEEKDAY} AS day_of_week, {HOUR} AS "hour", trip_duration FROM {CLEAN})
GROUP BY pickup_cluster, day_of_week, "hour" QUALIFY peak_rank <= 3"""

_AIRPORT_LEGS = " UNION ALL ".join(
    f"""SELECT '{airport.upper()}' AS airport, '{leg}' AS leg, {HOUR} AS "hour", trip_duration
    FROM valid WHERE {km(endpoint, PLACES[airport])} < {radius}"""
    for airport, radius in AIRPORT_RADII.items()
    for leg, endpoint in (("from", PICKUP), ("to", DROPOFF))
)
AIRPORT_TRIP_PROFILE = f"""
WITH valid AS {VALID}
SELECT airport, leg, "hour", count(*) AS trips, avg(trip_duration) AS mean_duration,
    stddev_samp(trip_duration) AS std_duration, median(trip_duration) AS median_duration
FROM ({_AIRPORT_LEGS}) GROUP BY ALL"""

TRIP_DENSITY_GRID = expand_template(
    f"""SELECT '@' AS trip_end, floor(@_latitude * 1000)::INT AS cell_lat,
        floor(@_longitude * 1000)::INT AS cell_lon, count(*) AS trips,
        avg(trip_duration / 60) AS mean_minutes, median(trip_duration / 60) AS median_minutes
    FROM {DEDUPLICATED} WHERE {IN_CITY} GROUP BY ALL""",
    _TRIP_ENDS,
    " UNION ALL ",
)
