"""DuckDB reference SQL for the queries in ``features``."""

from curbtime.queries.common_sql import (
    AIRPORT_RADII,
    AT_NIGHT,
    BEARING,
    CLEAN,
    DELTA_LAT,
    DELTA_LON,
    DROPOFF,
    HOUR,
    IN_CORE_RUSH,
    IN_RUSH,
    ON_WEEKEND,
    DEDUPLICATED,
    DEDUPLICATED_UNLABELLED,
    PICKUP,
    PLACES,
    REQUESTS,
    SERVING_FORMULAS,
    TIME_OF_DAY,
    TRAINING_FORMULAS,
    TRIP_KM,
    WEEKDAY,
    expand_template,
    flag,
    km,
    long_label,
    select_list,
)

LABELLED_EXAMPLES = f"""
SELECT id, {select_list(TRAINING_FORMULAS)}, ln(1 + trip_duration) AS log_trip_duration
FROM {CLEAN}"""

TRAINING_FEATURES = f"""
SELECT id, {select_list(TRAINING_FORMULAS)},
    day(pickup_datetime)::INT AS "day", weekofyear(pickup_datetime)::INT AS weekofyear
FROM {DEDUPLICATED_UNLABELLED}"""

SERVING_FEATURES = f"""
SELECT request_id,
    {select_list({name: f"coalesce({formula}, 0)" for name, formula in SERVING_FORMULAS.items()})}
FROM {REQUESTS}"""

_ON_HOLIDAY = """year(pickup_datetime) = 2016 AND strftime(pickup_datetime, '%m-%d') IN
    ('01-01', '01-18', '02-15', '05-30', '07-04', '09-05', '10-10', '11-11', '11-24', '12-25')"""
TEMPORAL_COLUMNS = f"""
    year(pickup_datetime)::INT AS pickup_year, month(pickup_datetime)::INT AS pickup_month,
    day(pickup_datetime)::INT AS pickup_day, {HOUR} AS pickup_hour,
    minute(pickup_datetime)::INT AS pickup_minute, {WEEKDAY} AS pickup_weekday,
    weekofyear(pickup_datetime)::INT AS pickup_week,
    dayofyear(pickup_datetime)::INT AS pickup_dayofyear,
    {flag(ON_WEEKEND)} AS is_weekend, {flag(_ON_HOLIDAY)} AS is_holiday,
    {flag(f"{HOUR} IN (7, 8)")} AS is_morning_rush,
    {flag(f"{HOUR} IN (17, 18)")} AS is_evening_rush,
    {flag(IN_CORE_RUSH)} AS is_rush_hour, {TIME_OF_DAY} AS time_of_day,
    {expand_template("@(2 * pi() * pickup_hour / 24) AS hour_@", ("sin", "cos"))},
    {expand_template("@(2 * pi() * pickup_weekday / 7) AS weekday_@", ("sin", "cos"))},
    {expand_template("@(2 * pi() * pickup_month / 12) AS month_@", ("sin", "cos"))}"""

TEMPORAL_FEATURES = f"SELECT id, {TEMPORAL_COLUMNS} FROM {DEDUPLICATED}"


def _landmark_features_sql(name: str) -> str:
    distance_columns = f"""{km(PICKUP, PLACES[name])} AS pickup_distance_to_{name},
        {km(DROPOFF, PLACES[name])} AS dropoff_distance_to_{name}"""
    if name not in AIRPORT_RADII:
        return distance_columns
    proximity_flag = flag(f"@_distance_to_{name} < {AIRPORT_RADII[name]}")
    return f"{distance_columns}, {expand_template(f'{proximity_flag} AS @_near_{name}', ('pickup', 'dropoff'))}"


GEOSPATIAL_COLUMNS = f"""
    {TRIP_KM} AS distance_haversine_km,
    111 * abs({DELTA_LAT}) + 85 * abs({DELTA_LON}) AS distance_manhattan_km,
    (degrees({BEARING}) + 360) % 360 AS direction,
    {", ".join(map(_landmark_features_sql, PLACES))},
    greatest({expand_template("dropoff_near_@", AIRPORT_RADII)}) AS trip_to_airport,
    greatest({expand_template("pickup_near_@", AIRPORT_RADII)}) AS trip_from_airport"""

_SPEED = "coalesce(3600 * distance_@_km / nullif(trip_duration, 0), 0) AS avg_speed_@"
GEOSPATIAL_FEATURES = f"""
SELECT id, {GEOSPATIAL_COLUMNS}, {expand_template(_SPEED, ("haversine", "manhattan"))} FROM {DEDUPLICATED}"""

INTERACTION_COLUMNS = f"""
    {TRIP_KM} * {HOUR} AS distance_hour_interaction,
    {TRIP_KM} * {flag(IN_CORE_RUSH)} AS distance_rush_interaction,
    {TRIP_KM} * {flag(ON_WEEKEND)} AS distance_weekend_interaction,
    vendor_id * {flag(IN_CORE_RUSH)} AS vendor_rush_interaction,
    vendor_id * {flag(ON_WEEKEND)} AS vendor_weekend_interaction,
    vendor_id * {TRIP_KM} AS vendor_distance_interaction,
    passenger_count * {TRIP_KM} AS passenger_distance_interaction,
    passenger_count * {flag(IN_CORE_RUSH)} AS passenger_rush_interaction"""

INTERACTION_FEATURES = f"SELECT id, {INTERACTION_COLUMNS} FROM {DEDUPLICATED}"

EXTRA_GEO_FEATURES = f"""
SELECT id, {DELTA_LAT} AS delta_lat, {DELTA_LON} AS delta_lon,
    sqrt(delta_lat * delta_lat + delta_lon * delta_lon) AS euclidean_distance,
    sin({BEARING}) AS bearing_sin, cos({BEARING}) AS bearing_cos,
    greatest({TRAINING_FORMULAS["is_jfk_trip"]}, {TRAINING_FORMULAS["is_lga_trip"]})
        AS is_airport_trip
FROM {CLEAN}"""

REQUEST_TIME_LABELS = f"""
SELECT request_id, strftime(pickup_datetime, '%A') AS day_name,
    strftime(pickup_datetime, '%a') AS day_short, strftime(pickup_datetime, '%H:00') AS hour_label,
    CASE WHEN pickup_datetime IS NOT NULL THEN concat_ws(' | ',
        CASE WHEN {IN_RUSH} THEN 'Rush Hour' END,
        CASE WHEN {AT_NIGHT} THEN 'Night' END,
        CASE WHEN {ON_WEEKEND} THEN 'Weekend' END) END AS tags
FROM {REQUESTS}"""

DURATION_LABELS = f"""
SELECT id, trip_duration,
    CASE WHEN trip_duration < 60 THEN trip_duration || 's'
        WHEN trip_duration < 3600 THEN printf('%.1fm', trip_duration / 60)
        ELSE printf('%.1fh', trip_duration / 3600) END AS short_label,
    coalesce({long_label("abs(trip_duration)")}, 'N/A') AS long_label
FROM {DEDUPLICATED}"""
