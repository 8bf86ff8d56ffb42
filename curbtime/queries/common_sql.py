"""Pieces that the ``*_sql`` modules share, in DuckDB's SQL.

The SQL spells out its own numbers and formulas instead of importing the library's, so that
comparing the two checks both.
"""

COORDINATE_NAMES = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
MEASURE_NAMES = ("passenger_count", *COORDINATE_NAMES, "trip_duration")
NUMBER_NAMES = ("vendor_id", *MEASURE_NAMES)
TRIP_TYPES = {
    "id": "string",
    "vendor_id": "int",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    **dict.fromkeys(COORDINATE_NAMES, "double"),
    "store_and_fwd_flag": "string",
    "trip_duration": "bigint",
}
UNLABELLED_NAMES = [
    name for name in TRIP_TYPES if name not in ("dropoff_datetime", "trip_duration")
]

PICKUP = ("pickup_latitude", "pickup_longitude")
DROPOFF = ("dropoff_latitude", "dropoff_longitude")
PLACES = {
    "center": ("40.7580e0", "-73.9855e0"),
    "jfk": ("40.6413e0", "-73.7781e0"),
    "lga": ("40.7769e0", "-73.8740e0"),
    "ewr": ("40.6895e0", "-74.1745e0"),
}
AIRPORT_RADII = {"jfk": 3, "lga": 2.5, "ewr": 3}


def expand_template(template: str, names, separator: str = ", ") -> str:
    """The template once per name, with the name in place of ``@``."""
    return separator.join(template.replace("@", name) for name in names)


def flag(condition: str) -> str:
    """1 where the condition holds, else 0."""
    return f"(CASE WHEN {condition} THEN 1 ELSE 0 END)"


def km(start: tuple[str, str], end: tuple[str, str]) -> str:
    """Great-circle kilometers between two (latitude, longitude) pairs."""
    return f"""(2 * 6371 * asin(sqrt(
        pow(sin(radians({end[0]} - {start[0]}) / 2), 2)
        + cos(radians({start[0]})) * cos(radians({end[0]}))
            * pow(sin(radians({end[1]} - {start[1]}) / 2), 2))))"""


def in_bounding_box(south: float, north: float, west: float, east: float) -> str:
    """Whether both ends of a trip lie in a box."""
    template = f"@_latitude BETWEEN {south}e0 AND {north}e0 AND @_longitude BETWEEN {west}e0 AND {east}e0"
    return expand_template(template, ("pickup", "dropoff"), " AND ")


def unpivot_sql(table: str, names) -> str:
    """One ``(column_name, x)`` row per cell of the named numeric columns."""
    template = f"SELECT '@' AS column_name, @::DOUBLE AS x FROM {table}"
    return f"({expand_template(template, names, ' UNION ALL ')})"


def long_label(seconds: str) -> str:
    """A duration in words, for a whole number of seconds that is not negative."""
    return f"""CASE WHEN {seconds} < 60 THEN {seconds} || ' sec'
        WHEN {seconds} < 3600 THEN ({seconds} // 60) || ' min ' || ({seconds} % 60) || ' sec'
        ELSE ({seconds} // 3600) || 'h ' || ({seconds} % 3600 // 60) || 'min' END"""


HOUR = "hour(pickup_datetime)::INT"
WEEKDAY = "(isodow(pickup_datetime) - 1)::INT"
TIME_OF_DAY = f"""CASE WHEN {HOUR} <= 6 THEN 'night' WHEN {HOUR} <= 12 THEN 'morning'
    WHEN {HOUR} <= 18 THEN 'afternoon' WHEN {HOUR} <= 23 THEN 'evening' END"""
IN_RUSH = f"{HOUR} IN (7, 8, 9, 17, 18, 19)"
IN_CORE_RUSH = f"{HOUR} IN (7, 8, 17, 18)"
AT_NIGHT = f"({HOUR} >= 22 OR {HOUR} <= 5)"
ON_WEEKEND = f"{WEEKDAY} >= 5"

TRIP_KM = km(PICKUP, DROPOFF)
DISTANCE_BAND = f"""CASE WHEN {TRIP_KM} < 2 THEN 'short' WHEN {TRIP_KM} > 10 THEN 'long'
    ELSE 'medium' END"""
DELTA_LAT = "(dropoff_latitude - pickup_latitude)"
DELTA_LON = "(dropoff_longitude - pickup_longitude)"
BEARING = f"""atan2(
    sin(radians({DELTA_LON})) * cos(radians(dropoff_latitude)),
    cos(radians(pickup_latitude)) * sin(radians(dropoff_latitude))
    - sin(radians(pickup_latitude)) * cos(radians(dropoff_latitude)) * cos(radians({DELTA_LON})))"""

IN_CITY = in_bounding_box(40.5774, 40.9176, -74.15, -73.7004)
IN_METRO = in_bounding_box(40.5, 41.0, -74.5, -73.5)

_NAN_TO_NULL = expand_template("if(isnan(@), NULL, @) AS @", COORDINATE_NAMES)
RAW = f"(SELECT * REPLACE ({_NAN_TO_NULL}) FROM trips)"
RAW_UNLABELLED = f"(SELECT * REPLACE ({_NAN_TO_NULL}) FROM unlabelled_trips)"
DEDUPLICATED = f"(SELECT DISTINCT * FROM {RAW})"
DEDUPLICATED_UNLABELLED = f"(SELECT DISTINCT * FROM {RAW_UNLABELLED})"

COMPLETE = expand_template("@ IS NOT NULL", TRIP_TYPES, " AND ")
CLEAN = f"""(SELECT * FROM {DEDUPLICATED} WHERE {COMPLETE} AND {IN_CITY}
    AND trip_duration BETWEEN 60 AND 10800 AND passenger_count BETWEEN 1 AND 6)"""
CLEAN_UNLABELLED = f"""(SELECT * FROM {DEDUPLICATED_UNLABELLED}
    WHERE COLUMNS(*) IS NOT NULL AND {IN_CITY} AND passenger_count BETWEEN 1 AND 6)"""
VALID = f"""(SELECT * FROM {DEDUPLICATED} WHERE pickup_datetime IS NOT NULL AND {IN_METRO}
    AND (trip_duration IS NULL OR trip_duration BETWEEN 60 AND 10800))"""
VALID_UNLABELLED = f"""(SELECT * FROM {DEDUPLICATED_UNLABELLED}
    WHERE pickup_datetime IS NOT NULL AND {IN_METRO})"""

REQUESTS = """(SELECT DISTINCT request_id, vendor_id, passenger_count, pickup_datetime,
        if(isnan(pickup_lon), NULL, pickup_lon) AS pickup_longitude,
        if(isnan(pickup_lat), NULL, pickup_lat) AS pickup_latitude,
        if(isnan(dropoff_lon), NULL, dropoff_lon) AS dropoff_longitude,
        if(isnan(dropoff_lat), NULL, dropoff_lat) AS dropoff_latitude,
        'N' AS store_and_fwd_flag, selected_models
    FROM trip_requests)"""


def _near_place_flag(place: str) -> str:
    return flag(f"{km(PICKUP, PLACES[place])} < 2 OR {km(DROPOFF, PLACES[place])} < 2")


TRAINING_FORMULAS = {
    "vendor_id": "vendor_id",
    "passenger_count": "passenger_count",
    "store_and_fwd_flag": "CASE store_and_fwd_flag WHEN 'N' THEN 0 WHEN 'Y' THEN 1 END",
    **{name: name for name in COORDINATE_NAMES},
    "hour": HOUR,
    "dayofweek": WEEKDAY,
    "month": "month(pickup_datetime)::INT",
    "is_weekend": flag(ON_WEEKEND),
    "is_rush_hour": flag(f"{IN_RUSH} AND {WEEKDAY} < 5"),
    "is_night": flag(AT_NIGHT),
    "hour_sin": f"sin(2 * pi() * {HOUR} / 24)",
    "hour_cos": f"cos(2 * pi() * {HOUR} / 24)",
    "dow_sin": f"sin(2 * pi() * {WEEKDAY} / 7)",
    "dow_cos": f"cos(2 * pi() * {WEEKDAY} / 7)",
    "haversine_distance": TRIP_KM,
    "manhattan_distance": f"111.32e0 * abs({DELTA_LAT}) + 85.39e0 * abs({DELTA_LON})",
    "direction": f"atan2({DELTA_LON}, {DELTA_LAT})",
    "center_latitude": "(pickup_latitude + dropoff_latitude) / 2",
    "center_longitude": "(pickup_longitude + dropoff_longitude) / 2",
    "dist_to_jfk_pickup": km(PICKUP, PLACES["jfk"]),
    "dist_to_lga_pickup": km(PICKUP, PLACES["lga"]),
    "is_jfk_trip": _near_place_flag("jfk"),
    "is_lga_trip": _near_place_flag("lga"),
}
SERVING_FORMULAS = TRAINING_FORMULAS | {
    "is_rush_hour": flag(IN_RUSH),
    "manhattan_distance": f"abs({DELTA_LAT}) + abs({DELTA_LON})",
    "direction": f"degrees({BEARING})",
}


def select_list(formulas: dict[str, str]) -> str:
    """Formulas under their names."""
    return ", ".join(f'{formula} AS "{name}"' for name, formula in formulas.items())
