"""Row-level trip features. All are pure projections, so they work in batch and streaming."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtime import city
from curbtime.city import ANALYSIS_PROFILE, TRAINING_PROFILE, FeatureProfile
from curbtime.functions import durations, geo, temporal
from curbtime.functions.logic import flag
from curbtime.operators.frames import nan_to_null, require_columns
from curbtime.schema import COORDINATES, DURATION, LABEL, PICKUP_TIME, TRIP_ENDS

# Model features grouped by family, in model input order.
FEATURE_FAMILIES = {
    "original": ("vendor_id", "passenger_count", "store_and_fwd_flag", *COORDINATES),
    "temporal": (
        "hour",
        "dayofweek",
        "month",
        "is_weekend",
        "is_rush_hour",
        "is_night",
        "hour_sin",
        "hour_cos",
        "dow_sin",
        "dow_cos",
    ),
    "geospatial": (
        "haversine_distance",
        "manhattan_distance",
        "direction",
        "center_latitude",
        "center_longitude",
    ),
    "airport": (
        "dist_to_jfk_pickup",
        "dist_to_lga_pickup",
        "is_jfk_trip",
        "is_lga_trip",
    ),
}
MODEL_FEATURES = tuple(name for family in FEATURE_FAMILIES.values() for name in family)

# Trip columns required to derive the model features.
MODEL_INPUTS = (PICKUP_TIME, *FEATURE_FAMILIES["original"])

# The source column for each interaction factor, and the factor pairs to multiply.
INTERACTION_FACTORS = {
    "distance": "distance_haversine_km",
    "hour": "pickup_hour",
    "rush": "is_rush_hour",
    "weekend": "is_weekend",
    "vendor": "vendor_id",
    "passenger": "passenger_count",
}
INTERACTIONS = (
    ("distance", "hour"),
    ("distance", "rush"),
    ("distance", "weekend"),
    ("vendor", "rush"),
    ("vendor", "weekend"),
    ("vendor", "distance"),
    ("passenger", "distance"),
    ("passenger", "rush"),
)


def _pickup_time() -> Column:
    return F.col(PICKUP_TIME).cast("timestamp_ntz")


def departure_features(
    time: Column, profile: FeatureProfile = TRAINING_PROFILE
) -> dict[str, Column]:
    """Return the model features derived from departure time, plus ``day`` and ``weekofyear``."""
    hour, weekday = F.hour(time), F.weekday(time)
    return {
        "hour": hour,
        "dayofweek": weekday,
        "month": F.month(time),
        "is_weekend": flag(temporal.is_weekend(time)),
        "is_rush_hour": flag(temporal.is_rush_hour(time, profile)),
        "is_night": flag(temporal.is_night(time)),
        **temporal.cyclical_encoding("hour", hour, 24),
        **temporal.cyclical_encoding("dow", weekday, 7),
        "day": F.dayofmonth(time),
        "weekofyear": F.weekofyear(time),
    }


def route_features(profile: FeatureProfile = TRAINING_PROFILE) -> dict[str, Column]:
    """Return the model features derived from the pickup and dropoff coordinates."""
    pickup, dropoff = geo.trip_endpoints()
    center = geo.midpoint(pickup, dropoff)
    features = {
        "haversine_distance": geo.great_circle_km(pickup, dropoff),
        "manhattan_distance": geo.manhattan_distance(pickup, dropoff, profile),
        "direction": geo.direction(pickup, dropoff, profile),
        "center_latitude": center.lat,
        "center_longitude": center.lon,
    }
    for airport in city.MODEL_AIRPORTS:
        pickup_distance = geo.distance_to_landmark_km(pickup, airport)
        min_distance = F.least(
            pickup_distance, geo.distance_to_landmark_km(dropoff, airport)
        )
        features[f"dist_to_{airport.name}_pickup"] = pickup_distance
        features[f"is_{airport.name}_trip"] = flag(
            min_distance < city.MODEL_AIRPORT_RADIUS_KM
        )
    return features


def with_model_features(
    trips: DataFrame, profile: FeatureProfile = TRAINING_PROFILE
) -> DataFrame:
    """Add ``MODEL_FEATURES``, ``day`` and ``weekofyear``; encode ``store_and_fwd_flag`` as 0 or 1.

    Missing inputs produce null features, except for the ``is_`` flags, which default to 0.
    """
    require_columns(trips, MODEL_INPUTS)
    store_and_fwd = F.col("store_and_fwd_flag")
    return nan_to_null(
        trips.withColumns(
            {
                "store_and_fwd_flag": F.when(store_and_fwd == "N", 0).when(
                    store_and_fwd == "Y", 1
                ),
                **departure_features(_pickup_time(), profile),
                **route_features(profile),
            }
        ),
        COORDINATES,
    )


def with_label(trips: DataFrame) -> DataFrame:
    """Add the training label, ln(1 + duration in seconds)."""
    return trips.withColumn(LABEL, durations.to_log(F.col(DURATION)))


def requests_as_trips(requests: DataFrame) -> DataFrame:
    """Map duration requests to the trip schema, with ``store_and_fwd_flag`` set to ``N``."""
    column_mapping = {
        f"{end}_{axis[:3]}": f"{end}_{axis}"
        for end in TRIP_ENDS
        for axis in ("latitude", "longitude")
    }
    return requests.withColumnsRenamed(column_mapping).withColumn(
        "store_and_fwd_flag", F.lit("N")
    )


def with_temporal_features(
    trips: DataFrame,
    profile: FeatureProfile = ANALYSIS_PROFILE,
    holidays: Iterable[date] = city.HOLIDAYS,
) -> DataFrame:
    """Add 20 calendar, holiday, rush-hour and cyclical features derived from the pickup time."""
    time = _pickup_time()
    hour = F.hour(time)
    weekday = F.weekday(time)
    month = F.month(time)
    return trips.withColumns(
        {
            "pickup_year": F.year(time),
            "pickup_month": month,
            "pickup_day": F.dayofmonth(time),
            "pickup_hour": hour,
            "pickup_minute": F.minute(time),
            "pickup_weekday": weekday,
            "pickup_week": F.weekofyear(time),
            "pickup_dayofyear": F.dayofyear(time),
            "is_weekend": flag(temporal.is_weekend(time)),
            "is_holiday": flag(temporal.is_holiday(time, holidays)),
            "is_morning_rush": flag(hour.isin(*profile.morning_rush)),
            "is_evening_rush": flag(hour.isin(*profile.evening_rush)),
            "is_rush_hour": flag(temporal.is_rush_hour(time, profile)),
            "time_of_day": temporal.time_of_day(time),
            **temporal.cyclical_encoding("hour", hour, 24),
            **temporal.cyclical_encoding("weekday", weekday, 7),
            **temporal.cyclical_encoding("month", month, 12),
        }
    )


def with_geospatial_features(
    trips: DataFrame, profile: FeatureProfile = ANALYSIS_PROFILE
) -> DataFrame:
    """Add 19 distance, direction and airport features, plus two speeds if duration is available.

    The speeds are derived from the duration, so using them as model inputs causes target leakage.
    """
    pickup, dropoff = geo.trip_endpoints()
    endpoints = {"pickup": pickup, "dropoff": dropoff}
    features = {
        "distance_haversine_km": geo.great_circle_km(pickup, dropoff),
        "distance_manhattan_km": geo.manhattan_distance(pickup, dropoff, profile),
        "direction": geo.direction(pickup, dropoff, profile),
    }
    for landmark in (city.CENTER, *city.AIRPORTS):
        distances_km = {
            end: geo.distance_to_landmark_km(point, landmark)
            for end, point in endpoints.items()
        }
        features |= {
            f"{end}_distance_to_{landmark.name}": distances_km[end] for end in endpoints
        }
        if landmark in city.AIRPORTS:
            is_near = {
                end: flag(distances_km[end] < landmark.radius_km) for end in endpoints
            }
            features |= {
                f"{end}_near_{landmark.name}": is_near[end] for end in endpoints
            }
    for name, end in (("trip_to_airport", "dropoff"), ("trip_from_airport", "pickup")):
        flags = [features[f"{end}_near_{airport.name}"] for airport in city.AIRPORTS]
        features[name] = F.greatest(*flags)
    if DURATION in trips.columns:
        for metric in ("haversine", "manhattan"):
            speed = geo.speed_kmh(features[f"distance_{metric}_km"], F.col(DURATION))
            features[f"avg_speed_{metric}"] = F.coalesce(speed, F.lit(0.0))
    return trips.withColumns(features)


def with_interactions(features: DataFrame) -> DataFrame:
    """Add an interaction term for each pair in ``INTERACTIONS`` whose columns are both present."""
    factors = {
        factor: F.col(column)
        for factor, column in INTERACTION_FACTORS.items()
        if column in features.columns
    }
    return features.withColumns(
        {
            f"{first}_{second}_interaction": factors[first] * factors[second]
            for first, second in INTERACTIONS
            if first in factors and second in factors
        }
    )


def with_extra_geometry(trips: DataFrame) -> DataFrame:
    """Add coordinate deltas, Euclidean distance, bearing sine and cosine, and an airport flag."""
    pickup, dropoff = geo.trip_endpoints()
    delta_lat = dropoff.lat - pickup.lat
    delta_lon = dropoff.lon - pickup.lon
    bearing = geo.bearing_radians(pickup, dropoff)
    nearest_airport_km = F.least(
        *(
            geo.distance_to_landmark_km(point, airport)
            for point in (pickup, dropoff)
            for airport in city.MODEL_AIRPORTS
        )
    )
    return trips.withColumns(
        {
            "delta_lat": delta_lat,
            "delta_lon": delta_lon,
            "euclidean_distance": F.hypot(delta_lat, delta_lon),
            "bearing_sin": F.sin(bearing),
            "bearing_cos": F.cos(bearing),
            "is_airport_trip": flag(nearest_airport_km < city.MODEL_AIRPORT_RADIUS_KM),
        }
    )
