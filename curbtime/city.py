"""Service area constants and feature engineering profiles."""

from dataclasses import dataclass
from datetime import date
from typing import Literal


@dataclass(frozen=True)
class BoundingBox:
    """A latitude and longitude range with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float


@dataclass(frozen=True)
class Landmark:
    """A named location whose geofence covers points strictly within ``radius_km``."""

    name: str
    latitude: float
    longitude: float
    radius_km: float = 0.0


@dataclass(frozen=True)
class FeatureProfile:
    """Settings that control how features are computed.

    A model is only valid for features from the profile it was trained with, so the profile's
    name is stored with every model.
    """

    name: str
    morning_rush: tuple[int, ...]
    evening_rush: tuple[int, ...]
    rush_on_weekends: bool
    latitude_factor: float
    longitude_factor: float
    direction: Literal["planar", "signed", "compass"]


# Training trips lie within the city box; the wider metro box only excludes implausible coordinates.
CITY_BBOX = BoundingBox(south=40.5774, north=40.9176, west=-74.15, east=-73.7004)
METRO_BBOX = BoundingBox(south=40.5, north=41.0, west=-74.5, east=-73.5)

# Midtown and the three airports.
CENTER = Landmark("center", 40.7580, -73.9855)
JFK = Landmark("jfk", 40.6413, -73.7781, radius_km=3.0)
LGA = Landmark("lga", 40.7769, -73.8740, radius_km=2.5)
EWR = Landmark("ewr", 40.6895, -74.1745, radius_km=3.0)
AIRPORTS = (JFK, LGA, EWR)

# Model features use the two airports inside the city box, with a shared, smaller radius.
MODEL_AIRPORTS = (JFK, LGA)
MODEL_AIRPORT_RADIUS_KM = 2.0

# Valid ranges for a taxi trip (inclusive).
DURATION_RANGE_SECONDS = (60, 10_800)
PASSENGER_COUNT_RANGE = (1, 6)
DISTANCE_RANGE_KM = (0.1, 100.0)
SPEED_RANGE_KMH = (1.0, 100.0)

# United States federal holidays of 2016.
HOLIDAYS = (
    date(2016, 1, 1),
    date(2016, 1, 18),
    date(2016, 2, 15),
    date(2016, 5, 30),
    date(2016, 7, 4),
    date(2016, 9, 5),
    date(2016, 10, 10),
    date(2016, 11, 11),
    date(2016, 11, 24),
    date(2016, 12, 25),
)

# Used for model training and scoring.
TRAINING_PROFILE = FeatureProfile(
    name="training",
    morning_rush=(7, 8, 9),
    evening_rush=(17, 18, 19),
    rush_on_weekends=False,
    latitude_factor=111.32,
    longitude_factor=85.39,
    direction="planar",
)

# Matches the interactive predictor; kept to reproduce it and to measure training-serving skew.
SERVING_PROFILE = FeatureProfile(
    name="serving",
    morning_rush=(7, 8, 9),
    evening_rush=(17, 18, 19),
    rush_on_weekends=True,
    latitude_factor=1.0,
    longitude_factor=1.0,
    direction="signed",
)

# Used by the wide feature table for analysts.
ANALYSIS_PROFILE = FeatureProfile(
    name="analysis",
    morning_rush=(7, 8),
    evening_rush=(17, 18),
    rush_on_weekends=True,
    latitude_factor=111.0,
    longitude_factor=85.0,
    direction="compass",
)

PROFILES = {
    profile.name: profile
    for profile in (TRAINING_PROFILE, SERVING_PROFILE, ANALYSIS_PROFILE)
}
