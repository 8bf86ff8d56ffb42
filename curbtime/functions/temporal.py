"""Date and time features for wall-clock timestamps.

Nothing here converts to an instant, so results do not depend on the session time zone, even
for times that fall in a daylight saving gap in that zone.
"""

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbtime.city import HOLIDAYS, FeatureProfile
from curbtime.functions.logic import first_match

HOURS = range(24)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)

# Last hour (inclusive) of each time-of-day bucket.
TIMES_OF_DAY = {"night": 6, "morning": 12, "afternoon": 18, "evening": 23}


def is_weekend(timestamp: Column) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return F.weekday(timestamp) >= DAY_NAMES.index("Saturday")


def is_night(timestamp: Column) -> Column:
    """Return whether the timestamp falls between 22:00 (inclusive) and 06:00 (exclusive)."""
    return F.hour(timestamp).isin(*NIGHT_HOURS)


def is_rush_hour(timestamp: Column, profile: FeatureProfile) -> Column:
    """Return whether the timestamp falls in the profile's morning or evening rush hours."""
    in_rush = F.hour(timestamp).isin(*profile.morning_rush, *profile.evening_rush)
    return in_rush if profile.rush_on_weekends else in_rush & ~is_weekend(timestamp)


def is_holiday(timestamp: Column, holidays: Iterable[date] = HOLIDAYS) -> Column:
    """Return whether the timestamp falls on one of ``holidays``."""
    return timestamp.cast("date").isin(list(holidays))


def time_of_day(timestamp: Column) -> Column:
    """Bucket a timestamp as ``night``, ``morning``, ``afternoon`` or ``evening``."""
    hour = F.hour(timestamp)
    return first_match(
        (name, hour <= last_hour) for name, last_hour in TIMES_OF_DAY.items()
    )


def cyclical_encoding(name: str, value: Column, period: int) -> dict[str, Column]:
    """Encode a value as ``<name>_sin`` and ``<name>_cos`` so both ends of its cycle are adjacent."""
    angle = value * math.tau / period
    return {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}


def at_hour(timestamp: Column, hour: Column) -> Column:
    """Return the start of the given hour on the same day."""
    return F.timestamp_add("HOUR", hour, timestamp.cast("date").cast("timestamp_ntz"))


def day_name(weekday: Column) -> Column:
    """Return the English name for a weekday index, where Monday is 0."""
    return F.get(F.lit(list(DAY_NAMES)), weekday)
