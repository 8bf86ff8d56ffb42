"""Human-readable formatting for durations and departure times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbtime.city import SERVING_PROFILE
from curbtime.functions import temporal

SECONDS_PER_MINUTE = 60
HOUR = 3600


def _format_with_unit(value: Column, pattern: str, unit: str) -> Column:
    # format_number rounds the exact binary value half to even; format_string rounds half up.
    return F.concat(
        F.call_function("format_number", value, F.lit(pattern)), F.lit(unit)
    )


def format_duration_short(seconds: Column) -> Column:
    """Format a duration as ``45s``, ``1.5m`` or ``2.0h``, preserving nulls."""
    return (
        F.when(seconds < SECONDS_PER_MINUTE, _format_with_unit(seconds, "0", "s"))
        .when(
            seconds < HOUR, _format_with_unit(seconds / SECONDS_PER_MINUTE, "0.0", "m")
        )
        .otherwise(_format_with_unit(seconds / HOUR, "0.0", "h"))
    )


def format_duration_long(seconds: Column) -> Column:
    """Format the absolute duration as ``45 sec``, ``1 min 30 sec`` or ``2h 5min``, rounding down.

    Missing and infinite durations return ``N/A``.
    """
    abs_seconds = F.abs(seconds.cast("double"))

    def format_part(value: Column, unit: str) -> Column:
        return F.concat(F.floor(value).cast("string"), F.lit(unit))

    with_minutes = F.concat(
        format_part(abs_seconds / SECONDS_PER_MINUTE, " min "),
        format_part(abs_seconds % SECONDS_PER_MINUTE, " sec"),
    )
    with_hours = F.concat(
        format_part(abs_seconds / HOUR, "h "),
        format_part(abs_seconds % HOUR / SECONDS_PER_MINUTE, "min"),
    )
    return (
        F.when(abs_seconds < SECONDS_PER_MINUTE, format_part(abs_seconds, " sec"))
        .when(abs_seconds < HOUR, with_minutes)
        .when(abs_seconds < float("inf"), with_hours)
        .otherwise("N/A")
    )


def departure_labels(timestamp: Column) -> dict[str, Column]:
    """Return ``day_name``, ``day_short``, ``hour_label`` and ``tags`` for a departure time."""
    day = temporal.day_name(F.weekday(timestamp))
    tags = F.concat_ws(
        " | ",
        F.when(temporal.is_rush_hour(timestamp, SERVING_PROFILE), "Rush Hour"),
        F.when(temporal.is_night(timestamp), "Night"),
        F.when(temporal.is_weekend(timestamp), "Weekend"),
    )
    return {
        "day_name": day,
        "day_short": F.substring(day, 1, 3),
        "hour_label": F.concat(
            F.lpad(F.hour(timestamp).cast("string"), 2, "0"), F.lit(":00")
        ),
        "tags": F.when(timestamp.isNotNull(), tags),
    }
