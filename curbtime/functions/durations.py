"""Conversions between seconds and the models' log scale, and range checks for predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbtime.city import DURATION_RANGE_SECONDS
from curbtime.functions.logic import null_to_false, is_finite

# Predictions outside this range are still shown, but flagged as unusual.
TYPICAL_RANGE_SECONDS = (120, 7200)


def to_minutes(seconds: Column) -> Column:
    """Convert seconds to minutes without rounding."""
    return seconds / 60


def to_log(seconds: Column) -> Column:
    """Return ln(1 + seconds), or null when ``seconds <= -1``."""
    return F.log1p(seconds)


def from_log(log_seconds: Column) -> Column:
    """Convert a log-scale value back to seconds, returning infinity on overflow."""
    return F.exp(log_seconds) - 1


def is_showable(seconds: Column) -> Column:
    """Return whether a predicted duration is finite and non-negative. Never null."""
    return null_to_false(is_finite(seconds) & (seconds >= 0))


def is_unusual(seconds: Column) -> Column:
    """Return whether a predicted duration is under two minutes or over two hours."""
    return ~seconds.between(*TYPICAL_RANGE_SECONDS)


def clamp_duration(seconds: Column) -> Column:
    """Clamp seconds to the valid trip duration range, preserving nulls."""
    lower, upper = map(float, DURATION_RANGE_SECONDS)
    return (
        F.when(seconds < lower, lower).when(seconds > upper, upper).otherwise(seconds)
    )
