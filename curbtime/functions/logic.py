"""Helpers for boolean expressions and null and NaN handling."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true for an empty input."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false for an empty input."""
    return reduce(operator.or_, conditions, F.lit(False))


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def first_match(
    cases: Iterable[tuple[str, Column]], default: str | None = None
) -> Column:
    """Return the label of the first matching ``(label, condition)`` pair, or ``default``."""
    labels = [F.when(condition, label) for label, condition in cases]
    return F.coalesce(*labels, F.lit(default).cast("string"))


def not_nan(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than every number."""
    return F.nanvl(value, F.lit(None).cast("float"))


def is_finite(value: Column) -> Column:
    """Return whether a value is neither NaN nor infinite, preserving nulls."""
    return F.abs(value) < float("inf")
