"""Outlier detection and removal."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtime.functions.aggregates import percent, sample_std
from curbtime.functions.logic import any_of, null_to_false
from curbtime.operators.frames import (
    as_number,
    create_local_df,
    numeric_columns,
    present_columns,
    unpivot_numeric_columns,
)
from curbtime.operators.quantiles import QUARTILES, exact_quantiles

type Bounds = tuple[float, float]


@dataclass(frozen=True)
class OutlierBounds:
    """Lower and upper outlier bounds per column. ``None`` disables the check for that column."""

    method: str
    bounds: Mapping[str, Bounds | None]

    def is_outside(self, column: str) -> Column:
        """Return whether the value is strictly outside its bounds; false for missing values."""
        bounds = self.bounds[column]
        return (
            F.lit(False)
            if bounds is None
            else null_to_false(~as_number(column).between(*bounds))
        )

    def is_outlier(self) -> Column:
        """Return whether any column in the row is out of bounds."""
        return any_of(map(self.is_outside, self.bounds))

    def remove_outliers(self, df: DataFrame) -> DataFrame:
        """Filter out rows with any out-of-bounds value."""
        return df.where(~self.is_outlier())

    def tally(self) -> Column:
        """Return the aggregate used by ``report``, so callers can add other metrics to the scan."""
        counts = (F.count_if(self.is_outside(column)) for column in self.bounds)
        return F.array(F.count("*"), F.count_if(self.is_outlier()), *counts)

    def report(self, df: DataFrame) -> dict[str, Any]:
        """Summarize the rows ``remove_outliers`` drops. A row can count under several columns."""
        return self.report_of(df.agg(self.tally()).first()[0])

    def report_of(self, counts: Sequence[int]) -> dict[str, Any]:
        """Build the ``report`` from a collected ``tally`` result."""
        row_count, outlier_count, *column_counts = counts
        return {
            "method": self.method,
            "initial_rows": row_count,
            "outliers_removed": outlier_count,
            "final_rows": row_count - outlier_count,
            "retention_rate": (
                (row_count - outlier_count) / row_count if row_count else None
            ),
            "outliers_by_column": dict(zip(self.bounds, column_counts, strict=True)),
        }


def _bounds_from_quartiles(q1, q3, width: float):
    margin = (q3 - q1) * width
    return q1 - margin, q3 + margin


def _fit_iqr_bounds(
    df: DataFrame, columns: Sequence[str], width: float
) -> dict[str, Bounds]:
    quartiles = exact_quantiles(df, columns, [0.25, 0.75])
    return {
        column: _bounds_from_quartiles(q1, q3, width)
        for column, (q1, q3) in quartiles.items()
        if q1 is not None
    }


def _fit_zscore_bounds(
    df: DataFrame, columns: Sequence[str], width: float
) -> dict[str, Bounds]:
    value = F.col("value")
    stats_df = (
        unpivot_numeric_columns(df, columns)
        .groupBy("column_no")
        .agg(F.avg(value), sample_std(value))
    )
    return {
        columns[column_no]: (mean - width * std, mean + width * std)
        for column_no, mean, std in stats_df.collect()
        if std is not None and std > 0
    }


_METHODS = {"iqr": _fit_iqr_bounds, "zscore": _fit_zscore_bounds}


def fit_outlier_bounds(
    df: DataFrame,
    method: str = "iqr",
    columns: Sequence[str] | None = None,
    width: float = 3.0,
) -> OutlierBounds:
    """Fit each column's outlier bounds on the unfiltered DataFrame.

    Args:
        method: ``iqr`` sets the bounds ``width`` interquartile ranges beyond the quartiles;
            ``zscore`` sets them ``width`` sample standard deviations from the mean.
        columns: The columns to check; unknown ones are skipped. Defaults to the numeric columns
            without ``id`` in their name.
    """
    if method not in _METHODS:
        raise ValueError(
            f"unknown method {method!r}; expected one of {sorted(_METHODS)}"
        )
    if columns is None:
        columns = [name for name in numeric_columns(df) if "id" not in name.lower()]
    columns = present_columns(df, columns)
    return OutlierBounds(
        method, dict.fromkeys(columns) | _METHODS[method](df, columns, width)
    )


def box_plot_report(
    df: DataFrame, columns: Sequence[str], width: float = 1.5
) -> DataFrame:
    """Compute box plot statistics per column, with outlier count and percentage of all rows."""
    quartiles = exact_quantiles(df, columns, QUARTILES)
    lower, upper = _bounds_from_quartiles(F.col("q1"), F.col("q3"), width)
    bounds_df = create_local_df(
        df.sparkSession,
        [(column_no, name, *quartiles[name]) for column_no, name in enumerate(columns)],
        "column_no int, column_name string, q1 double, median double, q3 double",
    ).withColumns(
        {"iqr": F.col("q3") - F.col("q1"), "lower_bound": lower, "upper_bound": upper}
    )

    value = F.col("value")
    in_bounds = value.between(F.col("lower_bound"), F.col("upper_bound"))
    tail_stats_df = (
        unpivot_numeric_columns(df, columns)
        .join(F.broadcast(bounds_df), "column_no")
        .groupBy("column_no")
        .agg(
            F.min(F.when(in_bounds, value)).alias("whisker_low"),
            F.max(F.when(in_bounds, value)).alias("whisker_high"),
            F.count_if(~in_bounds).alias("outlier_count"),
            F.when(
                F.count(value) > 0, percent(F.count_if(~in_bounds), F.count("*"))
            ).alias("outlier_pct"),
        )
    )
    report_df = bounds_df.join(tail_stats_df, "column_no", "left").fillna(
        {"outlier_count": 0}
    )
    return report_df.orderBy("column_no").drop("column_no")
