"""Centering and scaling numeric columns."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtime.functions.aggregates import sample_std, has_multiple_values
from curbtime.operators.frames import (
    as_number,
    create_local_df,
    require_columns,
    unpivot_numeric_columns,
)
from curbtime.operators.quantiles import QUARTILES, exact_quantiles
from curbtime.sources import storage

SCALER_TYPES = ("robust", "standard")


class ColumnScale(NamedTuple):
    """Fitted statistics for one column; all ``None`` if the column had no values."""

    center: float | None = None
    spread: float | None = None
    mean: float | None = None
    std: float | None = None
    min_value: float | None = None
    max_value: float | None = None


class Scaler:
    """Scales columns to (value - center) / spread, treating a spread of 0 as 1.

    A ``robust`` scaler uses the exact median and interquartile range, a ``standard`` one the mean
    and population standard deviation. Spark ML's scalers support neither, and reject nulls.
    """

    def __init__(self, scaler_type: str = "robust") -> None:
        if scaler_type not in SCALER_TYPES:
            raise ValueError(
                f"unknown scaler {scaler_type!r}; expected one of {SCALER_TYPES}"
            )
        self.scaler_type = scaler_type
        self._scales: dict[str, ColumnScale] | None = None

    @property
    def scales(self) -> dict[str, ColumnScale]:
        """The statistics of each fitted column."""
        if self._scales is None:
            raise ValueError("the scaler has been neither fitted nor loaded")
        return self._scales

    def fit(self, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute each column's scaling statistics, ignoring missing values."""
        require_columns(df, columns)
        value = F.col("value")
        column_stats = (
            unpivot_numeric_columns(df, columns)
            .where(value.isNotNull())
            .groupBy("column_no")
            .agg(
                F.when(has_multiple_values(value), F.avg(value))
                .otherwise(F.min(value))
                .alias("mean"),
                F.when(has_multiple_values(value), F.stddev_pop(value)).alias(
                    "population_std"
                ),
                sample_std(value).alias("std"),
                F.min(value).alias("least"),
                F.max(value).alias("greatest"),
            )
        )
        is_robust = self.scaler_type == "robust"
        quartiles = exact_quantiles(df, columns, QUARTILES) if is_robust else {}
        scales = dict.fromkeys(columns, ColumnScale())
        for row in column_stats.collect():
            name = columns[row.column_no]
            center, spread = row.mean, row.population_std
            if is_robust:
                q1, center, q3 = quartiles[name]
                spread = q3 - q1
            scales[name] = ColumnScale(
                center, spread or 1.0, row.mean, row.std, row.least, row.greatest
            )
        self._scales = scales
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale the fitted columns, preserving missing values."""
        require_columns(df, self.scales)
        return df.withColumns(
            {
                name: (as_number(name) - F.lit(scale.center)) / F.lit(scale.spread)
                for name, scale in self.scales.items()
            }
        )

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics as a DataFrame with one row per column."""
        stats_schema = ", ".join(f"{name} double" for name in ColumnScale._fields)
        return create_local_df(
            spark,
            [(self.scaler_type, name, *scale) for name, scale in self.scales.items()],
            f"scaler_type string, column_name string, {stats_schema}",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaler's type, columns and statistics to a single JSON file."""
        columns = {name: scale._asdict() for name, scale in self.scales.items()}
        storage.write_json(
            spark, path, {"scaler_type": self.scaler_type, "columns": columns}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a scaler written by ``save``."""
        state = storage.read_json(spark, path)
        if state is None:
            raise FileNotFoundError(f"no scaler is stored at {path}")
        scaler = cls(state["scaler_type"])
        scaler._scales = {
            name: ColumnScale(**scale) for name, scale in state["columns"].items()
        }
        return scaler
