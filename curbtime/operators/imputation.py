"""Filling missing values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.operators.frames import (
    nan_to_null,
    numeric_columns,
    present_columns,
    union_all,
)
from curbtime.operators.quantiles import exact_quantiles

STRATEGIES = ("mean", "median", "mode", "drop")


@dataclass(frozen=True)
class FillValues:
    """What replaces a missing value in each column. Can be learned once and applied to new rows.

    Most frequent values are held as text, which keeps wall-clock times free of any time zone.
    """

    values: Mapping[str, float | str | None]

    def apply(self, df: DataFrame) -> DataFrame:
        """Fill the gaps. Numeric columns become doubles, since a mean is rarely whole."""
        table = nan_to_null(df).withColumns(
            {name: F.col(name).cast("double") for name in numeric_columns(df)}
        )
        return table.withColumns(
            {
                name: F.coalesce(
                    name, F.lit(self.values[name]).cast(table.schema[name].dataType)
                )
                for name in present_columns(table, self.values)
            }
        )


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Each column's most frequent value as text, the smallest on ties; absent if it has none.

    Values are counted by a shuffle rather than by ``mode``, which holds them all in one task.
    """
    if not columns:
        return {}
    winners = union_all(
        df.groupBy(F.col(name).alias("value"))
        .count()
        .where(F.col("value").isNotNull())
        .agg(F.min(F.struct(-F.col("count"), "value")).alias("winner"))
        .select(F.lit(name).alias("name"), F.col("winner.value").cast("string"))
        for name in columns
    )
    return {name: value for name, value in winners.collect() if value is not None}


def fit_fill_values(
    df: DataFrame, columns: Sequence[str], strategy: str = "mean"
) -> FillValues:
    """Learn fill values: numeric columns by the strategy, all others by frequency."""
    if strategy not in ("mean", "median", "mode"):
        raise ValueError(
            f"cannot learn fill values by {strategy!r}; use mean, median or mode"
        )
    df = nan_to_null(df)
    numbers = [] if strategy == "mode" else numeric_columns(df.select(*columns))
    values = compute_modes(df, [name for name in columns if name not in numbers])
    if strategy == "median":
        values |= {
            name: found[0]
            for name, found in exact_quantiles(df, numbers, [0.5]).items()
        }
    elif numbers:
        values |= (
            df.agg(*(F.avg(name).alias(name) for name in numbers)).first().asDict()
        )
    return FillValues(values)


def impute(df: DataFrame, strategy: str = "mean") -> DataFrame:
    """Fill a table's gaps from its own values, or with ``drop`` remove the rows that have any."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    if strategy == "drop":
        return df.dropna()
    rows, *filled = nan_to_null(df).agg(F.count("*"), *map(F.count, df.columns)).first()
    with_gaps = [
        name for name, count in zip(df.columns, filled, strict=True) if count < rows
    ]
    return fit_fill_values(df, with_gaps, strategy).apply(df)
