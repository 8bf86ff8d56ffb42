"""Ridge regression from mergeable moments.

One scan reduces any number of rows to their means and centered cross products. These add up
across folds and stream batches, so cross-validation needs one scan for all its fits and a stream
never reads old rows again. Centering also keeps coordinates, whose spread is tiny next to their
size, accurate where raw sums of squares would not be.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbtime.models.examples import TrainingSet, feature_array
from curbtime.models.kernels import as_matrix
from curbtime.models.settings import RidgeSettings
from curbtime.sources.outputs import OutputFolder


@dataclass(frozen=True)
class Moments:
    """Row count, column means and the sums of products of deviations from those means."""

    rows: int
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, columns: int) -> Self:
        """The moments of no rows."""
        return cls(0, np.zeros(columns), np.zeros((columns, columns)))

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        """The moments of a matrix with one row per example."""
        means = matrix.mean(axis=0)
        deviations = matrix - means
        return cls(len(matrix), means, deviations.T @ deviations)

    def __add__(self, other: Self) -> Self:
        rows = self.rows + other.rows
        share = other.rows / rows if rows else 0.0
        gap = other.means - self.means
        between = np.outer(gap, gap) * self.rows * share
        return type(self)(
            rows, self.means + gap * share, self.scatter + other.scatter + between
        )

    def to_dict(self) -> dict[str, Any]:
        """The moments as plain numbers, with the matrix row after row."""
        return {
            "rows": self.rows,
            "means": self.means.tolist(),
            "scatter": self.scatter.ravel().tolist(),
        }

    @classmethod
    def from_dict(cls, stored: dict[str, Any]) -> Self:
        """The reverse of ``to_dict``."""
        means = np.array(stored["means"])
        return cls(
            stored["rows"], means, np.reshape(stored["scatter"], (len(means), -1))
        )


def moments_by_group(
    df: DataFrame, columns: Sequence[str], group: Column
) -> dict[int, Moments]:
    """The moments of the columns for each value of ``group``, a whole number with few values."""
    width = len(columns)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: Moments.empty(width))
        for batch in batches:
            groups = batch["group"].to_numpy()
            matrix = as_matrix(batch["values"], width)
            for value in np.unique(groups).tolist():
                totals[value] += Moments.of(matrix[groups == value])
        for value, moments in totals.items():
            yield pa.RecordBatch.from_pylist([{"group": value, **moments.to_dict()}])

    partials = df.select(
        group.cast("long").alias("group"), feature_array(columns).alias("values")
    ).mapInArrow(
        summarize, "group long, rows long, means array<double>, scatter array<double>"
    )

    # Each cell of the matrix is merged on its own, so no task holds all partitions' matrices.
    cell, rows = F.col("cell"), F.col("rows")
    same_cell = Window.partitionBy("group", "cell")
    left = F.get("means", (cell / width).cast("int"))
    right = F.get("means", cell % width)
    cells = partials.select(
        "group", "rows", "means", F.posexplode("scatter").alias("cell", "sum")
    )
    cells = cells.select(
        "group", "rows", "cell", "sum", left.alias("left"), right.alias("right")
    )
    overall = {
        f"{side}_overall": F.sum(rows * F.col(side)).over(same_cell)
        / F.sum(rows).over(same_cell)
        for side in ("left", "right")
    }
    between = F.expr("rows * (`left` - left_overall) * (`right` - right_overall)")
    merged = (
        cells.withColumns(overall)
        .groupBy("group", "cell")
        .agg(F.sum(rows), F.first("right_overall"), F.sum(F.col("sum") + between))
    )

    by_group = defaultdict(list)
    for value, _, *figures in sorted(merged.collect()):
        by_group[value].append(figures)
    moments = {}
    for value, figures in by_group.items():
        counts, means, scatter = zip(*figures, strict=True)
        matrix = np.reshape(scatter, (width, width))
        moments[value] = Moments(counts[0], np.array(means[:width]), matrix)
    return moments


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """The moments of the columns over the whole table."""
    return moments_by_group(df, columns, F.lit(0)).get(0, Moments.empty(len(columns)))


@dataclass(frozen=True)
class LinearRegressor:
    """An intercept and one coefficient per feature."""

    intercept: float
    coefficients: Sequence[float]

    @classmethod
    def solve(cls, moments: Moments, settings: RidgeSettings) -> Self:
        """The exact ridge solution for moments whose last column is the label."""
        if moments.rows == 0:
            raise ValueError("there are no examples to fit a model on")
        if settings.penalty <= 0:
            raise ValueError(
                "the penalty must be positive, since the features are collinear"
            )
        gram = moments.scatter[:-1, :-1]
        target = moments.scatter[:-1, -1]
        weights = np.linalg.solve(gram + settings.penalty * np.eye(len(gram)), target)
        return cls(
            float(moments.means[-1] - moments.means[:-1] @ weights), weights.tolist()
        )

    @classmethod
    def fit(cls, training: TrainingSet, settings: RidgeSettings, seed: int) -> Self:
        """Fit in one scan. The solution is unique, so the seed plays no part."""
        columns = [*training.features, training.label]
        return cls.solve(compute_moments(training.examples, columns), settings)

    def predict(self, df: DataFrame, features: Sequence[str], output: str) -> DataFrame:
        """Add the prediction as a plain expression."""
        values = feature_array(features)
        terms = (
            values[place] * weight for place, weight in enumerate(self.coefficients)
        )
        return df.withColumn(output, sum(terms, F.lit(self.intercept)))

    def importances(self) -> np.ndarray:
        """The absolute coefficients."""
        return np.abs(self.coefficients)

    def terms(self, features: Sequence[str]) -> list[tuple[str, float]]:
        """Each feature with its coefficient, then ``intercept`` with its value."""
        return [
            *zip(features, self.coefficients, strict=True),
            ("intercept", self.intercept),
        ]

    def save(self, folder: OutputFolder) -> None:
        """Store the numbers as JSON, which keeps every digit."""
        folder.summary(
            "weights", {"intercept": self.intercept, "coefficients": self.coefficients}
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> Self:
        """The regressor that ``save`` stored."""
        return cls(**folder.read_summary("weights"))
