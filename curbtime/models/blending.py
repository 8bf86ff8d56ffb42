"""Blend saved models by averaging their predictions with learned weights."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.functions import durations
from curbtime.models.catalog import Catalog
from curbtime.models.examples import feature_array
from curbtime.models.scoring import with_outputs
from curbtime.operators.frames import spread
from curbtime.schema import LABEL
from curbtime.sources.outputs import OutputFolder

DEFAULT_MEMBERS = 3

# Capped because the weight search tries every subset of members.
MAX_MEMBERS = 12


def _solve_subset_weights(gram: np.ndarray, members: Sequence[int]) -> np.ndarray:
    """Solve for the optimal weights, of any sign, that sum to 1 and are 0 outside ``members``.

    Shifting weight from the most accurate member to the others gives an unconstrained
    least-squares problem. It is normalized first, since one member's errors may dwarf the rest.
    """
    best, *others = sorted(members, key=lambda member: gram[member, member])
    identity = np.eye(len(gram))
    directions = identity[others] - identity[best]
    norms = np.sqrt(np.abs(np.diag(directions @ gram @ directions.T)))
    directions = directions[norms > 0] / norms[norms > 0, None]
    steps = np.linalg.lstsq(directions @ gram @ directions.T, -directions @ gram[best])[
        0
    ]
    return identity[best] + steps @ directions


def convex_weights(gram: np.ndarray) -> np.ndarray:
    """Return the non-negative weights that sum to 1 and minimize the squared error.

    ``gram[i, j]`` is the dot product of the errors of members i and j. The optimum equals the
    unconstrained solution on its active set. Ties prefer fewer members, then earlier ones.
    """
    members = range(len(gram))
    subsets = (subset for size in members for subset in combinations(members, size + 1))
    candidates = (_solve_subset_weights(gram, subset) for subset in subsets)
    feasible = (weights for weights in candidates if (weights >= 0).all())
    return min(feasible, key=lambda weights: weights @ gram @ weights)


def _error_products(examples: DataFrame, catalog: Catalog) -> np.ndarray:
    """Compute the Gram matrix of the models' errors on ``examples`` in a single scan."""
    num_models = len(catalog.models)
    errors = [F.col("outputs")[i] - F.col(LABEL) for i in range(num_models)]
    pairs = list(combinations_with_replacement(range(num_models), 2))
    scored_df = with_outputs(spread(examples), catalog, outputs=feature_array())
    sums = scored_df.agg(
        *(F.sum(errors[row] * errors[column]) for row, column in pairs)
    ).first()
    gram = np.zeros((num_models, num_models))
    for (row, column), total in zip(pairs, sums, strict=True):
        gram[row, column] = gram[column, row] = total or 0.0
    return gram


@dataclass(frozen=True)
class Blend:
    """A weighted ensemble, with weights keyed by each member's catalog name."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, catalog: Catalog, members: int = DEFAULT_MEMBERS
    ) -> Self:
        """Blend the top usable models by reported R-squared. With no examples, the best gets weight 1."""
        if not 1 <= members <= MAX_MEMBERS:
            raise ValueError(f"a blend has 1 to {MAX_MEMBERS} members, got {members}")
        if not catalog.models:
            raise ValueError(f"no stored model is usable: {catalog.unusable}")
        selected = catalog.only(catalog.models[:members])
        weights = convex_weights(_error_products(examples, selected))
        return cls(dict(zip(selected.models, weights.tolist(), strict=True)))

    def predict(self, features: DataFrame, catalog: Catalog) -> DataFrame:
        """Add ``blended_log``, ``seconds`` and the members' range (``lowest_log``, ``highest_log``)."""
        members = catalog.only(list(self.weights))
        outputs = F.col("_outputs")
        lowest = F.array_min(outputs)
        highest = F.array_max(outputs)
        mean = sum(
            outputs[i] * weight for i, weight in enumerate(self.weights.values())
        )
        # Clamp, since floating-point error can push the mean of equal outputs just out of range.
        blended = F.least(F.greatest(mean, lowest), highest)
        return (
            with_outputs(features, members, _outputs=feature_array())
            .withColumns(
                {"lowest_log": lowest, "highest_log": highest, "blended_log": blended}
            )
            .withColumn(
                "seconds",
                durations.clamp_duration(durations.from_log(F.col("blended_log"))),
            )
            .drop("_outputs")
        )

    def save(self, folder: OutputFolder) -> None:
        """Write the member names and weights to ``blend.json``."""
        folder.summary("blend", dict(self.weights))

    @classmethod
    def load(cls, folder: OutputFolder) -> Self:
        """Load a blend written by ``save``."""
        weights = folder.read_summary("blend")
        if weights is None:
            raise FileNotFoundError(f"no blend is stored in {folder.root}")
        return cls(weights)
