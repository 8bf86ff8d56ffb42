"""Hyperparameter search that minimizes cross-validated error.

Trials are sampled randomly rather than chosen from earlier results, so they can run concurrently
and a search is reproducible from its seed. Trials that differ only in size share one fit per fold,
since the largest model can be pruned to evaluate the others.
"""

import math
import random
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from curbtime.functions.draws import DEFAULT_SEED
from curbtime.models.duration_model import DurationModel
from curbtime.models.evaluation import Folds
from curbtime.models.examples import TrainingSet
from curbtime.models.settings import (
    SEARCH_RANGES,
    ForestSettings,
    Ranges,
    Settings,
    resolve_settings,
)
from curbtime.operators.frames import create_local_df
from curbtime.operators.sampling import DEFAULT_FOLDS
from curbtime.session import map_concurrently

DEFAULT_TRIALS = 50


@dataclass(frozen=True)
class SearchResult:
    """The hyperparameters and cross-validated error of each trial."""

    ranges: Ranges
    trials: Sequence[Settings]
    errors: Sequence[float]

    @property
    def best_trial(self) -> int:
        """Index of the first trial with the lowest error."""
        return self.errors.index(min(self.errors))

    @property
    def best_settings(self) -> Settings:
        """Settings of the best trial, which can be passed to ``DurationModel``."""
        return self.trials[self.best_trial]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per trial with the tuned hyperparameters, ``cv_rmse`` and ``is_best``."""
        params_ddl = ", ".join(
            f"{name} {'int' if isinstance(low, int) else 'double'}"
            for name, (low, _) in self.ranges.items()
        )
        rows = [
            (
                i,
                *(getattr(trial, name) for name in self.ranges),
                error,
                i == self.best_trial,
            )
            for i, (trial, error) in enumerate(
                zip(self.trials, self.errors, strict=True)
            )
        ]
        schema = f"trial_no int, {params_ddl}, cv_rmse double, is_best boolean"
        return create_local_df(spark, rows, schema)


def _align_split_limits(
    split_sizes: Sequence[int], leaf_sizes: Sequence[int]
) -> list[int]:
    """Pair minimum split and leaf sizes by rank, capping each split size at twice the leaf size.

    Spark ML only supports a minimum leaf size. Without the cap, it would fit with a larger leaf
    size than the trial reports.
    """
    leaf_order = sorted(range(len(leaf_sizes)), key=leaf_sizes.__getitem__)
    split_size_by_index = dict(zip(leaf_order, sorted(split_sizes), strict=True))
    return [
        min(split_size_by_index[i], 2 * leaf_size)
        for i, leaf_size in enumerate(leaf_sizes)
    ]


def sample_trials(
    base: Settings, ranges: Ranges, trials: int, shapes: int, seed: int
) -> list[Settings]:
    """Generate trials by Latin hypercube sampling, with one value per equal-width stratum.

    Hyperparameters in ``SIZES`` get one stratum per trial, and the others get ``shapes`` strata.
    The tree count increases across trials while the non-size combinations repeat round-robin, so
    each combination is evaluated from small to large models.
    """
    rng = random.Random(seed)
    values = {}
    for name, (low, high) in ranges.items():
        count = trials if name in base.SIZES else shapes
        strata = (
            range(count) if name == base.SIZES[0] else rng.sample(range(count), count)
        )
        quantiles = [(stratum + rng.random()) / count for stratum in strata]
        if isinstance(low, int):
            values[name] = [low + int(q * (high - low + 1)) for q in quantiles]
        else:
            values[name] = [low + q * (high - low) for q in quantiles]
    if "min_split_rows" in values and "min_leaf_rows" in values:
        values["min_split_rows"] = _align_split_limits(
            values["min_split_rows"], values["min_leaf_rows"]
        )
    return [
        replace(
            base,
            **{name: samples[i % len(samples)] for name, samples in values.items()},
        )
        for i in range(trials)
    ]


def _group_trials_by_fit(trials: Sequence[Settings]) -> dict[Settings, list[Settings]]:
    """Map the settings of each model to fit to the trials that can be evaluated by pruning it."""
    groups = defaultdict(list)
    for trial in dict.fromkeys(trials):
        key = replace(trial, **dict.fromkeys(trial.SIZES, 0))
        if isinstance(key, ForestSettings):
            key = replace(key, min_leaf_rows=key.smallest_leaf, min_split_rows=2)
        groups[key].append(trial)

    def with_max_sizes(base: Settings, members: Sequence[Settings]) -> Settings:
        max_sizes = {
            name: max(getattr(member, name) for member in members)
            for name in base.SIZES
        }
        return replace(base, **max_sizes)

    return {with_max_sizes(key, members): members for key, members in groups.items()}


def tune(
    model_type: str,
    training: TrainingSet,
    trials: int = DEFAULT_TRIALS,
    seed: int = DEFAULT_SEED,
    *,
    ranges: Ranges | None = None,
    shapes: int | None = None,
    folds: int = DEFAULT_FOLDS,
) -> SearchResult:
    """Cross-validate ``trials`` hyperparameter sets on the same folds of the full training set.

    A trial's error is the square root of its mean MSE across folds.

    Args:
        ranges: Overrides some or all of the model type's ``SEARCH_RANGES``.
        shapes: Number of combinations of non-size hyperparameters; defaults to one per trial.
            The search runs at most ``shapes * folds`` fits.
    """
    if model_type not in SEARCH_RANGES:
        raise ValueError(
            f"{model_type!r} has no search ranges; tune one of {list(SEARCH_RANGES)}"
        )
    if trials < 1:
        raise ValueError(f"a search needs at least 1 trial, got {trials}")
    ranges = {**SEARCH_RANGES[model_type], **(ranges or {})}
    shapes = min(shapes or trials, trials)
    candidates = sample_trials(
        resolve_settings(model_type), ranges, trials, shapes, seed
    )
    trials_by_fit = _group_trials_by_fit(candidates)
    cv = Folds(training, folds, seed)

    def fit_and_score(task: tuple[Settings, int]) -> dict[Settings, float]:
        settings, fold = task
        model = DurationModel(model_type, settings, seed, training.profile).fit(
            cv.kept[fold]
        )
        errors = model.regressor.rmse_of_smaller(
            cv.held_out[fold], trials_by_fit[settings]
        )
        return dict(zip(trials_by_fit[settings], errors, strict=True))

    tasks = [(settings, fold) for settings in trials_by_fit for fold in range(folds)]
    fold_mses = defaultdict(list)
    for errors in map_concurrently(
        training.examples.sparkSession, fit_and_score, tasks
    ):
        for trial, rmse in errors.items():
            fold_mses[trial].append(rmse**2)
    return SearchResult(
        ranges, candidates, [math.sqrt(fmean(fold_mses[trial])) for trial in candidates]
    )
