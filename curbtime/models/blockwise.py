"""Gradient boosting for large tables, processing blocks of binned examples instead of single rows."""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtime.models.assembly import TREE_FRAGMENT_SCHEMA, GrownModel
from curbtime.models.binning import BLOCK_STORAGE, Bins, sum_over_partitions
from curbtime.models.kernels import take_unchecked
from curbtime.models.splits import TreeBuilder, TreeConstraints, RoutingTable, means
from curbtime.operators.frames import create_local_df
from curbtime.sources.storage import drop_checkpoint

# Checkpointing the residuals truncates the lineage, which ships every tree in it with each task.
_ROUNDS_PER_CHECKPOINT = 10


class BlockwiseGBTRegressor(GBTRegressor):
    """Squared-loss gradient boosting with the same algorithm and model type as ``GBTRegressor``.

    Only the random sampling and bin edges differ. ``featureSubsetStrategy`` must be a fraction,
    and early stopping uses no validation tolerance.
    """

    def _fit(self, vectors: DataFrame) -> GrownModel:
        return fit_boosters_jointly([self], vectors)[0]


class _BoostingState:
    """Training state for one estimator: tree constraints, tree weights and the trees fitted so far."""

    def __init__(self, estimator: GBTRegressor, bins: Bins) -> None:
        max_features = math.ceil(
            float(estimator.getFeatureSubsetStrategy()) * len(bins.edges)
        )
        self.limits = TreeConstraints(
            estimator.getMaxDepth(), estimator.getMinInstancesPerNode(), max_features
        )
        self._learner, self._bins = estimator, bins
        self._weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
        self._trees: list[bytes] = []
        self._least_error = math.inf

    @property
    def has_rounds_left(self) -> bool:
        """Whether ``maxIter`` allows another tree."""
        return len(self._trees) < len(self._weights)

    def add(self, tree: TreeBuilder) -> tuple[RoutingTable, np.ndarray]:
        """Add a tree and return its routing table and the leaf values to subtract from the targets."""
        self._trees.append(tree.nodes.tobytes())
        return tree.route(), 2 * self._weights[len(self._trees) - 1] * means(tree.nodes)

    def goes_on_after(self, error: float) -> bool:
        """Return whether to continue boosting. Drop the last tree if it did not reduce the error."""
        if self._trees:
            if error >= self._least_error:
                self._trees.pop()
                return False
            self._least_error = error
        return self.has_rounds_left

    def model(self, spark: SparkSession) -> GrownModel:
        """Build a model from the retained trees."""
        fragments_df = create_local_df(
            spark, enumerate(self._trees), TREE_FRAGMENT_SCHEMA
        )
        weights = self._weights[: len(self._trees)]
        return GrownModel(
            GBTRegressionModel, self._learner, fragments_df, weights, self._bins
        )


def fit_boosters_jointly(
    estimators: Sequence[GBTRegressor], vectors: DataFrame
) -> list[GrownModel]:
    """Fit several estimators in shared passes, giving the same models as fitting each separately.

    All estimators must have the same seed, ``maxBins``, subsampling rate and validation column.
    """
    spark, first = vectors.sparkSession, estimators[0]
    seed = first.getSeed() % 2**63
    early_stopping = first.isSet("validationIndicatorCol")
    is_validation = (
        F.col(first.getValidationIndicatorCol()) if early_stopping else F.lit(False)
    )
    train_df = vectors.where(~is_validation)
    bins = Bins.fit(train_df, num_rows := train_df.count(), first.getMaxBins(), seed)
    boosters = [_BoostingState(estimator, bins) for estimator in estimators]

    round_idx, active_ids, update_targets = (
        0,
        range(len(boosters)),
        partial(_init_targets, len(boosters)),
    )
    cached_rdds = [bins.blocks(vectors, num_rows, is_validation)]
    checkpoints = []
    try:
        while active_ids:
            subsample = partial(
                _with_sample_mask, (seed, round_idx), first.getSubsamplingRate()
            )
            cached_rdds.append(
                cached_rdds[-1]
                .mapPartitions(update_targets)
                .map(subsample)
                .persist(BLOCK_STORAGE)
            )
            if round_idx and round_idx % _ROUNDS_PER_CHECKPOINT == 0:
                cached_rdds[-1].checkpoint()
                checkpoints.append(cached_rdds[-1])
            trees = {
                i: TreeBuilder(bins, boosters[i].limits, (seed, round_idx))
                for i in active_ids
            }
            errors = _grow_level(cached_rdds[-1], trees)
            # That pass materialized this round's residuals, so the previous RDD can be unpersisted.
            cached_rdds.pop(0).unpersist()
            while len(checkpoints) > 1:
                drop_checkpoint(spark, checkpoints.pop(0))
            if early_stopping:
                trees = {
                    i: trees[i] for i in trees if boosters[i].goes_on_after(errors[i])
                }

            while growing := {i: tree for i, tree in trees.items() if tree.is_growing}:
                _grow_level(cached_rdds[-1], growing)
            leaves = {i: boosters[i].add(tree) for i, tree in trees.items()}
            active_ids = [
                i for i in trees if early_stopping or boosters[i].has_rounds_left
            ]
            # The first tree fits the labels. Later trees fit the negative gradient (2 * residual).
            update_targets = partial(
                _update_residuals,
                {i: leaves[i] for i in active_ids},
                1.0 if round_idx else 2.0,
            )
            round_idx += 1
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
        for blocks in checkpoints:
            drop_checkpoint(spark, blocks)
    return [booster.model(spark) for booster in boosters]


def _grow_level(blocks: RDD, trees: Mapping[int, TreeBuilder]) -> dict[int, float]:
    """Grow each booster's tree by one level in a single pass and return the validation errors."""
    stats = sum_over_partitions(
        blocks, partial(_level_sums, {i: tree.route() for i, tree in trees.items()})
    )
    for tree, histogram in zip(trees.values(), stats[: len(trees)], strict=True):
        tree.split(histogram)
    return dict(zip(trees, stats[len(trees) :], strict=True))


def _level_sums(routes: Mapping[int, RoutingTable], blocks: Iterator) -> list:
    """Return the boosters' histograms of sampled training rows, then their validation errors."""
    histograms = {i: np.zeros(route.shape, complex) for i, route in routes.items()}
    steps = {i: route.steps() for i, route in routes.items()}
    errors = dict.fromkeys(routes, 0.0)
    for (_, _, is_validation), (codes, targets, packed_mask) in blocks:
        sample_mask = np.unpackbits(packed_mask, count=codes.shape[1])
        for i, route in routes.items():
            if is_validation:
                errors[i] += np.square(targets[i]).sum()
            else:
                route.add(histograms[i], steps[i], (codes, targets[i], sample_mask))
    return [*histograms.values(), *errors.values()]


def _init_targets(num_boosters: int, blocks: Iterator) -> Iterator[tuple]:
    """Yield the blocks with every booster's targets initialized to the labels."""
    for key, (codes, labels) in blocks:
        yield key, (codes, dict.fromkeys(range(num_boosters), labels))


def _with_sample_mask(seed: tuple, share: float, block: tuple) -> tuple:
    """Add a bitmask to the block that marks the rows sampled for this boosting round."""
    key, (codes, targets) = block
    rng = np.random.default_rng([*seed, 0, *key[:2]])
    return key, (
        codes,
        targets,
        np.packbits(rng.random(codes.shape[1], np.float32) < share),
    )


def _update_residuals(
    leaves: Mapping[int, tuple[RoutingTable, np.ndarray]],
    scale: float,
    blocks: Iterator,
) -> Iterator[tuple]:
    """For each booster in ``leaves``, scale the targets and subtract each row's leaf value."""
    steps = {i: route.steps() for i, (route, _) in leaves.items()}
    for key, (codes, targets, _) in blocks:
        residuals = {
            i: scale * targets[i]
            - take_unchecked(values, route.reached(codes, steps[i]))
            for i, (route, values) in leaves.items()
        }
        yield key, (codes, residuals)
