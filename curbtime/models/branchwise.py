"""Random forests for large tables: grow the top levels in a few passes, then shuffle by branch.

Deep in a tree, the node histograms are larger than the rows they summarize. Once a node has few
enough rows, they are therefore shuffled to a single task, which grows the rest of that branch.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched

import numpy as np
from pyspark import RDD
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from curbtime.models.assembly import TREE_FRAGMENT_SCHEMA, GrownModel
from curbtime.models.binning import Bins, reuse_freed_memory, sum_over_partitions
from curbtime.models.kernels import take_unchecked
from curbtime.models.splits import TreeBuilder, TreeConstraints, RoutingTable
from curbtime.operators.frames import create_local_df, union_all
from curbtime.sources.storage import materialize_table

MAX_BRANCH_ROWS = 250_000

# Trees are batched to share passes and a shuffle, up to these tree and shuffled-row limits.
_MAX_TREES_AT_ONCE = 7
_MAX_SHUFFLED_ROWS = 64_000_000

# A task subdivides its branch after this many levels to bound histogram memory.
_LEVELS_AT_ONCE = 8


class BranchwiseForestRegressor(RandomForestRegressor):
    """Random forest with the same algorithm and model type as ``RandomForestRegressor``.

    Only the bootstrap samples and bin edges differ. Every split considers all features.
    """

    def _fit(self, vectors: DataFrame) -> GrownModel:
        spark = vectors.sparkSession
        seed = self.getSeed() % 2**63
        num_rows = vectors.count()
        bins = Bins.fit(vectors, num_rows, self.getMaxBins(), seed)
        num_trees = self.getNumTrees()
        constraints = TreeConstraints(
            self.getMaxDepth(), self.getMinInstancesPerNode(), len(bins.edges)
        )
        batch_size = min(max(_MAX_SHUFFLED_ROWS // num_rows, 1), _MAX_TREES_AT_ONCE)
        blocks = bins.blocks(vectors, num_rows)
        try:
            grow_batch = partial(_grow_trees, spark, blocks, bins, constraints, seed)
            fragments_df = union_all(
                map(grow_batch, batched(range(num_trees), batch_size))
            )
        finally:
            blocks.unpersist()
        return GrownModel(
            RandomForestRegressionModel, self, fragments_df, [1.0] * num_trees, bins
        )


def _grow_trees(
    spark: SparkSession,
    blocks: RDD,
    bins: Bins,
    constraints: TreeConstraints,
    seed: int,
    numbers: Sequence[int],
) -> DataFrame:
    """Grow the trees with IDs in ``numbers`` and return a materialized ``TREE_FRAGMENT_SCHEMA`` table."""
    trees = {
        tree_id: TreeBuilder(bins, constraints, (seed,), until_rows=MAX_BRANCH_ROWS)
        for tree_id in numbers
    }
    while routes := {
        tree_id: tree.route() for tree_id, tree in trees.items() if tree.is_growing
    }:
        for tree_id, histogram in zip(
            routes,
            sum_over_partitions(blocks, partial(_upper_level_sums, seed, routes)),
            strict=True,
        ):
            trees[tree_id].split(histogram)

    top_fragments, branches = [], []
    for tree_id, tree in trees.items():
        deferred = tree.left_for_later()
        top_fragments.append((tree_id, np.delete(tree.nodes, deferred).tobytes()))
        routes[tree_id] = tree.route()
        routes[tree_id].slot[deferred] = len(branches) + np.arange(len(deferred))
        branches += [(tree_id, path) for path in tree.nodes["path"][deferred].tolist()]

    def grow_branch(group: tuple[int, Iterable]) -> tuple[int, bytes]:
        reuse_freed_memory()
        tree_id, path = branches[group[0]]
        chunks = [chunk for _, chunk in sorted(group[1], key=lambda pair: pair[0])]
        sample = list(map(np.hstack, zip(*chunks, strict=True)))
        return tree_id, b"".join(
            _grow_branch_fragments(bins, constraints, path, sample)
        )

    branch_rdd = (
        blocks.mapPartitionsWithIndex(partial(_key_samples_by_branch, seed, routes))
        .groupByKey(max(len(branches), 1), int)
        .map(grow_branch)
    )
    fragments_df = spark.createDataFrame(branch_rdd, TREE_FRAGMENT_SCHEMA).union(
        create_local_df(spark, top_fragments, TREE_FRAGMENT_SCHEMA)
    )
    fragments_df = materialize_table(fragments_df.repartition(len(numbers), "treeID"))
    branch_rdd.cleanShuffleDependencies()
    return fragments_df


def _bootstrap(seed: int, tree_id: int, blocks: Iterable[tuple]) -> Iterator[tuple]:
    """Add a tree's per-row Poisson bootstrap counts, using a lookup table indexed by 16 random bits."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
    widths = np.diff(np.rint(cdf * 2**16).astype(int), prepend=0)
    lookup_table = np.repeat(np.arange(len(widths), dtype=np.uint8), widths)
    for (partition_id, block_idx, _), (codes, targets) in blocks:
        rng = np.random.default_rng([seed, tree_id, partition_id, block_idx])
        bits = rng.integers(2**16, size=len(targets), dtype=np.uint16)
        yield codes, targets, take_unchecked(lookup_table, bits)


def _upper_level_sums(
    seed: int, routes: Mapping[int, RoutingTable], blocks: Iterator
) -> list[np.ndarray]:
    blocks = list(blocks)
    return [
        route.sums(_bootstrap(seed, tree_id, blocks))
        for tree_id, route in routes.items()
    ]


def _group_by_slot(
    route: RoutingTable, samples: Sequence[Sequence[np.ndarray]]
) -> Iterator[tuple[int, list]]:
    """Group the in-bag rows by the slot they are routed to."""
    steps = route.steps()
    slots = np.hstack(
        [
            take_unchecked(route.slot, route.reached(codes, steps))
            for codes, _, _ in samples
        ]
    )
    codes, targets, counts = map(np.hstack, zip(*samples, strict=True))
    indices = np.flatnonzero((slots >= 0) & (counts > 0))
    slots = take_unchecked(slots, indices).astype(np.min_scalar_type(route.slot.max()))
    indices = take_unchecked(indices, slots.argsort(kind="stable"))
    sizes = np.bincount(slots)
    for slot, slot_rows in enumerate(np.split(indices, sizes.cumsum())):
        if len(slot_rows):
            yield slot, [
                take_unchecked(codes, slot_rows, axis=1),
                take_unchecked(targets, slot_rows),
                take_unchecked(counts, slot_rows),
            ]


def _key_samples_by_branch(
    seed: int, routes: Mapping[int, RoutingTable], partition_id: int, blocks: Iterator
) -> Iterator[tuple]:
    if blocks := list(blocks):
        for tree_id, route in routes.items():
            for branch_id, chunk in _group_by_slot(
                route, list(_bootstrap(seed, tree_id, blocks))
            ):
                yield branch_id, (partition_id, chunk)


def _grow_branch_fragments(
    bins: Bins, constraints: TreeConstraints, path: int, sample: list
) -> Iterator[bytes]:
    """Grow the subtree rooted at ``path`` from the rows routed to it and yield its fragments."""
    levels_left = constraints.max_depth - (path.bit_length() - 1)
    stop_depth = (
        constraints.max_depth - (levels_left - 1) // _LEVELS_AT_ONCE * _LEVELS_AT_ONCE
    )
    tree = TreeBuilder(bins, constraints, (), path, stop_depth)
    while tree.is_growing:
        tree.split(tree.route().sums([sample]))
    deferred = tree.left_for_later()
    yield np.delete(tree.nodes, deferred).tobytes()
    if len(deferred):
        route = tree.route()
        paths = tree.nodes["path"][deferred].tolist()
        route.slot[deferred] = np.arange(len(deferred))
        for slot, branch_sample in _group_by_slot(route, [sample]):
            yield from _grow_branch_fragments(
                bins, constraints, paths[slot], branch_sample
            )
