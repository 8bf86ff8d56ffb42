"""Histogram aggregation and split finding for regression trees.

Histograms (``sums``) hold one complex number per node and bin, so a single addition accumulates
both the weighted target (real part) and the sample count (imaginary part). A node's ``path`` is its
binary heap index: the root is 1, and the left and right children of node n are 2n and 2n + 1.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from curbtime.models.binning import Bins
from curbtime.models.kernels import TESTED_LEVELS, take_unchecked

# ``split`` is a global bin index across all features, or -1 for a leaf.
NODE = np.dtype([("path", "i8"), ("split", "i8"), ("gain", "f8"), ("sum", "c16")])

# Variance reductions at or below this threshold are floating-point noise.
_MIN_GAIN = np.finfo(float).eps

# Candidate splits evaluated per batch, sized so that temporary arrays fit in the CPU cache.
_SPLITS_AT_ONCE = 32_768


class TreeConstraints(NamedTuple):
    """Limits on tree growth. Each split considers ``features_per_split`` random features."""

    max_depth: int
    min_leaf_rows: int
    features_per_split: int


class RoutingTable(NamedTuple):
    """Compact tree representation that tasks use to route rows to leaves.

    A leaf is its own ``left`` child and routes all rows left. ``slot`` is a node's index in the
    requested histograms, or -1 if not requested, and ``shape`` is the histogram array's shape.
    ``tests`` holds a code index, a modulus (0 for none) and a threshold for each split in the top
    levels. A row goes right if that code, after applying the modulus, exceeds the threshold.
    """

    depth: int
    code_no: np.ndarray
    left: np.ndarray
    goes_right: np.ndarray
    slot: np.ndarray
    shape: tuple[int, int, int]
    tests: dict[int, tuple[int, int, int]]

    def steps(self) -> np.ndarray:
        """Return the transition table that maps a node and code to the next node."""
        return self.left[:, None] + np.unpackbits(
            self.goes_right, axis=1, count=self.shape[2]
        )

    def reached(self, codes: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row."""
        node_ids = np.empty(codes.shape[1], np.intp)
        node_ids[:] = self._past_tests(codes, 0)
        if self.depth <= TESTED_LEVELS:
            return node_ids
        rows = np.arange(len(node_ids))
        offsets = self.code_no * len(node_ids)
        for _ in range(TESTED_LEVELS, self.depth):
            flat_indices = take_unchecked(offsets, node_ids)
            flat_indices += rows
            node_ids *= steps.shape[1]
            node_ids += take_unchecked(codes, flat_indices)
            node_ids = take_unchecked(steps, node_ids)
        return node_ids

    def _past_tests(self, codes: np.ndarray, node: int) -> np.ndarray | int:
        """Apply ``tests`` starting at ``node`` and return each row's node index as one byte."""
        if node not in self.tests:
            return node
        (code_no, modulus, threshold), child = self.tests[node], int(self.left[node])
        code = codes[code_no]
        goes_right = (
            (code - code // modulus * modulus if modulus else code) > threshold
        ).view(np.uint8)
        left = self._past_tests(codes, child)
        right = self._past_tests(codes, child + 1)
        return left + goes_right * (right - left)

    def sums(
        self, samples: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Aggregate ``(codes, targets, weights)`` into histograms by code index, slot and code."""
        sums = np.zeros(self.shape, complex)
        steps = self.steps()
        for sample in samples:
            self.add(sums, steps, sample)
        return sums

    def add(
        self, sums: np.ndarray, steps: np.ndarray, sample: Sequence[np.ndarray]
    ) -> None:
        """Add one ``(codes, targets, weights)`` sample to the requested histograms in place."""
        codes, targets, weights = sample
        slots = take_unchecked(self.slot, self.reached(codes, steps))
        rows = np.flatnonzero((slots >= 0) & (weights > 0))
        row_stats = _row_statistics(
            take_unchecked(targets, rows), take_unchecked(weights, rows)
        )
        offsets = take_unchecked(slots, rows) * self.shape[2]
        offsets = offsets.astype(np.min_scalar_type(sums[0].size - 1))
        codes = take_unchecked(codes, rows, axis=1)
        for histogram, code_values in zip(
            sums.reshape(len(sums), -1), codes, strict=True
        ):
            np.add.at(histogram, (offsets + code_values).astype(np.intp), row_stats)


def _row_statistics(targets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Pack each row's weighted target and sample count into a complex number."""
    stats = np.empty(len(targets), complex)
    counts = weights.astype(float)
    stats.real, stats.imag = targets * counts, counts
    return stats


class TreeBuilder:
    """Builds a regression tree, or the subtree rooted at ``path``, one level per ``split`` call.

    Nodes at ``until_depth`` or with at most ``until_rows`` rows are deferred.
    """

    def __init__(
        self,
        bins: Bins,
        constraints: TreeConstraints,
        seed: tuple[int, ...],
        path: int = 1,
        until_depth: int | None = None,
        until_rows: int = 0,
    ) -> None:
        self.nodes = np.array([(path, -1, 0, 0)], NODE)
        self._bins, self._limits = bins, constraints
        self._random = np.random.default_rng([*seed, path])
        self._until_depth = until_depth or constraints.max_depth
        self._until_rows = until_rows
        self._open, self._depth = np.array([0]), 0
        self._parent_sums: np.ndarray | None = None
        self._feature = np.repeat(np.arange(len(bins.size)), bins.size)
        self._left = np.array([0])
        self._tests: dict[int, tuple[int, int, int]] = {}

    @property
    def is_growing(self) -> bool:
        """Whether any open nodes still need histograms."""
        return len(self._open) > 0

    def route(self) -> RoutingTable:
        """Build a routing table that requests histograms only for the smaller of two open siblings.

        The larger sibling's histogram is derived by subtraction from the parent's.
        """
        bins, split = self._bins, self.nodes["split"]
        requested = self._open[: (len(self._open) + 1) // 2]
        slot = np.full(len(split), -1, np.int32)
        feature = self._feature[split]
        slot[requested] = np.arange(len(requested))
        bin_ids = np.arange(bins.width) // bins.stride[:, None] % bins.size[:, None]
        bin_ids += (bins.size.cumsum() - bins.size)[:, None]
        goes_right = np.packbits(
            (bin_ids[feature] > split[:, None]) & (split >= 0)[:, None], 1
        )
        shape = bins.code_count, len(requested), bins.width
        code_no = bins.code_no[feature]
        tests = dict(self._tests)
        return RoutingTable(
            self._depth, code_no, self._left, goes_right, slot, shape, tests
        )

    def split(self, sums: np.ndarray) -> None:
        """Split open nodes to maximize variance reduction, given the histograms for ``route``."""
        if self._parent_sums is not None:
            smaller_sums, sums = sums, np.concatenate([sums, self._parent_sums], axis=1)
            sums[:, smaller_sums.shape[1] :] -= smaller_sums
        step = 1 + _SPLITS_AT_ONCE // len(self._feature)
        results = [
            self._best(sums[:, i : i + step]) for i in range(0, sums.shape[1], step)
        ]
        best, gain, left_sum, total = map(np.concatenate, zip(*results, strict=True))
        self.nodes["sum"][self._open] = total
        to_split = np.flatnonzero(
            (gain > _MIN_GAIN) & self._may_split(self.nodes[self._open])
        )
        parents = self._open[to_split]
        best = best[to_split]
        self.nodes["split"][parents], self.nodes["gain"][parents] = best, gain[to_split]
        if self._depth < TESTED_LEVELS:
            self._tests.update(zip(parents.tolist(), self._tests_of(best), strict=True))

        children = np.zeros((len(parents), 2), NODE)
        children["path"], children["split"] = (
            2 * self.nodes["path"][parents, None] + [0, 1],
            -1,
        )
        children["sum"].T[:] = left_sum[to_split], total[to_split] - left_sum[to_split]
        child_ids = len(self.nodes) + np.arange(children.size).reshape(-1, 2)
        self.nodes, self._left = np.append(self.nodes, children), np.append(
            self._left, child_ids
        )
        self._left[parents] = child_ids[:, 0]

        is_open = (self._may_split(children) & ~self._is_for_later(children)).any(
            axis=1
        )
        ids_by_size = np.take_along_axis(
            child_ids, children["sum"].imag.argsort(kind="stable"), 1
        )
        self._open, self._depth = ids_by_size[is_open].T.ravel(), self._depth + 1
        self._parent_sums = sums[:, to_split[is_open]]

    def left_for_later(self) -> np.ndarray:
        """Return the indices of deferred leaves whose subtrees still need to be built."""
        is_deferred = self._may_split(self.nodes) & self._is_for_later(self.nodes)
        return np.flatnonzero(is_deferred & (self.nodes["split"] < 0))

    def _tests_of(self, splits: np.ndarray) -> Iterable[tuple[int, int, int]]:
        """Build the routing ``tests``. The last feature packed into a code needs no modulus."""
        bins, feature = self._bins, self._feature[splits]
        span = bins.stride * bins.size
        code_span = np.zeros_like(bins.size)
        np.maximum.at(code_span, bins.code_no, span)
        modulus = np.where(span < code_span[bins.code_no], span, 0)
        left_bins = splits + 1 - (bins.size.cumsum() - bins.size)[feature]
        tests = (
            bins.code_no[feature],
            modulus[feature],
            left_bins * bins.stride[feature] - 1,
        )
        return zip(*(field.tolist() for field in tests), strict=True)

    def _best(self, sums: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each node's best split, its gain, the left child's sum and the total sum."""
        left = self._bins.running_sums(sums)
        gains = self._gains(left)
        total = left[:, -1].copy()
        nodes = np.arange(len(left))
        best = gains.argmax(axis=1)
        return best, gains[nodes, best] / total.imag.clip(1), left[nodes, best], total

    def _gains(self, left: np.ndarray) -> np.ndarray:
        """Return the squared error reduction of each candidate split, or 0 if it is not allowed."""
        count = left[:, -1:].imag
        total = left[:, -1:].real
        left_count = left.imag.copy()
        gains = left_count * (total / np.maximum(count, 1))
        np.subtract(left.real, gains, out=gains)
        gains *= gains
        gains *= count
        min_rows = self._limits.min_leaf_rows
        num_bins = self._bins.size
        allowed = (left_count >= min_rows) & (left_count <= count - min_rows)
        if self._limits.features_per_split < len(num_bins):
            ranks = self._random.random((len(left), len(num_bins))).argsort(axis=1)
            allowed &= np.repeat(
                ranks < self._limits.features_per_split, num_bins, axis=1
            )
        gains *= allowed
        left_count *= count - left_count
        gains /= np.maximum(left_count, 1, out=left_count)
        return gains

    def _may_split(self, nodes: np.ndarray) -> np.ndarray:
        has_enough_rows = nodes["sum"].imag >= 2 * self._limits.min_leaf_rows
        return has_enough_rows & (nodes["path"] < 1 << self._limits.max_depth)

    def _is_for_later(self, nodes: np.ndarray) -> np.ndarray:
        return (nodes["path"] >= 1 << self._until_depth) | (
            nodes["sum"].imag <= self._until_rows
        )


def means(nodes: np.ndarray) -> np.ndarray:
    """Return the mean target of each node."""
    return nodes["sum"].real / nodes["sum"].imag.clip(1)
