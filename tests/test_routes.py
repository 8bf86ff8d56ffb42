"""Tests for routing binned rows through a decision tree during training."""

import numpy as np
import pytest

from curbtime.models.binning import Bins
from curbtime.models.splits import TreeBuilder, TreeConstraints


def _grow_tree(depth: int, width: int) -> tuple[TreeBuilder, np.ndarray, list[int]]:
    """Grow a tree on one feature with ``width`` bins and three features packed into one bin code.

    Return the tree, the bin codes and each row's expected leaf path.
    """
    rng = np.random.default_rng(depth)
    bin_counts = np.array([width, 7, 3, 2])
    edges = [np.arange(num_bins - 1) + 0.5 for num_bins in bin_counts]
    bins = Bins(
        edges, np.array([0, 1, 1, 1]), np.array([1, 1, 7, 21]), bin_counts, width
    )
    rows = rng.integers(bin_counts, size=(2000, len(bin_counts)))
    sample = (
        bins.codes(rows),
        np.sin(3 * rows / bin_counts).sum(axis=1),
        np.ones(len(rows)),
    )
    tree = TreeBuilder(bins, TreeConstraints(depth, 2, len(bin_counts)), (1,))
    while tree.is_growing:
        tree.split(tree.route().sums([sample]))

    splits = dict(tree.nodes[["path", "split"]].tolist())
    paths = []
    for bin_indices in rows + bin_counts.cumsum() - bin_counts:
        path = 1
        while (split := splits[path]) >= 0:
            path = 2 * path + int(
                bin_indices[bin_counts.cumsum().searchsorted(split, "right")] > split
            )
        paths.append(path)
    return tree, sample[0], paths


@pytest.mark.parametrize("width", [64, 256, 300])
@pytest.mark.parametrize("depth", [0, 1, 5, 9])
def test_rows_reach_expected_leaves_using_lookups_only_beyond_depth_five(depth, width):
    tree, codes, expected_paths = _grow_tree(depth, width)
    route = tree.route()
    steps = route.steps() if depth > 5 else None
    assert tree.nodes["path"][route.reached(codes, steps)].tolist() == expected_paths
