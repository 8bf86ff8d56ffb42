"""Tests for the best-split search on tree levels with many nodes."""

import tracemalloc

import numpy as np

from curbtime.models import splits
from curbtime.models.binning import Bins


def _grow_deep_tree() -> tuple[np.ndarray, float]:
    """Return a deep tree's nodes and its last split search's peak memory per histogram byte."""
    rng = np.random.default_rng(1)
    bins_per_feature = np.full(12, 64)
    bins = Bins(
        [np.arange(63) + 0.5] * 12,
        np.arange(12),
        np.ones_like(bins_per_feature),
        bins_per_feature,
        64,
    )
    rows = rng.integers(bins_per_feature, size=(20_000, len(bins_per_feature)))
    sample = bins.codes(rows), rows.sum(axis=1), np.ones(len(rows))
    builder = splits.TreeBuilder(bins, splits.TreeConstraints(10, 2, 9), (1,))
    while builder.is_growing:
        histograms = builder.route().sums([sample])
        tracemalloc.start()
        builder.split(histograms)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    return builder.nodes, peak_bytes / histograms.nbytes


def test_wide_level_peak_memory_stays_close_to_size_of_both_sibling_histograms():
    assert _grow_deep_tree()[1] < 3


def test_tree_is_independent_of_split_search_batch_size(monkeypatch):
    batched_nodes, _ = _grow_deep_tree()
    monkeypatch.setattr(splits, "_SPLITS_AT_ONCE", 10**9)
    assert batched_nodes.tobytes() == _grow_deep_tree()[0].tobytes()
