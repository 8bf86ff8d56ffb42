"""Test sparse serialization and cross-partition aggregation of per-node histogram sums."""

import pickle

import numpy as np
import pytest

from curbtime.models import binning


def _make_random_sums(seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    counts = rng.poisson(0.5, (4, 32, 64)) * seed**4
    return counts * (rng.normal(size=counts.shape) + 1j)


def test_empty_bins_are_not_serialized():
    assert (
        len(pickle.dumps(binning._to_sparse(_make_random_sums(1))))
        < _make_random_sums(1).nbytes / 4
    )


@pytest.mark.parametrize("merged", [2, 32])
def test_sum_over_partitions_matches_local_sum(spark, monkeypatch, merged):
    monkeypatch.setattr(binning, "_MAX_MERGED", merged)
    partial_sums = [_make_random_sums(seed) for seed in (0, 1, 2, 5, 20, 30)]
    blocks = spark.sparkContext.parallelize(partial_sums, len(partial_sums))
    total, count = binning.sum_over_partitions(
        blocks, lambda partition: (sum(partition), 1)
    )
    assert count == len(partial_sums) and (total.imag == sum(partial_sums).imag).all()
    np.testing.assert_allclose(total, sum(partial_sums), rtol=1e-14)
