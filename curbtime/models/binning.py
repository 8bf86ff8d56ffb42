"""Bin examples into cached blocks, so that a pass reads at most one byte per feature value."""

import gc
import math
import socket
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from curbtime.models.examples import TARGET_COL, vector_values
from curbtime.models.kernels import as_matrix
from curbtime.operators.frames import EVEN_PARTITIONS

# As in Spark ML, bin edges come from a sample. All rows are then binned and used for training.
_EDGE_SAMPLE_ROWS = 50_000

# Small enough for a block's temporary arrays to fit in the CPU cache.
_BLOCK_ROWS = 32_768

# Blocks are already serialized, and any other storage level would decompress them on every pass.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

# Task startup costs about as much as scanning ``_LIGHT_PARTITION_ROWS`` binned rows.
_LIGHT_PARTITION_ROWS = 300_000
_MAX_PARTITION_ROWS = 4_000_000

# Approximate maximum fan-in when a task or the driver merges per-partition sums.
_MAX_MERGED = 32

# Most bins of a deep node are empty, so histograms of at least this size are sent in sparse form.
_MIN_COMPACTED_SUMS = 4096

# GC freeze threshold. A pass creates far fewer objects, and a worker's imports create far more.
_MAX_SEARCHED_OBJECTS = 20_000

# Larger than a block's temporary arrays, but below the cap on glibc's dynamic mmap threshold.
_REUSED_BYTES = 16 * 2**20

# TCP_QUICKACK is only available on Linux.
_NO_DELAYS = {socket.TCP_NODELAY, getattr(socket, "TCP_QUICKACK", socket.TCP_NODELAY)}


def num_block_partitions(rows: int) -> int:
    """Pick a small, evenly divisible partition count that bounds partition size, ignoring cores."""
    for count in (3, 6, 12):
        if rows <= count * _LIGHT_PARTITION_ROWS:
            return count
    return EVEN_PARTITIONS * math.ceil(rows / (EVEN_PARTITIONS * _MAX_PARTITION_ROWS))


@cache
def _worker_sockets() -> list[socket.socket]:
    """Return this worker's sockets, including the one it receives tasks on."""
    return [obj for obj in gc.get_objects() if type(obj) is socket.socket]


def _disable_tcp_delays() -> None:
    """Disable Nagle's algorithm and delayed ACKs, which stall the end of task input and output.

    Each stall lasts 40 ms, which is longer than a short pass.
    """
    for connection in _worker_sockets():
        for option in _NO_DELAYS:
            with suppress(OSError):
                connection.setsockopt(socket.IPPROTO_TCP, option, 1)


def _freeze_gc() -> None:
    """Exclude imported libraries from the garbage collection that runs after each task.

    On a reused worker, that collection takes longer than a short pass.
    """
    if len(gc.get_objects()) > _MAX_SEARCHED_OBJECTS:
        gc.collect()
        gc.freeze()


@cache
def reuse_freed_memory() -> None:
    """Raise glibc's trim threshold so that temporary arrays do not page-fault on every block.

    glibc returns free memory to the OS once it reaches twice the largest allocation freed so far.
    """
    np.empty(_REUSED_BYTES, np.uint8)


def _to_sparse(stat: np.ndarray | float) -> tuple | np.ndarray | float:
    """Encode a large histogram as a sparse tuple of its non-empty bins, downcasting the counts."""
    if np.size(stat) < _MIN_COMPACTED_SUMS:
        return stat
    flat = stat.ravel()
    has_rows = flat.imag > 0
    values = flat.take(np.flatnonzero(has_rows))
    counts = values.imag.astype(np.min_scalar_type(int(values.imag.max(initial=0))))
    return stat.shape, np.packbits(has_rows), values.real.copy(), counts


def _accumulate(
    total: np.ndarray | float, stat: tuple | np.ndarray | float
) -> np.ndarray | float:
    """Add ``stat`` to ``total``. Sparse input is added in place, touching only non-empty bins."""
    if not isinstance(stat, tuple):
        return total + stat
    _, has_rows, target_sums, counts = stat
    values = np.empty(len(target_sums), complex)
    values.real, values.imag = target_sums, counts
    np.add.at(
        total.reshape(-1), np.flatnonzero(np.unpackbits(has_rows).view(bool)), values
    )
    return total


def _to_dense(stat: tuple | np.ndarray | float) -> np.ndarray | float:
    """Convert the output of ``_to_sparse`` back to dense form."""
    return (
        _accumulate(np.zeros(stat[0], complex), stat)
        if isinstance(stat, tuple)
        else stat
    )


def _merge_partial_sums(left: Sequence, right: Sequence) -> list:
    return [
        _accumulate(_to_dense(total), stat)
        for total, stat in zip(left, right, strict=True)
    ]


def _partition_sums(
    compute_sums: Callable[[Iterator], Sequence], _: int, own: Iterator
) -> Iterator[list]:
    _disable_tcp_delays()
    _freeze_gc()
    reuse_freed_memory()
    yield list(map(_to_sparse, compute_sums(own)))


def sum_over_partitions(
    blocks: RDD, compute_sums: Callable[[Iterator], Sequence]
) -> Sequence:
    """Apply ``compute_sums`` to each partition and sum the resulting statistics in one pass.

    Each statistic is a scalar or a complex array whose imaginary parts hold row counts. With few
    partitions, results are merged on the driver, as ``treeReduce`` ships many closures per call.
    """
    partial_sums = blocks.mapPartitionsWithIndex(partial(_partition_sums, compute_sums))
    depth = math.ceil(math.log(blocks.getNumPartitions(), _MAX_MERGED))
    totals = (
        partial_sums.treeReduce(_merge_partial_sums, depth)
        if depth > 1
        else reduce(_merge_partial_sums, partial_sums.collect())
    )
    return list(map(_to_dense, totals))


def _compute_bin_edges(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoint edges that greedily split the remaining rows evenly over the remaining bins."""
    values, counts = np.unique(sample, return_counts=True)
    cumulative_counts = counts.cumsum()
    end_indices = []
    num_binned = 0
    for bins_left in range(min(max_bins, len(values)), 1, -1):
        quantile_idx = cumulative_counts.searchsorted(
            num_binned + (len(sample) - num_binned) / bins_left
        )
        end_indices.append(min(quantile_idx, len(values) - bins_left))
        num_binned = cumulative_counts[end_indices[-1]]
    return values[end_indices] / 2 + values[1:][end_indices] / 2


@dataclass(frozen=True)
class Bins:
    """Per-feature bin edges and the layout that packs a row's bin indices into codes below ``width``.

    Features with few bins share a code and are aggregated together. A feature's bin index is
    ``codes[code_no] // stride % size``.
    """

    edges: list[np.ndarray]
    code_no: np.ndarray
    stride: np.ndarray
    size: np.ndarray
    width: int

    @classmethod
    def fit(cls, vectors: DataFrame, rows: int, max_bins: int, seed: int) -> Self:
        """Fit approximately equal-frequency bins. ``rows`` is the row count of ``vectors``."""
        sample = vectors.sample(fraction=min(_EDGE_SAMPLE_ROWS / rows, 1.0), seed=seed)
        feature_lists = sample.select(vector_values()).toArrow()[0].combine_chunks()
        edges = [
            _compute_bin_edges(values, max_bins)
            for values in as_matrix(feature_lists, len(feature_lists[0])).T
        ]
        size = np.array([len(feature_edges) + 1 for feature_edges in edges])
        code_idx = np.zeros_like(size)
        stride = np.zeros_like(size)
        cardinality = np.ones_like(size)
        for feature in np.argsort(-size, kind="stable"):
            code_idx[feature] = np.argmax(cardinality * size[feature] <= max_bins)
            stride[feature] = cardinality[code_idx[feature]]
            cardinality[code_idx[feature]] *= size[feature]
        return cls(edges, code_idx, stride, size, int(cardinality.max()))

    @property
    def code_count(self) -> int:
        """Number of packed codes per row."""
        return int(self.code_no.max()) + 1

    def codes(self, rows: np.ndarray) -> np.ndarray:
        """Encode a feature matrix as packed codes, with one output column per input row."""
        codes = np.zeros((self.code_count, len(rows)), np.intp)
        for feature, values in enumerate(rows.T):
            bin_indices = self.edges[feature].searchsorted(values)
            codes[self.code_no[feature]] += bin_indices * self.stride[feature]
        return codes.astype(np.min_scalar_type(self.width - 1))

    def running_sums(self, histograms: np.ndarray) -> np.ndarray:
        """Convert (code index, node, code) histograms to per-node prefix sums of each feature's bins."""
        num_nodes, start = histograms.shape[1], 0
        prefix_sums = np.empty((num_nodes, self.size.sum()), complex)
        for code_idx, stride, size in np.array(
            [self.code_no, self.stride, self.size]
        ).T.tolist():
            sums = histograms[code_idx, :, : self.width - self.width % (size * stride)]
            if sums.shape[1] > size:
                sums = np.einsum("nabc->nb", sums.reshape(num_nodes, -1, size, stride))
            np.add.accumulate(sums, axis=1, out=prefix_sums[:, start : start + size])
            start += size
        return prefix_sums

    def blocks(
        self, vectors: DataFrame, rows: int, is_validation: Column | None = None
    ) -> RDD:
        """Pack all examples into an evenly partitioned RDD of blocks, cached until ``unpersist``.

        Keys are (source partition ID, block index within that partition, validation flag).
        Values are (codes, targets).
        """
        num_features = len(self.edges)
        code_dtype = np.min_scalar_type(self.width - 1)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoded_batches = [
                (self.codes(as_matrix(b[0], num_features)), b[1], b[2]) for b in batches
            ]
            if not encoded_batches:
                return
            codes, targets, flags = map(np.hstack, zip(*encoded_batches, strict=True))
            for flag in np.unique(flags).tolist():
                indices = np.flatnonzero(flags == flag)
                for block_idx, block_rows in enumerate(
                    np.array_split(indices, math.ceil(len(indices) / _BLOCK_ROWS))
                ):
                    key = TaskContext.get().partitionId(), block_idx, flag
                    values = (
                        *key,
                        codes[:, block_rows].tobytes(),
                        targets[block_rows].tobytes(),
                    )
                    names = ["source", "place", "validates", "codes", "targets"]
                    yield pa.record_batch([[value] for value in values], names)

        def unpack_block(row: Row) -> tuple:
            codes = np.frombuffer(row.codes, code_dtype).reshape(self.code_count, -1)
            return row[:3], (codes, np.frombuffer(row.targets))

        flag = F.lit(False) if is_validation is None else is_validation
        schema = (
            "source long, place long, validates boolean, codes binary, targets binary"
        )
        return (
            vectors.select(vector_values(), TARGET_COL, flag.alias("validates"))
            .mapInArrow(pack_blocks, schema)
            .rdd.map(unpack_block)
            .repartitionAndSortWithinPartitions(
                num_block_partitions(rows), lambda key: key[0] + key[1]
            )
            .persist(BLOCK_STORAGE)
        )
