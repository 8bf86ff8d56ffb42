"""NumPy helpers for processing data within a task.

Lists are stored as a flat array plus ``offsets``: list i is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_SIZE_BYTES = 8


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. The mapping is bijective, so there are no collisions."""
    increment, multiplier1, multiplier2 = map(np.uint64, _SPLITMIX)
    mixed = values.astype(np.uint64, copy=False) + increment
    mixed ^= mixed >> 30
    mixed *= multiplier1
    mixed ^= mixed >> 27
    mixed *= multiplier2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index ``counts[index]`` times, and number its repeats from 0."""
    offsets = lengths_to_offsets(counts)
    indices = parent_indices(offsets)
    return indices, np.arange(len(indices)) - offsets[indices]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the inverse indices that reconstruct the input."""
    encoded = pa.array(values).dictionary_encode()
    uniques = encoded.dictionary.to_numpy()
    order = np.argsort(uniques)
    ranks = np.empty(len(uniques), np.int32)
    ranks[order] = np.arange(len(uniques), dtype=np.int32)
    return uniques[order], ranks[encoded.indices.to_numpy()]


def preceding(values: np.ndarray, offsets: np.ndarray, fill: int) -> np.ndarray:
    """Return each element's predecessor within its list (lag), using ``fill`` for the first."""
    shifted = np.empty(len(values) + 1, values.dtype)
    shifted[1:] = values
    shifted[offsets] = fill
    return shifted[:-1]


def following(values: np.ndarray, offsets: np.ndarray, fill: int) -> np.ndarray:
    """Return each element's successor within its list (lead), using ``fill`` for the last."""
    return preceding(values[::-1], len(values) - offsets, fill)[::-1]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def compress_array(values: np.ndarray) -> bytes:
    """Compress a numeric array for a binary column using byte shuffling and zstd."""
    byte_planes = np.ascontiguousarray(
        values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
    )
    size_header = byte_planes.size.to_bytes(_SIZE_BYTES, "little")
    return size_header + pa.compress(byte_planes.ravel(), "zstd", asbytes=True)


def decompress_array(compressed: bytes, dtype: DTypeLike) -> np.ndarray:
    """Decompress the output of ``compress_array`` into a flat array."""
    size = int.from_bytes(compressed[:_SIZE_BYTES], "little")
    itemsize = np.dtype(dtype).itemsize
    byte_planes = pa.decompress(memoryview(compressed)[_SIZE_BYTES:], size, "zstd")
    return (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(itemsize, -1)
        .T.flatten()
        .view(dtype)
    )
