"""Rolling k-gram hashes and sliding-window minimum selection (winnowing).

The k-gram selected in a window depends only on the window's content, so identical passages select
the same k-grams regardless of position. Fingerprinting and the suffix index both rely on this.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from curbtime.llm.arrays import distinct, mix64

# The 64-bit FNV prime. The base must be odd to have an inverse modulo 2^64.
_HASH_BASE = 0x100000001B3

# Windows processed at a time: small enough to fit in the CPU cache, regardless of text length.
_SEGMENT_SIZE = 2**15


def kgram_hashes(symbols: np.ndarray, k: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every k-gram, passed through a 64-bit mixing function."""
    powers = np.full(len(symbols), _HASH_BASE, np.uint64).cumprod()
    inverses = np.full(
        len(symbols) - k + 1, pow(_HASH_BASE, -1, 2**64), np.uint64
    ).cumprod()
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(powers * symbols + powers, out=prefix_sums[1:])
    return mix64((prefix_sums[k:] - prefix_sums[:-k]) * inverses)


def rightmost_minima(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the rightmost minimum moves, and its position in each."""
    minima, width = hashes, 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    # The selection changes when the incoming hash is a minimum or the minimum leaves the window.
    incoming_is_min = hashes[window - 1 :] == minima
    changed = incoming_is_min.copy()
    changed[0] = True
    changed[1:] |= minima[1:] != minima[:-1]
    run_starts = np.flatnonzero(changed)
    selected = run_starts + window - 1
    needs_rescan = ~incoming_is_min[run_starts]
    selected[needs_rescan] -= sliding_window_view(hashes, window)[
        run_starts[needs_rescan], ::-1
    ].argmin(axis=1)
    return run_starts, selected


class KgramRuns(NamedTuple):
    """Runs of windows that select the same k-gram. Positions index into the concatenated texts."""

    text: np.ndarray
    position: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray


def select_kgrams(
    symbols: np.ndarray,
    offsets: np.ndarray,
    k: int,
    window_size: int,
    hash_fn: Callable[[np.ndarray, int], np.ndarray] = kgram_hashes,
) -> Iterator[KgramRuns]:
    """Select a k-gram in every window of ``window_size`` symbols that lies within a single text.

    Every window belongs to exactly one run, and a run's windows cover ``[start, end)``. Two
    consecutive runs may select the same position.
    """
    num_windows = len(symbols) - window_size + 1
    for begin in range(0, num_windows, _SEGMENT_SIZE):
        stop = min(begin + _SEGMENT_SIZE, num_windows)
        hashes = hash_fn(symbols[begin : stop + window_size - 1], k)
        run_starts, selected = rightmost_minima(hashes, window_size - k + 1)

        text_offsets = offsets[
            offsets.searchsorted(begin) : offsets.searchsorted(stop + window_size)
        ]
        split_points = np.concatenate(
            [run_starts + begin, text_offsets, text_offsets - window_size + 1, [stop]]
        )
        split_points = distinct(split_points.clip(begin, stop))
        starts = split_points[:-1]
        ends = split_points[1:] + window_size - 1
        selected = selected[run_starts.searchsorted(starts - begin, "right") - 1]
        text_indices = offsets.searchsorted(starts, "right") - 1
        in_bounds = ends <= offsets[text_indices + 1]
        columns = (text_indices, selected + begin, hashes[selected], starts, ends)
        yield KgramRuns(*(column[in_bounds] for column in columns))
