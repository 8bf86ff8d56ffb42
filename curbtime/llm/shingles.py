"""Word shingle multisets (bags) for texts, and exact weighted Jaccard similarity between them."""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbtime.llm.arrays import (
    lengths_to_offsets,
    expand_counts,
    following,
    mix64,
    parent_indices,
    unique_with_inverse,
    run_starts,
)
from curbtime.llm.texts import spaced_words


class ShingleBags(NamedTuple):
    """Distinct shingle hashes and their occurrence counts for each text in a batch."""

    shingles: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_words: int) -> Self:
        """Build bags from lower-cased words. An empty or too-short text yields a single shingle."""
        words = spaced_words(pc.utf8_lower(texts))
        # Append a zero sentinel to each text so that even an empty one has a shingle start position.
        word_hashes = np.insert(words.hashes(), words.bounds[1:], 0)
        word_bounds = words.bounds + np.arange(len(words.bounds))
        shingles = mix64(word_hashes)
        for _ in range(shingle_words - 1):
            word_hashes = following(word_hashes, word_bounds, 0)
            shingles = mix64(shingles + word_hashes)

        lengths = np.maximum(np.diff(words.bounds) - shingle_words + 1, 1)
        text_idx, positions = expand_counts(lengths)
        shingles = shingles[word_bounds[text_idx] + positions]
        bounds = lengths_to_offsets(lengths)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        unique_idx = run_starts(text_idx, shingles)
        counts = np.diff(unique_idx, append=len(shingles))
        return cls(shingles[unique_idx], counts, unique_idx.searchsorted(bounds))

    @classmethod
    def of_table(cls, table: pa.Table) -> Self:
        """Build bags from the ``shingles`` and ``counts`` list columns."""
        shingles, counts = (
            pc.list_flatten(table[name]).to_numpy() for name in cls._fields[:2]
        )
        return cls(
            shingles,
            counts,
            lengths_to_offsets(pc.list_value_length(table["counts"]).to_numpy()),
        )

    def per_bag(self, values: np.ndarray) -> np.ndarray:
        """Sum per-shingle values within each bag."""
        return np.add.reduceat(values, self.bounds[:-1])

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per bag for identifying exact duplicates."""
        hashes = mix64(self.shingles + mix64(self.counts))
        digest_halves = np.column_stack(
            [self.per_bag(hashes), self.per_bag(mix64(hashes))]
        )
        return [row.tobytes() for row in digest_halves]


def find_spanning_edges(
    bags: ShingleBags, components: np.ndarray, probes: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return enough edges to connect each probe to every bag similar to it.

    Bags in the same component are already connected and are skipped, so there are fewer edges
    than bags. Similarity is weighted Jaccard: the sum of minimum counts over the sum of maximums.
    """
    unique_shingles, codes = unique_with_inverse(bags.shingles)
    _, components = unique_with_inverse(components)
    sizes = bags.per_bag(bags.counts)
    # A shingle that occurs in only one bag cannot contribute to any overlap.
    is_shared = np.bincount(codes)[codes] > 1
    bag_idx = parent_indices(bags.bounds)[is_shared]
    codes = codes[is_shared]
    counts = bags.counts[is_shared]
    bounds = bag_idx.searchsorted(np.arange(len(sizes) + 1))
    max_overlap = bags.per_bag(bags.counts * is_shared)
    candidate_idx = np.flatnonzero(np.diff(bounds))

    def find_similar(probe: int, overlap: np.ndarray) -> np.ndarray:
        meets_threshold = overlap / (sizes + sizes[probe] - overlap) >= threshold
        return np.flatnonzero(meets_threshold & (components != components[probe]))

    probe_counts = np.zeros(len(unique_shingles), counts.dtype)
    overlap = np.zeros(len(sizes), np.int64)
    left, right = [], []
    for probe in probes:
        if not len(find_similar(probe, np.minimum(max_overlap, max_overlap[probe]))):
            continue
        probe_slice = slice(bounds[probe], bounds[probe + 1])
        probe_counts[codes[probe_slice]] = counts[probe_slice]
        overlap[candidate_idx] = np.add.reduceat(
            np.minimum(probe_counts.take(codes), counts), bounds[candidate_idx]
        )
        probe_counts[codes[probe_slice]] = 0
        neighbours = find_similar(probe, overlap)
        merged_components, first_idx = np.unique(
            components[neighbours], return_index=True
        )
        components[np.isin(components, merged_components)] = components[probe]
        left += [probe] * len(first_idx)
        right += neighbours[first_idx].tolist()
    return np.array(left, np.int64), np.array(right, np.int64)
