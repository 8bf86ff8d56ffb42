"""Sparse suffix arrays over one corpus shard, organised into levels for incremental merging.

Every window of ``min_bytes`` bytes selects one anchor based only on its content. Identical windows
therefore have the same anchor offset, so only suffixes that start at anchors need to be sorted
(Grabowski and Raniszewski, 2015). Each suffix stores the bytes of the windows that selected it,
so matches are determined by comparing bytes, never hashes.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from curbtime.llm.arrays import unique_with_inverse, run_starts

# An anchor's position, and how far the windows that selected it extend before and after it.
LOCATION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("position", "<i4"), ("back", "<i2"), ("ahead", "<i2")]
)
SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])

_MATRIX_CELLS = 2**19


class MatchConfig(NamedTuple):
    """Minimum match length and anchor k-gram length, in bytes."""

    min_bytes: int
    anchor_bytes: int

    @property
    def lead(self) -> int:
        """Maximum byte offset of an anchor within its window."""
        return self.min_bytes - self.anchor_bytes

    @property
    def width(self) -> int:
        """Entry size in bytes: the suffix followed by its left context."""
        return self.min_bytes + self.lead


def to_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Combine equal-length columns into a ``LOCATION_DTYPE`` or ``SPAN_DTYPE`` structured array."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def _as_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, plus a final 0."""
    lcp = np.zeros(len(rows) + 1, np.int16)
    differs = rows[1:] != rows[:-1]
    lcp[1:-1] = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
    return lcp


def _locations_to_spans(locations: np.ndarray) -> np.ndarray:
    positions = locations["position"]
    return to_records(
        SPAN_DTYPE,
        locations["doc_id"],
        positions - locations["back"],
        positions + locations["ahead"],
    )


def merge_spans(span_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document, sorted by document and start."""
    spans = np.concatenate([np.empty(0, SPAN_DTYPE), *span_arrays])
    spans = spans.take(np.lexsort((spans["start"], spans["doc_id"])))
    # Shift each document into its own offset range so that spans never merge across documents.
    doc_offsets = unique_with_inverse(spans["doc_id"].copy())[1].astype(np.int64) << 32
    running_max_end = np.maximum.accumulate(doc_offsets + spans["end"])
    group_starts = np.flatnonzero(
        doc_offsets + spans["start"] > np.append(-1, running_max_end)[:-1]
    )
    merged = spans.take(group_starts)
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    return merged


class Suffixes(NamedTuple):
    """Suffix array entries. ``seeded`` flags those whose anchor k-gram was seen in another entry."""

    text: np.ndarray
    places: np.ndarray
    seeded: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray, locations: np.ndarray, config: MatchConfig) -> Self:
        """Create entries with no ``seeded`` flags set."""
        return cls(
            text.reshape(-1, config.width), locations, np.zeros(len(locations), bool)
        )

    @classmethod
    def cut(
        cls,
        padded: np.ndarray,
        anchors: np.ndarray,
        locations: np.ndarray,
        config: MatchConfig,
    ) -> Self:
        """Extract entries from a byte buffer padded by ``min_bytes`` at both ends.

        Bytes outside an entry's windows are zeroed so that they compress well.
        """
        suffixes = sliding_window_view(padded, config.min_bytes)[
            anchors + config.min_bytes
        ]
        left_context = sliding_window_view(padded, config.lead)[
            anchors + config.anchor_bytes
        ]
        suffixes *= (
            np.arange(config.min_bytes, dtype=np.int16) < locations["ahead"][:, None]
        )
        left_context *= (
            np.arange(config.lead, 0, -1, dtype=np.int16) <= locations["back"][:, None]
        )
        return cls.of(np.hstack([suffixes, left_context]), locations, config)

    @classmethod
    def concatenate(cls, parts: Sequence[Self], config: MatchConfig) -> Self:
        """Concatenate the entries of all parts in order."""
        empty = cls.of(np.empty(0, np.uint8), np.empty(0, LOCATION_DTYPE), config)
        return cls(*map(np.concatenate, zip(empty, *parts, strict=True)))

    def take(self, indices: np.ndarray) -> Self:
        """Return the entries at the given indices."""
        return type(self)(*(column.take(indices, axis=0) for column in self))

    def equal(
        self, self_idx: np.ndarray, other: Self, other_idx: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the index pairs whose entries have identical windows."""
        is_equal = (
            self.places["back"][self_idx] == other.places["back"][other_idx]
        ) & (self.places["ahead"][self_idx] == other.places["ahead"][other_idx])
        is_equal[is_equal] = (
            self.text[self_idx[is_equal]] == other.text[other_idx[is_equal]]
        ).all(axis=1)
        return is_equal

    def sorted(self) -> tuple[Self, np.ndarray]:
        """Return the sorted, deduplicated suffix array and the spans of all duplicated entries."""
        order = np.argsort(_as_strings(self.text), kind="stable")
        is_duplicate = np.zeros(len(order) + 1, bool)
        is_duplicate[1:-1] = self.equal(order[1:], self, order[:-1])
        spans = _locations_to_spans(
            self.places.take(order[is_duplicate[:-1] | is_duplicate[1:]])
        )
        return self.take(order[~is_duplicate[:-1]]), spans

    def merged(self, other: Self, config: MatchConfig) -> Self:
        """Merge two suffix arrays. A stable sort of two sorted runs is a single linear merge."""
        combined = self.concatenate([self, other], config)
        return combined.take(np.argsort(_as_strings(combined.text), kind="stable"))


class _SortOrders(NamedTuple):
    """Rank and LCP arrays for entries sorted by suffix, and by anchor plus reversed left context."""

    ranks: tuple[np.ndarray, np.ndarray]
    shared: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, entries: Suffixes, config: MatchConfig) -> Self:
        suffixes, left_context = np.hsplit(entries.text, [config.min_bytes])
        backward_keys = np.hstack(
            [suffixes[:, : config.anchor_bytes], left_context[:, ::-1]]
        )
        ranks, lcps = [], []
        for sort_keys in (suffixes, backward_keys):
            order = np.argsort(_as_strings(sort_keys), kind="stable")
            ranks.append(np.argsort(order))
            lcps.append(_common_prefix_lengths(sort_keys[order]))
        return cls(tuple(ranks), (lcps[0], lcps[1] - config.anchor_bytes))

    def longest(self, direction: int) -> np.ndarray:
        """Return each entry's longest match length with any other, forwards (0) or backwards (1)."""
        return np.maximum(self.shared[direction][:-1], self.shared[direction][1:])[
            self.ranks[direction]
        ]

    def groups(self, direction: int, lengths: np.ndarray) -> np.ndarray:
        """Return a group id per length and entry, shared by entries matching on that many bytes."""
        is_group_start = self.shared[direction][:-1] < lengths[:, None]
        return is_group_start.cumsum(axis=1, dtype=np.int32).take(
            self.ranks[direction], axis=1
        )


def extend_seeds(entries: Suffixes, config: MatchConfig) -> list[np.ndarray]:
    """Return the spans of all windows shared by at least two entries.

    Two entries share the window that starts ``lead`` bytes before their anchors if they match on
    that many bytes backwards and on the remainder forwards. Both conditions are derived from
    adjacent entries in sorted order, which avoids an all-pairs comparison.
    """
    orders = _SortOrders.of(entries, config)
    locations = entries.places
    min_lead = config.min_bytes - np.minimum(orders.longest(0), locations["ahead"])
    max_lead = np.minimum(orders.longest(1), locations["back"])
    candidate_idx = np.flatnonzero(min_lead <= max_lead)
    entries = entries.take(candidate_idx)
    min_lead = min_lead[candidate_idx]
    max_lead = max_lead[candidate_idx]

    orders = _SortOrders.of(entries, config)
    radix = len(candidate_idx) + 1
    spans = []
    chunk_size = max(1, _MATRIX_CELLS // radix)
    for chunk_start in range(0, config.lead + 1, chunk_size):
        leads = np.arange(
            chunk_start, min(chunk_start + chunk_size, config.lead + 1), dtype=np.int16
        )
        entry_idx, lead_idx = np.nonzero(
            (min_lead[:, None] <= leads) & (leads <= max_lead[:, None])
        )
        forward_groups = orders.groups(0, config.min_bytes - leads)[lead_idx, entry_idx]
        _, window_ids = unique_with_inverse(
            (lead_idx * radix + forward_groups) * radix
            + orders.groups(1, leads)[lead_idx, entry_idx]
        )
        is_duplicate = np.bincount(window_ids)[window_ids] > 1
        entry_idx = entry_idx[is_duplicate]
        matched_leads = leads[lead_idx[is_duplicate]]
        # Every window of an entry covers its anchor, so the duplicated windows form a single span.
        entry_starts = run_starts(entry_idx)
        locations = entries.places.take(entry_idx[entry_starts])
        start = locations["position"] - np.maximum.reduceat(matched_leads, entry_starts)
        end = locations["position"] - matched_leads[entry_starts] + config.min_bytes
        spans.append(to_records(SPAN_DTYPE, locations["doc_id"], start, end))
    return spans


@dataclass
class LevelFamily:
    """A shard's suffix arrays by level. Level h holds 2^h batches (Bentley and Saxe, 1980)."""

    shape: MatchConfig
    levels: dict[int, Suffixes] = field(default_factory=dict)
    _matches: list[np.ndarray] = field(default_factory=list)

    def add(self, batch: Suffixes) -> None:
        """Sort a batch, scan it against every level, and merge levels of equal height."""
        entries, duplicate_spans = batch.sorted()
        self._matches.append(duplicate_spans)
        anchors = entries.text[:, : self.shape.anchor_bytes]
        same_anchor = _common_prefix_lengths(anchors) == self.shape.anchor_bytes
        entries.seeded[:] = same_anchor[:-1] | same_anchor[1:]
        is_new = np.ones(len(anchors), bool)
        for level in self.levels.values():
            is_new[self._scan(entries, level)] = False
        entries = entries.take(np.flatnonzero(is_new))

        height = 0
        while height in self.levels:
            entries = self.levels.pop(height).merged(entries, self.shape)
            height += 1
        self.levels[height] = entries

    def _scan(self, batch: Suffixes, level: Suffixes) -> np.ndarray:
        """Return the indices of the entries in a sorted batch that already exist in the level.

        Identical entries are recorded as matches immediately. Entries that share an anchor k-gram
        are flagged as seeds.
        """
        anchor_slice = slice(self.shape.anchor_bytes)
        batch_anchors = _as_strings(batch.text[:, anchor_slice])
        level_anchors = _as_strings(level.text[:, anchor_slice])
        low = level_anchors.searchsorted(batch_anchors, "left")
        high = level_anchors.searchsorted(batch_anchors, "right")
        seed_idx = np.flatnonzero(low < high)
        num_bins = len(level_anchors) + 1
        batch.seeded[seed_idx] = True
        coverage_deltas = np.bincount(low, minlength=num_bins) - np.bincount(
            high, minlength=num_bins
        )
        level.seeded[coverage_deltas.cumsum()[:-1] > 0] = True

        level_idx = _as_strings(level.text).searchsorted(
            _as_strings(batch.text[seed_idx])
        )
        level_idx = np.minimum(level_idx, len(level_anchors) - 1)
        is_equal = batch.equal(seed_idx, level, level_idx)
        self._matches.append(_locations_to_spans(batch.places.take(seed_idx[is_equal])))
        self._matches.append(
            _locations_to_spans(level.places.take(level_idx[is_equal]))
        )
        return seed_idx[is_equal]

    def matches(self) -> np.ndarray:
        """Return the spans of all windows the added batches share with each other or the levels."""
        seeds = [
            level.take(np.flatnonzero(level.seeded)) for level in self.levels.values()
        ]
        extended_spans = extend_seeds(
            Suffixes.concatenate(seeds, self.shape), self.shape
        )
        return merge_spans([*self._matches, *extended_spans])
