"""Exact substring deduplication using an incremental suffix index.

Anchored suffixes are hash-partitioned by prefix, so identical windows always land in the same shard.
Each shard maintains a ``LevelFamily``: a new batch is sorted into a suffix array, scanned against
the existing levels for matches, and then merged with levels of the same size.

Duplicate passages are collapsed both before and after the shuffle. Frequent k-grams are avoided as
anchors, so a boilerplate line that appears in every document does not cause partition skew.
"""

import base64
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtime.llm.arrays import (
    to_list_array,
    mix64,
    compress_array,
    to_struct_array,
    decompress_array,
)
from curbtime.llm.documents import select_id_and_text, deduplicate_by_id
from curbtime.llm.rolling import KgramRuns, kgram_hashes, select_kgrams
from curbtime.llm.suffix_arrays import (
    LOCATION_DTYPE,
    SPAN_DTYPE,
    LevelFamily,
    MatchConfig,
    Suffixes,
    merge_spans,
    to_records,
)
from curbtime.llm.tables import get_shuffle_partitions, materialise
from curbtime.llm.texts import (
    Columns,
    ddl_to_arrow_schema,
    map_texts,
    iter_slices,
    text_bytes,
    to_valid_text,
)
from curbtime.operators.frames import union_all
from curbtime.sources.outputs import OutputFolder
from curbtime.sources.storage import is_write_complete

MIN_BYTES = 200
ANCHOR_BYTES = 24
DEFAULT_BATCHES = 8

# Target input size per shard, and limits on the text and suffixes a task partitions at a time.
_SHARD_BYTES = 4 * 2**20
_SLICE_BYTES = 16 * 2**20
_SLICE_SUFFIXES = 2**18
_MESSAGE_SUFFIXES = 2**15

# One k-gram is sampled per stride. It counts as frequent if it has at least _MIN_OCCURRENCES and a
# large enough share of the sample that at most _MAX_FREQUENT_KGRAMS can qualify.
_SAMPLE_STRIDE = 256
_MIN_OCCURRENCES = 3
_MAX_FREQUENT_KGRAMS = 2**20

# A row holds either suffixes or matched spans. Stored levels use step = -1 - height to sort first.
_MESSAGE_SCHEMA = "shard bigint, step int, text binary, places binary, spans binary"
_SCAN_RESULT_SCHEMA = "doc_id bigint, start int, end int, shard bigint, step int, text binary, places binary"
_REMOVAL_SCHEMA = "removed array<struct<start: int, end: int>>, kept binary"


def _frequent_kgrams(docs: DataFrame, total_bytes: int, k: int) -> np.ndarray:
    """Return the hashes of k-grams frequent enough to cause skew. Affects performance only."""

    def sample_kgrams(batch: pa.RecordBatch) -> Iterator[Columns]:
        data, _ = text_bytes(batch["text"])
        sample_indices = np.arange((len(data) - k) // _SAMPLE_STRIDE)
        if len(sample_indices):
            jitter = (mix64(mix64(sample_indices) + len(data)) % _SAMPLE_STRIDE).astype(
                np.int64
            )
            kgrams = sliding_window_view(data, k)[
                sample_indices * _SAMPLE_STRIDE + jitter
            ]
            yield {"hash": kgram_hashes(kgrams.ravel(), k)[::k].astype(np.int64)}

    counts_df = (
        map_texts(docs.select("text"), sample_kgrams, "hash bigint")
        .groupBy("hash")
        .count()
    )
    min_count = max(
        _MIN_OCCURRENCES, total_bytes / _SAMPLE_STRIDE / _MAX_FREQUENT_KGRAMS
    )
    return (
        counts_df.where(F.col("count") >= min_count)
        .toArrow()["hash"]
        .to_numpy()
        .astype(np.uint64)
    )


def _coalesce_runs(runs: Iterable[KgramRuns]) -> Iterator[KgramRuns]:
    """Concatenate consecutive runs into chunks of about ``_SLICE_SUFFIXES`` rows."""
    pending, count = [], 0
    for run in runs:
        pending.append(run)
        count += len(run.text)
        if count >= _SLICE_SUFFIXES:
            yield KgramRuns(*map(np.concatenate, zip(*pending, strict=True)))
            pending, count = [], 0
    if count:
        yield KgramRuns(*map(np.concatenate, zip(*pending, strict=True)))


@dataclass(frozen=True)
class ShardPartitioner:
    """Selects window anchors and assigns them to shards, consistently across batches.

    ``avoided`` is a boolean hash table (at most 16 MiB) flagging the lowest-priority anchors.
    """

    shape: MatchConfig
    shards: int
    avoided: np.ndarray

    def _priorities(self, data: np.ndarray, k: int) -> np.ndarray:
        hashes = kgram_hashes(data, k)
        is_avoided = self.avoided.take(hashes.view(np.int64) & (len(self.avoided) - 1))
        return hashes >> 1 | is_avoided.astype(np.uint64) << 63

    def messages(self, batches: int, docs: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the documents' suffixes, sorted per shard and assigned to one of the batches."""
        config = self.shape
        doc_ids = docs["doc_id"].to_numpy()
        data, offsets = text_bytes(docs["text"])
        padded = np.pad(data, config.min_bytes)
        batch_hash = int(mix64(doc_ids[:1])[0])
        runs = select_kgrams(
            data, offsets, config.anchor_bytes, config.min_bytes, self._priorities
        )

        def build_message(shard: int, **arrays: np.ndarray) -> Columns:
            compressed = {
                name: compress_array(values) for name, values in arrays.items()
            }
            payload = {
                name: [compressed.get(name)] for name in ("text", "places", "spans")
            }
            return {"shard": [shard], "step": [batch_hash % batches], **payload}

        for text_indices, anchors, hashes, starts, ends in _coalesce_runs(runs):
            positions = anchors - offsets[text_indices]
            locations = to_records(
                LOCATION_DTYPE,
                doc_ids[text_indices],
                positions,
                anchors - starts,
                ends - anchors,
            )
            shard_ids = (mix64(hashes) % self.shards).astype(np.int64)
            order, matched_spans = np.argsort(shard_ids), []
            chunk_ids = shard_ids[order] + np.arange(len(order)) // _MESSAGE_SUFFIXES
            for indices in np.split(order, np.flatnonzero(np.diff(chunk_ids)) + 1):
                unsorted = Suffixes.cut(
                    padded, anchors[indices], locations.take(indices), config
                )
                suffixes, duplicate_spans = unsorted.sorted()
                matched_spans.append(duplicate_spans)
                yield build_message(
                    shard_ids[indices[0]], text=suffixes.text, places=suffixes.places
                )
            yield build_message(
                batch_hash % self.shards, spans=merge_spans(matched_spans)
            )


def _scan_shard(
    rows: Iterable[dict], config: MatchConfig, batches: int
) -> tuple[LevelFamily, np.ndarray]:
    """Build a shard's levels and find its matched spans. Rows must be sorted by step."""
    family = LevelFamily(config)
    matched_spans = []
    batches_added = 0
    empty_batch = Suffixes.concatenate([], config)
    for step, messages in groupby(rows, itemgetter("step")):
        parts = []
        for message in messages:
            if message["spans"] is not None:
                matched_spans.append(decompress_array(message["spans"], SPAN_DTYPE))
            else:
                text = decompress_array(message["text"], np.uint8)
                locations = decompress_array(message["places"], LOCATION_DTYPE)
                parts.append(Suffixes.of(text, locations, config))
        suffixes = Suffixes.concatenate(parts, config)
        if step < 0:
            family.levels[-1 - step] = suffixes
            continue
        # Add empty batches too, so that all shards have the same level heights.
        for batch in [empty_batch] * (step - batches_added) + [suffixes]:
            family.add(batch)
        batches_added = step + 1
    for _ in range(batches - batches_added):
        family.add(empty_batch)
    return family, np.concatenate([family.matches(), *matched_spans])


def _level_heights(batches: int) -> list[int]:
    """Return the heights of the levels that exist after the given number of batches."""
    return [height for height in range(batches.bit_length()) if batches >> height & 1]


def _level_name(batches: int, height: int) -> str:
    """Return a name that is stable until the level changes."""
    return f"level-{height}-{batches >> height}"


def _total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


@dataclass(frozen=True)
class SuffixIndex:
    """The stored levels of all shards, keyed by height. Adding documents returns a new index.

    Matches are DataFrames of ``(doc_id, start, end)`` UTF-8 byte ranges, which may overlap. They
    cover exactly the windows that occur more than once and never cross document boundaries. A
    document must not be added twice.
    """

    sharding: ShardPartitioner
    batches: int = 0
    levels: Mapping[int, DataFrame] = field(default_factory=dict)

    @classmethod
    def planned_for(
        cls, docs: DataFrame, min_bytes: int = MIN_BYTES, growth: float = 1.0
    ) -> Self:
        """Create an empty index with enough shards for ``growth`` times the size of ``docs``."""
        if not 2 <= min_bytes < 2**14:
            raise ValueError(
                f"min_bytes must be from 2 to {2**14 - 1}, got {min_bytes}"
            )
        config = MatchConfig(min_bytes, min(ANCHOR_BYTES, min_bytes // 2))
        total_bytes = _total_bytes(docs)
        min_shards = math.ceil(growth * total_bytes / _SHARD_BYTES)
        frequent_hashes = _frequent_kgrams(docs, total_bytes, config.anchor_bytes)
        avoided = np.zeros(2 ** (8 * len(frequent_hashes)).bit_length(), bool)
        avoided[frequent_hashes % len(avoided)] = True
        return cls(
            ShardPartitioner(
                config,
                max(min_shards, get_shuffle_partitions(docs.sparkSession)),
                avoided,
            )
        )

    def add(self, docs: DataFrame, batches: int = 1) -> tuple[Self, DataFrame]:
        """Index ``docs`` and return the new index with their matches in new and existing documents.

        Only new or merged levels are written.
        """
        total_batches = self.batches + batches
        heights = _level_heights(total_batches)
        changed_heights = [
            height
            for height in heights
            if total_batches >> height != self.batches >> height
        ]
        scan_df = self._scan(select_id_and_text(docs), batches, changed_heights)
        levels_df = scan_df.select("shard", "step", "text", "places")
        levels = {
            height: (
                levels_df.where(F.col("step") == -1 - height)
                if height in changed_heights
                else self.levels[height]
            )
            for height in heights
        }
        matches_df = scan_df.select("doc_id", "start", "end").dropna()
        return replace(self, batches=total_batches, levels=levels), matches_df

    def matches(self, docs: DataFrame, batches: int = DEFAULT_BATCHES) -> DataFrame:
        """Return the same matches as ``add``, without storing the levels for later batches."""
        return self._scan(select_id_and_text(docs), batches, []).select(
            "doc_id", "start", "end"
        )

    def save(self, folder: OutputFolder) -> None:
        """Save the index to a new folder, or to one containing an earlier version of it.

        Only new levels are written. Levels superseded by a merge are not deleted automatically.
        """
        for height, level_df in self.levels.items():
            path = folder.path(_level_name(self.batches, height))
            if not is_write_complete(folder.spark, path):
                level_df.write.parquet(path)
        partitioner = self.sharding
        avoided = base64.b64encode(compress_array(partitioner.avoided)).decode()
        summary = {
            "shape": partitioner.shape,
            "shards": partitioner.shards,
            "avoided": avoided,
        }
        folder.summary("index", summary | {"batches": self.batches})

    @classmethod
    def load(cls, folder: OutputFolder) -> Self:
        """Load the most recently saved index."""
        if (summary := folder.read_summary("index")) is None:
            raise FileNotFoundError(f"no complete index is stored in {folder.root}")
        batches = summary["batches"]
        avoided = decompress_array(base64.b64decode(summary["avoided"]), bool)
        levels = {
            height: folder.spark.read.parquet(folder.path(_level_name(batches, height)))
            for height in _level_heights(batches)
        }
        return cls(
            ShardPartitioner(
                MatchConfig(*summary["shape"]), summary["shards"], avoided
            ),
            batches,
            levels,
        )

    def _scan(
        self, docs: DataFrame, batches: int, heights_to_keep: list[int]
    ) -> DataFrame:
        if batches < 1:
            raise ValueError(f"there must be at least one batch, got {batches}")
        config = self.sharding.shape
        schema = ddl_to_arrow_schema(_SCAN_RESULT_SCHEMA)

        def scan_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row.as_py()
                for batch in record_batches
                for row in batch.to_struct_array()
            )
            for shard, shard_rows in groupby(rows, itemgetter("shard")):
                family, spans = _scan_shard(shard_rows, config, batches)
                null_columns = {
                    column.name: pa.nulls(len(spans), column.type) for column in schema
                }
                span_columns = {name: spans[name].copy() for name in SPAN_DTYPE.names}
                yield pa.record_batch(null_columns | span_columns, schema=schema)
                for height in heights_to_keep:
                    text, locations, _ = family.levels[height]
                    level = {
                        "step": -1 - height,
                        "text": compress_array(text),
                        "places": compress_array(locations),
                    }
                    yield pa.RecordBatch.from_pylist(
                        [{"shard": shard, **level}], schema
                    )

        slice_bytes = min(_SLICE_BYTES, _total_bytes(docs) // batches + 1)
        # Sort for determinism, so a retried task sends the same rows to each shard.
        sorted_df = docs.sortWithinPartitions("doc_id")
        messages_df = map_texts(
            sorted_df,
            partial(self.sharding.messages, batches),
            _MESSAGE_SCHEMA,
            slice_bytes,
        )
        partitioned_df = union_all([messages_df, *self.levels.values()]).repartition(
            self.sharding.shards, "shard"
        )
        return materialise(
            partitioned_df.sortWithinPartitions("shard", "step").mapInArrow(
                scan_partition, _SCAN_RESULT_SCHEMA
            )
        )


def _remove_byte_ranges(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for all_texts, all_matches in batches:
        for chunk in iter_slices(all_texts):
            data, offsets = text_bytes(all_texts[chunk])
            matches = all_matches[chunk]
            row_indices = np.repeat(
                np.arange(len(matches)), matches.value_lengths().fill_null(0)
            )
            spans = merge_spans(
                [to_records(SPAN_DTYPE, row_indices, *matches.flatten().flatten())]
            )
            row_indices, starts, ends = (
                spans[name].copy() for name in SPAN_DTYPE.names
            )

            boundaries = np.column_stack(
                [offsets[row_indices] + starts, offsets[row_indices] + ends]
            ).ravel()
            run_lengths = np.diff(boundaries, prepend=0, append=len(data))
            kept_bytes = data[
                np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
            ]
            span_offsets = row_indices.searchsorted(np.arange(len(offsets)))
            kept_offsets = (
                offsets - np.append(0, np.cumsum(ends - starts))[span_offsets]
            )
            buffers = [
                None,
                pa.py_buffer(kept_offsets.astype(np.int32)),
                pa.py_buffer(kept_bytes),
            ]
            yield to_struct_array(
                removed=to_list_array(
                    span_offsets, to_struct_array(start=starts, end=ends)
                ),
                kept=pa.Array.from_buffers(pa.binary(), len(matches), buffers),
            )


def remove_matches(docs: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Add the columns ``removed`` (merged byte ranges) and ``kept`` (remaining bytes)."""
    spans = F.collect_list(F.struct("start", "end"))
    spans_df = matches_df.groupBy("doc_id").agg(spans.alias("removed"))
    removal = F.arrow_udf(_remove_byte_ranges, _REMOVAL_SCHEMA)(
        to_valid_text(), "removed"
    )
    joined_df = docs.drop("removed", "kept").join(spans_df, "doc_id", "left")
    return joined_df.withColumns(
        {"removed": removal["removed"], "kept": removal["kept"]}
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Adds the same columns as ``remove_matches``; null and short texts are unaffected. Duplicate and
    missing ids are resolved by ``deduplicate_by_id``, so a duplicate row does not count as a match.
    """
    docs = deduplicate_by_id(docs)
    return remove_matches(docs, SuffixIndex.planned_for(docs, min_bytes).matches(docs))


def decode_kept_text() -> Column:
    """Decode the ``kept`` bytes as UTF-8, replacing partially removed characters with U+FFFD."""
    decoded = F.make_valid_utf8(F.col("kept").cast("string"))
    return F.when(F.size("removed") > 0, decoded).otherwise(F.col("text"))
