"""Pack tokenised documents into training sequences with Best-two-fit (Friesen and Langston, 1991).

Chunks of equal length are interchangeable, so bin packing for the whole corpus is planned from a
histogram of chunk lengths, which has at most ``capacity`` entries regardless of corpus size. Each
chunk is then assigned a slot in the plan by its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbtime.llm.arrays import lengths_to_offsets, expand_counts
from curbtime.llm.documents import select_id_and_text
from curbtime.llm.tables import get_shuffle_partitions, materialise
from curbtime.llm.texts import Columns, map_texts
from curbtime.llm.token_ids import TokenEncoder
from curbtime.operators.frames import create_local_df

MAX_SEQUENCE_LENGTH = 2048
SEPARATOR_ID = 0

_ID_TYPE = np.dtype("<u4")


class PackingPattern(NamedTuple):
    """The chunk lengths packed into one sequence, and the number of sequences with that layout."""

    lengths: Counter
    sequences: int


def _find_best_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two remaining lengths with the largest sum that fits, or ``()`` if no pair fits."""
    lengths = np.flatnonzero(remaining[: free_space + 1])
    longest_fit_idx = lengths.searchsorted(free_space - lengths, "right") - 1
    # Pair each length with a shorter one, or with itself if at least two such chunks remain.
    pair_idx = np.minimum(
        longest_fit_idx, np.arange(len(lengths)) - (remaining[lengths] < 2)
    )
    sums = np.where(pair_idx >= 0, lengths + lengths[pair_idx], 0)
    if not sums.any():
        return ()
    best_idx = np.flatnonzero(sums == sums.max())[-1]
    return int(lengths[best_idx]), int(lengths[pair_idx[best_idx]])


def best_two_fit(
    counts_by_length: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns, greedily filling each sequence with the longest chunks that fit.

    If a sequence with multiple chunks has space left, its shortest chunk is replaced by the
    best-fitting pair of unpacked chunks, provided that wastes less space. Consecutive sequences
    with the same layout are emitted as a single pattern with a count.
    """
    if not all(0 < length <= capacity for length in counts_by_length):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts_by_length)] = list(counts_by_length.values())
    while remaining.any():
        packed, free_space, replaced_length = Counter(), capacity, None
        while len(candidate_lengths := np.flatnonzero(remaining[: free_space + 1])):
            length = int(candidate_lengths[-1])
            packed[length] = min(int(remaining[length]), free_space // length)
            remaining[length] -= packed[length]
            free_space -= packed[length] * length

        shortest = min(packed)
        if (
            free_space
            and packed.total() > 1
            and sum(pair := _find_best_pair(remaining, free_space + shortest))
            > shortest
        ):
            packed, replaced_length = (
                packed + Counter(pair) - Counter([shortest]),
                shortest,
            )
            np.subtract.at(remaining, list(pair), 1)
            remaining[shortest] += 1

        num_repeats = min(
            int(remaining[n] - (n == replaced_length)) // count
            for n, count in packed.items()
        )
        remaining[list(packed)] -= num_repeats * np.array(list(packed.values()))
        yield PackingPattern(packed, 1 + num_repeats)


def _pattern_slots(patterns: Iterator[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, count per sequence and start position for each pattern and length."""
    next_rank, sequence_id = Counter(), 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, count in sorted(lengths.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_sequences, count, sequence_id, offset
            next_rank[length] += count * num_sequences
            offset += count * length
        sequence_id += num_sequences


def chunk_documents(
    docs: DataFrame,
    encoder: TokenEncoder,
    capacity: int = MAX_SEQUENCE_LENGTH,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Tokenise documents into ``(doc_id, piece, start, length, ids)`` chunks without a shuffle.

    The separator is appended to every document, so a null or empty text yields one token. Only
    documents longer than ``capacity`` are split, and only their first chunk may be shorter than
    that. ``ids`` holds little-endian 32-bit integers. Duplicate and null document ids are handled
    by ``deduplicate_by_id``.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        encoded = encoder.encode(batch["text"])
        bounds = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), bounds[1:], separator_id)
        token_counts = np.diff(bounds).astype(np.int64) + 1
        doc_idx, chunk_idx = expand_counts(-(-token_counts // capacity))
        first_chunk_length = (token_counts[doc_idx] - 1) % capacity + 1
        length = np.where(chunk_idx == 0, first_chunk_length, capacity)
        offsets = (lengths_to_offsets(length) * _ID_TYPE.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(ids.astype(_ID_TYPE, copy=False)),
        ]
        yield {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx,
            "start": first_chunk_length + chunk_idx * capacity - length,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(select_id_and_text(docs), chunk_batch, schema)


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to chunks keyed by ``(doc_id, piece)``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Ranks are computed within
    hash buckets and shifted by cumulative bucket counts, which avoids skew by spreading the most
    common length across all tasks.
    """
    spark = chunks.sparkSession
    num_buckets = get_shuffle_partitions(chunks.sparkSession)
    bucketed = materialise(chunks.drop("sequence_id", "offset")).select(
        F.struct("*").alias("row"),
        "length",
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_buckets)).alias("lane"),
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_counts = materialise(
        bucketed.groupBy("length", "lane")
        .count()
        .withColumn("so_far", cumulative_count)
    )
    plan = best_two_fit(
        dict(bucket_counts.groupBy("length").sum("count").collect()), capacity
    )
    slot_columns = (
        "slot_length",
        "first_rank",
        "end_rank",
        "times",
        "first_sequence",
        "first_offset",
    )
    slots = create_local_df(
        spark,
        _pattern_slots(plan),
        ", ".join(f"{name} bigint" for name in slot_columns),
    )

    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    numbered = bucketed.withColumn("number", F.row_number().over(bucket_window))
    rank = F.col("so_far") - F.col("number")
    in_rank_range = (F.col("first_rank") <= rank) & (rank < F.col("end_rank"))
    return (
        numbered.join(bucket_counts, ["length", "lane"])
        # Safe to broadcast: each length spans few patterns, so plan size depends only on capacity.
        .join(
            F.broadcast(slots),
            (F.col("length") == F.col("slot_length")) & in_rank_range,
        )
        .withColumn("seat", rank - F.col("first_rank"))
        .selectExpr(
            "row.*",
            "first_sequence + seat DIV times AS sequence_id",
            "first_offset + seat % times * length AS offset",
        )
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(
            sorted_chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["offset"].alias("offsets"),
    )
