"""Sharded sums by 64-bit key, for tables too large to store as one row per key.

The key space is range-partitioned into shards. Each corpus block sends one row per shard with its
sorted keys and values in compressed form, and receives one row with the totals for those keys. A
key is sent once per block regardless of its frequency, so hot keys cause no skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.llm.arrays import distinct, compress_array, run_starts, decompress_array
from curbtime.llm.tables import materialise
from curbtime.llm.texts import ddl_to_arrow_schema

MESSAGE_SCHEMA = "shard bigint, block bigint, keys binary, values binary"


def _pack_keys(keys: np.ndarray) -> bytes:
    return compress_array(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(packed: bytes) -> np.ndarray:
    return decompress_array(packed, np.uint64).cumsum()


@dataclass(frozen=True)
class ShardLayout:
    """A table's shard count, value dtype and number of values per key.

    Values are matrices with one column per key.
    """

    shards: int
    dtype: type
    width: int

    def messages(
        self, block: int, keys: np.ndarray, values: np.ndarray | None = None
    ) -> pa.Table:
        """Pack a block's distinct, ascending keys into one row per shard. Omit values for a lookup."""
        shard_ids = ((keys >> 32) * self.shards >> 32).astype(np.int64)
        starts = run_starts(shard_ids)
        parts = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
        packed = [
            None if values is None else compress_array(values[:, part])
            for part in parts
        ]
        return pa.table(
            {
                "shard": shard_ids[starts],
                "block": np.full(len(parts), block),
                "keys": pa.array(
                    [_pack_keys(keys[part]) for part in parts], pa.binary()
                ),
                "values": pa.array(packed, pa.binary()),
            }
        )

    def read(self, responses: pa.Table) -> np.ndarray:
        """Unpack the values from one block's lookup responses, in key order."""
        packed = responses.sort_by("shard")["values"].to_pylist()
        return np.hstack(
            [
                decompress_array(values, self.dtype).reshape(self.width, -1)
                for values in packed
            ]
        )


def _build_lookup_responses(
    requests: pa.Table, keys: np.ndarray, values: np.ndarray
) -> Iterator[dict]:
    """Yield one response per request with the values for its keys, using zeros for missing keys."""
    keys = np.append(keys, np.uint64(0))
    values = np.pad(values, ((0, 0), (0, 1)))
    for request in requests.select(["shard", "block", "keys"]).to_pylist():
        lookup_keys = _unpack_keys(request.pop("keys"))
        indices = keys[:-1].searchsorted(lookup_keys)
        yield request | {
            "values": compress_array(
                values[:, indices] * (keys[indices] == lookup_keys)
            )
        }


@dataclass(frozen=True)
class ShardedSums:
    """A materialised table of sums with one row per shard."""

    layout: ShardLayout
    table: DataFrame

    @classmethod
    def build(
        cls,
        messages_df: DataFrame,
        layout: ShardLayout,
        finalise_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> tuple[Self, DataFrame]:
        """Sum the messages by key and apply ``finalise_fn`` to produce the stored values.

        Also returns the materialised responses to those messages, so their blocks need no lookup.
        """
        schema = ddl_to_arrow_schema(MESSAGE_SCHEMA)

        def aggregate_shard(messages: pa.Table) -> pa.Table:
            key_arrays = [
                _unpack_keys(packed) for packed in messages["keys"].to_pylist()
            ]
            keys = distinct(np.concatenate(key_arrays))
            sums = None
            for message_keys, packed in zip(
                key_arrays, messages["values"], strict=True
            ):
                values = decompress_array(packed.as_py(), layout.dtype).reshape(
                    -1, len(message_keys)
                )
                sums = (
                    np.zeros((len(values), len(keys)), layout.dtype)
                    if sums is None
                    else sums
                )
                sums[:, keys.searchsorted(message_keys)] += values
            is_nonzero = sums.any(axis=0)
            keys = keys[is_nonzero]
            totals = finalise_fn(sums[:, is_nonzero])
            shard = messages["shard"][0].as_py()
            shard_row = {
                "shard": shard,
                "keys": _pack_keys(keys),
                "values": compress_array(totals),
            }
            return pa.Table.from_pylist(
                [shard_row, *_build_lookup_responses(messages, keys, totals)], schema
            )

        aggregated_df = messages_df.groupBy("shard").applyInArrow(
            aggregate_shard, MESSAGE_SCHEMA
        )
        result_df = materialise(
            aggregated_df.withColumn("is_answer", F.col("block").isNotNull()),
            "is_answer",
        )
        sums_df = result_df.where(~F.col("is_answer")).select("shard", "keys", "values")
        return cls(layout, sums_df), result_df.where("is_answer").select(
            "shard", "block", "values"
        )

    def lookup(self, requests_df: DataFrame) -> DataFrame:
        """Return the responses to lookup requests from other blocks."""
        schema = ddl_to_arrow_schema(MESSAGE_SCHEMA)
        dtype = self.layout.dtype
        width = self.layout.width

        def lookup_in_shard(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
            keys = np.empty(0, np.uint64)
            values = np.empty(0, dtype)
            for row in shard_table.to_pylist():
                keys = _unpack_keys(row["keys"])
                values = decompress_array(row["values"], dtype)
            responses = _build_lookup_responses(
                requests, keys, values.reshape(width, len(keys))
            )
            return pa.Table.from_pylist(list(responses), schema)

        cogrouped = requests_df.groupBy("shard").cogroup(self.table.groupBy("shard"))
        return materialise(
            cogrouped.applyInArrow(lookup_in_shard, MESSAGE_SCHEMA).select(
                "shard", "block", "values"
            )
        )
