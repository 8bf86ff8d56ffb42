"""Tokenise a corpus into materialised token blocks and compute n-gram hashes per block."""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtime.llm.arrays import (
    lengths_to_offsets,
    mix64,
    compress_array,
    preceding,
    decompress_array,
)
from curbtime.llm.documents import deduplicate_by_id
from curbtime.llm.tables import materialise_bucketed
from curbtime.llm.texts import Columns, map_texts, spaced_words

BLOCK_BYTES = 12 * 2**20

# Sentinels used in place of word hashes: start-of-text padding and the end-of-text token.
_START, _END = 1, 2


class TokenBlock(NamedTuple):
    """A block of whole documents as token hashes. ``learned`` flags the training documents."""

    number: int
    doc_ids: np.ndarray
    learned: np.ndarray
    bounds: np.ndarray
    tokens: np.ndarray

    @classmethod
    def from_row(cls, batch: pa.Table | pa.RecordBatch) -> Self:
        """Deserialise a block from a single-row batch of ``build_token_blocks`` output."""
        (row,) = batch.to_pylist()
        return cls(
            row["block"],
            decompress_array(row["doc_ids"], np.int64),
            decompress_array(row["learned"], bool),
            lengths_to_offsets(decompress_array(row["lengths"], np.int64)),
            decompress_array(row["vocabulary"], np.uint64)[
                decompress_array(row["codes"], np.int32)
            ],
        )

    def learned_tokens(self) -> np.ndarray:
        """Return a boolean mask of the tokens that belong to training documents."""
        return np.repeat(self.learned, np.diff(self.bounds))

    def ngrams(self, order: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram of length ``order`` ending at each token."""
        return mix64(self.tokens if order == 1 else self.contexts(order) + self.tokens)

    def contexts(self, order: int) -> np.ndarray:
        """Return a 64-bit hash of the ``order - 1`` tokens preceding each token."""
        return preceding(self.ngrams(order - 1), self.bounds, _START)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document."""
        return np.add.reduceat(values, self.bounds[:-1])


def _tokenise(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = spaced_words(pc.ascii_lower(batch["text"]))
    codes = np.insert(words.codes + 1, words.bounds[1:], 0)
    arrays = {
        "doc_ids": batch["doc_id"].to_numpy(),
        "learned": batch["learned"].to_numpy(zero_copy_only=False),
        "lengths": np.diff(words.bounds) + 1,
        "vocabulary": np.insert(words.vocabulary_hashes(), 0, _END),
        "codes": codes,
    }
    yield {"tokens": [len(codes)]} | {
        name: [compress_array(values)] for name, values in arrays.items()
    }


def build_token_blocks(
    docs: DataFrame, training_filter: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenise the documents once and materialise a table with one row per ``block``.

    Text is split on ASCII whitespace, only ASCII letters are lowercased, and an end-of-text token
    is appended to each document.
    """
    is_training = F.coalesce(training_filter, F.lit(False)).alias("learned")
    deduplicated = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), "text", is_training)
    )
    schema = (
        "tokens bigint, doc_ids binary, learned binary, lengths binary, vocabulary binary, "
        "codes binary"
    )
    blocks = map_texts(deduplicated, _tokenise, schema, block_bytes)
    return materialise_bucketed(
        blocks.withColumn("block", F.xxhash64("doc_ids")), "block"
    )


def map_blocks(
    blocks: DataFrame, function: Callable[[TokenBlock], pa.Table], schema: str
) -> DataFrame:
    """Apply ``function`` to each token block and return the combined rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield from function(
                    TokenBlock.from_row(batch.slice(row_idx, 1))
                ).to_batches()

    return blocks.mapInArrow(process_batches, schema)
