"""A quality classifier on random-indexing word vectors (Kanerva, Kristofersson and Holst, 2000).

Every word has a fixed, sparse, random index vector. Its word vector is the sum of the index vectors
of its context words across the corpus, so words in similar contexts get similar vectors. Each
document's word vectors are pooled into a feature vector, which a small MLP classifies.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from curbtime.functions.draws import DEFAULT_SEED
from curbtime.llm.arrays import following, compress_array, preceding, decompress_array
from curbtime.llm.documents import sample_labelled_documents
from curbtime.llm.network import MlpClassifier
from curbtime.llm.texts import (
    apply_text_udf,
    iter_slices,
    to_valid_text,
    split_words_and_symbols,
)
from curbtime.operators.frames import coalesce_for_sketching

MAX_DOCUMENTS = 20_000

# Words are hashed into a fixed number of buckets, so the vectors take 16 MiB for any corpus.
NUM_HASH_BUCKETS = 2**16
DIMENSIONS = 64
CONTEXT_WORDS = 2

# Number of randomly placed (+1, -1) pairs in each index vector.
_INDEX_PAIRS = 2
_STRIPES = 256
_WORDS_PER_BATCH = 4096
_POOLED_SIZE = 2 * DIMENSIONS + 3
_CALIBRATION_STRIDE = 5


def hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-sensitive hash bucket of each word or symbol run, and the text offsets."""
    words = split_words_and_symbols(texts)
    return (words.vocabulary_hashes() % NUM_HASH_BUCKETS).astype(np.int64)[
        words.codes
    ], words.bounds


def index_dimensions(seed: int) -> np.ndarray:
    """Return the dimensions where each bucket's index vector is +1 (even rows) or -1 (odd rows)."""
    rng = np.random.default_rng(seed)
    return rng.integers(
        DIMENSIONS, size=(2 * _INDEX_PAIRS, NUM_HASH_BUCKETS), dtype=np.uint8
    )


def context_sums(docs: DataFrame, seed: int = DEFAULT_SEED) -> np.ndarray:
    """Sum the index vectors of context words for each hash bucket, across all documents.

    Each task pre-aggregates into one matrix, and the partial matrices are merged by stripe, so
    shuffle cost does not depend on word frequency.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        dimensions = index_dimensions(seed)
        # An extra padding row collects context positions that fall outside a text.
        sums = np.zeros((NUM_HASH_BUCKETS + 1) * DIMENSIONS, np.int64)
        for texts in (
            batch["text"][text_slice]
            for batch in batches
            for text_slice in iter_slices(batch["text"])
        ):
            buckets, bounds = hash_words_to_buckets(texts)
            word_dimensions = dimensions.take(buckets, axis=1)
            for shift in (preceding, following):
                row_offsets = buckets * DIMENSIONS
                for _ in range(CONTEXT_WORDS):
                    row_offsets = shift(
                        row_offsets, bounds, NUM_HASH_BUCKETS * DIMENSIONS
                    )
                    for i, dimension in enumerate(word_dimensions):
                        np.add.at(sums, row_offsets + dimension, (-1) ** i)
        stripes = [
            compress_array(stripe)
            for stripe in sums[:-DIMENSIONS].reshape(_STRIPES, -1)
        ]
        yield pa.record_batch({"stripe": np.arange(_STRIPES), "sums": stripes})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(
                decompress_array(part.as_py(), np.int64) for part in batch["sums"]
            )
        yield pa.record_batch(
            {"stripe": batch["stripe"][:1], "sums": [compress_array(total)]}
        )

    schema = "stripe bigint, sums binary"
    partial_sums = coalesce_for_sketching(
        docs.select(to_valid_text().alias("text"))
    ).mapInArrow(compute_partial_sums, schema)
    sums = np.zeros((_STRIPES, NUM_HASH_BUCKETS * DIMENSIONS // _STRIPES), np.float32)
    for stripe, compressed in (
        partial_sums.groupBy("stripe")
        .applyInArrow(merge_partial_sums, schema)
        .collect()
    ):
        sums[stripe] = decompress_array(compressed, np.int64)
    return sums.reshape(NUM_HASH_BUCKETS, DIMENSIONS)


def _normalise(vectors: np.ndarray) -> None:
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


@dataclass(frozen=True)
class WordVectors:
    """One unit vector per hash bucket, weighting its context and index vectors equally."""

    vectors: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, seed: int = DEFAULT_SEED) -> Self:
        """Fit word vectors on all documents, labelled or not."""
        vectors = context_sums(docs, seed)
        _normalise(vectors)
        # Subtract the mean: all words co-occur with the most frequent ones, so it carries no signal.
        has_context = vectors.any(axis=1, keepdims=True)
        np.subtract(
            vectors,
            vectors.sum(axis=0) / max(int(has_context.sum()), 1),
            out=vectors,
            where=has_context,
        )
        _normalise(vectors)
        # Add each word's own index vector to distinguish words with similar contexts.
        for i, dimension in enumerate(index_dimensions(seed)):
            vectors[np.arange(NUM_HASH_BUCKETS), dimension] += (-1) ** i / np.sqrt(
                2 * _INDEX_PAIRS
            )
        _normalise(vectors)
        return cls(vectors)

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's word vectors into their mean, standard deviation and three scalars.

        The scalars are the norm of the mean, the mean cosine similarity of adjacent words, and the
        log word count. The first two increase for repetitive text, regardless of its vocabulary.
        """
        buckets, bounds = hash_words_to_buckets(texts)
        sums = np.zeros((3, len(texts), DIMENSIONS), np.float32)
        for text_idx, (start, end) in enumerate(pairwise(bounds.tolist())):
            for batch_start in range(start, end, _WORDS_PER_BATCH):
                # Read one extra word for the cosine similarity across the batch boundary.
                vectors = self.vectors.take(
                    buckets[batch_start : min(batch_start + _WORDS_PER_BATCH + 1, end)],
                    0,
                )
                batch_vectors = vectors[:_WORDS_PER_BATCH]
                sums[0, text_idx] += np.einsum("ij->j", batch_vectors)
                sums[1, text_idx] += np.einsum("ij,ij->j", batch_vectors, batch_vectors)
                sums[2, text_idx] += np.einsum("ij,ij->j", vectors[1:], vectors[:-1])
        word_counts = np.diff(bounds)
        means, mean_squares, adjacent_products = (
            sums / np.maximum(word_counts, 1)[:, None]
        )
        stddevs = np.sqrt(np.maximum(mean_squares - np.square(means), 0))
        scalar_features = [
            np.linalg.norm(means, axis=1),
            adjacent_products.sum(axis=1),
            np.log1p(word_counts),
        ]
        return np.column_stack([means, stddevs, *scalar_features]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and an MLP classifier over their pooled features."""

    words: WordVectors
    network: MlpClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_documents: int = MAX_DOCUMENTS,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """Fit word vectors on all rows and the classifier on ``sample_labelled_documents`` output.

        The sample has at most ``max_documents`` documents. Every fifth one is held out for
        temperature calibration. With no labels, every text scores 0.5.
        """
        word_vectors = WordVectors.fit(docs, seed)

        def extract_features(texts: pa.Array) -> pa.Array:
            return pa.FixedSizeListArray.from_arrays(
                word_vectors.pool(texts).ravel(), _POOLED_SIZE
            )

        examples = (
            sample_labelled_documents(docs, labels, label_col, max_documents)
            .select(
                "doc_id",
                "label",
                apply_text_udf(extract_features, "array<float>", "text").alias(
                    "pooled"
                ),
            )
            .toArrow()
            .sort_by("doc_id")
        )
        features = (
            pc.list_flatten(examples["pooled"]).to_numpy().reshape(-1, _POOLED_SIZE)
        )
        targets = examples["label"].to_numpy().astype(float)
        held_out = np.arange(1, len(targets) + 1) % _CALIBRATION_STRIDE == 0
        network = MlpClassifier.fit(features[~held_out], targets[~held_out], seed)
        return cls(
            word_vectors, network.calibrated(features[held_out], targets[held_out])
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality, without a shuffle.

        A null or empty text is scored as an all-zero feature vector.
        """
        return apply_text_udf(self._score, "double", text)

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.network.probabilities(self.words.pool(texts)))
