"""Maximum inner product search with one-bit quantization, based on RaBitQ (Gao and Long, 2024).

Each vector is centred, randomly rotated and quantized to its sign bits. The sign bits and three
correction factors give an unbiased estimate of any inner product, with an error bound. Only
candidates whose upper bound reaches the current top scores are reranked exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbtime.functions.draws import DEFAULT_SEED
from curbtime.llm.documents import deduplicate_by_id
from curbtime.llm.tables import materialise

# Error scales as 1 / sqrt(code length), so low-dimensional vectors get over one bit per dimension.
MIN_CODE_BITS = 256

# Target element counts per vector block, and per matrix of estimates or rerank candidates.
BLOCK_VALUES = 2**21
_MATRIX_VALUES = 2**20

_CODE_SCHEMA = (
    "struct<bits: binary, scale: double, error: double, centre_product: double>"
)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by ``vec_id`` and keep finite, non-zero embeddings that contain no nulls."""
    deduplicated = deduplicate_by_id(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vectors = deduplicated.where(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )
    return valid_vectors.withColumn("vec_id", F.col("vec_id").cast("long"))


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to ``width``."""
    resized = pc.list_slice(vectors, 0, width, return_fixed_size_list=True)
    values = pc.list_flatten(resized).cast(pa.float64()).fill_null(0.0)
    return values.to_numpy().reshape(-1, width)


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer defined by the data centroid and the leading rows of a random rotation."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, seed: int) -> Self:
        """Compute the centroid of all vectors and generate a random rotation."""
        components = vectors.select(F.posexplode("embedding").alias("axis", "value"))
        means = [
            mean
            for _, mean in sorted(components.groupBy("axis").avg("value").collect())
        ] or [0.0]
        num_bits = max(MIN_CODE_BITS, 64 * math.ceil(len(means) / 64))
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((num_bits, len(means)))
        )
        return cls(np.array(means), basis.T)

    def encode(self, vectors: pa.Array) -> pa.Array:
        """Encode each vector as packed sign bits and correction factors."""
        residuals = _to_padded_matrix(vectors, len(self.centre)) - self.centre
        rotated = residuals @ self.rotation
        num_bits = rotated.shape[1]
        squared_norms = np.square(rotated).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        # Scale the signs so that their inner product with the vector equals its squared norm.
        scale = np.divide(
            squared_norms,
            l1_norms,
            out=np.zeros_like(squared_norms),
            where=l1_norms > 0,
        )
        error = np.sqrt(
            np.maximum(num_bits * scale**2 - squared_norms, 0) / (num_bits - 1)
        )
        packed = pa.array(
            [row.tobytes() for row in np.packbits(rotated > 0, axis=1)], pa.binary()
        )
        fields = [packed, scale, error, residuals @ self.centre]
        return pa.StructArray.from_arrays(
            fields, ["bits", "scale", "error", "centre_product"]
        )

    def estimates(
        self, codes: pa.Table, queries: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the slice, estimated inner products and standard errors for each query batch."""
        packed = np.frombuffer(b"".join(codes["bits"].to_pylist()), np.uint8)
        signs = np.unpackbits(packed).reshape(len(codes), -1).astype(np.float32) * 2 - 1
        scale = codes["scale"].to_numpy()
        error = codes["error"].to_numpy()
        centre_product = codes["centre_product"].to_numpy()
        batch_size = max(1, _MATRIX_VALUES // len(codes))
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            residuals = queries[batch] - self.centre
            norms = np.linalg.norm(residuals, axis=1, keepdims=True)
            directions = (residuals / np.where(norms > 0, norms, 1)) @ self.rotation
            residual_products = (
                (directions.astype(np.float32) @ signs.T) * scale * norms
            )
            centre_terms = centre_product + (queries[batch] @ self.centre)[:, None]
            yield batch, residual_products + centre_terms, norms * error


def _exact_inner_products(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_idx: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute inner products for the given index pairs. Identical vectors get identical scores."""
    scores = np.empty(len(query_idx))
    batch_size = max(1, _MATRIX_VALUES // vectors.shape[1])
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (queries[query_idx[batch]] * vectors[vector_idx[batch]]).sum(
            axis=1
        )
    return scores


def _search_block(
    quantizer: Quantizer,
    query_block: pa.Table,
    index_block: pa.Table,
    k: int,
    confidence: float,
) -> Iterator[pa.Table]:
    """Yield the top ``k`` vectors in ``index_block`` for each query in ``query_block``."""
    query_ids = query_block["vec_id"].to_numpy()
    vec_ids = index_block["vec_id"].to_numpy()
    width = len(quantizer.centre)
    all_queries = _to_padded_matrix(query_block["embedding"], width)
    vectors = _to_padded_matrix(index_block["embedding"], width)
    # Take one extra candidate, since a query may match itself.
    shortlist_size = min(k + 1, len(vec_ids))
    for batch, estimate, error in quantizer.estimates(index_block, all_queries):
        queries = all_queries[batch]
        shortlist = np.argpartition(estimate, -shortlist_size, axis=1)[
            :, -shortlist_size:
        ]
        query_idx = np.repeat(np.arange(len(queries)), shortlist_size)
        thresholds = (
            _exact_inner_products(queries, vectors, query_idx, shortlist.ravel())
            .reshape(-1, shortlist_size)
            .min(axis=1)
        )

        is_candidate = estimate + confidence * error >= thresholds[:, None]
        is_candidate[query_idx, shortlist.ravel()] = True
        query_idx, vector_idx = np.nonzero(
            is_candidate & (query_ids[batch, None] != vec_ids)
        )
        scores = _exact_inner_products(queries, vectors, query_idx, vector_idx)

        hits = np.flatnonzero(scores >= thresholds[query_idx])
        hits = hits[
            np.lexsort((vec_ids[vector_idx[hits]], -scores[hits], query_idx[hits]))
        ]
        top_k = hits[
            np.arange(len(hits)) - query_idx[hits].searchsorted(query_idx[hits]) < k
        ]
        columns = [
            query_ids[batch][query_idx[top_k]],
            vec_ids[vector_idx[top_k]],
            scores[top_k],
        ]
        yield pa.table(columns, names=["query_id", "vec_id", "score"])


@dataclass(frozen=True)
class OneBitIndex:
    """A materialised table of vectors and their one-bit codes, with the fitted quantizer.

    Input DataFrames must have ``vec_id`` and ``embedding`` columns. Rows with a null id are
    dropped, as are vectors that are null, zero or contain a null or non-finite value. Duplicate ids
    resolve to the greatest vector. Shorter vectors are zero-padded.
    """

    quantizer: Quantizer
    codes: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, seed: int = DEFAULT_SEED) -> Self:
        """Build an index over all valid vectors."""
        valid_vectors = filter_valid_vectors(vectors)
        quantizer = Quantizer.fit(valid_vectors, seed)

        @F.arrow_udf(_CODE_SCHEMA)
        def encode(embeddings: pa.Array) -> pa.Array:
            return quantizer.encode(embeddings)

        encoded = valid_vectors.withColumn("code", encode("embedding"))
        return cls(
            quantizer, materialise(encoded.select("vec_id", "embedding", "code.*"))
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        confidence: float = 2.5,
        block_values: int = BLOCK_VALUES,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``(query_id, rank, vec_id, score)``.

        Scores are exact inner products, ties go to the smaller id, and a query's own id is
        excluded. Each task compares one query block with one index block. Blocks are
        hash-partitioned by id, which avoids skew when many vectors are identical.

        Args:
            confidence: Error bound in standard errors. A true neighbour is missed only if it is
                underestimated by more than this; at 2.5 the miss rate is under 1% even at rank k.
            block_values: Target number of vector components per block.
        """
        if k < 1:
            raise ValueError(f"k must be positive, got {k}")
        quantizer = self.quantizer
        valid_queries = materialise(filter_valid_vectors(queries))
        rows_per_block = max(1, block_values // len(quantizer.centre))
        num_query_blocks = max(1, math.ceil(valid_queries.count() / rows_per_block))
        num_index_blocks = max(1, math.ceil(self.codes.count() / rows_per_block))

        def hash_to_block(num_blocks: int) -> Column:
            return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")

        def explode_block_ids(num_blocks: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

        def search_block(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
            if len(query_block) and len(index_block):
                return pa.concat_tables(
                    _search_block(quantizer, query_block, index_block, k, confidence)
                )
            types = {
                "query_id": pa.int64(),
                "vec_id": pa.int64(),
                "score": pa.float64(),
            }
            return pa.schema(types).empty_table()

        left = valid_queries.select(
            "*",
            hash_to_block(num_query_blocks).alias("row"),
            explode_block_ids(num_index_blocks).alias("col"),
        )
        right = self.codes.select(
            "*",
            explode_block_ids(num_query_blocks).alias("row"),
            hash_to_block(num_index_blocks).alias("col"),
        )
        candidates = (
            left.groupBy("row", "col")
            .cogroup(right.groupBy("row", "col"))
            .applyInArrow(search_block, "query_id bigint, vec_id bigint, score double")
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window)
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.where(F.col("rank") <= k)
