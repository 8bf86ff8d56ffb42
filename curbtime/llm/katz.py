"""An n-gram language model with Good-Turing discounting and backoff (Katz, 1987).

    P(w | h) = discounted count(h w) / count(h)        if h w was seen
             = weight(h) P(w | h[1:])                  otherwise

Each backoff weight normalises the distribution for its context to sum to exactly 1. The probability
mass discounted from unigrams goes to a single class for all out-of-vocabulary words.

No n-grams are pruned. Counts and weights are stored in sharded tables, and each block of documents
receives only the entries it uses, so neither the vocabulary nor the model has to fit on one machine.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtime.llm.arrays import distinct, unique_with_inverse, decompress_array
from curbtime.llm.ngrams import BLOCK_BYTES, TokenBlock, map_blocks, build_token_blocks
from curbtime.llm.sharded_sums import MESSAGE_SCHEMA, ShardLayout, ShardedSums
from curbtime.llm.tables import get_shuffle_partitions
from curbtime.operators.frames import union_tagged
from curbtime.sources.outputs import OutputFolder

DEFAULT_ORDER = 2

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

_SHARD_TOKENS = 2**20

SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
    "score double"
)


def good_turing_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Return the discount ratio for each count from 0 to ``MAX_DISCOUNTED_COUNT + 1``.

    ``counts_of_counts[r]`` is the number of n-grams seen r times. If these are too irregular to
    give valid ratios, the discount cutoff is lowered. If no cutoff works, singleton counts are halved.
    """
    ratios = np.ones(MAX_DISCOUNTED_COUNT + 2)
    mass = np.arange(len(ratios)) * np.asarray(counts_of_counts, float)
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        if mass[1 : cutoff + 1].all() and mass[cutoff + 1] < mass[1]:
            correction = mass[cutoff + 1] / mass[1]
            estimates = (mass[2 : cutoff + 2] / mass[1 : cutoff + 1] - correction) / (
                1 - correction
            )
            if ((estimates > 0) & (estimates <= 1)).all():
                ratios[1 : cutoff + 1] = estimates
                return ratios
    ratios[1] = 0.5
    return ratios


class Discounts(NamedTuple):
    """Count totals and discount ratios (``shares``) for the n-grams of one order."""

    tokens: int
    distinct: int
    freed: float
    shares: np.ndarray

    @classmethod
    def of(cls, counts: ShardedSums) -> Self:
        """Compute the totals and discount ratios from a count table."""
        num_bins = MAX_DISCOUNTED_COUNT + 3

        def compute_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for compressed in (value for batch in batches for value in batch["values"]):
                shard_counts = decompress_array(compressed.as_py(), np.int64)
                histogram = np.bincount(
                    np.minimum(shard_counts, num_bins - 1), minlength=num_bins
                )
                yield pa.record_batch(
                    {"tokens": [shard_counts.sum()], "ngrams": [histogram]}
                )

        shard_stats = counts.table.select("values").mapInArrow(
            compute_histograms, "tokens bigint, ngrams array<bigint>"
        )
        totals = shard_stats.agg(
            F.sum("tokens"), *(F.sum(F.get("ngrams", r)) for r in range(num_bins))
        )
        num_tokens, *counts_of_counts = (total or 0 for total in totals.first())
        ratios = good_turing_discounts(counts_of_counts[:-1])
        discount_mass = sum(
            r * counts_of_counts[r] * (1 - ratio) for r, ratio in enumerate(ratios)
        )
        return cls(num_tokens, sum(counts_of_counts), discount_mass, ratios)

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Return the discount ratio (the fraction retained) for each count."""
        return self.shares.take(counts, mode="clip")


def _reserve_backoff_mass(
    total: np.ndarray, discount_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's denominator and the probability mass reserved for backoff.

    Contexts with no discounted counts get a pseudocount of 1 to avoid zero probabilities.
    """
    pseudocount = discount_mass == 0
    return total + pseudocount, (discount_mass + pseudocount) / (total + pseudocount)


def _backoff_entries(sums: np.ndarray) -> np.ndarray:
    """Compute each context's denominator and backoff weight."""
    total, discount_mass, lower_order_mass = sums
    denominator, backoff_mass = _reserve_backoff_mass(total, discount_mass)
    return np.stack([denominator, backoff_mass / (1 - lower_order_mass)])


class _TableSpec(NamedTuple):
    """Identifies the count table or context table for one n-gram order."""

    order: int
    of_contexts: bool = False

    @property
    def name(self) -> str:
        return f"{'contexts' if self.of_contexts else 'counts'}-{self.order}"

    def keys(self, block: TokenBlock) -> np.ndarray:
        return (
            block.contexts(self.order) if self.of_contexts else block.ngrams(self.order)
        )

    def layout(self, shards: int) -> ShardLayout:
        return (
            ShardLayout(shards, np.float64, 2)
            if self.of_contexts
            else ShardLayout(shards, np.int64, 1)
        )


def _tables_up_to(order: int) -> Iterator[_TableSpec]:
    """Yield a model's table specs in dependency order."""
    yield _TableSpec(1)
    for length in range(2, order + 1):
        yield from (_TableSpec(length), _TableSpec(length, of_contexts=True))


@dataclass(frozen=True)
class _BlockModel:
    """A token block and the model entries looked up for its tokens."""

    block: TokenBlock
    answers: pa.Table
    discounts: Sequence[Discounts]
    shards: int

    def entries(self, table: _TableSpec) -> np.ndarray:
        """Return the table's values for each token."""
        _, inverse = unique_with_inverse(table.keys(self.block))
        responses = self.answers.filter(pc.field("table") == table.name)
        return table.layout(self.shards).read(responses).take(inverse, axis=1)

    def probabilities(self, order: int) -> np.ndarray:
        """Return each token's probability given the preceding ``order - 1`` tokens."""
        discounts = self.discounts[order - 1]
        if order == 1:
            denominator, oov_prob = _reserve_backoff_mass(
                discounts.tokens, discounts.freed
            )
            backoff_probs = np.full(len(self.block.tokens), oov_prob)
        else:
            backoff_probs = self.probabilities(order - 1)
            denominator, weight = self.entries(_TableSpec(order, of_contexts=True))
            np.multiply(backoff_probs, weight, out=backoff_probs, where=denominator > 0)
        (counts,) = self.entries(_TableSpec(order))
        discounted = counts * discounts.kept(counts)
        return np.divide(discounted, denominator, out=backoff_probs, where=counts > 0)

    def context_sums(self) -> pa.Table:
        """Compute this block's partial sums for ``_backoff_entries`` at the highest order so far."""
        order = len(self.discounts)
        train_mask = self.block.learned_tokens()
        # Divide by the n-gram's count so that it contributes once across all its occurrences.
        lower_order_mass = self.probabilities(order - 1)
        (counts,) = self.entries(_TableSpec(order))
        lower_order_mass /= np.maximum(counts, 1)
        discount_mass = 1 - self.discounts[-1].kept(counts)

        table = _TableSpec(order, of_contexts=True)
        keys, inverse = unique_with_inverse(table.keys(self.block))
        sums = [
            np.bincount(inverse, train_mask * term, len(keys))
            for term in (1, discount_mass, lower_order_mass)
        ]
        return table.layout(self.shards).messages(
            self.block.number, keys, np.stack(sums)
        )

    def scores(self) -> pa.Table:
        """Score this block's documents, returning rows that match ``SCORES_SCHEMA``."""
        block, unigrams = self.block, self.discounts[0]
        score = block.per_document(np.log10(self.probabilities(len(self.discounts))))
        (counts,) = self.entries(_TableSpec(1))
        base_probs = (counts + BASE_SMOOTHING) / (
            unigrams.tokens + BASE_SMOOTHING * (unigrams.distinct + 1)
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_tokens": np.diff(block.bounds),
                "n_known": block.per_document(np.sign(counts)),
                "train_tokens": np.full(len(score), unigrams.tokens),
                "base_score": block.per_document(np.log10(base_probs)),
                "score": score,
            }
        )


def _count_ngrams(table: _TableSpec, shards: int, block: TokenBlock) -> pa.Table:
    """Count a block's training n-grams. Other n-grams are sent with 0 to look up their totals."""
    ngrams = table.keys(block)
    keys = distinct(ngrams)
    train_keys, train_counts = np.unique(
        ngrams[block.learned_tokens()], return_counts=True
    )
    counts = np.zeros((1, len(keys)), np.int64)
    counts[0, keys.searchsorted(train_keys)] = train_counts
    return table.layout(shards).messages(block.number, keys, counts)


def _build_lookup_requests(
    table: _TableSpec, shards: int, block: TokenBlock
) -> pa.Table:
    return table.layout(shards).messages(block.number, distinct(table.keys(block)))


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model: per-order discounts and sharded tables of counts and backoff weights.

    A null or empty text is treated as a single end token. Duplicate and null ids are handled by
    ``deduplicate_by_id``. With no training data, every token is unknown and every score is 0.
    """

    shards: int
    discounts: tuple[Discounts, ...] = ()
    tables: Mapping[_TableSpec, ShardedSums] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        learn_from: Column | None = None,
        order: int = DEFAULT_ORDER,
        block_bytes: int = BLOCK_BYTES,
    ) -> tuple[Self, DataFrame]:
        """Fit a model on all n-grams up to ``order`` in the documents matching ``learn_from``.

        Also returns the ``score`` output for the whole corpus, which needs no additional lookups.
        """
        if order < 1:
            raise ValueError(f"the order must be positive, got {order}")
        learn_from = F.lit(True) if learn_from is None else learn_from
        blocks = build_token_blocks(corpus, learn_from, block_bytes)
        (num_tokens,) = blocks.agg(F.sum("tokens")).first()
        min_shards = math.ceil((num_tokens or 0) / _SHARD_TOKENS)
        shards = max(min_shards, get_shuffle_partitions(corpus.sparkSession))

        model, tables, responses = cls(shards), {}, {}
        for table in _tables_up_to(order):
            layout = table.layout(shards)
            if table.of_contexts:
                messages = model._map_excerpts(
                    blocks, responses, _BlockModel.context_sums, MESSAGE_SCHEMA
                )
                tables[table], responses[table] = ShardedSums.build(
                    messages, layout, _backoff_entries
                )
            else:
                messages = map_blocks(
                    blocks, partial(_count_ngrams, table, shards), MESSAGE_SCHEMA
                )
                tables[table], responses[table] = ShardedSums.build(messages, layout)
                model = cls(shards, (*model.discounts, Discounts.of(tables[table])))
        scores = model._map_excerpts(
            blocks, responses, _BlockModel.scores, SCORES_SCHEMA
        )
        return replace(model, tables=tables), scores

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Score documents by looking up their n-grams, returning rows that match ``SCORES_SCHEMA``.

        ``score`` is the text's log10 probability, and ``base_score`` is the same under a unigram
        model with additive smoothing. ``n_known`` counts the tokens seen in training.
        """
        blocks = build_token_blocks(docs, F.lit(False), block_bytes)
        responses = {
            table: sums.lookup(
                map_blocks(
                    blocks,
                    partial(_build_lookup_requests, table, self.shards),
                    MESSAGE_SCHEMA,
                )
            )
            for table, sums in self.tables.items()
        }
        return self._map_excerpts(blocks, responses, _BlockModel.scores, SCORES_SCHEMA)

    def save(self, folder: OutputFolder) -> None:
        """Save the model to a new folder. ``model.json`` is written last."""
        for table, sums in self.tables.items():
            sums.table.write.parquet(folder.path(table.name))
        serialised_discounts = [
            [*entry[:-1], entry.shares.tolist()] for entry in self.discounts
        ]
        folder.summary(
            "model", {"shards": self.shards, "discounts": serialised_discounts}
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> Self:
        """Load a model written by ``save``."""
        if (summary := folder.read_summary("model")) is None:
            raise FileNotFoundError(f"no complete model is stored in {folder.root}")
        shards = summary["shards"]
        read_parquet = folder.spark.read.parquet
        discounts = (
            Discounts(*entry[:-1], np.array(entry[-1]))
            for entry in summary["discounts"]
        )
        tables = {
            table: ShardedSums(
                table.layout(shards), read_parquet(folder.path(table.name))
            )
            for table in _tables_up_to(len(summary["discounts"]))
        }
        return cls(shards, tuple(discounts), tables)

    def _map_excerpts(
        self,
        blocks: DataFrame,
        responses: Mapping[_TableSpec, DataFrame],
        func: Callable[[_BlockModel], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup blocks with their lookup responses and apply ``func``. Blocks are not shuffled."""
        discounts, shards = self.discounts, self.shards

        def apply_to_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            return func(
                _BlockModel(
                    TokenBlock.from_row(block), block_responses, discounts, shards
                )
            )

        tagged = union_tagged(
            {table.name: df for table, df in responses.items()}, "table"
        )
        return (
            blocks.groupBy("block")
            .cogroup(tagged.groupBy("block"))
            .applyInArrow(apply_to_block, schema)
        )
