"""Redaction of personal data and the terms that disclose it (Sánchez and Batet, 2016).

Masking an address helps little if the nickname beside it occurs nowhere else in the corpus. A term
discloses the fraction PMI(entity; term) / IC(entity) of an entity's information content: 0 if they
are independent, and 1 if the term never occurs without the entity. PMI and IC are estimated from
document frequencies over the whole corpus, with co-occurrence counted at the document level.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtime.llm.arrays import distinct, parent_indices
from curbtime.llm.documents import deduplicate_by_id
from curbtime.llm.identifiers import IDENTIFIERS, EntityType, Mention
from curbtime.llm.tables import materialise
from curbtime.llm.texts import (
    Columns,
    ddl_to_arrow_schema,
    letter_words,
    map_texts,
    matches,
    apply_text_udf,
    iter_slices,
    to_valid_text,
)
from curbtime.operators.joins import lookup_join

TERM = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"

# A word is generalised to a prefix of this length followed by a "*" wildcard.
_STEM_LENGTH = 3

# Maximum number of common terms to broadcast, so they can be filtered out before the shuffle.
_COMMON_TERMS = 250_000

# Prevents floating-point error from pruning a pair that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


class Span(NamedTuple):
    """A range of code points (end exclusive) and its replacement text."""

    kind: str
    start: int
    end: int
    replacement: str


class _ParsedText(NamedTuple):
    """A text's mentions, the terms inside them, and the words outside them."""

    text: str
    mentions: list[Mention]
    masked: set[str]
    words: np.ndarray
    stems: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _stems(words: pa.Array) -> pa.Array:
    prefixes = pc.utf8_slice_codeunits(words.cast(pa.string()), 0, _STEM_LENGTH)
    return pc.binary_join_element_wise(prefixes, "*", "")


def _document_frequencies(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the document frequency of each word and stem in the batch."""
    words = letter_words(batch["text"])
    stems = _stems(words.vocabulary).dictionary_encode()
    text_indices = parent_indices(words.bounds)
    encodings = (words.vocabulary, words.codes), (
        stems.dictionary,
        stems.indices.take(words.codes),
    )
    for terms, codes in encodings:
        term_doc_pairs = distinct(np.asarray(codes, np.int64) << 32 | text_indices)
        yield {
            "term": terms,
            "documents": np.bincount(term_doc_pairs >> 32, minlength=len(terms)),
        }


def _disclosure_ratio(cooccurrences: Column, num_docs: int) -> Column:
    """Compute PMI / IC for an entity-term pair, using its ``with_entity`` and ``with_term`` columns."""
    information_content = F.log(num_docs / F.col("with_entity"))
    return F.try_divide(
        information_content + F.log(cooccurrences / F.col("with_term")),
        information_content,
    )


def _replace_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace the spans. Overlapping spans are merged and use the first span's replacement."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], span.replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


@dataclass(frozen=True)
class Sanitiser:
    """Redacts the entities mentioned in each document and the terms that disclose them.

    Attributes:
        kinds: Entity types to detect.
        threshold: Minimum disclosure ratio at which a term is redacted.
        min_support: Minimum number of documents in which a term and an entity must co-occur.
            Below two, the only evidence would be the document being sanitised.
    """

    kinds: Sequence[EntityType] = IDENTIFIERS
    threshold: float = 0.9
    min_support: int = 2

    def sanitise(self, docs: DataFrame) -> DataFrame:
        """Return the documents with ``spans`` and ``sanitised`` columns added.

        A mention is replaced by its entity type, e.g. ``[EMAIL]``. Every occurrence of a word that
        discloses one of the document's entities is truncated to its stem, or removed if the stem
        would also disclose it. Spans are ordered by kind (terms last), then by start.

        Documents without mentions keep their text, even if null, and are never shuffled.
        Duplicate and missing ids are resolved by ``deduplicate_by_id``.
        """
        docs = deduplicate_by_id(docs).drop("spans", "sanitised")
        pii_docs = materialise(docs.where(self._is_exposed()))
        num_docs = docs.count()
        pairs_df = self._pairs(docs, pii_docs, num_docs, self.threshold)
        disclosing_df = self._disclosure(pairs_df, num_docs).where(
            F.col("disclosure") >= self.threshold
        )
        unmasked_df = pairs_df.where("in_clear").select("doc_id", "entity", "term")
        terms_to_redact_df = (
            lookup_join(
                unmasked_df, materialise(disclosing_df), ["entity", "term"], "left_semi"
            )
            .groupBy("doc_id")
            .agg(F.collect_set("term").alias("spans"))
        )
        redaction = self._edit(F.col("spans"))
        redacted_df = pii_docs.join(terms_to_redact_df, "doc_id", "left").withColumns(
            {"spans": redaction["spans"], "sanitised": redaction["sanitised"]}
        )
        unchanged_df = docs.where(~self._is_exposed()).withColumns(
            {"spans": F.array().cast(SPANS_SCHEMA), "sanitised": F.col("text")}
        )
        return unchanged_df.unionByName(redacted_df)

    def disclosure(self, docs: DataFrame) -> DataFrame:
        """Return ``(entity, term, disclosure)`` for pairs with enough support, to audit a threshold.

        An entity that occurs in every document has no information content, so its disclosure is
        null. Terms that occur only inside mentions in an entity's documents are omitted, since they
        are masked with those mentions.
        """
        docs = deduplicate_by_id(docs.select("doc_id", "text"))
        pii_docs = materialise(docs.where(self._is_exposed()))
        num_docs = docs.count()
        return self._disclosure(self._pairs(docs, pii_docs, num_docs), num_docs)

    def _mentions(self, text: str) -> Iterator[Mention]:
        return (mention for kind in self.kinds for mention in kind.mentions(text))

    def _is_exposed(self) -> Column:
        def has_mentions(texts: pa.Array) -> pa.Array:
            mask = matches(
                texts, "|".join(f"(?:{kind.hint})" for kind in self.kinds)
            ).copy()
            mask[mask] = [
                any(self._mentions(text)) for text in texts.filter(mask).to_pylist()
            ]
            return pa.array(mask)

        return apply_text_udf(has_mentions, "boolean", "text")

    def _read(self, texts: pa.Array) -> Iterator[_ParsedText]:
        words = letter_words(texts)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        stems = _stems(words.vocabulary).to_numpy(zero_copy_only=False)
        all_starts, all_ends = words.offsets()
        for i, text in enumerate(texts.to_pylist()):
            word_slice = slice(*words.bounds[i : i + 2])
            mentions = list(self._mentions(text))
            starts = all_starts[word_slice]
            ends = all_ends[word_slice]
            is_unmasked = np.ones(len(starts), bool)
            for _, start, end, _ in mentions:
                is_unmasked[
                    ends.searchsorted(start, "right") : starts.searchsorted(end)
                ] = False
            codes = words.codes[word_slice][is_unmasked]
            masked_codes = words.codes[word_slice][~is_unmasked]
            unmasked = (
                vocabulary[codes],
                stems[codes],
                starts[is_unmasked],
                ends[is_unmasked],
            )
            yield _ParsedText(
                text,
                mentions,
                {*vocabulary[masked_codes], *stems[masked_codes]},
                *unmasked,
            )

    def _supported_entities(self, pii_docs: DataFrame) -> DataFrame:
        """Return distinct ``(doc_id, entity, with_entity)`` for entities meeting ``min_support``."""

        def extract_entities(batch: pa.RecordBatch) -> Iterator[Columns]:
            rows, entities = [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                doc_entities = {
                    f"{kind}:{value}" for kind, _, _, value in self._mentions(text)
                }
                rows += [row] * len(doc_entities)
                entities += doc_entities
            yield {"doc_id": batch["doc_id"].take(rows), "entity": entities}

        texts_df = pii_docs.select("doc_id", "text")
        mentions_df = materialise(
            map_texts(texts_df, extract_entities, "doc_id bigint, entity string")
        )
        counts_df = mentions_df.groupBy("entity").agg(F.count("*").alias("with_entity"))
        supported_df = materialise(
            counts_df.where(F.col("with_entity") >= self.min_support)
        )
        return materialise(lookup_join(mentions_df, supported_df, ["entity"], "inner"))

    def _supported_terms(self, docs: DataFrame) -> DataFrame:
        """Return ``(term, with_term)`` for terms meeting ``min_support``."""
        partial_counts_df = map_texts(
            docs.select("text"), _document_frequencies, "term string, documents bigint"
        )
        counts_df = partial_counts_df.groupBy("term").agg(
            F.sum("documents").alias("with_term")
        )
        return materialise(counts_df.where(F.col("with_term") >= self.min_support))

    def _distinct_terms(self, texts_df: DataFrame) -> DataFrame:
        """Return one row per document and term, with ``in_clear`` set if it occurs outside a mention."""

        def extract_terms(batch: pa.RecordBatch) -> Iterator[Columns]:
            rows, terms, in_clear = [], [], []
            for row, parsed in enumerate(self._read(batch["text"])):
                doc_terms = dict.fromkeys(parsed.masked, False)
                doc_terms |= dict.fromkeys([*parsed.words, *parsed.stems], True)
                rows += [row] * len(doc_terms)
                terms += doc_terms
                in_clear += doc_terms.values()
            row_indices = pa.array(rows, pa.int64())
            passthrough_columns = {
                name: batch[name].take(row_indices)
                for name in ("doc_id", "with_entity")
            }
            yield passthrough_columns | {"term": terms, "in_clear": in_clear}

        schema = "doc_id bigint, with_entity bigint, term string, in_clear boolean"
        return map_texts(texts_df, extract_terms, schema)

    def _pairs(
        self,
        docs: DataFrame,
        pii_docs: DataFrame,
        num_docs: int,
        threshold: float | None = None,
    ) -> DataFrame:
        """Return each document's entity-term pairs, with the document frequency of both sides.

        A pair's co-occurrence count is bounded by the lower of the two frequencies. If a threshold
        is given, pairs that cannot reach it even at that upper bound are pruned.
        """
        entities_df = self._supported_entities(pii_docs)
        terms_df = self._supported_terms(docs)
        may_disclose = F.lit(True)
        if threshold is not None:
            entities_df = entities_df.where(F.col("with_entity") < num_docs)
            upper_bound = _disclosure_ratio(
                F.least("with_entity", "with_term"), num_docs
            )
            may_disclose = upper_bound >= threshold - _ROUNDING_TOLERANCE

        # A term too common to disclose a document's most frequent entity cannot disclose the others.
        max_frequency_df = entities_df.groupBy("doc_id").agg(
            F.max("with_entity").alias("with_entity")
        )
        texts_df = pii_docs.select("doc_id", "text")
        texts_df = lookup_join(
            texts_df, materialise(max_frequency_df), ["doc_id"], "inner"
        )
        (total_frequency,) = terms_df.agg(F.sum("with_term")).first()
        common_terms_df = terms_df.where(
            F.col("with_term") >= (total_frequency or 0) / _COMMON_TERMS
        )
        prefiltered_df = (
            self._distinct_terms(texts_df)
            .join(F.broadcast(common_terms_df), "term", "left")
            .where(F.col("with_term").isNull() | may_disclose)
            .drop("with_term")
        )
        candidates_df = lookup_join(
            materialise(prefiltered_df), terms_df, ["term"], "inner"
        ).where(may_disclose)
        return materialise(
            candidates_df.drop("with_entity")
            .join(entities_df, "doc_id")
            .where(may_disclose)
        )

    def _disclosure(self, pairs_df: DataFrame, num_docs: int) -> DataFrame:
        return (
            pairs_df.groupBy("entity", "term", "with_entity", "with_term")
            .agg(
                F.count("*").alias("with_both"), F.bool_or("in_clear").alias("in_clear")
            )
            .where(F.col("in_clear") & (F.col("with_both") >= self.min_support))
            .select(
                "entity",
                "term",
                _disclosure_ratio(F.col("with_both"), num_docs).alias("disclosure"),
            )
        )

    def _edit(self, terms_col: Column) -> Column:
        result_schema = f"spans {SPANS_SCHEMA}, sanitised string"
        result_type = pa.struct(ddl_to_arrow_schema(result_schema))

        def redact_text(
            parsed: _ParsedText, terms_to_redact: set[str]
        ) -> tuple[list[Span], str]:
            spans = [
                Span(*mention[:3], f"[{mention.kind.upper()}]")
                for mention in parsed.mentions
            ]
            for word, stem, start, end in (
                zip(*parsed[3:], strict=True) if terms_to_redact else ()
            ):
                if word in terms_to_redact or stem in terms_to_redact:
                    is_stem_safe = (
                        stem not in terms_to_redact and len(word) > _STEM_LENGTH
                    )
                    spans.append(
                        Span(
                            TERM,
                            start,
                            end,
                            stem if is_stem_safe else REDACTION_PLACEHOLDER,
                        )
                    )
            return spans, _replace_spans(parsed.text, spans)

        @F.arrow_udf(result_schema)
        def redact_udf(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, terms in batches:
                for chunk in iter_slices(texts):
                    term_sets = (
                        set(doc_terms or ()) for doc_terms in terms[chunk].to_pylist()
                    )
                    yield pa.array(
                        map(redact_text, self._read(texts[chunk]), term_sets),
                        result_type,
                    )

        return redact_udf(to_valid_text(), terms_col)
