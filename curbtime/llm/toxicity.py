"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

``SpanTagger`` trains on token-level labels. If only document-level labels are available,
``label_tokens`` derives token labels first. ``ToxicityModel`` converts the tagger's marginals into
a score and toxic span offsets for each text, in one pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtime.llm.arrays import (
    lengths_to_offsets,
    expand_counts,
    following,
    to_list_array,
    mix64,
    parent_indices,
    preceding,
    to_struct_array,
)
from curbtime.llm.crf import ChainCrf
from curbtime.llm.documents import sample_labelled_documents
from curbtime.llm.learning import fit_logistic, sigmoid
from curbtime.llm.tables import materialise
from curbtime.llm.texts import (
    Columns,
    TokenisedTexts,
    letter_words,
    map_texts,
    apply_text_udf,
)

# Training data limits: labelled documents, cues extracted from them, and token sequences.
MAX_DOCUMENTS = 10_000
MAX_CUES = 50_000
MAX_SEQUENCES = 24_000
SEQUENCE_WORDS = 8

# A word's forms are the word itself, truncated to this length, and its stems of these lengths.
_MAX_SPELLING_LENGTH = 32
_STEM_LENGTHS = (3, 4, 5, 6, 7)

# A cue must be this many times as frequent in toxic texts as in others, at this z-score.
_CUE_LIFT = 6.0
_CUE_CONFIDENCE = 2.0

_CRF_PENALTY = 0.3
_POOLING_PENALTY = 0.1
_NUM_POOLED_FEATURES = 5

_SPAN_SCHEMA = "struct<start: int, end: int, probability: double>"
ASSESSMENT_SCHEMA = f"struct<score: double, spans: array<{_SPAN_SCHEMA}>>"


def _word_forms(words: pa.Array) -> pa.Array:
    """Return the truncated words, then their stems for each length (null if a word is too short)."""
    words = words.cast(pa.string())
    word_lengths = pc.utf8_length(words)
    null_string = pa.scalar(None, pa.string())
    forms = [pc.utf8_slice_codeunits(words, 0, _MAX_SPELLING_LENGTH)]
    for stem_length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
        )
        forms.append(
            pc.if_else(pc.greater(word_lengths, stem_length), stems, null_string)
        )
    return pa.concat_arrays(forms)


def _lookup_form_ids(words: pa.Array, known_forms: pa.Array) -> np.ndarray:
    """Return the 1-based index into ``known_forms`` per form type and word, or 0 if unknown."""
    form_ids = pc.index_in(_word_forms(words), known_forms).fill_null(-1).to_numpy() + 1
    return form_ids.reshape(1 + len(_STEM_LENGTHS), len(words))


def _word_occurrences(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each word with its label, trigram hash and a MinHash shared by near-duplicate texts."""
    words = letter_words(batch["text"])
    hashes = words.hashes()
    bounds = words.bounds
    text_idx = parent_indices(words.bounds)
    trigram_hashes = mix64(
        mix64(mix64(preceding(hashes, bounds, 0)) + hashes)
        + following(hashes, bounds, 0)
    )
    minhashes = np.full(len(batch), np.iinfo(np.int64).max)
    np.minimum.at(minhashes, text_idx, trigram_hashes.view(np.int64))
    truncated_words = pc.utf8_slice_codeunits(words.vocabulary, 0, _MAX_SPELLING_LENGTH)
    yield {
        "word": truncated_words.take(words.codes),
        "label": batch["label"].take(text_idx),
        "phrase": trigram_hashes.view(np.int64),
        "family": minhashes[text_idx],
    }


def find_cues(examples_df: DataFrame, max_cues: int = MAX_CUES) -> list[str]:
    """Return the words and stems significantly over-represented in toxic texts, strongest first.

    Word occurrences are deduplicated by trigram and by near-duplicate group, so that a heavily
    duplicated toxic text does not turn its benign words into cues.
    """
    word_counts_df = materialise(
        map_texts(
            examples_df,
            _word_occurrences,
            "word string, label boolean, phrase bigint, family bigint",
        )
        .groupBy("word", "label", "phrase")
        .agg(F.min("family").alias("family"))
        .select("word", "label", "family")
        .distinct()
        .groupBy("word")
        .agg(F.count_if("label").alias("toxic"), F.count("*").alias("uses"))
    )
    total_toxic, total_count = word_counts_df.agg(F.sum("toxic"), F.sum("uses")).first()
    if not total_toxic:
        return []
    min_toxic_share = (
        _CUE_LIFT * total_toxic / (_CUE_LIFT * total_toxic + total_count - total_toxic)
    )

    word = F.col("word")
    toxic_count = F.sum("toxic")
    count = F.sum("uses")
    stems = [
        F.when(
            F.length(word) > stem_length,
            F.concat(word.substr(1, stem_length), F.lit("*")),
        )
        for stem_length in _STEM_LENGTHS
    ]
    # Lower bound of the Wilson score interval for the toxic share of a form's occurrences.
    z = _CUE_CONFIDENCE
    lower_bound = (
        toxic_count
        + z**2 / 2
        - z * F.sqrt(toxic_count * (1 - toxic_count / count) + z**2 / 4)
    ) / (count + z**2)
    cues_df = (
        word_counts_df.withColumn(
            "form", F.explode(F.array_compact(F.array(word, *stems)))
        )
        .groupBy("form")
        .agg(lower_bound.alias("share"))
        .where(F.col("share") >= min_toxic_share)
    )
    return [row.form for row in cues_df.orderBy(F.desc("share"), "form").take(max_cues)]


def label_tokens(examples_df: DataFrame) -> DataFrame:
    """Split texts with a boolean ``label`` into sequences of ``words`` with ``tags``.

    A word is tagged if it matches a cue and its text is toxic. ``has_cue`` also flags sequences
    from non-toxic texts that contain a cue, so that the tagger can learn benign uses.
    """
    cues = pa.array(find_cues(examples_df), pa.string())

    def build_sequences(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = letter_words(batch["text"])
        text_idx, positions = expand_counts(np.diff(words.bounds))
        is_cue = _lookup_form_ids(words.vocabulary, cues).any(axis=0)[words.codes]
        tags = is_cue & batch["label"].to_numpy(zero_copy_only=False)[text_idx]
        bounds = np.append(
            np.flatnonzero(positions % SEQUENCE_WORDS == 0), len(positions)
        )
        truncated_words = pc.utf8_slice_codeunits(
            words.vocabulary, 0, _MAX_SPELLING_LENGTH
        )
        yield {
            "words": to_list_array(bounds, truncated_words.take(words.codes)),
            "tags": to_list_array(bounds, tags),
            "has_cue": np.diff(lengths_to_offsets(is_cue)[bounds]) > 0,
        }

    schema = "words array<string>, tags array<boolean>, has_cue boolean"
    return map_texts(examples_df, build_sequences, schema)


def _features(
    forms: pa.Array, vocabulary: pa.Array, codes: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the weight indices for each token's forms and for the previous and next words."""
    form_ids = _lookup_form_ids(vocabulary, forms).take(codes, axis=1)
    boundary_id = len(forms) + 1
    prev_ids = preceding(form_ids[0], bounds, boundary_id) + (boundary_id + 1)
    next_ids = following(form_ids[0], bounds, boundary_id) + 2 * (boundary_id + 1)
    return np.vstack([form_ids, prev_ids, next_ids])


@dataclass(frozen=True)
class SpanTagger:
    """CRF tagger for toxic words. Model size is bounded by the training sequences."""

    forms: pa.Array
    crf: ChainCrf

    @classmethod
    def fit(cls, sequences_df: DataFrame, max_sequences: int = MAX_SEQUENCES) -> Self:
        """Train on short sequences of lower-case ``words`` and boolean ``tags`` of equal length.

        Samples at most ``max_sequences`` distinct sequences: half from those with ``has_cue`` (or a
        positive tag, if that column is missing) and half from the rest. Sequences that contain a
        null or have mismatched word and tag counts are ignored.
        """
        if "has_cue" not in sequences_df.columns:
            sequences_df = sequences_df.withColumn(
                "has_cue", F.array_contains("tags", True)
            )
        is_valid = "forall(zip_with(words, tags, (w, t) -> isnotnull(w) AND isnotnull(t)), x -> x)"
        candidates_df = materialise(
            sequences_df.where(is_valid).select("words", "tags", "has_cue").distinct()
        )
        strata = [
            candidates_df.where(F.col("has_cue") == has_cue)
            .orderBy(F.xxhash64("words", "tags"))
            .limit(max_sequences // 2)
            .toArrow()
            for has_cue in (True, False)
        ]
        sample = pa.concat_tables(strata)
        words = pc.list_flatten(sample["words"].combine_chunks()).dictionary_encode()
        tags = pc.list_flatten(sample["tags"].combine_chunks()).to_numpy(
            zero_copy_only=False
        )
        bounds = lengths_to_offsets(pc.list_value_length(sample["words"]).to_numpy())

        # Drop forms that occur only once, as they do not generalise to other texts.
        form_counts = _word_forms(words.dictionary_decode()).drop_null().value_counts()
        forms = form_counts.field("values").filter(
            pc.greater(form_counts.field("counts"), 1)
        )
        features = _features(forms, words.dictionary, words.indices.to_numpy(), bounds)
        return cls(
            forms,
            ChainCrf.fit(features, tags, bounds, 3 * (len(forms) + 2), _CRF_PENALTY),
        )

    def marginals(self, words: TokenisedTexts) -> np.ndarray:
        """Return the marginal probability that each word is toxic, given its full text."""
        features = _features(self.forms, words.vocabulary, words.codes, words.bounds)
        return self.crf.marginals(features, words.bounds)


def _pool_marginals(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Pool word marginals into one feature row per text.

    The features are an intercept, the top two marginals, and ``log1p`` of the expected toxic word
    count and of the total word count.
    """
    lengths = np.diff(bounds)
    top_marginals = np.zeros((len(lengths), 2))
    for text_idx in np.flatnonzero(lengths):
        top_two = np.sort(marginals[bounds[text_idx] : bounds[text_idx + 1]])[:-3:-1]
        top_marginals[text_idx, : len(top_two)] = top_two
    expected_toxic = np.bincount(parent_indices(bounds), marginals, len(lengths))
    return np.column_stack(
        [
            np.ones(len(lengths)),
            top_marginals,
            np.log1p(expected_toxic),
            np.log1p(lengths),
        ]
    )


def _extract_toxic_spans(words: TokenisedTexts, marginals: np.ndarray) -> pa.Array:
    """Return each text's spans of consecutive words with a toxicity probability above 0.5."""
    is_toxic = marginals > 0.5
    first_idx = np.flatnonzero(is_toxic & ~preceding(is_toxic, words.bounds, False))
    last_idx = np.flatnonzero(is_toxic & ~following(is_toxic, words.bounds, False))
    starts, ends = words.offsets(np.concatenate([first_idx, last_idx]))
    # Words between spans have lower marginals than any word in a span, so they never set the maximum.
    max_marginals = np.maximum.reduceat(marginals, first_idx)
    spans = to_struct_array(
        start=starts[: len(first_idx)],
        end=ends[len(first_idx) :],
        probability=max_marginals,
    )
    return to_list_array(first_idx.searchsorted(words.bounds), spans)


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the weights that map its pooled marginals to a document's log-odds."""

    tagger: SpanTagger
    pooling: np.ndarray

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        label: str = "toxic",
        max_documents: int = MAX_DOCUMENTS,
        tagger: SpanTagger | None = None,
    ) -> Self:
        """Train on at most ``max_documents`` documents from ``sample_labelled_documents``.

        Pass a ``tagger`` if tokens were labelled by hand. If there are no toxic examples, every
        text scores 0.
        """
        examples_df = sample_labelled_documents(
            docs_df, labels_df, label, max_documents
        )
        tagger = tagger or SpanTagger.fit(label_tokens(examples_df))

        def compute_pooled_features(texts: pa.Array) -> pa.Array:
            words = letter_words(texts)
            features = _pool_marginals(tagger.marginals(words), words.bounds)
            return pa.FixedSizeListArray.from_arrays(
                features.ravel(), _NUM_POOLED_FEATURES
            )

        features_col = apply_text_udf(
            compute_pooled_features, "array<double>", "text"
        ).alias("evidence")
        training_data = (
            examples_df.select("doc_id", "label", features_col)
            .toArrow()
            .sort_by("doc_id")
        )
        targets = training_data["label"].to_numpy().astype(float)
        if not targets.any():
            return cls(tagger, np.pad([-np.inf], (0, _NUM_POOLED_FEATURES - 1)))
        features = (
            pc.list_flatten(training_data["evidence"])
            .to_numpy()
            .reshape(-1, _NUM_POOLED_FEATURES)
        )
        return cls(tagger, fit_logistic(features, targets, _POOLING_PENALTY))

    def assess(self, text: Column | str = "text") -> Column:
        """Return each text's ``score`` (0 to 1) and toxic ``spans`` (code points, end exclusive).

        A text without words, such as a null or empty one, scores 0 and has no spans.
        """
        return apply_text_udf(self._assess, ASSESSMENT_SCHEMA, text)

    def _assess(self, texts: pa.Array) -> pa.Array:
        words = letter_words(texts)
        marginals = self.tagger.marginals(words)
        scores = sigmoid(
            (_pool_marginals(marginals, words.bounds) * self.pooling).sum(axis=1)
        )
        return to_struct_array(
            score=scores * (np.diff(words.bounds) > 0),
            spans=_extract_toxic_spans(words, marginals),
        )
