"""Apply vectorised functions to a text column, and tokenise batches of texts into words."""

import gc
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from curbtime.llm.arrays import lengths_to_offsets, parent_indices, run_starts

# Target bytes of text that a task processes at a time. A single longer text is not split.
SLICE_BYTES = 2 * 2**20

_SPACE, LETTER, _SYMBOL = 0, 1, 2
_ASCII_SPACES = b" \t\n\v\f\r"

# Avoid a ``type`` statement: it would be pickled by name, forcing executors to import this module.
Columns = Mapping[str, Any]


def to_valid_text(text: Column | str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES, row_bytes: int = 0
) -> Iterator[slice]:
    """Split a batch into slices of about ``slice_bytes``; each text counts as at least ``row_bytes``."""
    row_sizes = np.maximum(pc.binary_length(texts).to_numpy(), row_bytes)
    slice_starts = run_starts(
        lengths_to_offsets(row_sizes)[:-1] // slice_bytes
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def _release_memory() -> None:
    """Release unused memory from earlier tasks in this Python worker to the operating system.

    Spark reuses its workers, which would otherwise keep the free lists of every stage they ran.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF, one slice at a time, to produce one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_memory()
        for texts in batches:
            for row_slice in iter_slices(texts, slice_bytes):
                yield func(texts[row_slice]).cast(arrow_type)

    return F.arrow_udf(apply, return_type)(to_valid_text(text))


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    row_bytes: int = 0,
) -> DataFrame:
    """Map each slice of a DataFrame with a ``text`` column to any number of output rows.

    Each row counts as at least ``row_bytes``, to cover memory use that is independent of text size.
    """
    output_schema = ddl_to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory()
        for batch in batches:
            for row_slice in iter_slices(batch["text"], slice_bytes, row_bytes):
                for columns in func(batch[row_slice]):
                    yield pa.record_batch(dict(columns), schema=output_schema)

    return df.withColumn("text", to_valid_text()).mapInArrow(apply, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes and the offsets that delimit each text."""
    large_strings = texts.cast(pa.large_string())
    _, offsets, data = large_strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def texts_from_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of ``text_bytes``."""
    buffers = pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, *buffers)


def matches(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return a mask of the texts that contain a match for the RE2 pattern."""
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def character_kinds(data: np.ndarray) -> np.ndarray:
    """Classify each byte by its character: whitespace, ``LETTER`` (including digits) or symbol."""

    def classify(characters: pa.Array) -> np.ndarray:
        conditions = [
            matches(characters, r"[\pL\pN\pM]"),
            matches(characters, r"[\pZ\t-\r]"),
        ]
        return np.select(conditions, [LETTER, _SPACE], _SYMBOL).astype(np.uint8)

    byte_classes = classify(pa.array([chr(code) for code in range(256)]))[data]
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_idx]
    bounds = np.append(np.flatnonzero(non_ascii_bytes >= 0xC0), len(non_ascii_idx))
    characters = texts_from_bytes(non_ascii_bytes, bounds).dictionary_encode()
    byte_classes[non_ascii_idx] = np.repeat(
        classify(characters.dictionary)[characters.indices], np.diff(bounds)
    )
    return byte_classes


class TokenisedTexts(NamedTuple):
    """Dictionary-encoded words: word i is ``vocabulary[codes[i]]``; ``bounds`` delimits the texts.

    Context-independent work on a word is done once per vocabulary entry.
    """

    texts: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    first_bytes: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.vocabulary_hashes()[self.codes]

    def offsets(
        self, indices: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected words' start and end offsets within their texts, in code points."""
        data, text_bounds = text_bytes(self.texts)
        continuation_idx = np.flatnonzero(data & 0xC0 == 0x80)
        word_starts = self.first_bytes[indices]
        text_starts = text_bounds[parent_indices(self.bounds)[indices]]
        starts = (
            word_starts
            - text_starts
            - (
                continuation_idx.searchsorted(word_starts)
                - continuation_idx.searchsorted(text_starts)
            )
        )
        return (
            starts,
            starts + pc.utf8_length(self.vocabulary).to_numpy()[self.codes[indices]],
        )


def _split_by_byte_class(
    texts: pa.Array, classify_bytes: Callable[[np.ndarray], np.ndarray]
) -> TokenisedTexts:
    """Tokenise texts into runs of bytes of the same class, dropping runs of class 0."""
    data, bounds = text_bytes(texts)
    byte_classes = classify_bytes(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    word_idx = np.flatnonzero(byte_classes[run_bounds[:-1]] != 0)
    words = texts_from_bytes(data, run_bounds).take(word_idx).dictionary_encode()
    starts = run_bounds[word_idx]
    codes = words.indices.to_numpy()
    return TokenisedTexts(
        texts, words.dictionary, codes, starts.searchsorted(bounds), starts
    )


def spaced_words(texts: pa.Array) -> TokenisedTexts:
    """Tokenise texts on ASCII whitespace."""
    return _split_by_byte_class(
        texts, np.isin(np.arange(256), list(_ASCII_SPACES), invert=True).__getitem__
    )


def letter_words(texts: pa.Array) -> TokenisedTexts:
    """Tokenise texts into lower-cased runs of Unicode letters and digits."""
    return _split_by_byte_class(
        pc.utf8_lower(texts), lambda data: character_kinds(data) == LETTER
    )


def split_words_and_symbols(texts: pa.Array) -> TokenisedTexts:
    """Tokenise texts into alphanumeric runs and symbol runs, preserving case."""
    return _split_by_byte_class(texts, character_kinds)
