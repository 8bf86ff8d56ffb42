"""Encode texts to token ids using a ``tokenizers`` file, caching common words within each task."""

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from curbtime.llm.arrays import lengths_to_offsets, to_list_array
from curbtime.llm.texts import LETTER, character_kinds, texts_from_bytes, text_bytes

# Each task caches token ids for the first words it sees, until those words total this many bytes.
_MAX_CACHE_BYTES = 8 * 2**20

_WORDS_PER_STRING = 64
_STRINGS_PER_CALL = 16
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def dictionary_encode_words(
    data: np.ndarray, bounds: np.ndarray, is_boundary: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before the flagged bytes; return dictionary-encoded words and per-text offsets."""
    is_boundary = np.append(is_boundary, True)
    is_boundary[bounds] = True
    split_offsets = np.flatnonzero(is_boundary)
    return texts_from_bytes(
        data, split_offsets
    ).dictionary_encode(), split_offsets.searchsorted(bounds)


def gather_token_ids(
    ids_by_word: pa.ListArray, codes: pa.Array, bounds: np.ndarray
) -> pa.ListArray:
    """Assemble each text's token ids from the token ids of the distinct words."""
    token_ids = ids_by_word.take(codes)
    return to_list_array(token_ids.offsets.to_numpy()[bounds], token_ids.values)


def _spaces_before_letters(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    mask = data == ord(" ")
    mask[:-1] &= character_kinds(data)[1:] == LETTER
    mask[bounds[bounds > 0] - 1] = False
    return mask


class _WordCache:
    """Cache of token ids by word. Frequent words appear early, so no eviction is needed."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.ListArray:
        """Return token ids for distinct words, passing only cache misses to ``encode``."""
        # Look up the cached words in the input so the hash table is built over the smaller side.
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        uncached_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        ids = pa.concat_arrays([self._ids, encode(uncached_words)])
        if self._words.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_idx)


@dataclass(frozen=True)
class TokenEncoder:
    """Tokenizer whose definition is serialised with the tasks, so executors do not need the file."""

    definition: str

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Read a tokenizer in the JSON format of the ``tokenizers`` library."""
        return cls(Path(path).read_text(encoding="utf-8"))

    @cached_property
    def _memory(self) -> _WordCache:
        return _WordCache()

    @cached_property
    def _encodes_by_word(self) -> bool:
        """Whether this is plain byte-level BPE, where a space before a letter begins a token."""
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        added_tokens = config["added_tokens"]
        return (
            config["normalizer"] is None
            and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            == ("ByteLevel", False)
            and pre_tokenizer.get("use_regex", True)
            and "merges" in model
            and not (
                model.get("end_of_word_suffix")
                or model.get("continuing_subword_prefix")
            )
            and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
            and not any(" " in token["content"] for token in added_tokens)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so a thread pool would only waste memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self._encodes_by_word:
            # Disable the built-in cache: it would see each word only once and outlive the task.
            tokenizer.model._resize_cache(0)
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by token id."""
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)

    def _encode_each(self, texts: Sequence[str]) -> pa.ListArray:
        chunks = []
        for batch in batched(texts, _STRINGS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.chunked_array(chunks, _TOKEN_IDS_TYPE).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating them at guaranteed token boundaries to cut call overhead."""
        data, bounds = text_bytes(words)
        is_string_start = ~_spaces_before_letters(data, bounds)[bounds[:-1]]
        is_string_start[::_WORDS_PER_STRING] = True
        ids = self._encode_each(
            texts_from_bytes(data, bounds[np.append(is_string_start, True)]).to_pylist()
        ).values
        return to_list_array(
            lengths_to_offsets(self._token_bytes[ids.to_numpy()]).searchsorted(bounds),
            ids,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, matching the tokenizer with ``add_special_tokens=False``."""
        if not self._encodes_by_word:
            return self._encode_each(texts.to_pylist())
        data, bounds = text_bytes(texts)
        words, word_bounds = dictionary_encode_words(
            data, bounds, _spaces_before_letters(data, bounds)
        )
        ids_by_word = self._memory.ids_of(words.dictionary, self._encode_words)
        return gather_token_ids(ids_by_word, words.indices, word_bounds)
