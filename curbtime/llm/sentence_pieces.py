"""Text encoding and decoding with a SentencePiece model (unigram or BPE)."""

from array import array
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from curbtime.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    preceding,
    to_struct_array,
)
from curbtime.llm.lattice import Lattice
from curbtime.llm.texts import apply_text_udf, text_bytes
from curbtime.llm.token_ids import dictionary_encode_words, gather_token_ids

# SentencePiece's placeholder for a space, which marks the start of a word.
WORD_BOUNDARY_MARKER = "▁"

# Bytes of text per slice. All words in a slice share one trie.
_SLICE_BYTES = 8 * 2**20


class _Vocabulary:
    """A loaded model: its piece lattice, token ids, and the surface bytes of each token."""

    def __init__(self, model: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self.ids, self.byte_ids, surfaces = {}, {}, []
        for token_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                self.byte_ids[int(piece[1:-1], 16)] = token_id
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                self.ids[piece] = token_id
                surfaces.append(piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.ids
        ):
            raise ValueError("models whose pieces span several words are not supported")

        scores = {
            piece: processor.get_score(token_id) for piece, token_id in self.ids.items()
        }
        self.lattice = Lattice(scores, self._encodes_by_merges())
        self.surfaces = pa.array(surfaces, pa.binary())
        self.adds_mark = processor.normalize("a").startswith(WORD_BOUNDARY_MARKER)
        mergeable_chars = set(
            chain.from_iterable(piece for piece in self.ids if len(piece) > 1)
        )
        self.stands_alone = np.array(
            [n < 128 and chr(n) not in mergeable_chars for n in range(256)]
        )

    def _encodes_by_merges(self) -> bool:
        # Only unigram models support n-best encoding.
        try:
            self.processor.nbest_encode_as_ids("a", 1)
        except RuntimeError:
            return True
        return False

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Flag boundaries no piece can span: before marker runs and around unmergeable characters."""
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        is_boundary = np.zeros(len(data), bool)
        is_boundary[:-2] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary[3:] &= ~is_boundary[:-3]
        is_standalone = self.stands_alone[data]
        is_boundary[1:] |= is_standalone[1:] | is_standalone[:-1]
        return is_boundary

    def spell(self, sorted_words: pa.Array) -> pa.ListArray:
        """Encode each word as token ids, using byte fallback for unknown characters if available."""
        ids = array("i")
        offsets = array("i", [0])
        piece_to_id = self.ids
        for pieces in self.lattice.segment(sorted_words.to_numpy(zero_copy_only=False)):
            for piece in pieces:
                if piece in piece_to_id:
                    ids.append(piece_to_id[piece])
                elif self.byte_ids:
                    ids.extend(self.byte_ids[byte] for byte in piece.encode())
                else:
                    ids.append(self.processor.unk_id())
            offsets.append(len(ids))
        return to_list_array(np.asarray(offsets), np.asarray(ids))


@dataclass(frozen=True)
class SentencePieceCodec:
    """A tokeniser whose model is serialised with each task, so executors need no model file.

    Uses the SentencePiece library's token ids and normaliser; user-defined and unused pieces get
    no special treatment. Requires no shuffle. Null or empty text encodes to an empty array.
    """

    model: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Read a ``.model`` file."""
        return cls(Path(path).read_bytes())

    @cached_property
    def _vocabulary(self) -> _Vocabulary:
        return _Vocabulary(self.model)

    def encode(self, text: Column | str = "text") -> Column:
        """Encode a text column as token ids."""
        return apply_text_udf(self._encode, "array<int>", text, _SLICE_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids, skipping nulls and replacing invalid UTF-8. A null array gives empty text."""

        @F.arrow_udf("binary")
        def decode_udf(batch: pa.Array) -> pa.Array:
            return self._decode(batch)

        non_null_ids = F.coalesce(F.array_compact(ids), F.array().cast("array<int>"))
        return F.make_valid_utf8(decode_udf(non_null_ids).cast("string"))

    def round_trip(self, text: Column | str = "text") -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``.

        With byte fallback and no normalisation, this is lossless except that a literal U+2581
        decodes to a space.
        """

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            return to_struct_array(ids=ids, decoded=self._decode(ids))

        result_schema = "struct<ids: array<int>, decoded: string>"
        return apply_text_udf(encode_and_decode, result_schema, text, _SLICE_BYTES)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        vocabulary = self._vocabulary
        normalised = (vocabulary.processor.normalize(text.as_py()) for text in texts)
        data, offsets = text_bytes(
            pa.concat_arrays(map(pa.array, batched(normalised, 256)))
        )
        words, word_offsets = dictionary_encode_words(
            data, offsets, vocabulary.word_starts(data)
        )
        order = pc.sort_indices(words.dictionary)
        word_token_ids = vocabulary.spell(words.dictionary.take(order)).take(
            pc.sort_indices(order)
        )
        encoded = gather_token_ids(word_token_ids, words.indices, word_offsets)
        if vocabulary.byte_ids:
            return encoded
        # Collapse consecutive unknown characters into a single unknown token.
        ids = encoded.values.to_numpy()
        id_offsets = encoded.offsets.to_numpy()
        is_unknown = ids == vocabulary.processor.unk_id()
        keep_mask = ~(is_unknown & preceding(is_unknown, id_offsets, False))
        return to_list_array(lengths_to_offsets(keep_mask)[id_offsets], ids[keep_mask])

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        vocabulary, parts = self._vocabulary, []
        for start in range(0, len(ids), 256):
            chunk = ids[start : start + 256]
            surfaces = vocabulary.surfaces.take(chunk.flatten())
            joined = pc.binary_join(
                to_list_array(lengths_to_offsets(chunk.value_lengths()), surfaces), b""
            )
            if vocabulary.adds_mark:
                joined = pc.replace_substring_regex(
                    joined, "^ ", "", max_replacements=1
                )
            parts.append(joined)
        return pa.chunked_array(parts, pa.binary()).combine_chunks()
