"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from curbtime.llm.arrays import lengths_to_offsets, to_list_array, to_struct_array
from curbtime.llm.rolling import kgram_hashes, select_kgrams
from curbtime.llm.texts import (
    apply_text_udf,
    iter_slices,
    texts_from_bytes,
    text_bytes,
    to_valid_text,
)

FINGERPRINT_SCHEMA = (
    "struct<hashes: array<bigint>, positions: array<int>, encoded: string>"
)

# A 12-byte record is exactly 16 Base64 characters, so a batch of texts can be encoded in one call.
_RECORD_DTYPE = np.dtype([("hash", "<i8"), ("position", "<i4")])
_RECORD_CHARACTERS = 16


@dataclass(frozen=True)
class Winnowing:
    """Selects the minimum of every ``window`` consecutive k-gram hashes, the rightmost on a tie.

    Two texts that share a substring of ``guarantee`` code points select the same hash at the same
    offset within it. Shared substrings shorter than ``k`` are ignored as noise.
    """

    k: int = 24
    window: int = 41

    def __post_init__(self) -> None:
        if min(self.k, self.window) < 1:
            raise ValueError(
                f"k and window must be positive, got {self.k} and {self.window}"
            )

    @property
    def guarantee(self) -> int:
        """The minimum length at which a shared substring is guaranteed to be detected."""
        return self.k + self.window - 1

    def fingerprint(self, text_col: Column | str = "text") -> Column:
        """Return the selected ``hashes``, their code point ``positions``, and both ``encoded``.

        A null or empty text has an empty fingerprint. A text shorter than ``guarantee`` is treated
        as a single window, and one shorter than ``k`` as a single k-gram. No shuffle is needed.
        """
        return apply_text_udf(self._winnow, FINGERPRINT_SCHEMA, text_col)

    def fingerprints(self, *text_cols: str) -> Column:
        """Fingerprint several text columns in one Python worker, with one struct field each."""
        schema = StructType(
            [
                StructField(name, DataType.fromDDL(FINGERPRINT_SCHEMA))
                for name in text_cols
            ]
        )
        arrow_type = to_arrow_type(schema)

        @F.arrow_udf(schema)
        def winnow_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for row_slice in iter_slices(batch.field(0)):
                    fields = {
                        name: self._winnow(batch[row_slice].field(name))
                        for name in text_cols
                    }
                    yield to_struct_array(**fields).cast(arrow_type)

        return winnow_all(
            F.struct(*(to_valid_text(name).alias(name) for name in text_cols))
        )

    def _winnow(self, texts: pa.Array) -> pa.Array:
        data, _ = text_bytes(texts)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(texts).to_numpy()
        offsets = lengths_to_offsets(lengths)

        positions = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.uint64)]
        for selected in select_kgrams(code_points, offsets, self.k, self.guarantee):
            positions.append(selected.position)
            hashes.append(selected.hash)
        for text_idx in np.flatnonzero((lengths > 0) & (lengths < self.guarantee)):
            start, end = offsets[text_idx : text_idx + 2]
            window = kgram_hashes(code_points[start:end], min(self.k, end - start))
            rightmost_min = np.flatnonzero(window == window.min())[-1:]
            positions.append(start + rightmost_min)
            hashes.append(window[rightmost_min])

        unique_positions, first_idx = np.unique(
            np.concatenate(positions), return_index=True
        )
        record_offsets = unique_positions.searchsorted(offsets)
        records = np.empty(len(unique_positions), _RECORD_DTYPE)
        records["hash"] = np.concatenate(hashes)[first_idx].view(np.int64)
        records["position"] = unique_positions - np.repeat(
            offsets[:-1], np.diff(record_offsets)
        )
        encoded = np.frombuffer(base64.b64encode(records.tobytes()), np.uint8)
        return to_struct_array(
            hashes=to_list_array(record_offsets, records["hash"].copy()),
            positions=to_list_array(record_offsets, records["position"].copy()),
            encoded=texts_from_bytes(encoded, record_offsets * _RECORD_CHARACTERS),
        )


def jaccard_similarity(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both texts are empty."""
    intersection_size = F.size(F.array_intersect(first["hashes"], second["hashes"]))
    union_size = F.size(F.array_union(first["hashes"], second["hashes"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def matching_positions(first: Column, second: Column) -> Column:
    """Return the first position in each text of every hash that two fingerprints share."""

    def find_position(fingerprint: Column, shared_hash: Column) -> Column:
        index = F.array_position(fingerprint["hashes"], shared_hash).cast("int")
        return F.element_at(fingerprint["positions"], index)

    return F.transform(
        F.array_intersect(first["hashes"], second["hashes"]),
        lambda shared_hash: F.struct(
            find_position(first, shared_hash).alias("first"),
            find_position(second, shared_hash).alias("second"),
        ),
    )
