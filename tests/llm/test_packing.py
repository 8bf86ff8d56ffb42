"""Test token ids against the tokenizer, and sequence packing against a brute-force reference."""

import json
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curbtime.llm.packing import (
    assemble_sequences,
    best_two_fit,
    chunk_documents,
    assign_chunks_to_sequences,
)
from curbtime.llm.queries import PACKING_TOKENIZER
from curbtime.llm.token_ids import TokenEncoder, resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_text,
    make_dirty_corpus,
)

TEXT_FRAGMENTS = (
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "'s",
    "the",
    "É",
    "7",
    "?!",
    "😀",
    "<|endoftext|>",
)


@pytest.fixture(scope="module")
def encoder() -> TokenEncoder:
    return TokenEncoder.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))


@pytest.fixture(scope="module")
def tokenizer(encoder) -> Tokenizer:
    return Tokenizer.from_str(encoder.definition)


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_tokenizer_with_normalizer_encodes_full_texts(encoder):
    definition = json.dumps(
        json.loads(encoder.definition) | {"normalizer": {"type": "NFKD"}}
    )
    expected = (
        Tokenizer.from_str(definition)
        .encode("ﬁne é words", add_special_tokens=False)
        .ids
    )
    assert TokenEncoder(definition).encode(pa.array(["ﬁne é words"])).to_pylist() == [
        expected
    ]


def pack_brute_force(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, sequences = sorted(lengths, reverse=True), []
    while remaining:
        packed = []
        for length in list(remaining):
            if sum(packed) + length <= capacity:
                packed.append(length)
                remaining.remove(length)
        free_space = capacity - sum(packed[:-1])
        candidates = [
            pair
            for pair in combinations(remaining, 2)
            if packed[-1] < sum(pair) <= free_space
        ]
        if len(packed) > 1 and candidates:
            pair = max(candidates, key=lambda pair: (sum(pair), pair))
            remaining = sorted(
                (Counter([*remaining, packed.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            packed += pair
        sequences.append(sorted(packed))
    return sequences


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12), max_size=8))
@settings(deadline=None, max_examples=300)
def test_packing_plan_matches_brute_force(counts):
    planned = [
        sorted(lengths.elements())
        for lengths, num_sequences in best_two_fit(counts, 30)
        for _ in range(num_sequences)
    ]
    assert planned == pack_brute_force(list(Counter(counts).elements()), 30)


def test_swapping_shortest_chunk_for_pair_reduces_sequence_count():
    plan = best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10)
    assert [sorted(lengths.elements()) for lengths, _ in plan] == [[2, 3, 5], [2, 4, 4]]


def test_plan_stays_small_for_billions_of_chunks():
    counts = {length: 10**10 // (length + 50) for length in range(1, 2049)}
    plan = list(best_two_fit(counts, 2048))
    total_tokens = sum(length * count for length, count in counts.items())
    assert len(plan) < 4 * 2048
    assert sum(num_sequences for _, num_sequences in plan) < 1.001 * total_tokens / 2048


def test_sequences_contain_every_token_exactly_once(spark, encoder, tokenizer):
    rng = random.Random(0)
    texts = {
        doc_id: generate_text(rng, rng.randrange(60)) for doc_id in range(200)
    } | make_edge_case_texts()
    texts |= {300 + extra: " a" * (63 + extra) for extra in (0, 1, 64)}
    assigned_df = assign_chunks_to_sequences(
        chunk_documents(make_dirty_corpus(spark, texts), encoder, 64), 64
    )
    chunks = sorted(assigned_df.collect())
    sequences = {
        row.sequence_id: row for row in assemble_sequences(assigned_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(len(row.ids) == 4 * row.length <= 4 * 64 for row in sequences.values())
    assert len(sequences) <= sum(chunk.length for chunk in chunks) / 64 + 10

    tokens_by_doc = {doc_id: [] for doc_id in texts}
    for chunk in chunks:
        assert chunk.start == len(tokens_by_doc[chunk.doc_id]) and (
            chunk.length == 64 or chunk.piece == 0
        )
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        tokens_by_doc[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    for doc_id, text in texts.items():
        assert tokens_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]


def test_empty_input_returns_no_rows(spark, encoder):
    assert (
        assign_chunks_to_sequences(
            chunk_documents(documents(spark, {}), encoder)
        ).collect()
        == []
    )
