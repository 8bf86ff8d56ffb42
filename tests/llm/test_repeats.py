"""Test suffix-index substring deduplication against brute-force window counting."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from curbtime.llm.arrays import decompress_array
from curbtime.llm.repeats import (
    SuffixIndex,
    decode_kept_text,
    remove_matches,
    remove_repeats,
)
from curbtime.llm.suffix_arrays import (
    LOCATION_DTYPE,
    LevelFamily,
    MatchConfig,
    Suffixes,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    make_edge_case_texts,
    generate_text,
    make_dirty_corpus,
)


def assert_removal_matches_brute_force(result_df, texts, min_bytes):
    rows = collect_by_id(result_df)
    assert rows.keys() == texts.keys()
    for doc_id, mask in brute_force.find_repeated_bytes(texts, min_bytes).items():
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        assert list(map(list, rows[doc_id].removed)) == spans.tolist()
        data = np.frombuffer((texts[doc_id] or "").encode(), np.uint8)
        assert rows[doc_id].kept == data[~mask].tobytes()


def test_handles_length_boundary_near_duplicates_and_edge_cases(spark):
    rng = random.Random(0)
    passage = rng.randbytes(300).hex()
    original = generate_text(rng, 300)
    texts = {
        1: f"A{passage[:200]}A",
        2: f"B{passage[:200]}",
        3: f"C{passage[300:499]}C",
        4: f"D{passage[300:499]}D",
        5: passage[:100],
        6: passage[100:200],
        **{
            doc_id: replace_random_words(rng, original, doc_id % 9)
            for doc_id in range(10, 70)
        },
        **make_edge_case_texts(),
    }
    assert_removal_matches_brute_force(
        remove_repeats(make_dirty_corpus(spark, texts)), texts, 200
    )


@pytest.mark.parametrize(
    ("alphabet", "size"), [("ab", 14), ("a\0é", 11), ("aaaaaaab", 60)]
)
def test_handles_many_partial_matches(spark, alphabet, size):
    rng = random.Random(size)
    texts = {
        doc_id: "".join(rng.choices(alphabet, k=rng.randrange(200)))
        for doc_id in range(40)
    }
    assert_removal_matches_brute_force(
        remove_repeats(documents(spark, texts), size), texts, size
    )


def test_incremental_indexing_matches_full_run(spark, output):
    rng = random.Random(1)
    texts = {doc_id: "".join(rng.choices("ab", k=120)) for doc_id in range(30)}
    texts[29] = texts[1]
    docs = documents(spark, texts)
    index = SuffixIndex.planned_for(docs, min_bytes=15)
    matches = None
    heights = []
    for i, num_batches in enumerate([1, 1, 1, 3]):
        index, new_matches = index.add(docs.where(f"doc_id DIV 8 = {i}"), num_batches)
        matches = new_matches if matches is None else matches.union(new_matches)
        heights.append(sorted(index.levels))
        index.save(output)
        index = SuffixIndex.load(output)
    assert heights == [[0], [1], [0, 1], [1, 2]]
    assert len(list(Path(output.root).glob("level-*"))) == 5
    assert_removal_matches_brute_force(remove_matches(docs, matches), texts, 15)


def test_levels_merge_like_a_binary_counter():
    family = LevelFamily(MatchConfig(8, 4))
    for count in range(1, 20):
        family.add(Suffixes.concatenate([], family.shape))
        assert sum(2**height for height in family.levels) == count


def test_boilerplate_and_duplicates_do_not_skew_shards(spark):
    rng = random.Random(2)
    boilerplate = rng.randbytes(95).hex()
    duplicate_text = rng.randbytes(110).hex()
    texts = {
        doc_id: (
            boilerplate.join(rng.randbytes(20).hex() for _ in range(2))
            if doc_id % 3
            else duplicate_text
        )
        for doc_id in range(9000)
    }
    sharding = SuffixIndex.planned_for(documents(spark, texts), growth=100).sharding
    batch = pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
    payloads = [message["places"][0] for message in sharding.messages(1, batch)]
    sizes = [
        len(decompress_array(payload, LOCATION_DTYPE))
        for payload in payloads
        if payload
    ]
    assert len(sizes) > 40 and max(sizes) < 3 * np.mean(sizes)


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    docs = documents(spark, {1: "same textè", 2: "same texté", 3: None})
    deduplicated_df = remove_repeats(docs, 8).select("doc_id", decode_kept_text())
    assert sorted(deduplicated_df.collect()) == [(1, "�"), (2, "�"), (3, None)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, {})).collect() == []
