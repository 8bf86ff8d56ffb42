"""Test the built-in corpus queries on the sample tables."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from curbtime.llm import queries
from curbtime.llm.token_ids import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id


@pytest.fixture(scope="module")
def texts(spark, data_dir) -> dict[int, str]:
    return dict(
        queries.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    )


def held_out(doc_id: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == 0


def test_nearest_vectors(spark, data_dir):
    embeddings_df = queries.read(spark, data_dir, "embeddings")
    vectors = dict(embeddings_df.select("vec_id", "embedding").collect())
    exact = brute_force.find_nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    rows = queries.nearest_vectors(spark, data_dir).collect()
    assert len(rows) == 20 * len(exact)
    assert (
        np.mean([(row.vec_id, row.score) in exact[row.query_id] for row in rows]) > 0.98
    )


@pytest.mark.parametrize(
    ("query", "label", "cut"),
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_classifier_scores(spark, data_dir, texts, query, label, cut):
    rows = collect_by_id(query(spark, data_dir))
    labels = collect_by_id(queries.read(spark, data_dir, "labels"))
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        assert (row.held_out, row.predicted) == (held_out(doc_id, 5), row.score >= cut)
    assert (
        np.mean(
            [rows[doc_id].predicted == row[label] for doc_id, row in labels.items()]
        )
        > 0.9
    )


def test_training_labels_exclude_held_out_documents(spark, data_dir):
    all_labels = collect_by_id(queries.read(spark, data_dir, "labels"))
    train_labels = collect_by_id(queries.training_labels(spark, data_dir))
    assert train_labels.keys() == {
        doc_id for doc_id in all_labels if not held_out(doc_id, 5)
    }


def test_personal_data_spans(spark, data_dir, texts):
    rows = collect_by_id(queries.personal_data_spans(spark, data_dir))
    for doc_id, text in texts.items():
        spans = brute_force.find_pii_spans(text)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        counts = [serialised.count(kind) for kind in ("email", "ip", "card", "phone")]
        assert rows[doc_id][1:-1] == (*counts, sha256(serialised.encode()).hexdigest())
        assert rows[doc_id].spans.startswith(serialised)


def test_language_model_scores(spark, data_dir, texts):
    rows = collect_by_id(queries.language_model_scores(spark, data_dir))
    reference = brute_force.KatzBackoffModel(
        [text for doc_id, text in texts.items() if not held_out(doc_id, 10)], 2
    )
    assert all(
        rows[doc_id].score == pytest.approx(reference.score(text))
        for doc_id, text in texts.items()
    )
    assert sum(row.score - row.base_score for row in rows.values() if row.held_out) > 0


def test_repeated_passages(spark, data_dir, texts):
    rows = collect_by_id(queries.repeated_passages(spark, data_dir))
    for doc_id, mask in brute_force.find_repeated_bytes(texts, 200).items():
        retained_bytes = np.frombuffer(texts[doc_id].encode(), np.uint8)[~mask]
        num_spans = np.count_nonzero(np.diff(mask.astype(int), prepend=0) == 1)
        assert rows[doc_id][1:] == (
            len(mask),
            mask.sum(),
            num_spans,
            sha256(retained_bytes).hexdigest(),
        )


def test_near_duplicate_classes(spark, data_dir, texts):
    clusters = dict(queries.near_duplicate_classes(spark, data_dir).collect())
    assert clusters == brute_force.cluster_near_duplicates(texts)


def test_packed_pieces(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    rows = queries.packed_pieces(spark, data_dir).collect()
    seq_lengths = {}
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
        assert row.offset == seq_lengths.get(row.sequence_id, 0)
        seq_lengths[row.sequence_id] = row.offset + row.length
    assert max(seq_lengths.values()) <= 2048 and sum(seq_lengths.values()) == sum(
        map(len, ids.values())
    )
    assert len(seq_lengths) < 1.02 * sum(seq_lengths.values()) / 2048 + 1


def test_sentence_piece_round_trip(spark, data_dir, texts):
    rows = collect_by_id(queries.sentence_piece_round_trip(spark, data_dir))
    for doc_id, text in texts.items():
        assert rows[doc_id][2:] == (
            len(rows[doc_id].ids),
            sha256(text.encode()).hexdigest(),
            True,
        )
