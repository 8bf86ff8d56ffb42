"""Test prefix-sharing Viterbi segmentation against brute force and the SentencePiece library."""

import random
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from curbtime.llm.lattice import Lattice
from curbtime.llm.queries import SENTENCEPIECE_MODEL
from curbtime.llm.sentence_pieces import SentencePieceCodec
from curbtime.llm.token_ids import resolve_tokenizer_path
from curbtime.operators.frames import create_local_df
from tests.llm.corpora import documents, make_edge_case_texts, make_dirty_corpus

SCORES = st.dictionaries(
    st.text("abc", min_size=2, max_size=4), st.integers(-9, -1), max_size=40
)
WORDS = st.lists(st.text("abc", max_size=9), max_size=8).map(sorted)
LETTER_SCORES = dict.fromkeys("abc", -5)


def compute_best_score(word: str, scores: dict) -> float:
    ends = [end for end in range(1, len(word) + 1) if word[:end] in scores]
    return max(
        (scores[word[:end]] + compute_best_score(word[end:], scores) for end in ends),
        default=0,
    )


def merged(word: str, scores: dict) -> list[str]:
    symbols = list(word)
    while candidates := [
        i for i in range(len(symbols) - 1) if "".join(symbols[i:][:2]) in scores
    ]:
        i = max(candidates, key=lambda i: scores[symbols[i] + symbols[i + 1]])
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


@given(SCORES, WORDS)
@settings(deadline=None, max_examples=300)
def test_segmentation_matches_reference_unigram_and_bpe(pieces, words):
    scores = pieces | LETTER_SCORES
    for word, path in zip(
        words, Lattice(scores, by_merges=False).segment(words), strict=True
    ):
        assert "".join(path) == word and sum(
            map(scores.get, path)
        ) == compute_best_score(word, scores)
    bpe_paths = Lattice(scores, by_merges=True).segment(words)
    assert list(bpe_paths) == [merged(word, scores) for word in words]


def make_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a synthetic model protobuf with the unknown piece followed by normal pieces."""
    model = b""
    for piece_id, (piece, score) in enumerate({"<unk>": 0.0, **scores}.items()):
        text = piece.encode()
        piece_type = 1 if piece_id else 2
        entry = b"\n%c%s\x15%s\x18%c" % (
            len(text),
            text,
            struct.pack("<f", score),
            piece_type,
        )
        model += b"\n%c%s" % (len(entry), entry)
    return model


def test_unigram_token_ids_match_sentencepiece(spark):
    rng = random.Random(0)
    pieces = ["▁", "a", "b", "é", "▁a", "ab", "▁ab", "bé", "abé", "ba", "▁éa", "aaa"]
    model = make_unigram_model({piece: -1 - 9 * rng.random() for piece in pieces})
    texts = {doc_id: "".join(rng.choices("aabbé  ?", k=doc_id)) for doc_id in range(60)}
    rows = (
        documents(spark, texts)
        .select("text", SentencePieceCodec(model).encode())
        .collect()
    )
    reference = SentencePieceProcessor(model_proto=model)
    # Permutations of the same pieces have the same score, so ignore token order.
    assert all(sorted(ids) == sorted(reference.encode(text)) for text, ids in rows)


def test_bpe_token_ids_match_sentencepiece_and_round_trip(spark):
    codec = SentencePieceCodec.from_file(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    rng = random.Random(1)
    fragments = [" ", " " * 7, "\n", "\t", "the", "tion", "É", "12", "<s>", "𝔘", "..."]
    texts = {
        doc_id: "".join(rng.choices(fragments, k=doc_id)) for doc_id in range(80)
    } | make_edge_case_texts()
    docs = make_dirty_corpus(spark, texts | {90: "a▁b", 91: "q" * 50_000})
    encoded_df = docs.select(
        "text", codec.encode().alias("ids"), codec.round_trip().alias("both")
    )
    rows = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    reference = SentencePieceProcessor(model_proto=codec.model)
    assert len(rows) == docs.count()
    for text, ids, round_trip, decoded in rows:
        assert ids == reference.encode(text or "")
        assert decoded == (text or "").replace("▁", " ")
        assert round_trip == (ids, decoded)


def test_codec_handles_special_ids_nulls_and_empty_input(spark):
    codec = SentencePieceCodec.from_file(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    reference = SentencePieceProcessor(model_proto=codec.model)
    edge_case_ids = [
        reference.bos_id(),
        *reference.encode("so"),
        reference.piece_to_id("<0xFF>"),
        reference.unk_id(),
    ]
    df = create_local_df(
        spark, [(None,), ([],), ([None, *edge_case_ids],)], "ids array<int>"
    )
    assert df.select(codec.decode("ids")).collect() == [
        ("",),
        ("",),
        (reference.decode(edge_case_ids),),
    ]
    assert documents(spark, {}).select(codec.round_trip()).collect() == []
