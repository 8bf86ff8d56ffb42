"""Test that each pipeline stage handles its injected cases and preserves clean documents."""

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from curbtime.llm.queries import PACKING_TOKENIZER
from curbtime.llm.tables import materialise
from curbtime.llm.token_ids import resolve_tokenizer_path
from curbtime.operators.frames import create_local_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    make_dirty_corpus,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_removes_toxicity_duplicates_and_pii_and_preserves_clean_documents(
    spark, tmp_path
):
    # The toxic term and the email address are synthetic.
    rng = random.Random(0)
    clean = {doc_id: generate_text(rng, 200) for doc_id in range(60)} | {
        60: None,
        61: generate_text(rng, 20_000),
    }
    toxic = {
        doc_id: " grobnak ".join(generate_text(rng, 30) for _ in range(4))
        for doc_id in range(100, 120)
    }
    passage = generate_text(rng, 60)
    unique_texts = [generate_text(rng, 150) for _ in range(3)]
    injected = {
        200: clean[0],
        201: replace_random_words(rng, clean[1], 1),
        202: f"{unique_texts[0]}A{passage}",
        203: f"{unique_texts[1]}B{passage}",
        204: f"{unique_texts[2]} a@example.org",
    }
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in clean | toxic]
    create_local_df(spark, labels, LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = make_dirty_corpus(spark, clean | toxic | injected).withColumn(
        "n_chars", F.expr("len(text) + 0L")
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    input_dtypes = docs.dtypes
    for _, stage in filters:
        docs = materialise(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes
    rows = collect_by_id(docs)
    expected = clean | {
        202: f"{unique_texts[0]}A",
        203: f"{unique_texts[1]}B",
        204: f"{unique_texts[2]} [EMAIL]",
    }
    assert {doc_id: row.text for doc_id, row in rows.items()} == expected
    assert all(
        row[2:] == (*CONFLICTING_COLUMNS, row.text and len(row.text))
        for row in rows.values()
    )

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    tokens_by_doc = {}
    for chunk in sorted(pack(spark, docs, str(tmp_path)).collect()):
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    decoded = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    }
    assert decoded == expected | {60: ""}


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    documents(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    create_local_df(spark, [], LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
