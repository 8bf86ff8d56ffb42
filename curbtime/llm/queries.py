"""Predefined ``(spark, data_dir)`` queries over ``documents``, ``labels`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtime.llm import packing, repeats
from curbtime.llm.identifiers import IDENTIFIERS
from curbtime.llm.katz import KatzModel
from curbtime.llm.near_duplicates import NearDuplicateDetector
from curbtime.llm.neighbours import OneBitIndex
from curbtime.llm.quality import QualityModel
from curbtime.llm.sanitising import TERM, Sanitiser
from curbtime.llm.sentence_pieces import SentencePieceCodec
from curbtime.llm.texts import to_valid_text
from curbtime.llm.token_ids import TokenEncoder, resolve_tokenizer_path
from curbtime.llm.toxicity import ToxicityModel
from curbtime.sources.tables import get_table_path

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

# One in N documents is held out from the classifiers and the language model, respectively.
LABEL_FOLDS = 5
TEXT_FOLDS = 10
QUERY_STRIDE = 20

PACKING_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is held out from training for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the classifiers' training split."""
    return read(spark, data_dir, "labels").where(~is_held_out(LABEL_FOLDS))


def _prediction_columns(score: Column, threshold: float) -> list[Column]:
    return [
        F.col("doc_id"),
        is_held_out(LABEL_FOLDS).alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    ]


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = read(spark, data_dir, "embeddings")
    return OneBitIndex.build(vectors).search(
        vectors.where(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans."""
    docs = _read_texts(spark, data_dir)
    model = ToxicityModel.fit(docs, training_labels(spark, data_dir))
    scored = docs.select("doc_id", model.assess().alias("toxicity"))
    return scored.select(
        *_prediction_columns(F.col("toxicity.score"), TOXICITY_THRESHOLD),
        "toxicity.spans",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a hash of its PII spans and all spans to redact."""

    def serialise_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    pii_spans = F.filter("spans", lambda span: span.kind != TERM)
    return (
        Sanitiser()
        .sanitise(_read_texts(spark, data_dir))
        .select(
            "doc_id",
            *(count_spans(kind.name).alias(f"n_{kind.name}") for kind in IDENTIFIERS),
            F.sha2(serialise_spans(pii_spans), 256).alias("base_sha256"),
            serialise_spans(F.col("spans")).alias("spans"),
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model fitted on the training split."""
    held_out = is_held_out(TEXT_FOLDS)
    _, scores = KatzModel.fit(_read_texts(spark, data_dir), learn_from=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document passage deduplication statistics and a hash of the remaining text."""
    removed_bytes = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return repeats.remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        (F.length("kept") + removed_bytes).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its cluster of exact and near duplicates."""
    return NearDuplicateDetector().classes(_read_texts(spark, data_dir))


def chunks_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks of token ids and add a CRC32 checksum to each."""
    encoder = TokenEncoder.from_file(
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return packing.chunk_documents(docs, encoder).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return packing.assign_chunks_to_sequences(
        chunks_with_checksums(_read_texts(spark, data_dir), tokenizer_dir).drop("ids")
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    codec = SentencePieceCodec.from_file(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    encoded = _read_texts(spark, data_dir).withColumn("coded", codec.round_trip())
    return encoded.select(
        "doc_id",
        "coded.ids",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        (F.col("coded.decoded") == to_valid_text()).alias("round_trip"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = _read_texts(spark, data_dir)
    model = QualityModel.fit(docs, training_labels(spark, data_dir))
    scored = docs.select("doc_id", model.score().alias("quality"))
    return scored.select(*_prediction_columns(F.col("quality"), QUALITY_THRESHOLD))
