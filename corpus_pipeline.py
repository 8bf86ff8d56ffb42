"""Pipeline from raw documents to packed training sequences, materialising each stage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtime.llm import packing, queries, repeats
from curbtime.llm.near_duplicates import NearDuplicateDetector
from curbtime.llm.sanitising import Sanitiser
from curbtime.llm.tables import materialise
from curbtime.llm.toxicity import ToxicityModel


def _restore_rows_with_text(
    transformed_df: DataFrame, text: Column, docs: DataFrame
) -> DataFrame:
    """Unpack the passthrough struct into the columns of ``docs``, updating the text and its length."""
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(text).cast("long"))
    restored_df = transformed_df.select(row.alias("row"))
    return restored_df.select(
        *(F.col("row")[name].alias(name) for name in docs.columns)
    )


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    model = ToxicityModel.fit(docs, queries.training_labels(spark, sf_dir))
    return docs.where(model.assess()["score"] < queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return NearDuplicateDetector().drop(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every long passage that occurs more than once. No document is dropped."""
    return _restore_rows_with_text(
        repeats.remove_repeats(_pack_passthrough_columns(docs)),
        repeats.decode_kept_text(),
        docs,
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and words that could reveal them. No document is dropped."""
    return _restore_rows_with_text(
        Sanitiser().sanitise(_pack_passthrough_columns(docs)), F.col("sanitised"), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of token ids, with its position in a training sequence."""
    return packing.assign_chunks_to_sequences(queries.chunks_with_checksums(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in ``sf_dir``, materialising each output."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
