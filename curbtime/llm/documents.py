"""Document deduplication by id, and sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.llm.tables import materialise
from curbtime.operators.joins import lookup_join


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_col`` for each id.

    Only the ids are shuffled unless duplicates are found.
    """
    non_null_df = df.where(F.col(id_col).isNotNull())
    if non_null_df.groupBy(id_col).count().where("count > 1").isEmpty():
        return non_null_df
    row = F.struct("*")
    max_row = F.max_by(row, F.struct(content_col, F.to_json(row)))
    return non_null_df.groupBy(id_col).agg(max_row.alias("row")).select("row.*")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated with ``deduplicate_by_id``."""
    return deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, as ``(doc_id, text, label)``.

    Null labels and labels with no matching document are ignored. A document with multiple labels
    is positive if any of them is.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).cast("boolean").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return deduplicate_by_id(
        materialise(
            lookup_join(texts, materialise(sampled_labels), ["doc_id"], "inner")
        )
    )
