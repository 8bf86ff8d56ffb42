"""Pearson correlation between columns."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.functions.aggregates import pearson_corr
from curbtime.functions.logic import first_match
from curbtime.operators.frames import as_number, create_local_df, numeric_columns
from curbtime.operators.ranking import with_rank

# A label applies when the absolute correlation exceeds its threshold.
STRENGTH_THRESHOLDS = {"strong": 0.5, "moderate": 0.3}


def correlate(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute ``pair_count`` and the Pearson ``correlation`` for each column pair in one scan.

    Uses pairwise deletion: a row is excluded only from the pairs where it has a missing value.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    pair_indices_sql = ", ".join(
        f"struct({pair_no}, {columns.index(a)}, {columns.index(b)})"
        for pair_no, (a, b) in enumerate(pairs)
    )
    x = F.get("numbers", F.col("a"))
    y = F.get("numbers", F.col("b"))
    stats_df = (
        df.select(F.array(*map(as_number, columns)).alias("numbers"))
        .select(
            "numbers",
            F.inline(F.expr(f"array({pair_indices_sql})")).alias("pair_no", "a", "b"),
        )
        .select("pair_no", x.alias("x"), y.alias("y"))
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("pair_no")
        .agg(
            F.count("*").alias("pair_count"),
            pearson_corr(F.col("x"), F.col("y")).alias("correlation"),
        )
    )
    pairs_df = create_local_df(
        df.sparkSession,
        [(pair_no, *pair) for pair_no, pair in enumerate(pairs)],
        "pair_no int, column_a string, column_b string",
    )
    return (
        pairs_df.join(stats_df, "pair_no", "left")
        .fillna({"pair_count": 0})
        .drop("pair_no")
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the full correlation matrix in long format, for all numeric columns by default."""
    columns = numeric_columns(df) if columns is None else columns
    upper_triangle_df = correlate(df, list(combinations_with_replacement(columns, 2)))
    a, b, r = map(F.col, ("column_a", "column_b", "correlation"))
    symmetric_pairs = F.array_distinct(F.array(F.array(a, b), F.array(b, a)))
    return upper_triangle_df.withColumn("names", F.explode(symmetric_pairs)).select(
        F.get("names", 0).alias("column_a"),
        F.get("names", 1).alias("column_b"),
        "pair_count",
        F.when(a == b, F.signum(r)).otherwise(r).alias("correlation"),
    )


def target_correlations(
    df: DataFrame, target: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Rank columns by absolute correlation with the target and label strength and direction."""
    columns = numeric_columns(df) if columns is None else columns
    r = F.col("correlation")
    strength = first_match(
        (
            (name, F.abs(r) > threshold)
            for name, threshold in STRENGTH_THRESHOLDS.items()
        ),
        "weak",
    )
    labeled_df = correlate(
        df, [(name, target) for name in columns if name != target]
    ).select(
        F.col("column_a").alias("feature"),
        r,
        strength.alias("strength"),
        F.when(r > 0, "positive").otherwise("negative").alias("direction"),
    )
    return with_rank(labeled_df, "feature_rank", F.abs(r).desc_nulls_last(), "feature")
