"""Deterministic samples, splits, folds and quantile bins, independent of row order."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import isclose

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbtime.functions import draws
from curbtime.functions.draws import DEFAULT_SEED
from curbtime.functions.logic import first_match
from curbtime.operators.cleaning import deduplicate
from curbtime.operators.frames import as_number
from curbtime.operators.joins import lookup_join
from curbtime.operators.quantiles import exact_quantiles
from curbtime.operators.ranking import top_n_per_group
from curbtime.sources.storage import checkpoint_table

HOLDOUT_SHARES = {"train": 0.8, "val": 0.2}
THREE_WAY_SHARES = {"train": 0.7, "val": 0.15, "test": 0.15}
DEFAULT_FOLDS = 5


def with_split(
    df: DataFrame,
    fractions: Mapping[str, float] = HOLDOUT_SHARES,
    seed: int = DEFAULT_SEED,
    key: str = "id",
) -> DataFrame:
    """Add a ``split`` label, assigned by key with the probabilities given in ``fractions``."""
    if min(fractions.values()) < 0 or not isclose(sum(fractions.values()), 1):
        raise ValueError(
            f"shares must be positive and add up to 1, got {dict(fractions)}"
        )
    rand = draws.uniform("split", seed, key)
    *splits, last_split = fractions
    bounds = zip(splits, accumulate(fractions.values()), strict=False)
    return df.withColumn(
        "split",
        first_match(((name, rand < upper) for name, upper in bounds), last_split),
    )


def with_fold(
    df: DataFrame,
    num_folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
    key: str = "id",
) -> DataFrame:
    """Add a 0-based ``fold`` index, assigned by key independently of ``with_split``."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {num_folds}")
    return df.withColumn(
        "fold", F.floor(draws.uniform("fold", seed, key) * num_folds).cast("int")
    )


def quantile_edges(df: DataFrame, column: str, bins: int = 10) -> list[float]:
    """Return the deduplicated edges of equal-frequency bins, including the minimum and maximum."""
    edges = exact_quantiles(df, [column], [step / bins for step in range(bins + 1)])[
        column
    ]
    return sorted({edge for edge in edges if edge is not None})


def with_bin(
    df: DataFrame, column: str, edges: Sequence[float], bin_col: str
) -> DataFrame:
    """Add a 0-based bin index. A value on an edge falls into the lower bin."""
    value = as_number(column)
    first_bin = F.when(value.isNotNull(), 0)
    return df.withColumn(
        bin_col, sum(((value > edge).cast("int") for edge in edges[1:-1]), first_bin)
    )


def with_bin_edges(df: DataFrame, edges: Sequence[float], bin_col: str) -> DataFrame:
    """Add ``lower_edge`` and ``upper_edge`` for the bins assigned by ``with_bin``."""
    bounds = {"lower_edge": edges, "upper_edge": edges[1:] or edges}
    return df.withColumns(
        {
            name: F.get(F.lit(list(values)).cast("array<double>"), bin_col)
            for name, values in bounds.items()
        }
    )


def uniform_sample(
    df: DataFrame, size: int, seed: int = DEFAULT_SEED, key: str = "id"
) -> DataFrame:
    """Sample exactly ``size`` distinct rows, or all rows if there are fewer.

    Selects the rows with the lowest random values, shuffling only those below a threshold. The
    threshold is raised if too few rows pass, so it never affects the result.
    """
    rand = draws.uniform("sample", seed, key)
    estimated_keys = df.agg(F.approx_count_distinct(key)).first()[0]
    threshold = 2 * (size + 10) / max(estimated_keys, 1)
    while True:
        sample = checkpoint_table(
            deduplicate(df.where(rand < threshold)).orderBy(rand, key).limit(size)
        )
        if threshold >= 1 or sample.count() == size:
            return sample
        threshold *= 4


def stratified_sample(
    df: DataFrame, stratum: str, quota: int, seed: int = DEFAULT_SEED, key: str = "id"
) -> DataFrame:
    """Sample exactly ``quota`` rows per stratum (all if fewer), uniformly without replacement.

    Duplicates count as separate rows but are indistinguishable, so each gets a random arrival time
    and the earliest are selected. The inter-arrival times of n duplicates are exponential with
    rates n, n - 1, ..., so a row's earliest arrivals can be generated in order without
    materializing the rest. Rows with a null stratum are excluded.
    """
    copy_no = F.col("_copy_no")
    num_copies = F.col("_copies")
    interarrival = draws.exponential("stratified", seed, key, copy_no) / (
        num_copies - copy_no
    )
    first_arrivals = (
        df.where(F.col(stratum).isNotNull())
        .groupBy(stratum, key)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_copy_no", F.lit(0).cast("long"))
        .withColumn("_arrival", interarrival)
    )
    arrivals = (
        top_n_per_group(first_arrivals, [stratum], ["_arrival", key], quota)
        .withColumn(
            "_copy_no",
            F.explode(F.sequence(copy_no, F.least(num_copies, F.lit(quota)) - 1)),
        )
        .withColumn(
            "_arrival",
            F.sum(interarrival).over(Window.partitionBy(stratum, key).orderBy(copy_no)),
        )
    )
    sampled_keys = checkpoint_table(
        top_n_per_group(arrivals, [stratum], ["_arrival", key], quota)
    )
    distinct_rows = deduplicate(
        lookup_join(df, sampled_keys.select(key), [key], "left_semi")
    )
    return distinct_rows.join(sampled_keys.select(key), key).select(*df.columns)
