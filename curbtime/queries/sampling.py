"""Queries that sample, bin and split trips."""

from pyspark.sql import DataFrame, SparkSession

from curbtime.operators import cleaning, places, sampling
from curbtime.operators.features import with_label
from curbtime.operators.profiling import moments_by
from curbtime.plans import sample
from curbtime.schema import DURATION, LABEL
from curbtime.sources.outputs import OutputFolder
from curbtime.sources.tables import load


def build_sample_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a stratified sample of 1,000 trips per duration decile."""
    folder = OutputFolder.at(spark, output, "sample")
    return sample.build_sample(load(spark, data_dir, "trips"), folder)


def duration_quantile_bins(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Return each trip with its duration quantile bin and the bin's edges."""
    trips = load(spark, data_dir, "trips")
    edges = sampling.quantile_edges(trips, DURATION, bins)
    deduplicated = cleaning.deduplicate(trips, [DURATION])
    binned = sampling.with_bin(deduplicated, DURATION, edges, sample.BIN_COLUMN)
    return sampling.with_bin_edges(binned, edges, sample.BIN_COLUMN)


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of 5,000 trips within the city as map points."""
    return places.sample_map_points(load(spark, data_dir, "trips"))


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean trip to a cross-validation fold."""
    return sampling.with_fold(
        cleaning.clean(load(spark, data_dir, "trips"), columns=[])
    )


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean trip's label and its assignment in a 70/15/15 split."""
    labelled = with_label(cleaning.clean(load(spark, data_dir, "trips"), [DURATION]))
    return sampling.with_split(labelled, sampling.THREE_WAY_SHARES).select(
        "id", "split", LABEL
    )


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the label distribution per split to check that the 80/20 split is balanced."""
    labelled = with_label(cleaning.clean(load(spark, data_dir, "trips"), [DURATION]))
    return moments_by(sampling.with_split(labelled), "split", LABEL)
