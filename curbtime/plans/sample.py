"""Build and load a small sample of trips, stored as CSV for quick experiments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from curbtime.functions.draws import DEFAULT_SEED
from curbtime.operators import sampling
from curbtime.operators.profiling import compare_distributions
from curbtime.schema import DURATION, TRIPS, UNLABELLED_TRIPS
from curbtime.sources.outputs import OutputFolder
from curbtime.sources.storage import is_write_complete
from curbtime.sources.tables import read_csv

SAMPLE_FILE = "sample.csv"
SAMPLE_SIZE = 10_000
BIN_COLUMN = "duration_bin"


def _load_sample_params(folder: OutputFolder) -> dict | None:
    """Return the stored sampling parameters, or ``None`` if the folder has no complete sample."""
    is_complete = is_write_complete(folder.spark, folder.path(SAMPLE_FILE))
    return folder.read_summary("recipe") if is_complete else None


def build_sample(
    trips: DataFrame,
    output: OutputFolder,
    size: int = SAMPLE_SIZE,
    bins: int = 10,
    seed: int = DEFAULT_SEED,
    force: bool = False,
) -> DataFrame:
    """Sample ``size // bins`` trips from each duration quantile bin and write them to CSV.

    A complete sample with the same size, bins and seed is reused unless ``force`` is set. The
    ``comparison`` report compares its duration distribution with the full table's. Returns the
    persisted rows with their ``duration_bin``.
    """
    params = {"size": size, "bins": bins, "seed": seed}
    metadata = None if force else _load_sample_params(output)
    if metadata is None or metadata["request"] != params:
        output.revoke_summary("recipe")
        edges = sampling.quantile_edges(trips, DURATION, bins)
        binned = sampling.with_bin(trips, DURATION, edges, BIN_COLUMN)
        sampled_trips = sampling.stratified_sample(
            binned, BIN_COLUMN, size // bins, seed
        )
        saved_sample = output.table(SAMPLE_FILE, sampled_trips.drop(BIN_COLUMN))
        comparison = compare_distributions(
            {"sample": saved_sample, "full": trips}, DURATION
        )
        output.report("comparison", comparison)
        output.summary("recipe", metadata := {"request": params, "edges": edges})
    sample = read_csv(
        output.spark, output.path(SAMPLE_FILE), trips.schema, multiline=True
    )
    return sampling.with_bin(sample, DURATION, metadata["edges"], BIN_COLUMN)


def load_train_and_test(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    *,
    sample_folder: OutputFolder | None = None,
    sample_size: int | None = None,
    columns: Sequence[str] | None = None,
    types: Mapping[str, DataType] | None = None,
    limit: int | None = None,
    multiline: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read the labelled and unlabelled trips from CSV, each with its own schema.

    If ``sample_folder`` is given, its sample is used instead of the training file. The sample is
    built first if it is missing or does not match a given ``sample_size``. Other options are passed
    to ``read_csv``, with ``columns`` restricted to those in each table's schema.
    """
    if unknown_cols := set(columns or ()) - set(TRIPS.names):
        raise ValueError(f"trips have no columns {sorted(unknown_cols)}")

    def read_trips(path: str, schema, multiline: bool) -> DataFrame:
        selected_cols = columns and [name for name in columns if name in schema.names]
        options = {
            "columns": selected_cols,
            "types": types,
            "limit": limit,
            "multiline": multiline,
        }
        return read_csv(spark, path, schema, **options)

    test_df = read_trips(test_path, UNLABELLED_TRIPS, multiline)
    if sample_folder is None:
        return read_trips(train_path, TRIPS, multiline), test_df
    metadata = _load_sample_params(sample_folder)
    if metadata is None or sample_size not in (None, metadata["request"]["size"]):
        trips = read_csv(spark, train_path, TRIPS, multiline=multiline)
        build_sample(trips, sample_folder, sample_size or SAMPLE_SIZE)
    return read_trips(sample_folder.path(SAMPLE_FILE), TRIPS, multiline=True), test_df
