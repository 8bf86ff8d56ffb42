"""Run the trip jobs from the command line. Trip tables may be Parquet or, by suffix, CSV."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from curbtime import queries, schema
from curbtime.city import PROFILES, TRAINING_PROFILE
from curbtime.functions.draws import DEFAULT_SEED
from curbtime.models import evaluation, tuning
from curbtime.models.catalog import Catalog
from curbtime.models.duration_model import DurationModel
from curbtime.models.examples import labelled_examples
from curbtime.models.settings import (
    COMPARISON_SETTINGS,
    DEFAULT_MODEL,
    DEFAULT_SETTINGS,
    Settings,
    reduce_tree_count,
)
from curbtime.plans import (
    answer,
    explain,
    explore,
    ingest,
    predict,
    prepare,
    sample,
    train,
)
from curbtime.session import get_cluster_session, get_local_session
from curbtime.sources.datasets import Dataset
from curbtime.sources.deliveries import LandingFolder
from curbtime.sources.outputs import OutputFolder
from curbtime.sources.tables import read_table
from curbtime.streaming import jobs, runner

PATH_ARG_HELP = {
    "trips": "labelled trips",
    "unlabelled": "trips without a duration",
    "requests": "requests for a duration estimate",
    "predictions": "logged predictions",
    "landing": "folder of delivered CSV files",
    "dataset": "folder that 'prepare' wrote",
    "catalog": "folder with saved_models.parquet and model_trees.parquet",
    "data": "folder with the input tables",
    "output": "folder for the results",
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``curbtime.queries`` modules, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if not module_info.name.endswith("_sql"):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            registry |= {
                name: function
                for name, function in members
                if function.__module__ == module_info.name and not name.startswith("_")
            }
    return registry


class Commands:
    """CLI handlers, one method per subcommand. Each returns the DataFrame to display."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args
        self.output = OutputFolder.at(spark, args.output, args.command)

    def _trips(self) -> DataFrame:
        return read_table(self.spark, self.args.trips, schema.TRIPS)

    def _unlabelled(self) -> DataFrame:
        return read_table(self.spark, self.args.unlabelled, schema.UNLABELLED_TRIPS)

    def _dataset(self) -> Dataset:
        return Dataset.read(OutputFolder(self.spark, self.args.dataset))

    def _catalog(self, names: Sequence[str] | None = None) -> Catalog:
        return Catalog.load(
            self.spark, self.args.catalog, names, PROFILES[self.args.profile]
        )

    def _chosen_settings(self, defaults: Mapping[str, Settings]) -> dict[str, Settings]:
        """Apply ``--settings`` overrides, then ``--shorten``, to the defaults for ``--models``."""
        names, overrides = self.args.models, self.args.settings
        if not overrides.keys() <= set(names):
            if len(names) > 1:
                raise ValueError(
                    "with several models, --settings must be keyed by their names"
                )
            overrides = {names[0]: overrides}
        return {
            name: reduce_tree_count(
                replace(defaults[name], **overrides.get(name, {})), self.args.shorten
            )
            for name in names
        }

    def _arriving(self, path_arg: str, table_name: str) -> DataFrame:
        path = getattr(self.args, path_arg)
        table_schema = schema.TABLES[table_name]
        return runner.read_stream(
            self.spark, path, table_schema, self.args.files_per_batch
        )

    def ingest(self) -> DataFrame:
        """Load delivered CSV files into one table and quarantine malformed records."""
        return ingest.ingest(
            LandingFolder(self.spark, self.args.landing).lines(), self.output
        )

    def merge(self) -> DataFrame:
        """Merge newly delivered CSV files into the current trip table."""
        current_trips = ingest.CurrentTrips(self.output)
        current_trips.load(
            LandingFolder(self.spark, self.args.landing), self.args.files_per_batch
        )
        return current_trips.read()

    def sample(self) -> DataFrame:
        """Draw a sample stratified by duration, unless one already exists."""
        args = self.args
        return sample.build_sample(
            self._trips(), self.output, args.size, args.bins, args.seed, args.force
        )

    def explore(self) -> DataFrame:
        """Profile raw trips and score their quality."""
        return explore.explore(self._trips(), self._unlabelled(), self.output)

    def preprocess(self) -> DataFrame:
        """Validate labelled trips, drop outliers, impute missing values and downcast types."""
        return prepare.preprocess(self._trips(), self.output)

    def preprocess_unlabelled(self) -> DataFrame:
        """Validate unlabelled trips, impute missing values and downcast types."""
        return prepare.preprocess(
            self._unlabelled(), self.output, remove_outliers=False
        )

    def prepare(self) -> DataFrame:
        """Build training and validation tables from raw trips."""
        seed = self.args.seed
        profile = PROFILES[self.args.profile]
        return prepare.prepare_training_set(
            self._trips(), self.output, seed, profile
        ).rows()

    def train(self) -> DataFrame:
        """Train, save and rank models, and publish the tree models to OUTPUT/catalog."""
        settings = self._chosen_settings(DEFAULT_SETTINGS)
        leaderboard = train.train_and_rank(
            self._dataset(), self.output, settings, self.args.seed
        )
        train.publish_ranked(self.output, self.output.child("catalog"))
        return leaderboard

    def compare(self) -> DataFrame:
        """Rank model types by cross-validation."""
        args, dataset = self.args, self._dataset()
        settings = self._chosen_settings(COMPARISON_SETTINGS)
        training_set = train.training_set_of(dataset)
        test_set = training_set.over(dataset.val)
        comparison = evaluation.compare_models(
            training_set, test_set, settings, seed=args.seed
        )
        self.output.report("comparison", comparison)
        return comparison

    def tune(self) -> DataFrame:
        """Search for the hyperparameters with the lowest cross-validated error."""
        args = self.args
        training_set = train.training_set_of(self._dataset())
        search = tuning.tune(
            args.model, training_set, args.trials, args.seed, shapes=args.shapes
        )
        self.output.summary("best_settings", asdict(search.best_settings))
        self.output.report("trials", search.table(self.spark))
        return search.table(self.spark).orderBy("cv_rmse")

    def predict(self) -> DataFrame:
        """Prepare, train and predict in a single resumable run."""
        args = self.args
        settings = replace(DEFAULT_SETTINGS[args.model], **args.settings)
        model = DurationModel(args.model, settings, args.seed, PROFILES[args.profile])
        return predict.predict_end_to_end(
            self._trips(), self._unlabelled(), self.output, model
        )

    def explain(self) -> DataFrame:
        """Compute feature attributions for a saved model's predictions on all clean trips."""
        name = self.args.model_name
        model = self._catalog([name]).model(name)
        return explain.explain(model, labelled_examples(self._trips()), self.output)

    def answer(self) -> DataFrame:
        """Score a table of requests with saved models."""
        requests = read_table(self.spark, self.args.requests, schema.TRIP_REQUESTS)
        return answer.answer_requests(requests, self._catalog(), self.output)

    def stream_examples(self) -> DataFrame:
        """Append features and labels from the trip stream to a table."""
        trips = self._arriving("trips", "trips")
        return jobs.append_examples(trips, self.output, self.args.interval)

    def stream_demand(self) -> DataFrame:
        """Update trip counts per hour and vendor from the trip stream."""
        trips = self._arriving("trips", "trips")
        return jobs.track_hourly_demand(trips, self.output, self.args.interval)

    def stream_ridge(self) -> DataFrame:
        """Update the ridge regression baseline from the trip stream."""
        trips = self._arriving("trips", "trips")
        model, _ = jobs.refresh_ridge(trips, self.output, interval=self.args.interval)
        return model.importances(self.spark)

    def stream_answers(self) -> DataFrame:
        """Score a stream of requests."""
        requests = self._arriving("requests", "trip_requests")
        return jobs.append_answers(
            requests, self._catalog(), self.output, self.args.interval
        )

    def stream_errors(self) -> DataFrame:
        """Update each model's daily error from the prediction and trip streams."""
        prediction_log = self._arriving("predictions", "prediction_log")
        trips = self._arriving("trips", "trips")
        return jobs.track_prediction_error(
            prediction_log, trips, self.output, self.args.interval
        )

    def query(self) -> DataFrame:
        """Run a predefined query and write its result to OUTPUT/NAME."""
        result = discover_queries()[self.args.name](self.spark, self.args.data)
        return self.output.table(self.args.name, result)


def _option_specs() -> dict[str, dict]:
    """Return the ``add_argument`` keyword arguments for each non-path argument."""
    model_types = list(DEFAULT_SETTINGS)
    return {
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
        "--seed": {"type": int, "default": DEFAULT_SEED},
        "--size": {
            "type": int,
            "default": sample.SAMPLE_SIZE,
            "help": "rows in the sample",
        },
        "--bins": {"type": int, "default": 10, "help": "duration strata"},
        "--force": {
            "action": "store_true",
            "help": "draw again even if a sample is stored",
        },
        "--files-per-batch": {"type": int, "default": 1000},
        "--models": {"nargs": "+", "choices": model_types, "default": model_types},
        "--model": {"choices": model_types, "default": DEFAULT_MODEL},
        "--model-name": {"default": "random_forest", "help": "a model of the catalog"},
        "--shorten": {
            "type": int,
            "default": 1,
            "help": "fit this many times fewer trees",
        },
        "--settings": {
            "type": json.loads,
            "default": {},
            "help": "JSON, as 'tune' writes it",
        },
        "--profile": {
            "choices": list(PROFILES),
            "default": TRAINING_PROFILE.name,
            "help": "of features",
        },
        "--trials": {"type": int, "default": tuning.DEFAULT_TRIALS},
        "--shapes": {
            "type": int,
            "help": "let the trials share this many fits per fold",
        },
        "--interval": {
            "help": "keep running, with a batch this often, such as '1 minute'"
        },
    }


_STREAMING_OPTIONS = ("--files-per-batch", "--interval")
_SINGLE_MODEL_OPTIONS = ("--model", "--settings", "--seed", "--profile")
_COMMAND_ARGS = {
    Commands.ingest: ("landing", "output"),
    Commands.merge: ("landing", "output", "--files-per-batch"),
    Commands.sample: ("trips", "output", "--size", "--bins", "--seed", "--force"),
    Commands.explore: ("trips", "unlabelled", "output"),
    Commands.preprocess: ("trips", "output"),
    Commands.preprocess_unlabelled: ("unlabelled", "output"),
    Commands.prepare: ("trips", "output", "--seed", "--profile"),
    Commands.train: (
        "dataset",
        "output",
        "--models",
        "--settings",
        "--shorten",
        "--seed",
    ),
    Commands.compare: (
        "dataset",
        "output",
        "--models",
        "--settings",
        "--shorten",
        "--seed",
    ),
    Commands.tune: ("dataset", "output", "--model", "--trials", "--shapes", "--seed"),
    Commands.predict: ("trips", "unlabelled", "output", *_SINGLE_MODEL_OPTIONS),
    Commands.explain: ("trips", "catalog", "output", "--model-name", "--profile"),
    Commands.answer: ("requests", "catalog", "output", "--profile"),
    Commands.stream_examples: ("trips", "output", *_STREAMING_OPTIONS),
    Commands.stream_demand: ("trips", "output", *_STREAMING_OPTIONS),
    Commands.stream_ridge: ("trips", "output", *_STREAMING_OPTIONS),
    Commands.stream_answers: (
        "requests",
        "catalog",
        "output",
        "--profile",
        *_STREAMING_OPTIONS,
    ),
    Commands.stream_errors: ("predictions", "trips", "output", *_STREAMING_OPTIONS),
    Commands.query: ("name", "data", "output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per public method of ``Commands``."""
    parser = argparse.ArgumentParser(prog="curbtime", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument("--memory", default="8g", help="heap size with --local")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    arg_specs = {
        name: {"help": help_text} for name, help_text in PATH_ARG_HELP.items()
    } | _option_specs()
    for method, arg_names in _COMMAND_ARGS.items():
        name = method.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(method=method)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("curbtime").setLevel(logging.INFO)
    spark = (
        get_local_session(args.local, args.memory)
        if args.local
        else get_cluster_session()
    )
    args.method(Commands(spark, args)).show()
