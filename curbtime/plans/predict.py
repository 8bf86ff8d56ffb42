"""Resumable pipeline from raw trips to a file of predicted durations."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from curbtime.functions import durations
from curbtime.models import duration_model
from curbtime.models.duration_model import DurationModel
from curbtime.models.evaluation import evaluate
from curbtime.operators.cleaning import deduplicate
from curbtime.operators.features import MODEL_INPUTS
from curbtime.operators.frames import content_digest
from curbtime.plans.prepare import prepare_training_set
from curbtime.plans.train import training_set_of
from curbtime.schema import DURATION, PREDICTION
from curbtime.sources.datasets import Dataset
from curbtime.sources.outputs import OutputFolder
from curbtime.sources.storage import is_write_complete
from curbtime.sources.tables import read_table

log = logging.getLogger(__name__)

PREDICTIONS_FILE = "predictions.csv"
PREDICTIONS_SCHEMA = StructType().add("id", StringType()).add(DURATION, DoubleType())


def predict_durations(model: DurationModel, trips: DataFrame) -> DataFrame:
    """Predict seconds for every trip, including dirty records, clamped to the valid range."""
    seconds = durations.clamp_duration(durations.from_log(F.col(PREDICTION)))
    predictions = model.predict_trips(deduplicate(trips, MODEL_INPUTS))
    return predictions.select("id", seconds.alias(DURATION))


def predict_end_to_end(
    trips: DataFrame,
    unlabelled_trips: DataFrame,
    output: OutputFolder,
    model: DurationModel | None = None,
) -> DataFrame:
    """Prepare a ``dataset``, train a ``model`` on it and write ``predictions.csv``.

    The stages hand over through the output folder only, and each notes what it was made from.
    Running again in the same folder skips the stages that are finished and whose inputs and
    settings are unchanged, and redoes the others. Returns the predictions as read back.
    """
    model = model or DurationModel()
    dataset_folder = output.child("dataset")
    model_folder = output.child("model")

    fingerprint = {
        "trips": content_digest(trips),
        "seed": model.seed,
        "profile": model.profile.name,
    }
    if output.read_summary("prepared") != fingerprint or not Dataset.is_stored(
        dataset_folder
    ):
        log.info("preparing the dataset")
        output.revoke_summary("trained")
        output.revoke_summary("prepared")
        prepare_training_set(trips, dataset_folder, model.seed, model.profile)
        output.summary("prepared", fingerprint)

    fingerprint = {"model_type": model.model_type, "settings": asdict(model.settings)}
    if output.read_summary("trained") != fingerprint or not duration_model.model_exists(
        model_folder
    ):
        log.info("training the %s model", model.model_type)
        output.revoke_summary("predicted")
        output.revoke_summary("trained")
        dataset = Dataset.read(dataset_folder)
        training_set = training_set_of(dataset)
        val_metrics = evaluate(model.fit(training_set), training_set.over(dataset.val))
        output.summary("held_out_scores", val_metrics._asdict())
        model.save(model_folder)
        output.summary("trained", fingerprint)

    path = output.path(PREDICTIONS_FILE)
    fingerprint = {"trips": content_digest(unlabelled_trips)}
    if output.read_summary("predicted") != fingerprint or not is_write_complete(
        output.spark, path
    ):
        log.info("predicting")
        output.revoke_summary("predicted")
        saved_model = DurationModel.load(model_folder)
        output.table(PREDICTIONS_FILE, predict_durations(saved_model, unlabelled_trips))
        output.summary("predicted", fingerprint)
    return read_table(output.spark, path, PREDICTIONS_SCHEMA, multiline=True)
