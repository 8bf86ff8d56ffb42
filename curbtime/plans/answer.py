"""Score duration requests and apply guardrails to predictions before serving them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.models import scoring
from curbtime.models.catalog import Catalog
from curbtime.operators.monitoring import with_guardrails
from curbtime.schema import PREDICTION
from curbtime.session import map_concurrently
from curbtime.sources.outputs import OutputFolder
from curbtime.sources.storage import materialize_table


def answer_requests(
    requests: DataFrame, catalog: Catalog, output: OutputFolder
) -> DataFrame:
    """Write one row per request to ``answers`` and return the persisted table.

    Also writes each model's displayable ``predictions`` for comparison, the unusual and discarded
    ones to ``flagged_predictions``, and the usable and unusable models to ``models.json``.
    """
    output.summary(
        "models", {"usable": list(catalog.models), "unusable": dict(catalog.unusable)}
    )
    if not catalog.models:
        raise ValueError(f"no stored model is usable: {dict(catalog.unusable)}")

    scored = materialize_table(
        scoring.score_requests(requests, catalog).select(*scoring.ANSWER_INPUTS)
    )
    validated = with_guardrails(scoring.predictions_by_model(scored, catalog))
    is_showable = F.col("is_showable")
    flag_reason = F.when(is_showable, "unusual").otherwise("discarded").alias("problem")
    tables = {
        "answers": scoring.best_answers(scored, catalog),
        "predictions": validated.where(is_showable).drop(is_showable),
        "flagged_predictions": validated.where(
            ~is_showable | F.col("is_unusual")
        ).select("request_id", "model_name", PREDICTION, "raw_seconds", flag_reason),
    }
    return map_concurrently(
        output.spark, lambda name: output.table(name, tables[name]), tables
    )[0]


def apply_prediction_guardrails(
    prediction_log: DataFrame, output: OutputFolder
) -> DataFrame:
    """Return the logged predictions that pass the guardrails, clamped and labelled.

    Rejected predictions are written to ``dropped_predictions`` with their raw value.
    """
    id_cols = ["prediction_id", "trip_id", "model_name"]
    validated = with_guardrails(prediction_log.select(*id_cols, PREDICTION).distinct())
    is_showable = F.col("is_showable")
    dropped = validated.where(~is_showable).select(*id_cols, PREDICTION, "raw_seconds")
    output.table("dropped_predictions", dropped)
    output_cols = ["raw_seconds", "seconds", "is_unusual", "duration_label"]
    return validated.where(is_showable).select(*id_cols, *output_cols)
