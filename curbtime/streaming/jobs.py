"""Streaming jobs whose results match the batch jobs run over all rows received so far.

No job uses a watermark: meter records can arrive weeks late, and a single bad timestamp would
advance the watermark past all other data. Each job can be stopped at any point and restarted with
the same output folder. See ``runner.run`` for ``interval``.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.functions import durations
from curbtime.models import scoring
from curbtime.models.catalog import Catalog
from curbtime.models.duration_model import DurationModel
from curbtime.models.examples import labelled_examples
from curbtime.models.linear import LinearRegressor, Moments, compute_moments
from curbtime.models.settings import RidgeSettings
from curbtime.operators import cleaning, monitoring
from curbtime.operators.batches import map_arrow_batches
from curbtime.operators.features import MODEL_FEATURES
from curbtime.operators.frames import create_local_df
from curbtime.operators.patterns import hourly_demand
from curbtime.operators.ranking import latest_per_key
from curbtime.schema import DURATION, LABEL, PICKUP_TIME, PREDICTION
from curbtime.sources.outputs import OutputFolder
from curbtime.sources.storage import exists
from curbtime.sources.tables import read_table
from curbtime.sources.upserts import UpsertTable
from curbtime.streaming import runner


def append_examples(
    trips: DataFrame, output: OutputFolder, interval: str | None = None
) -> DataFrame:
    """Append each clean trip's features and label to the ``examples`` table exactly once."""
    return runner.append(labelled_examples(trips), output, "examples", interval)


def append_answers(
    requests: DataFrame,
    catalog: Catalog,
    output: OutputFolder,
    interval: str | None = None,
) -> DataFrame:
    """Score requests and append one result per request to the ``answers`` table.

    Each micro-batch writes its own partition, which is overwritten if the batch is replayed.
    """
    features = scoring.scorable(requests, catalog)
    score = scoring.request_scorer(output.spark, catalog)

    def write_answers(batch: DataFrame, batch_no: int) -> None:
        output.table(
            f"answers/batch_no={batch_no}", scoring.best_answers(score(batch), catalog)
        )

    if not exists(output.spark, output.path("answers")):
        # Write an empty batch so the table has a schema before any request arrives.
        write_answers(create_local_df(output.spark, [], features.schema), 0)
    runner.run(features.writeStream.foreachBatch(write_answers), output, interval)
    return read_table(output.spark, output.path("answers")).drop("batch_no")


def track_hourly_demand(
    trips: DataFrame, output: OutputFolder, interval: str | None = None
) -> DataFrame:
    """Aggregate clean trips by hour and vendor, upserting changed rows into ``demand``."""
    demand = hourly_demand(
        cleaning.clean(trips, [PICKUP_TIME, "vendor_id", "passenger_count", DURATION])
    )
    # Trip counts only increase, so the row with the highest count is the latest for its key.
    table = UpsertTable(
        output.child("demand"),
        demand.schema,
        merge=lambda df: latest_per_key(df, ["hour_start", "vendor_id"], ["trips"]),
    )
    runner.run(
        demand.writeStream.outputMode("update").foreachBatch(table.upsert),
        output,
        interval,
    )
    return table.read()


def _preaggregate_predictions(predictions: DataFrame) -> DataFrame:
    """Deduplicate predictions, then compute map-side partial moments per trip, model and day."""
    keys = ["trip_id", "model_name", "prediction_date"]
    stats = ["count", "mean", "variance"]

    def aggregate_batch(batch: pa.Table) -> pa.Table:
        groups = batch.group_by(keys, use_threads=False)
        aggregated = groups.aggregate([(PREDICTION, stat) for stat in stats])
        aggregated = aggregated.select(
            [*keys, *(f"{PREDICTION}_{stat}" for stat in stats)]
        )
        return aggregated.rename_columns([*keys, *stats])

    dated_predictions = monitoring.measurable(predictions).withColumn(
        "prediction_date", F.col("predicted_at").cast("date")
    )
    return map_arrow_batches(
        cleaning.deduplicate(
            dated_predictions, [*keys, PREDICTION], key="prediction_id"
        ),
        aggregate_batch,
        "trip_id string, model_name string, prediction_date date, "
        "count bigint, mean double, variance double",
    )


def track_prediction_error(
    predictions: DataFrame,
    trips: DataFrame,
    output: OutputFolder,
    interval: str | None = None,
) -> DataFrame:
    """Track each model's daily log-scale bias and RMSE.

    A prediction and its trip may arrive in either order. Predictions are pre-aggregated before
    the shuffle on trip id, so a hot key, such as a health check's trip id, adds only a few rows
    to the join state per micro-batch.
    """
    keys = ["model_name", "prediction_date"]
    sum_cols = ["predictions", "errors", "squares"]
    preaggregated = _preaggregate_predictions(predictions)
    count = F.col("count")
    mean_error = F.col("mean") - durations.to_log(F.col(DURATION))
    errors = preaggregated.join(monitoring.outcomes(trips), "trip_id").select(
        *keys,
        count.alias("predictions"),
        (count * mean_error).alias("errors"),
        (count * (F.col("variance") + mean_error * mean_error)).alias("squares"),
    )

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in sum_cols))

    table = UpsertTable(output.child("errors"), errors.schema, merge=sum_by_key)
    writer = errors.writeStream.foreachBatch(
        lambda df, batch_no: table.upsert(sum_by_key(df), batch_no)
    )
    runner.run(writer, output, interval)
    return table.read().select(
        *keys,
        "predictions",
        (F.col("errors") / F.col("predictions")).alias("bias"),
        F.sqrt(F.col("squares") / F.col("predictions")).alias("rmse"),
    )


def refresh_ridge(
    trips: DataFrame,
    output: OutputFolder,
    settings: RidgeSettings | None = None,
    interval: str | None = None,
) -> tuple[DurationModel, int]:
    """Refit the ridge model on all clean trips so far and save it after each micro-batch.

    Each batch adds its moments to those saved by the previous batch, so replays are idempotent.
    ``latest.json`` points to the latest model. Returns that model and its training row count.
    """
    columns = [*MODEL_FEATURES, LABEL]

    def refit_model(examples: DataFrame, batch_no: int) -> None:
        moments = compute_moments(examples, columns)
        if batch_no > 0:
            moments += Moments.from_dict(output.read_summary(f"moments/{batch_no - 1}"))
        output.summary(f"moments/{batch_no}", moments.to_dict())
        if moments.rows:
            model = DurationModel("ridge", settings)
            name = f"models/{batch_no}"
            model.adopt(LinearRegressor.solve(moments, model.settings)).save(
                output.child(name)
            )
            output.summary("latest", {"model": name, "trips_seen": moments.rows})

    runner.run(
        labelled_examples(trips).writeStream.foreachBatch(refit_model), output, interval
    )
    latest = output.read_summary("latest")
    if latest is None:
        raise ValueError("no clean trip has arrived to fit a model on")
    return DurationModel.load(output.child(latest["model"])), latest["trips_seen"]
