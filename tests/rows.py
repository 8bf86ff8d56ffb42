"""Synthetic data builders and small model configurations for tests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbtime.models.examples import TrainingSet
from curbtime.models.settings import BoostingSettings, ForestSettings, RidgeSettings
from curbtime.operators.frames import create_local_df
from curbtime.schema import TRIPS

HEADER = ",".join(TRIPS.names)

SMALL_MODELS = {
    "ridge": RidgeSettings(),
    "random_forest": ForestSettings(trees=8, max_depth=6),
    "gradient_boosting": BoostingSettings(rounds=4, max_depth=3, learning_rate=0.4),
    "boosting_deep": BoostingSettings(
        rounds=3, max_depth=5, learning_rate=0.3, feature_share=0.8
    ),
    "boosting_light": BoostingSettings(
        rounds=5, max_depth=10, learning_rate=0.4, max_leaves=8
    ),
}


def trip(trip_id: str, **changes) -> dict:
    """Return a valid ten-minute Midtown trip on a Monday morning, with optional field overrides."""
    return {
        "id": trip_id,
        "vendor_id": 1,
        "pickup_datetime": datetime(2016, 3, 7, 9, 0),
        "dropoff_datetime": datetime(2016, 3, 7, 9, 10),
        "passenger_count": 1,
        "pickup_longitude": -73.98,
        "pickup_latitude": 40.75,
        "dropoff_longitude": -73.96,
        "dropoff_latitude": 40.77,
        "store_and_fwd_flag": "N",
        "trip_duration": 600,
    } | changes


def make_trip_line(trip_id: str, **changes) -> str:
    """Format a ``trip`` record as a CSV line matching ``HEADER``. Values are not quoted."""
    return ",".join(str(value) for value in trip(trip_id, **changes).values())


def make_trip_table(spark: SparkSession, *trips: dict) -> DataFrame:
    """Create a DataFrame from trip records."""
    return create_local_df(spark, [tuple(row.values()) for row in trips], TRIPS)


def numbers(spark: SparkSession, values, dtype: str = "double") -> DataFrame:
    """Create a DataFrame with the values in a single column ``x``."""
    return create_local_df(spark, [(value,) for value in values], f"x {dtype}")


def column(df: DataFrame, expression) -> list:
    """Collect a column or expression into a list, preserving row order."""
    return [row[0] for row in df.select(expression).collect()]


def make_grid_examples(spark: SparkSession) -> TrainingSet:
    """Build 6,000 noisy examples with low-cardinality features, so each value gets its own bin."""
    cardinalities = {"a": 30, "b": 7, "c": 3, "d": 2, "e": 1}
    feature_exprs = [
        f"pmod(xxhash64(id, '{name}'), {size}) AS {name}"
        for name, size in cardinalities.items()
    ]
    df = spark.range(6000).selectExpr("id", *feature_exprs)
    label_expr = "9 + sin(a / 4) * b / 3 + c * d + sin(7 * id) AS y"
    return TrainingSet(df.selectExpr("*", label_expr), list(cardinalities), "y")


def collect_predictions(regressor, examples: TrainingSet) -> list[float]:
    """Collect the regressor's predictions for the examples, ordered by id."""
    predictions_df = regressor.predict(
        examples.examples, examples.features, "predicted"
    )
    return column(predictions_df.orderBy("id"), "predicted")
