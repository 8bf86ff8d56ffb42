"""Input table schemas and column groups shared across operators."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

PICKUP_TIME = "pickup_datetime"
DURATION = "trip_duration"
LABEL = "log_trip_duration"
PREDICTION = "predicted_log"

TRIP_ENDS = ("pickup", "dropoff")
COORDINATES = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
MEASURES = ("passenger_count", *COORDINATES, DURATION)
OUTCOME_COLUMNS = ("dropoff_datetime", DURATION)

TRIPS = (
    StructType()
    .add("id", StringType())
    .add("vendor_id", IntegerType())
    .add("pickup_datetime", TimestampNTZType())
    .add("dropoff_datetime", TimestampNTZType())
    .add("passenger_count", IntegerType())
    .add("pickup_longitude", DoubleType())
    .add("pickup_latitude", DoubleType())
    .add("dropoff_longitude", DoubleType())
    .add("dropoff_latitude", DoubleType())
    .add("store_and_fwd_flag", StringType())
    .add("trip_duration", LongType())
)

UNLABELLED_TRIPS = StructType(
    [field for field in TRIPS if field.name not in OUTCOME_COLUMNS]
)

TRIP_COLUMN_DESCRIPTIONS = {
    "id": "Identifier of the trip",
    "vendor_id": "Code of the meter provider",
    "pickup_datetime": "Local time at which the meter went on",
    "dropoff_datetime": "Local time at which the meter went off",
    "passenger_count": "Passengers, as entered in the cab",
    "pickup_longitude": "Longitude of the pickup, in degrees",
    "pickup_latitude": "Latitude of the pickup, in degrees",
    "dropoff_longitude": "Longitude of the dropoff, in degrees",
    "dropoff_latitude": "Latitude of the dropoff, in degrees",
    "store_and_fwd_flag": "Y if the meter held the record before sending it, else N",
    "trip_duration": "Length of the trip in seconds; what the models predict",
}

TRIP_FILE_LINES = (
    StructType()
    .add("file_name", StringType())
    .add("line_no", LongType())
    .add("delivered_at", TimestampNTZType())
    .add("line_text", StringType())
)

TRIP_REQUESTS = (
    StructType()
    .add("request_id", LongType())
    .add("requested_at", TimestampNTZType())
    .add("pickup_lat", DoubleType())
    .add("pickup_lon", DoubleType())
    .add("dropoff_lat", DoubleType())
    .add("dropoff_lon", DoubleType())
    .add("pickup_datetime", TimestampNTZType())
    .add("passenger_count", IntegerType())
    .add("vendor_id", IntegerType())
    .add("selected_models", ArrayType(StringType()))
)

PREDICTION_LOG = (
    StructType()
    .add("prediction_id", LongType())
    .add("trip_id", StringType())
    .add("model_name", StringType())
    .add("predicted_at", TimestampNTZType())
    .add("predicted_log", DoubleType())
)

ZONE_CENTERS = (
    StructType()
    .add("zone_id", LongType())
    .add("trip_end", StringType())
    .add("latitude", DoubleType())
    .add("longitude", DoubleType())
)

SAVED_MODELS = (
    StructType()
    .add("model_name", StringType())
    .add("model_type", StringType())
    .add("r2", DoubleType())
    .add("base_value", DoubleType())
    .add("tree_weight", DoubleType())
    .add("feature_names", ArrayType(StringType()))
    .add("training_date", TimestampNTZType())
    .add("model_params", StringType())
)

TREE_NODE = (
    StructType()
    .add("feature", StringType())
    .add("threshold", DoubleType())
    .add("left_child", IntegerType())
    .add("right_child", IntegerType())
    .add("leaf_value", DoubleType())
    .add("cover", LongType())
)

MODEL_TREES = (
    StructType()
    .add("tree_id", LongType())
    .add("model_name", StringType())
    .add("nodes", ArrayType(TREE_NODE))
)

TABLES = {
    "trips": TRIPS,
    "unlabelled_trips": UNLABELLED_TRIPS,
    "trip_file_lines": TRIP_FILE_LINES,
    "trip_requests": TRIP_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "zone_centers": ZONE_CENTERS,
    "saved_models": SAVED_MODELS,
    "model_trees": MODEL_TREES,
}
