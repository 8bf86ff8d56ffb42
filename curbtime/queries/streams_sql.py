"""DuckDB reference SQL for the final results of the queries in ``streams``."""

from curbtime.queries.common_sql import CLEAN, REQUESTS
from curbtime.queries.features_sql import LABELLED_EXAMPLES
from curbtime.queries.scoring_sql import (
    BEST_PREDICTIONS,
    ERROR_AGGREGATES,
    MATCHED_PREDICTIONS,
)

STREAM_CLEAN_FEATURES = LABELLED_EXAMPLES

STREAM_ANSWER_REQUESTS = f"""
SELECT request_id, model_name, seconds, is_unusual
FROM {REQUESTS} LEFT JOIN {BEST_PREDICTIONS} USING (request_id)"""

STREAM_HOURLY_DEMAND = f"""
SELECT date_trunc('hour', pickup_datetime) AS hour_start, vendor_id, count(*) AS trips,
    sum(passenger_count)::BIGINT AS passengers, avg(trip_duration / 60) AS mean_minutes
FROM {CLEAN} GROUP BY ALL"""

STREAM_PREDICTION_ERROR = f"""
SELECT model_name, predicted_at::DATE AS prediction_date, {ERROR_AGGREGATES}
FROM {MATCHED_PREDICTIONS} GROUP BY ALL"""
