"""DuckDB reference SQL for the queries in ``scoring``."""

from curbtime.queries.common_sql import (
    CLEAN,
    DISTANCE_BAND,
    HOUR,
    REQUESTS,
    SERVING_FORMULAS,
    TRAINING_FORMULAS,
    TRIP_KM,
    WEEKDAY,
    long_label,
)

MODEL_CATALOG_STATUS = """
WITH checked AS (
    SELECT model_name, model_type, r2, count(tree_id) AS tree_count,
        CASE WHEN count(tree_id) = 0 THEN 'missing'
            WHEN bool_and(list_has_all(feature_names, [node.feature FOR node IN nodes])) THEN 'ok'
            ELSE 'broken' END AS status
    FROM saved_models LEFT JOIN model_trees USING (model_name) GROUP BY model_name, model_type, r2
)
SELECT *, status = 'ok'
    AND row_number() OVER (PARTITION BY status ORDER BY r2 DESC, model_name) = 1 AS is_default
FROM checked"""

_USABLE_MODELS = f"(SELECT model_name, r2, is_default FROM ({MODEL_CATALOG_STATUS}) WHERE status = 'ok')"


def _outputs(
    source: str, key: str, formulas=TRAINING_FORMULAS, models: str = _USABLE_MODELS
) -> str:
    """Build SQL that traverses the trees to get ``(key, model_name, output)`` per row and model."""
    feature_exprs = ", ".join(
        f"coalesce(({formula})::DOUBLE, 0)" for formula in formulas.values()
    )
    return f"""(
    WITH RECURSIVE levels AS (
        SELECT tree_id, 0 AS node_no, 0 AS depth FROM model_trees
        UNION ALL
        SELECT tree_id, unnest([nodes[node_no + 1].left_child, nodes[node_no + 1].right_child]),
            depth + 1
        FROM levels JOIN model_trees USING (tree_id) WHERE nodes[node_no + 1].feature IS NOT NULL
    ), trees AS MATERIALIZED (
        SELECT model_name, base_value, tree_weight, range(depth) AS steps,
            [list_position({list(formulas)}, node.feature) FOR node IN nodes] AS features,
            [node.threshold FOR node IN nodes] AS thresholds,
            [node.left_child + 1 FOR node IN nodes] AS lefts,
            [node.right_child + 1 FOR node IN nodes] AS rights,
            [node.leaf_value FOR node IN nodes] AS leaves
        FROM model_trees JOIN saved_models USING (model_name)
        JOIN (SELECT tree_id, max(depth) AS depth FROM levels GROUP BY tree_id) USING (tree_id)
        SEMI JOIN {models} USING (model_name)
    ), inputs AS MATERIALIZED (SELECT {key}, [{feature_exprs}] AS x FROM {source})
    SELECT {key}, model_name, base_value + tree_weight * sum(leaves[list_reduce(steps,
        lambda n, step: coalesce(if(x[features[n]] <= thresholds[n], lefts[n], rights[n]), n),
        1::BIGINT)]) AS output
    FROM inputs, trees GROUP BY {key}, model_name, base_value, tree_weight)"""


def _clamp_sql(seconds: str) -> str:
    return f"least(greatest({seconds}, 60), 10800)"


SCORE_REQUESTS = f"""
SELECT request_id, model_name, output AS predicted_log,
    CASE WHEN isfinite(exp(output)) THEN exp(output) - 1 END AS predicted_seconds
FROM {_outputs(REQUESTS, "request_id")}
JOIN {REQUESTS} USING (request_id) JOIN {_USABLE_MODELS} USING (model_name)
WHERE if(len(selected_models) > 0, list_contains(selected_models, model_name), is_default)"""

BEST_PREDICTIONS = f"""(
SELECT request_id, model_name, {_clamp_sql("predicted_seconds")} AS seconds,
    predicted_seconds NOT BETWEEN 120 AND 7200 AS is_unusual
FROM ({SCORE_REQUESTS}) JOIN saved_models USING (model_name) WHERE predicted_seconds >= 0
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY r2 DESC, model_name) = 1)"""

ANSWER_TRIP_REQUESTS = f"""
SELECT request_id, model_name, seconds, {long_label("floor(seconds)::BIGINT")} AS duration_label,
    {TRIP_KM} AS distance_km,
    CASE WHEN distance_km > 0.1 THEN 3600 * distance_km / seconds END AS speed_kmh,
    CASE WHEN {TRAINING_FORMULAS["is_jfk_trip"]} = 1 THEN 'JFK'
        WHEN {TRAINING_FORMULAS["is_lga_trip"]} = 1 THEN 'LGA' END AS airport
FROM {REQUESTS} LEFT JOIN {BEST_PREDICTIONS} USING (request_id)"""

SAVED_MODEL_LEADERBOARD = f"""
SELECT *, row_number() OVER (ORDER BY rmse, model_name)::INT AS model_rank,
    model_rank = 1 AS is_best
FROM (
    SELECT model_name, count(*) AS trips, sqrt(avg(pow(output - y, 2))) AS rmse,
        avg(abs(output - y)) AS mae, 1 - avg(pow(output - y, 2)) / nullif(var_pop(y), 0) AS r2,
        any_value(saved_models.r2) AS claimed_r2
    FROM {_outputs(CLEAN, "id")}
    JOIN (SELECT id, ln(1 + trip_duration) AS y FROM {CLEAN}) USING (id)
    JOIN saved_models USING (model_name)
    GROUP BY model_name)"""

SERVING_SKEW_REPORT = f"""
SELECT model_name, count(*) AS requests, count(*) FILTER (abs(shift) > 1e-9) AS changed_requests,
    avg(shift) AS mean_shift, avg(abs(shift)) AS mean_abs_shift, max(abs(shift)) AS max_abs_shift
FROM (
    SELECT model_name, served.output - trained.output AS shift
    FROM {_outputs(REQUESTS, "request_id")} trained
    JOIN {_outputs(REQUESTS, "request_id", SERVING_FORMULAS)} served
        USING (request_id, model_name))
GROUP BY model_name"""

_DEPARTURES = f"""(
    SELECT * REPLACE (pickup_datetime::DATE + to_hours(departure) AS pickup_datetime),
        departure = hour(pickup_datetime) AS is_planned
    FROM {REQUESTS} requests, range(24) AS hours(departure)
    WHERE requests.pickup_datetime IS NOT NULL)"""
_DEPARTURE_PREDICTIONS = _outputs(
    _DEPARTURES,
    "request_id, departure, is_planned",
    models="(SELECT 'boosting_light' model_name)",
)
DEPARTURE_HOUR_SWEEP = f"""
SELECT request_id, any_value(seconds) FILTER (is_planned) AS planned_seconds,
    first(departure ORDER BY round(output, 9), departure)::INT AS best_hour,
    first(seconds ORDER BY round(output, 9), departure) AS best_seconds,
    first(departure ORDER BY round(output, 9) DESC, departure)::INT AS worst_hour,
    first(seconds ORDER BY round(output, 9) DESC, departure) AS worst_seconds
FROM (SELECT *, {_clamp_sql("exp(output) - 1")} AS seconds FROM {_DEPARTURE_PREDICTIONS}) GROUP BY request_id"""

_FINITE_PREDICTIONS = """(
    SELECT DISTINCT *, exp(predicted_log) - 1 AS p FROM prediction_log
    WHERE isfinite(predicted_log) AND isfinite(exp(predicted_log)))"""

PREDICTION_GUARDRAILS = f"""
SELECT prediction_id, trip_id, model_name, p AS raw_seconds, {_clamp_sql("p")} AS seconds,
    p < 120 OR p > 7200 AS is_unusual, {long_label("floor(seconds)::BIGINT")} AS duration_label
FROM {_FINITE_PREDICTIONS} WHERE p >= 0"""

MATCHED_PREDICTIONS = f"""(
    SELECT *, trip_duration AS y, predicted_log - ln(1 + trip_duration) AS log_error
    FROM {_FINITE_PREDICTIONS} JOIN {CLEAN} ON trip_id = id)"""

LOGGED_PREDICTION_METRICS = f"""
SELECT model_name, count(*) AS predictions, sqrt(avg(pow(y - p, 2))) AS rmse,
    avg(abs(y - p)) AS mae, 1 - avg(pow(y - p, 2)) / nullif(var_pop(y), 0) AS r2,
    100 * avg(abs(y - p) / y) AS mape,
    sqrt(avg(pow(ln(1 + y) - ln(1 + greatest(p, 0)), 2))) AS rmsle
FROM {MATCHED_PREDICTIONS} GROUP BY model_name"""

PREDICTION_RESIDUALS = f"""
SELECT trip_id, model_name, y AS actual_seconds, p AS predicted_seconds, y - p AS residual,
    min(least(y, p)) OVER (PARTITION BY model_name) AS range_min,
    max(greatest(y, p)) OVER (PARTITION BY model_name) AS range_max
FROM (
    SELECT * FROM {MATCHED_PREDICTIONS}
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, model_name ORDER BY predicted_at DESC, prediction_id DESC) = 1)"""

ERROR_AGGREGATES = """count(*) AS predictions, avg(log_error) AS bias,
    sqrt(avg(log_error * log_error)) AS rmse"""

ERROR_BY_SEGMENT = f"""
SELECT model_name, dimension, segment, {ERROR_AGGREGATES}
FROM (
    SELECT model_name, log_error, unnest(['hour', 'weekday', 'month', 'distance']) AS dimension,
        unnest([{HOUR}::TEXT, {WEEKDAY}::TEXT, month(pickup_datetime)::TEXT, {DISTANCE_BAND}])
            AS segment
    FROM {MATCHED_PREDICTIONS})
GROUP BY ALL"""

PAIRED_MODEL_COMPARISON = f"""
WITH latest AS (
    SELECT trip_id, model_name, abs(log_error) AS miss FROM {MATCHED_PREDICTIONS}
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, model_name ORDER BY predicted_at DESC, prediction_id DESC) = 1
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS trips, avg(a.miss) AS mae_a,
    avg(b.miss) AS mae_b, mae_a - mae_b AS mean_difference,
    stddev_samp(a.miss - b.miss) / sqrt(count(*)) AS standard_error,
    CASE WHEN abs(mean_difference) > 1.96 * standard_error
        THEN if(mae_a < mae_b, a.model_name, b.model_name) END AS winner
FROM latest a JOIN latest b ON a.trip_id = b.trip_id AND a.model_name < b.model_name
GROUP BY a.model_name, b.model_name"""
