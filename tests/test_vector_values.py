"""Tests for extracting values from the feature vectors passed to estimators."""

from curbtime.models.examples import as_vectors, vector_values
from tests.comparing import get_physical_plan
from tests.rows import column


def test_vector_values_returns_dense_arrays_without_udf(spark):
    df = spark.range(2).selectExpr("0 AS a", "id AS b", "double(NULL) AS c", "id AS y")
    vectors_df = as_vectors(df, ["a", "b", "c"], "y").localCheckpoint()
    assert column(vectors_df, vector_values()) == [[0, 0, 0], [0, 1, 0]]
    assert "UDF" not in get_physical_plan(vectors_df.select(vector_values()))
