"""Tests comparing each query with its reference SQL, if any, on typical and edge-case data."""

import importlib
import importlib.util

import pytest

from curbtime.cli import discover_queries
from tests.comparing import assert_same_rows, get_physical_plan, run_sql


def _get_reference_sql(name: str, query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


CASES = [
    pytest.param(query, sql, id=name)
    for name, query in discover_queries().items()
    if (sql := _get_reference_sql(name, query))
]


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_sql(spark, request, tables, query, sql):
    input_dir = request.getfixturevalue(tables)
    result_df = query(spark, input_dir)
    assert_same_rows(result_df, run_sql(sql, input_dir))
    plan = get_physical_plan(result_df)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan
