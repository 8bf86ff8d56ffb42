"""Tests that physical plans avoid unnecessary reads and shuffles."""

import re

import pytest

from curbtime.cli import discover_queries
from tests.comparing import get_physical_plan


@pytest.fixture
def plan(spark, data_dir):
    return lambda name: get_physical_plan(discover_queries()[name](spark, data_dir))


def _count_plan_nodes(node: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}\b", plan, re.MULTILINE))


def test_cleaning_filters_are_pushed_down(plan):
    pushed_filters = re.search(r"PushedFilters: (.*)", plan("clean_trips"))[1]
    for predicate in (
        "(pickup_latitude,40.5774)",
        "(trip_duration,10800)",
        "(passenger_count,6)",
    ):
        assert predicate in pushed_filters


def test_scans_prune_unused_columns(plan):
    assert "Schema: struct<id:string,pickup_datetime:timestamp_ntz>" in plan(
        "temporal_features"
    )
    assert "Schema: struct<id:string,trip_duration:bigint>" in plan("duration_labels")


def test_fold_assignment_shuffles_only_by_id(plan):
    assert re.findall(r"hashpartitioning\((\w+)#\d+, \d+\)", plan("kfold_assign")) == [
        "id"
    ]


@pytest.mark.parametrize(
    "name",
    ["training_features", "geospatial_features", "zones_assign", "serving_features"],
)
def test_features_avoid_python_udfs_and_shuffle_only_to_deduplicate(plan, name):
    assert _count_plan_nodes("Exchange", plan(name)) == 1
    assert "Python" not in plan(name)


def test_target_stats_are_broadcast_joined_without_shuffle(plan):
    stats_plan = plan("time_target_stats")
    assert (
        _count_plan_nodes("BroadcastHashJoin", stats_plan),
        _count_plan_nodes("Exchange", stats_plan),
    ) == (2, 0)


def test_histograms_aggregate_bins_before_shuffle(plan):
    plan_tree = plan("column_histograms").split("\n\n")[0]
    aggregate_subtree = plan_tree[plan_tree.rindex("HashAggregate") :]
    assert "Scan parquet" in aggregate_subtree and " Exchange" not in aggregate_subtree


def _get_shuffle_widths(plan: str, key: str) -> list[int]:
    """Return the column count of each shuffle whose partitioning keys include ``key``."""
    exchanges = re.findall(r"\) Exchange\nInput \[(\d+)\].*\nArguments: (.*)", plan)
    return [int(width) for width, keys in exchanges if f"{key}#" in keys]


def test_profiles_shuffle_distinct_values_in_narrow_rows(plan):
    stats_plan = plan("summary_statistics")
    dictionary_plan = plan("data_dictionary")
    assert (
        _get_shuffle_widths(stats_plan, "value"),
        _count_plan_nodes("Scan parquet", stats_plan),
    ) == ([2], 2)
    assert (
        _get_shuffle_widths(dictionary_plan, "value"),
        _count_plan_nodes("Scan parquet", dictionary_plan),
    ) == ([3], 1)
    assert "Expand" not in stats_plan + dictionary_plan
