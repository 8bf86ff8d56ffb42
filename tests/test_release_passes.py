"""Tests for the scan and data transfer costs of a model release on a large table."""

import pytest
from pyspark import RDD

from curbtime.models import binning, trees


def test_sum_over_few_partitions_skips_tree_aggregate(spark, monkeypatch):
    monkeypatch.setattr(
        RDD, "treeAggregate", lambda *_: pytest.fail("merged as a tree")
    )
    rdd = spark.sparkContext.parallelize(range(10), 3)
    assert binning.sum_over_partitions(rdd, lambda partition: [sum(partition)]) == [45]
