"""Tests for the fixed overhead of each pass over data blocks."""

import gc

from curbtime.models.binning import sum_over_partitions


def test_workers_exclude_library_objects_from_garbage_collection(spark):
    def count_gc_tracked_objects(rows):
        return sum(rows), len(gc.get_objects())

    total, tracked_count = sum_over_partitions(
        spark.sparkContext.parallelize(range(10), 3), count_gc_tracked_objects
    )
    assert total == 45
    assert tracked_count / 3 <= 20_000
