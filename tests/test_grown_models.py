"""Tests for models trained blockwise on large tables, which are saved and scored without Spark ML."""

import socket

import pytest
from pyspark.ml.util import MLReadable

from curbtime.models import binning, trees
from curbtime.models.settings import BoostingSettings, ForestSettings
from curbtime.models.trees import BoostedRegressor, ForestRegressor
from curbtime.queries import training
from tests.rows import make_grid_examples, collect_predictions


def test_publishing_does_not_load_models_into_jvm(spark, data_dir, output, monkeypatch):
    monkeypatch.setattr(trees, "MIN_BLOCKWISE_ROWS", 1)
    monkeypatch.setattr(
        MLReadable, "load", lambda *_: pytest.fail("loaded node by node")
    )
    settings = {
        "random_forest": ForestSettings(2, 4),
        "boosting_deep": BoostingSettings(2, 3),
    }
    predictions_df = training.publish_trained_models(
        spark, data_dir, output.root, settings
    )
    scored_pdf = predictions_df.toPandas().dropna(subset="model_name")
    assert set(scored_pdf.tree_count) == {2}
    assert ((scored_pdf.fitted_log - scored_pdf.published_log).abs() < 1e-9).all()


@pytest.mark.parametrize(
    ("kind", "settings"),
    [
        (BoostedRegressor, BoostingSettings(2, 3)),
        (ForestRegressor, ForestSettings(2, 9)),
        (ForestRegressor, ForestSettings(1, 0)),
    ],
)
def test_trees_are_saved_in_spark_ml_format(spark, monkeypatch, output, kind, settings):
    monkeypatch.setattr(trees, "MIN_BLOCKWISE_ROWS", 1)
    examples = make_grid_examples(spark)
    folders = [output.child("own"), output.child("copy")]
    (fitted := kind.fit(examples, settings, seed=1)).save(folders[0])
    (loaded := kind.load(folders[0])).save(folders[1])
    original_trees, resaved_trees = (
        sorted(trees.load_trees(folder, examples.features).collect())
        for folder in folders
    )
    assert original_trees == resaved_trees
    assert collect_predictions(fitted, examples) == collect_predictions(
        loaded, examples
    )


def test_worker_sockets_enable_tcp_nodelay(spark):
    def inspect_worker_sockets(rows):
        tcp_sockets = [
            sock for sock in binning._worker_sockets() if sock.family != socket.AF_UNIX
        ]
        option = socket.IPPROTO_TCP, socket.TCP_NODELAY
        nagle_flags = [
            not sock.getsockopt(*option) for sock in tcp_sockets if sock.fileno() >= 0
        ]
        return sum(rows), bool(nagle_flags), sum(nagle_flags)

    rdd = spark.sparkContext.parallelize(range(10), 3)
    assert binning.sum_over_partitions(rdd, inspect_worker_sockets) == [45, 3, 0]
