"""Assemble tree fragments into a Spark ML model."""

import json
import math
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.models.binning import Bins
from curbtime.models.kernels import Nodes
from curbtime.models.splits import NODE, means
from curbtime.operators.frames import create_local_df
from curbtime.session import map_concurrently
from curbtime.sources.storage import create_scratch_path

# ``nodes`` holds the raw bytes of an array with dtype ``NODE``.
TREE_FRAGMENT_SCHEMA = "treeID int, nodes binary"

_NODE_DATA_SCHEMA = (
    "id int, prediction double, impurity double, impurityStats array<double>, rawCount long, "
    "gain double, leftChild int, rightChild int, "
    "split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>"
)
_NODE_ROW_SCHEMA = (
    "treeID long, id long, depth long, left long, right long, feature long, "
    "threshold double, rows double, mean double, gain double"
)


def _node_columns(bins: Bins, fragments: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Decode one tree's fragments into column arrays, with node IDs in depth-first order."""
    nodes = np.frombuffer(b"".join(fragments), NODE)
    depth = np.frexp(nodes["path"])[1].astype(np.int64) - 1
    order = np.lexsort((depth, nodes["path"] << (depth.max() - depth)))
    nodes = nodes.take(order)
    path = nodes["path"]
    split = nodes["split"]
    is_internal = nodes["split"] >= 0
    path_order = path.argsort()
    left_rank = path[path_order].searchsorted(2 * path)
    feature = np.repeat(np.arange(len(bins.size)), bins.size)
    return {
        "id": np.arange(len(nodes)),
        "depth": depth[order],
        "left": np.where(is_internal, path_order.take(left_rank, mode="clip"), -1),
        "right": np.where(is_internal, path_order.take(left_rank + 1, mode="clip"), -1),
        "feature": np.where(is_internal, feature[split], -1),
        "threshold": np.concatenate([[*edges, np.inf] for edges in bins.edges])[split],
        "rows": nodes["sum"].imag.copy(),
        "mean": means(nodes),
        "gain": np.where(is_internal, nodes["gain"], -1.0),
    }


def _node_rows(bins: Bins, fragments: pa.Table) -> pa.Table:
    """Expand one tree's fragments into a table with one row per node."""
    columns = _node_columns(bins, fragments["nodes"].to_pylist())
    return pa.table(
        {
            "treeID": np.full(len(columns["id"]), fragments["treeID"][0].as_py()),
            **columns,
        }
    )


@dataclass(frozen=True, eq=False)
class GrownModel:
    """Proxy for a Spark ML model of type ``kind``, backed by a ``TREE_FRAGMENT_SCHEMA`` table.

    Size queries, saving and batch scoring use the table directly. Everything else is delegated to
    the Spark ML model, which is loaded lazily because it allocates several objects per node.
    """

    kind: type[Model]
    learner: Estimator
    pieces: DataFrame
    treeWeights: list[float]
    bins: Bins

    def __getattr__(self, name: str) -> Any:
        if name.startswith("_"):
            raise AttributeError(name)
        return getattr(self._loaded, name)

    @cached_property
    def _loaded(self) -> Model:
        self.store(path := create_scratch_path(self.pieces.sparkSession))
        return self.kind.load(path)

    @property
    def getNumTrees(self) -> int:
        """Number of trees in the ensemble."""
        return len(self.treeWeights)

    @cached_property
    def totalNumNodes(self) -> int:
        """Total number of nodes across all trees."""
        return self.pieces.agg(F.sum(F.length("nodes"))).first()[0] // NODE.itemsize

    def store(self, path: str) -> None:
        """Save the trees in Spark ML's model format, overwriting any model at ``path``.

        Node variance is written as NaN, since neither predictions nor feature importances use it.
        """
        spark = self.pieces.sparkSession
        nan = F.lit(math.nan)
        is_internal = F.col("left") >= 0
        threshold = F.when(is_internal, F.array("threshold")).otherwise(F.array())
        node = F.struct(
            "id",
            "mean",
            nan,
            F.array("rows", F.col("rows") * F.col("mean"), nan),
            "rows",
            "gain",
            "left",
            "right",
            F.struct("feature", threshold, F.lit(-1)),
        )
        bins = self.bins
        by_tree = self.pieces.groupBy("treeID")
        nodes_df = by_tree.applyInArrow(
            lambda fragments: _node_rows(bins, fragments), _NODE_ROW_SCHEMA
        )
        output_cols = F.col("treeID").cast("int"), node.cast(
            f"struct<{_NODE_DATA_SCHEMA}>"
        ).alias("nodeData")
        nodes_df.select(*output_cols).write.parquet(f"{path}/data", "overwrite")

        def build_metadata(name: str, **extra: object) -> str:
            base = {
                "class": f"org.apache.spark.ml.regression.{name}",
                "uid": self.learner.uid,
            }
            base |= {
                "timestamp": int(time.time() * 1000),
                "sparkVersion": spark.version,
            }
            return json.dumps({**base, "paramMap": {}, "defaultParamMap": {}, **extra})

        tree_metadata = build_metadata("DecisionTreeRegressionModel")
        trees = [
            (tree_id, tree_metadata, weight)
            for tree_id, weight in enumerate(self.treeWeights)
        ]
        trees = create_local_df(
            spark, trees, "treeID int, metadata string, weights double"
        )
        trees.coalesce(1).write.parquet(f"{path}/treesMetadata", "overwrite")
        params = {
            param.name: value for param, value in self.learner.extractParamMap().items()
        }
        sizes = {"numFeatures": len(bins.edges), "numTrees": self.getNumTrees}
        model_metadata = build_metadata(self.kind.__name__, paramMap=params, **sizes)
        metadata_df = create_local_df(spark, [(model_metadata,)], "json string")
        metadata_df.coalesce(1).write.mode("overwrite").text(f"{path}/metadata")


def scoring_nodes(
    models: Sequence[GrownModel], leaf_weights: Sequence[Sequence[float]]
) -> Nodes:
    """Flatten the models' trees for ``iter_tree_predictions``, applying one weight per tree."""

    def collect_trees(model_idx: int) -> list[dict[str, np.ndarray]]:
        model = models[model_idx]
        weights = leaf_weights[model_idx]
        trees = []
        fragments_by_tree = [[] for _ in weights]
        for fragment in model.pieces.toArrow().to_pylist():
            fragments_by_tree[fragment["treeID"]].append(fragment["nodes"])
        for fragments, weight in zip(fragments_by_tree, weights, strict=True):
            columns = _node_columns(model.bins, fragments)
            tree = {
                "depth": columns["depth"].max(),
                "feature": columns["feature"].clip(0),
            }
            tree["children"] = np.where(
                columns["left"] < 0, columns["id"], [columns["left"], columns["right"]]
            )
            trees.append(
                {
                    **tree,
                    "threshold": columns["threshold"],
                    "value": columns["mean"] * weight,
                }
            )
        return trees

    trees_by_model = map_concurrently(
        models[0].pieces.sparkSession, collect_trees, range(len(models))
    )
    trees = [tree for model_trees in trees_by_model for tree in model_trees]
    roots = np.cumsum([0, *(len(tree["value"]) for tree in trees[:-1])])
    for tree, root in zip(trees, roots, strict=True):
        tree["children"] += root
    names = "feature", "threshold", "children", "value"
    nodes = {name: np.hstack([tree.pop(name) for tree in trees]) for name in names}
    return {**nodes, "roots": roots, "depth": max(tree["depth"] for tree in trees)}
