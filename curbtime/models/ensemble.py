"""Column expressions for the predictions and SHAP values of saved tree models."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from curbtime.models.kernels import (
    Nodes,
    as_lists,
    as_matrix,
    sum_leaf_values,
    compute_shap_values,
    with_path_metadata,
)
from curbtime.operators.features import MODEL_FEATURES
from curbtime.operators.frames import columns_of_type
from curbtime.sources.storage import checkpoint_table

# About 480 MB of arrays. A full forest of 100 trees of depth 15 has 6.6 million nodes.
MAX_BROADCAST_NODES = 10_000_000

_NODE_FIELDS = ("feature", "threshold", "value", "share")


class MalformedModelError(ValueError):
    """Raised when a saved model is invalid and cannot be used for scoring."""


def split_tree_blocks(
    trees_df: DataFrame, max_nodes: int = MAX_BROADCAST_NODES
) -> list[DataFrame]:
    """Split trees by ``tree_id`` range into blocks small enough to broadcast.

    Each tree is a single row, so a tree that exceeds ``max_nodes`` gets its own block.
    """
    blocks: list[list[int]] = []
    remaining_capacity = 0
    sizes_df = trees_df.select("tree_id", F.zeroifnull(F.array_size("nodes")))
    for tree_id, size in sorted(sizes_df.collect()):
        if not blocks or size > remaining_capacity:
            blocks.append([])
            remaining_capacity = max_nodes
        blocks[-1].append(tree_id)
        remaining_capacity -= size
    return [
        trees_df.where(F.col("tree_id").between(block[0], block[-1]))
        for block in blocks
    ]


def _flatten_trees(trees: pa.ListArray, features: Sequence[str]) -> Nodes:
    """Validate the trees and flatten their nodes into the arrays used by the kernels."""
    sizes = trees.value_lengths().fill_null(0).to_numpy().astype(np.intp)
    if not len(sizes) or not sizes.all():
        raise MalformedModelError("it has no trees, or a tree without nodes")
    nodes = trees.flatten()
    roots = np.cumsum(sizes) - sizes

    def get_field(name: str, default: float) -> np.ndarray:
        return nodes.field(name).fill_null(default).to_numpy()

    is_split = nodes.field("feature").is_valid().to_numpy(zero_copy_only=False)
    feature = (
        pc.index_in(nodes.field("feature"), pa.array(features)).fill_null(-1).to_numpy()
    )
    child_offsets = np.stack(
        [get_field("left_child", -1), get_field("right_child", -1)]
    )
    children = np.where(
        is_split, child_offsets + np.repeat(roots, sizes), np.arange(len(nodes))
    )
    value = np.where(is_split, 0.0, get_field("leaf_value", np.nan))
    if (feature[is_split] < 0).any():
        raise MalformedModelError("it splits on a feature that is not among its inputs")
    if ((child_offsets < 1) | (child_offsets >= np.repeat(sizes, sizes)))[
        :, is_split
    ].any():
        raise MalformedModelError("a split points outside its tree")
    if (np.bincount(children[:, is_split].ravel()) > 1).any():
        raise MalformedModelError("a node has several parents")
    if not np.isfinite(value).all():
        raise MalformedModelError("a leaf has no finite value")

    levels, node_ids = [], roots[is_split[roots]]
    while len(node_ids):
        levels.append(node_ids)
        node_ids = children[:, node_ids][is_split[children[:, node_ids]]]
    cover = get_field("cover", 0)
    share = np.ones(len(nodes))
    for node_ids in reversed(levels):
        child_ids = children[:, node_ids]
        total = cover[child_ids].sum(axis=0)
        share[child_ids] = np.where(
            total > 0, cover[child_ids] / np.maximum(total, 1), 0.5
        )
        value[node_ids] = (share[child_ids] * value[child_ids]).sum(axis=0)
    return {
        "roots": roots,
        "depth": np.intp(len(levels)),
        "feature": np.maximum(feature, 0).astype(np.intp),
        "threshold": get_field("threshold", np.inf),
        "children": children,
        "value": value,
        "share": share,
    }


@dataclass(frozen=True)
class TreeEnsemble:
    """A tree ensemble that predicts ``base_value + tree_weight * sum(leaf values)``."""

    features: Sequence[str]
    base_value: float
    tree_weight: float
    nodes: Nodes

    @classmethod
    def from_trees(
        cls,
        trees: pa.Table,
        features: Sequence[str] = MODEL_FEATURES,
        base_value: float = 0.0,
        tree_weight: float = 1.0,
    ) -> Self:
        """Build a validated ensemble from ``(tree_id, nodes)`` rows (``schema.MODEL_TREES``)."""
        nodes = _flatten_trees(
            trees.sort_by("tree_id")["nodes"].combine_chunks(), features
        )
        return cls(tuple(features), base_value, tree_weight, nodes)

    @property
    def tree_count(self) -> int:
        """The number of trees in the ensemble."""
        return len(self.nodes["roots"])

    @property
    def node_count(self) -> int:
        """The total number of nodes across all trees."""
        return len(self.nodes["value"])

    @property
    def expected_output(self) -> float:
        """The mean prediction over the training rows, which is the SHAP baseline."""
        root_values = self.nodes["value"][self.nodes["roots"]]
        return self.base_value + self.tree_weight * float(root_values.sum())

    def pruned(self, num_trees: int, depth: int, tree_weight: float) -> Self:
        """Return the first ``num_trees`` trees truncated to ``depth``, for ``model_outputs``."""
        roots = self.nodes["roots"][: max(num_trees, 0)]
        depth = min(self.nodes["depth"], depth)
        nodes = {**self.nodes, "roots": roots, "depth": depth}
        return replace(self, tree_weight=tree_weight, nodes=nodes)

    def parts(self, max_parts: int) -> list[Self]:
        """Split into at most ``max_parts`` sub-ensembles with roughly equal tree counts.

        Their predictions sum to this model's prediction.
        """
        root_groups = np.array_split(
            self.nodes["roots"], min(max_parts, self.tree_count)
        )
        ends = [*(roots[0] for roots in root_groups[1:]), self.node_count]
        parts = []
        for roots, end in zip(root_groups, ends, strict=True):
            span = slice(start := roots[0], end)
            nodes = {name: self.nodes[name][span] for name in _NODE_FIELDS}
            nodes |= {
                "roots": roots - start,
                "children": self.nodes["children"][:, span] - start,
            }
            base_value = 0.0 if parts else self.base_value
            parts.append(
                replace(self, base_value=base_value, nodes={**self.nodes, **nodes})
            )
        return parts

    def attributions(self, spark: SparkSession, feature_values: Column) -> Column:
        """Return an array of SHAP values that sum to the prediction minus ``expected_output``."""
        nodes_bc = spark.sparkContext.broadcast(with_path_metadata(self.nodes))
        width = len(self.features)
        tree_weight = self.tree_weight

        @F.arrow_udf("array<double>")
        def attributions(values: pa.Array) -> pa.Array:
            return as_lists(
                compute_shap_values(nodes_bc.value, as_matrix(values, width))
                * tree_weight
            )

        return prevent_reevaluation(attributions)(feature_values)


def model_outputs(
    spark: SparkSession,
    models: Sequence[TreeEnsemble],
    feature_values: Column,
    mask: Column | None = None,
) -> Column:
    """Return an array column with one prediction per model. Models must use the same features.

    ``mask`` is a boolean array with one flag per model. Where a flag is false, that model skips
    the row and yields null. Features are serialized to Python once, regardless of model count.
    """
    if len({model.features for model in models}) > 1:
        raise ValueError("models that are scored together must read the same features")
    if not models:
        return F.array().cast("array<double>")
    nodes_bc = spark.sparkContext.broadcast([model.nodes for model in models])
    scaling_params = [(model.base_value, model.tree_weight) for model in models]
    width = len(models[0].features)

    @F.arrow_udf("array<double>")
    def outputs(values: pa.Array, flags: pa.Array) -> pa.Array:
        rows = as_matrix(values, width)
        is_selected = as_matrix(flags, len(scaling_params))
        predictions = np.full(is_selected.shape, np.nan)
        for model_idx, (base_value, tree_weight) in enumerate(scaling_params):
            leaf_sums = sum_leaf_values(
                nodes_bc.value[model_idx], rows[is_selected[:, model_idx]]
            )
            predictions[is_selected[:, model_idx], model_idx] = (
                base_value + tree_weight * leaf_sums
            )
        return as_lists(predictions)

    default_mask = F.array_repeat(F.lit(True), len(models))
    return prevent_reevaluation(outputs)(
        feature_values, default_mask if mask is None else mask
    )


def sum_over_blocks(df: DataFrame, blocks: Iterable[Mapping[str, Column]]) -> DataFrame:
    """Add numeric or array columns summed across the blocks of a model.

    Running totals are checkpointed between blocks, so only one block is broadcast at a time and
    the partitioning is preserved.
    """

    def add(acc: Column, value: Column) -> Column:
        return acc + value

    for block_idx, columns in enumerate(blocks):
        if block_idx > 0:
            df, array_cols = checkpoint_table(df), columns_of_type(df, ArrayType)
            columns = {
                name: (
                    F.zip_with(name, expr, add)
                    if name in array_cols
                    else add(F.col(name), expr)
                )
                for name, expr in columns.items()
            }
        df = df.withColumns(dict(columns))
    return df


def prevent_reevaluation(udf: Callable[..., Column]) -> Callable[..., Column]:
    """Mark an expensive UDF nondeterministic so Catalyst won't copy it into downstream filters."""
    return udf.asNondeterministic()
