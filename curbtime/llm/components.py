"""Distributed connected components for graphs that need not fit on a single machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.llm.arrays import mix64, unique_with_inverse
from curbtime.llm.tables import materialise
from curbtime.operators.joins import lookup_join

EDGES_PER_TASK = 1_000_000


def min_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    root = np.arange(num_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root


def _find_roots(edges: DataFrame, links_per_task: int, depth: int) -> DataFrame:
    """Return ``(node, root)`` for a materialised edge table, with one arbitrary root per component.

    Each task contracts its own edges. Nodes shared between tasks connect their local roots,
    forming a smaller graph that is solved recursively. Roots are chosen by a different hash at
    every depth, so even a long chain shrinks by a constant factor.
    """

    def contract_chunk(edge_chunk: np.ndarray) -> pa.RecordBatch:
        endpoints = edge_chunk.ravel()
        hashes, indices = unique_with_inverse(
            mix64(mix64(endpoints) + np.uint64(depth)).view(np.int64)
        )
        nodes = np.empty(len(hashes), np.int64)
        nodes[indices] = endpoints
        root = min_component_labels(len(nodes), indices[0::2], indices[1::2])
        return pa.record_batch(
            {"node": nodes, "root": nodes[root], "lot": hashes[root]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.column_stack(batch.columns))
            if sum(map(len, buffer)) >= links_per_task:
                yield contract_chunk(np.concatenate(buffer))
                buffer = []
        if buffer:
            yield contract_chunk(np.concatenate(buffer))

    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    schema = "node bigint, root bigint, lot bigint"
    local_roots = materialise(
        edges.coalesce(num_partitions).mapInArrow(contract_partition, schema)
    )
    parents = materialise(
        local_roots.groupBy("node").agg(F.min_by("root", "lot").alias("parent"))
    )
    conflicts = lookup_join(local_roots, parents, ["node"], "inner").where(
        F.col("root") != F.col("parent")
    )
    root_edges = materialise(conflicts.select("root", "parent").distinct())
    if root_edges.isEmpty():
        return parents.toDF("node", "root")
    parent_roots = _find_roots(root_edges, links_per_task, depth + 1).toDF(
        "parent", "root"
    )
    joined = lookup_join(parents, parent_roots, ["parent"])
    return materialise(
        joined.select("node", F.coalesce("root", "parent").alias("root"))
    )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for every node in an edge table with two integer id columns.

    The component id is its smallest node id. Edges with a null endpoint are ignored.
    """
    typed_edges = edges.toDF("left", "right").selectExpr(
        "bigint(left) AS left", "bigint(right) AS right"
    )
    roots = _find_roots(materialise(typed_edges.dropna()), max(links_per_task, 2), 0)
    component_ids = materialise(
        roots.groupBy("root").agg(F.min("node").alias("component"))
    )
    return lookup_join(roots, component_ids, ["root"], "inner").select(
        "node", "component"
    )
