"""Test stored tree outputs and Shapley values against reference code, with catalog helpers."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_schema

from curbtime.models import kernels
from curbtime.models.ensemble import TreeEnsemble
from curbtime.operators.frames import create_local_df
from curbtime.plans.answer import answer_requests
from curbtime.schema import MODEL_TREES, SAVED_MODELS
from curbtime.sources.tables import load, read_table
from tests.rows import column


def _output(nodes: list[dict], row: dict, known: dict, node_id: int = 0):
    """Return a tree's expected output conditioned on the known features.

    ``known`` maps feature names to booleans or boolean arrays.
    """
    node = nodes[node_id]
    if node.get("feature") is None:
        return node["leaf_value"]
    children = node["left_child"], node["right_child"]
    left, right = (_output(nodes, row, known, child) for child in children)
    branch_output = left if row[node["feature"]] <= node["threshold"] else right
    left_fraction = nodes[children[0]]["cover"] / node["cover"]
    weighted_mean = left_fraction * left + (1 - left_fraction) * right
    return np.where(known.get(node["feature"], False), branch_output, weighted_mean)


def _compute_exact_shapley(nodes: list[dict], row: dict) -> np.ndarray:
    """Compute exact Shapley values by enumerating every coalition of the tree's features."""
    features = sorted({node.get("feature") for node in nodes} - {None})
    coalitions = np.arange(2 ** len(features))
    known = {name: coalitions & 2**bit > 0 for bit, name in enumerate(features)}
    coalition_values = _output(nodes, row, known)
    inverse_weights = np.array(
        [
            len(features) * math.comb(len(features) - 1, size)
            for size in range(len(features))
        ]
    )
    shap_values = dict.fromkeys(row, 0.0)
    for bit, name in enumerate(features):
        without_feature = coalitions[~known[name]]
        contributions = (
            coalition_values[without_feature + 2**bit]
            - coalition_values[without_feature]
        )
        shap_values[name] = (
            contributions / inverse_weights[np.bitwise_count(without_feature)]
        ).sum()
    return np.array(list(shap_values.values()))


def _make_random_tree(rng: random.Random, features: str) -> list[dict]:
    nodes = []

    def build_subtree(depth: int, cover: int) -> int:
        node_id = len(nodes)
        nodes.append({"leaf_value": rng.uniform(-5, 5), "cover": cover})
        if depth and cover and rng.random() < 0.8:
            left_cover = rng.choice(
                [0, cover, *(rng.randint(0, cover) for _ in range(8))]
            )
            split = {"feature": rng.choice(features), "threshold": rng.randint(0, 3)}
            split["left_child"] = build_subtree(depth - 1, left_cover)
            split["right_child"] = build_subtree(depth - 1, cover - left_cover)
            nodes[node_id] = {**split, "cover": cover}
        return node_id

    build_subtree(depth=6, cover=1000)
    return nodes


@settings(deadline=None, max_examples=40, database=None)
@given(st.integers(0, 10**6))
def test_kernels_match_reference_on_random_trees(seed):
    rng, features = random.Random(seed), "abcde"
    trees = [_make_random_tree(rng, features) for _ in range(3)]
    records = [
        {"tree_id": tree_id, "nodes": nodes} for tree_id, nodes in enumerate(trees)
    ]
    table = pa.Table.from_pylist(records, to_arrow_schema(MODEL_TREES))
    model = TreeEnsemble.from_trees(table, list(features))
    rows = [{name: rng.randint(0, 4) for name in features} for _ in range(4)]
    matrix = np.array([list(row.values()) for row in rows], dtype=float)

    expected_outputs = [
        sum(_output(tree, row, dict.fromkeys(row, True)) for tree in trees)
        for row in rows
    ]
    np.testing.assert_allclose(
        kernels.sum_leaf_values(model.nodes, matrix), expected_outputs, atol=1e-12
    )
    expected_shap = [
        sum(_compute_exact_shapley(tree, row) for tree in trees) for row in rows
    ]
    actual_shap = kernels.compute_shap_values(
        kernels.with_path_metadata(model.nodes), matrix
    )
    np.testing.assert_allclose(actual_shap, expected_shap, atol=1e-11)
    assert model.expected_output == pytest.approx(
        sum(_output(tree, rows[0], {}) for tree in trees)
    )


def _make_skewed_tree(rng: random.Random, features: str, depth: int) -> list[dict]:
    """Build a tree with a leaf on one side of every split."""
    nodes = []
    for level in range(depth):
        left, right = rng.sample([2 * level + 1, 2 * level + 2], 2)
        split = {"feature": rng.choice(features), "threshold": rng.randint(0, 3)}
        nodes.append(
            split
            | {"left_child": left, "right_child": right, "cover": depth - level + 1}
        )
        nodes.append({"leaf_value": rng.uniform(-5, 5), "cover": 1})
    return [*nodes, {"leaf_value": rng.uniform(-5, 5), "cover": 1}]


def _compute_attributions(trees: list[list[dict]], rows: list[dict]) -> np.ndarray:
    records = [
        {"tree_id": tree_id, "nodes": nodes} for tree_id, nodes in enumerate(trees)
    ]
    table = pa.Table.from_pylist(records, to_arrow_schema(MODEL_TREES))
    nodes = kernels.with_path_metadata(
        TreeEnsemble.from_trees(table, list(rows[0])).nodes
    )
    return kernels.compute_shap_values(
        nodes, np.array([list(row.values()) for row in rows], dtype=float)
    )


@pytest.mark.parametrize(
    ("depth", "unused"), [(1, "_add_tree"), (8, "_add_tree"), (9, "_add_short_tree")]
)
def test_shallow_trees_use_lookup_and_deep_trees_use_traversal(
    monkeypatch, depth, unused
):
    rng, features = random.Random(depth), "abcdefg"
    trees = [_make_skewed_tree(rng, features, depth) for _ in range(3)]
    rows = [{name: rng.randint(0, 4) for name in features} for _ in range(30)]
    monkeypatch.delattr(kernels, unused)
    expected = [
        sum(_compute_exact_shapley(tree, row) for tree in trees) for row in rows
    ]
    np.testing.assert_allclose(_compute_attributions(trees, rows), expected, atol=1e-11)


def test_traversal_and_lookup_attributions_match(monkeypatch):
    rng, features = random.Random(0), "abcde"
    trees = [_make_random_tree(rng, features) for _ in range(120)]
    rows = [{name: rng.randint(0, 4) for name in features} for _ in range(200)]
    lookup_shap = _compute_attributions(trees, rows)
    monkeypatch.setattr(kernels, "_MAX_TABULATED_DEPTH", 0)
    np.testing.assert_allclose(
        _compute_attributions(trees, rows), lookup_shap, rtol=0, atol=1e-11
    )


def _make_catalog_tables(spark, trees: dict[str, list[dict] | None]):
    model_rows = [
        (name, "boosting", 0.5, 0.0, 1.0, ["hour"], None, None) for name in trees
    ]
    tree_rows = [
        (tree_id, name, nodes)
        for tree_id, (name, nodes) in enumerate(trees.items())
        if nodes
    ]
    return create_local_df(spark, model_rows, SAVED_MODELS), create_local_df(
        spark, tree_rows, MODEL_TREES
    )


def _make_stump(feature: str = "hour", right_child: int = 2) -> list[dict]:
    split = {
        "feature": feature,
        "threshold": 12.0,
        "left_child": 1,
        "right_child": right_child,
    }
    return [
        {**split, "cover": 2},
        *({"leaf_value": value, "cover": 1} for value in (6.0, -1.0)),
    ]
