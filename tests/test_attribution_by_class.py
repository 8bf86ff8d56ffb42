"""Test attributions for large batches and deep trees, computed once per row equivalence class."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from curbtime.models import kernels
from curbtime.models.ensemble import TreeEnsemble
from curbtime.schema import MODEL_TREES
from tests.test_attribution import (
    _make_skewed_tree,
    _make_random_tree,
    _compute_exact_shapley,
)

FEATURES = "abcde"


def _make_ensemble(trees: list[list[dict]], *scale: float) -> TreeEnsemble:
    records = [
        {"tree_id": tree_id, "nodes": nodes} for tree_id, nodes in enumerate(trees)
    ]
    table = pa.Table.from_pylist(records, to_arrow_schema(MODEL_TREES))
    return TreeEnsemble.from_trees(table, list(FEATURES), *scale)


@pytest.mark.parametrize(("sizes", "bits"), [((28, 7), 64), ((4, 1), 64), ((4, 2), 3)])
def test_equivalence_class_attributions_match_exact_shapley(monkeypatch, sizes, bits):
    monkeypatch.setattr(kernels, "_MAX_TABULATED_DEPTH", 0)
    monkeypatch.setattr(kernels, "_MIN_CLASSED_ROWS", 1)
    monkeypatch.setattr(kernels, "_CLASSED_SPLITS", sizes)
    monkeypatch.setattr(kernels, "_CLASS_BITS", bits)
    rng = random.Random(sum(sizes))
    trees = [
        _make_skewed_tree(rng, FEATURES, 40),
        *(_make_random_tree(rng, FEATURES) for _ in range(20)),
    ]
    rows = [
        {name: rng.choice([*range(5), np.nan]) for name in FEATURES} for _ in range(30)
    ]
    matrix = np.array([list(row.values()) for row in rows])
    actual = kernels.compute_shap_values(
        kernels.with_path_metadata(_make_ensemble(trees).nodes), matrix
    )
    expected = [
        sum(_compute_exact_shapley(tree, row) for tree in trees) for row in rows
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-11)


def test_equivalent_rows_share_one_subtree_traversal(monkeypatch):
    row_counts = []
    monkeypatch.setattr(
        kernels, "_walk", lambda *args: row_counts.append(args[-1].shape[1])
    )
    nodes = kernels.with_path_metadata(
        _make_ensemble([_make_skewed_tree(random.Random(1), FEATURES, 12)]).nodes
    )
    kernels.compute_shap_values(
        nodes, np.random.default_rng(1).uniform(-1, 4, (50_000, len(FEATURES)))
    )
    assert 0 < sum(row_counts) < 1000
