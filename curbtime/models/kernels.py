"""What a task does with one Arrow batch of rows and the broadcast nodes of some trees.

``Nodes`` holds parallel arrays over the nodes of all trees: ``feature``, ``threshold``,
``children`` (a left and a right row; a leaf is its own child), ``share`` (the part of its parent's
training rows that reached the node) and ``value`` (at a split, the mean of the leaves below).
``roots`` lists where each tree starts, and ``depth`` says how far down to go.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

Nodes = Mapping[str, np.ndarray]

# Per feature tested on the way to a node: rows pass if low < value <= high, and the share that did.
Ranges = Mapping[int, tuple[float, float, float]]

# Work is cut into pieces whose temporary arrays stay in the processor's cache.
_PATHS_AT_ONCE = 32_768
_ROWS_AT_ONCE = 4096

# The top levels have so few splits that testing all rows at each beats looking up a row's own.
TESTED_LEVELS = 5

# Down to this depth, the outcomes of all tests on the way to a leaf fit into one byte.
_MAX_TABULATED_DEPTH = 8

# From so many rows on, most are alike to a branch with few splits. They are sorted into classes
# for branches of the first size, and those classes again for the smaller branches within.
_MIN_CLASSED_ROWS = 8192
_CLASSED_SPLITS = (28, 7)
_CLASS_BITS = 64


def as_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column of lists, with NaN as null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def take_unchecked(
    values: np.ndarray, places: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """The values at places that are known to exist, at half the cost of a checked lookup."""
    return values.take(places, axis, mode="wrap")


def sum_leaf_values(nodes: Nodes, rows: np.ndarray) -> np.ndarray:
    """Per row, the sum of the values it reaches. All trees descend one level per step."""
    children = nodes["children"].ravel()
    node_count = len(nodes["value"])
    sums = np.empty(len(rows))
    step = 1 + _PATHS_AT_ONCE // (1 + len(nodes["roots"]))
    for start in range(0, len(rows), step):
        part = rows[start : start + step]
        row_starts = np.arange(len(part))[:, None] * part.shape[1]
        at = np.tile(nodes["roots"], (len(part), 1))
        for _ in range(nodes["depth"]):
            values = take_unchecked(
                part, row_starts + take_unchecked(nodes["feature"], at)
            )
            at = take_unchecked(
                children,
                at + (values > take_unchecked(nodes["threshold"], at)) * node_count,
            )
        sums[start : start + step] = take_unchecked(nodes["value"], at).sum(axis=1)
    return sums


def _past_tests(
    nodes: Nodes, columns: np.ndarray, node: int, levels: int, ends: list[int]
) -> np.ndarray | int:
    """Where each row would be so many levels below ``node``, as a place in the growing ``ends``."""
    below = nodes["children"][:, node].tolist()
    if levels == 0 or below[0] == node:
        ends.append(node)
        return len(ends) - 1
    goes_right = columns[nodes["feature"][node]] > nodes["threshold"][node]
    left, right = [
        _past_tests(nodes, columns, child, levels - 1, ends) for child in below
    ]
    return left + goes_right.view(np.uint8) * (right - left)


def iter_tree_predictions(nodes: Nodes, rows: np.ndarray) -> Iterator[np.ndarray]:
    """The values that the rows reach, in one tree at a time, which so stays in the cache."""
    columns = np.ascontiguousarray(rows.T)
    places = np.arange(len(rows))
    for root in nodes["roots"].tolist():
        end_no = _past_tests(nodes, columns, root, TESTED_LEVELS, ends := [])
        at = np.take(ends, end_no)
        for _ in range(TESTED_LEVELS, nodes["depth"]):
            values = take_unchecked(
                columns, take_unchecked(nodes["feature"], at) * len(rows) + places
            )
            right = values > take_unchecked(nodes["threshold"], at)
            at = take_unchecked(nodes["children"], at + right * len(nodes["value"]))
        yield take_unchecked(nodes["value"], at)


def squared_errors_by_tree(
    nodes: Nodes, rows: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Per tree, the summed squared error that is left after it and the trees before it."""
    residuals, errors = labels.astype(float), []
    for outputs in iter_tree_predictions(nodes, rows):
        residuals -= outputs
        errors.append(np.square(residuals).sum())
    return np.array(errors)


def with_path_metadata(nodes: Nodes) -> Nodes:
    """Add what ``shapley_sums`` needs to know about the way to each split.

    ``earlier_share`` is the product of the shares taken at splits on the same feature above it,
    and ``path_features`` counts the different features tested down to it.
    """
    size = len(nodes["value"])
    width = nodes["feature"].max() + 1
    children = nodes["children"]
    earlier_share = np.ones(size)
    path_features = np.zeros(size, np.int16)
    for root in nodes["roots"]:
        # Per open node and feature, the product of its shares so far; NaN if it was never tested.
        at = np.array([root])
        shares = np.full((1, width), np.nan)
        while (splits := children[0, at] != at).any():
            at, shares = at[splits], shares[splits]
            tested = np.arange(len(at)), nodes["feature"][at]
            earlier_share[at] = np.nan_to_num(shares[tested], nan=1.0)
            sides = np.stack([shares, shares])
            sides[:, *tested] = earlier_share[at] * nodes["share"][children[:, at]]
            path_features[at] = np.isfinite(sides[0]).sum(axis=1)
            at = children[:, at].ravel()
            shares = np.concatenate(sides)
    return {**nodes, "earlier_share": earlier_share, "path_features": path_features}


def _quadrature_rule(features: int) -> tuple[np.ndarray, np.ndarray]:
    """Points from 0 to 1 and their weights, which are exact for paths with so many features."""
    points, weights = np.polynomial.legendre.leggauss((features + 1) // 2)
    return (points + 1) / 2, weights / 2


def _build_split_tables(
    nodes: Nodes, splits: np.ndarray, t: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Per split, two matrices over its sides and quadrature points.

    Rows are described by three numbers: whether they go left, whether they go right, both only
    while all earlier tests of the feature let them pass, and 1. The first matrix turns these into
    the factors by which the weights change. The second turns the weighted leaves below into the
    feature's gain, for a row that goes left and for one that goes right.
    """
    below = nodes["children"][:, splits].T
    # These are indexed by split, side and point.
    earlier = nodes["earlier_share"][splits, None, None]
    share = nodes["share"][below][..., None]
    before = earlier * (1 - t) + t
    if_barred = earlier * share * (1 - t)
    leaf = np.where(nodes["children"][0, below] == below, nodes["value"][below], 1.0)[
        ..., None
    ]

    own_side = np.eye(2)[:, None, :, None]
    factors = [*((if_barred + own_side * t) / before - share), share + np.zeros_like(t)]
    slopes = np.where(own_side, (1 - earlier * share) / (if_barred + t), -1 / (1 - t))
    gains = (slopes - (1 - earlier) / before) * weights
    return (
        (np.stack(factors, axis=-1) * leaf[..., None]).reshape(len(splits), -1, 3),
        gains.swapaxes(0, 1).reshape(len(splits), 2, -1),
    )


def _walk(
    nodes: Nodes,
    splits: np.ndarray,
    above: Ranges,
    quadrature: tuple[np.ndarray, np.ndarray],
    columns: np.ndarray,
    sums: np.ndarray,
) -> None:
    """Add the attributions for the leaves of some ``splits``, which ascend from their topmost."""
    factors, gains = _build_split_tables(nodes, splits, *quadrature)
    below = nodes["children"][:, splits].T
    places = splits.searchsorted(below)
    is_leaf = nodes["children"][0, below] == below
    is_inner = splits.take(places, mode="clip") == below
    factors = (
        factors
        * np.repeat(is_inner | is_leaf, factors.shape[1] // 2, axis=1)[..., None]
    )
    inner = np.where(is_inner, places, 0).tolist()
    features = nodes["feature"][splits].tolist()
    thresholds = nodes["threshold"][splits].tolist()

    def descend(split: int, weights: np.ndarray) -> None:
        """Replace the weights with which rows reach a split by their weighted leaves below it."""
        feature = features[split]
        ways = np.empty((3, weights.shape[1]))
        passed = passing[feature]
        np.multiply(values[feature] <= thresholds[split], passed, out=ways[0])
        np.subtract(passed, ways[0], out=ways[1])
        ways[2] = 1.0
        flat = factors[split].dot(ways)
        sides = flat.reshape(2, *weights.shape)
        sides *= weights
        for side, child in enumerate(inner[split]):
            if child:
                passing[feature] = ways[side]
                descend(child, sides[side])
        passing[feature] = passed
        totals[feature] += np.einsum("wr,wr->r", gains[split].dot(flat), ways[:2])
        np.add(sides[0], sides[1], out=weights)

    t, weights = quadrature
    earlier, (low, high, share) = (
        list(above),
        np.reshape([*above.values()], (-1, 3)).T[..., None],
    )
    if_barred = share * (1 - t)
    barred_gain = -weights / (1 - t)
    passed_gains = weights * (1 - share) / (if_barred + t)

    pieces = math.ceil(columns.shape[1] / _ROWS_AT_ONCE)
    parts = (np.array_split(matrix, pieces, axis=1) for matrix in (columns, sums))
    for values, totals in zip(*parts, strict=True):
        passing = [np.ones(values.shape[1])] * len(values)
        in_range = (values[earlier] > low) & (values[earlier] <= high)
        reaching = np.ones((len(t), values.shape[1]))
        for feature, passed, factor in zip(
            earlier, in_range.astype(float), if_barred, strict=True
        ):
            passing[feature] = passed
            reaching *= factor[:, None] + t[:, None] * passed
        descend(0, reaching)
        totals[earlier] += np.where(
            in_range, passed_gains.dot(reaching), barred_gain.dot(reaching)
        )


def _rank_encode_tree(
    nodes: Nodes, root: int, columns: np.ndarray
) -> tuple[Nodes, np.ndarray]:
    """One tree and the rows, with thresholds and values as their ranks among the thresholds.

    The nodes are numbered depth first, so the branch from a node on lies before its ``end``.
    """
    order, waiting = [], [root]
    while waiting:
        order.append(node := waiting.pop())
        waiting += [
            child for child in nodes["children"][::-1, node].tolist() if child != node
        ]
    order, by_old = np.array(order), np.argsort(order)
    kept = "feature", "value", "share", "earlier_share", "path_features"
    tree = {name: nodes[name][order] for name in kept}
    children = by_old[order[by_old].searchsorted(nodes["children"][:, order])]
    last = children[1]
    while (last != last[last]).any():
        last = last[last]

    thresholds = nodes["threshold"][order]
    limits = np.full(len(order), -1)
    ranks = []
    compares = (children[0] != children[1]) & ~np.isnan(thresholds)
    for feature, values in enumerate(columns):
        own = compares & (tree["feature"] == feature)
        edges, limits[own] = np.unique(thresholds[own], return_inverse=True)
        ranks.append(edges.searchsorted(values).astype(np.min_scalar_type(len(edges))))
    return {
        **tree,
        "children": children,
        "threshold": limits,
        "end": last + 1,
    }, np.stack(ranks)


def _iter_subtrees(
    tree: Nodes, node: int, above: Ranges, max_splits: int
) -> Iterator[tuple[np.ndarray, Ranges]]:
    """Cut the branch from ``node`` on into small ones, and single splits for the leaves above."""
    own = np.arange(node, tree["end"][node])
    if len(own) // 2 <= max_splits:
        yield own[tree["children"][0, own] != own], above
        return
    feature = int(tree["feature"][node])
    limit = int(tree["threshold"][node])
    low, high, share = above.get(feature, (-1, len(tree["end"]), 1.0))
    sides = (low, min(high, limit)), (max(low, limit), high)
    for child, side in zip(tree["children"][:, node].tolist(), sides, strict=True):
        if tree["end"][child] == child + 1:
            yield own[:1], above
        else:
            narrowed = {**above, feature: (*side, share * tree["share"][child])}
            yield from _iter_subtrees(tree, child, narrowed, max_splits)


def _assign_equivalence_classes(
    ranks: np.ndarray, limits: Mapping[int, set[int]], above: Ranges
) -> np.ndarray:
    """Number the rows from 0, alike if they pass the same ranges and within those, limits."""
    digits = [np.zeros(ranks.shape[1], np.uint8)]
    bases = [1]
    for feature, own in limits.items():
        values = ranks[feature]
        cell = np.uint8(feature in above)
        for limit in own:
            cell = cell + (values > limit).view(np.uint8)
        if feature in above:
            low, high, _ = above[feature]
            cell = cell * ((values > low) & (values <= high)).view(np.uint8)
        cells = len(own) + 1 + (feature in above)
        if bases[-1] * cells <= 256:
            digits[-1], bases[-1] = digits[-1] * cells + cell, bases[-1] * cells
        else:
            digits.append(cell)
            bases.append(cells)
    keys = digits[0].astype(np.uint32 if math.prod(bases) <= 2**32 else np.uint64)
    for digit, base in zip(digits[1:], bases[1:], strict=True):
        keys *= base
        keys += digit
    return pd.factorize(keys)[0]


def _accumulate_shap_by_class(
    tree: Nodes,
    branch: tuple[int, Ranges],
    sizes: Sequence[int],
    quadratures: Mapping[int, tuple[np.ndarray, np.ndarray]],
    ranks: np.ndarray,
    sums: np.ndarray,
) -> None:
    """Add a branch's attributions, worked out once for all rows that a part of it finds alike."""
    rows = np.arange(ranks.shape[1])
    for splits, above in _iter_subtrees(tree, *branch, sizes[0]):
        limits = {feature: set() for feature in above}
        for feature, limit in zip(
            tree["feature"][splits], tree["threshold"][splits], strict=True
        ):
            limits.setdefault(int(feature), set()).add(int(limit))
        fits = len(splits) + len(above) <= _CLASS_BITS
        classes = _assign_equivalence_classes(ranks, limits, above) if fits else rows
        members = np.empty(classes.max() + 1, np.intp)
        members[classes] = rows

        tested = list(limits)
        table = np.zeros((len(ranks), len(members)))
        typical = np.zeros(table.shape, ranks.dtype)
        for feature in tested:
            typical[feature] = ranks[feature].take(members)
        if len(sizes) > 1 and len(splits) > sizes[1]:
            _accumulate_shap_by_class(
                tree, (splits[0], above), sizes[1:], quadratures, typical, table
            )
        else:
            quadrature = quadratures[tree["path_features"][splits].max()]
            _walk(tree, splits, above, quadrature, typical, table)
        for start in range(0, len(rows), _PATHS_AT_ONCE):
            part = slice(start, start + _PATHS_AT_ONCE)
            for feature in tested:
                sums[feature, part] += table[feature].take(classes[part], mode="wrap")


def _add_tree(
    nodes: Nodes, splits: np.ndarray, columns: np.ndarray, sums: np.ndarray
) -> None:
    """Add one tree's attributions. ``splits`` are its inner nodes in ascending order."""
    most_features = int(nodes["path_features"][splits].max())
    if columns.shape[1] < _MIN_CLASSED_ROWS:
        _walk(nodes, splits, {}, _quadrature_rule(most_features), columns, sums)
    else:
        tree, ranks = _rank_encode_tree(nodes, int(splits[0]), columns)
        quadratures = {
            count: _quadrature_rule(count) for count in range(1, most_features + 1)
        }
        _accumulate_shap_by_class(
            tree, (0, {}), _CLASSED_SPLITS, quadratures, ranks, sums
        )


def benefits_from_row_grouping(nodes: Nodes, rows: int) -> bool:
    """Whether ``shapley_sums`` takes much less per row if it is given so many rows at once."""
    return nodes["depth"] > _MAX_TABULATED_DEPTH and rows >= _MIN_CLASSED_ROWS


def _shallow_leaf_paths(nodes: Nodes, root: int) -> np.ndarray | None:
    """Per leaf, the nodes from the root to it, padded with the leaf; ``None`` for a deep tree."""
    paths = np.array([[root]])
    for _ in range(_MAX_TABULATED_DEPTH + 1):
        left, right = nodes["children"][:, paths[:, -1]]
        if not (splits := left != right).any():
            return paths
        paths = np.vstack(
            [np.column_stack([paths, left]), np.column_stack([paths, right])[splits]]
        )
    return None


def _build_leaf_tables(
    nodes: Nodes, paths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which steps of each path are the first to test a feature, and what the leaf gives to that.

    The latter is indexed by leaf, step and outcome. Bit k of an outcome says that the test at
    step k sends a row right.
    """
    above = paths[:, :-1]
    below = paths[:, 1:]
    steps = np.arange(paths.shape[1] - 1)
    tested = np.where(above != below, nodes["feature"][above], -1)
    alike = tested[:, :, None] == tested[:, None, :]
    is_first = (tested >= 0) & (alike.argmax(axis=2) == steps)
    own_steps = alike & is_first[..., None]

    share = np.where(own_steps, nodes["share"][below][:, None], 1.0).prod(
        axis=2, keepdims=True
    )
    to_leaf = (below == nodes["children"][1, above]) @ (1 << steps)
    strays = np.arange(1 << len(steps)) ^ to_leaf[:, None, None]
    in_range = (strays & (own_steps @ (1 << steps))[..., None]) == 0

    integrals = np.zeros(in_range.shape)
    for t, weight in zip(
        *_quadrature_rule(int(is_first.sum(axis=1).max())), strict=True
    ):
        factors = share * (1 - t) + t * in_range
        integrals += (
            weight
            * factors.prod(axis=1, keepdims=True)
            / np.where(factors, factors, 1.0)
        )
    return (
        is_first,
        integrals * (in_range - share) * nodes["value"][paths[:, -1], None, None],
    )


def _add_short_tree(
    nodes: Nodes, paths: np.ndarray, columns: np.ndarray, sums: np.ndarray
) -> None:
    """Add one tree's attributions by looking up each row's outcomes in the tables of the leaves."""
    is_first, tables = _build_leaf_tables(nodes, paths)
    leaf_numbers = {leaf: number for number, leaf in enumerate(paths[:, -1].tolist())}
    features = nodes["feature"][paths].tolist()

    def descend(split: int, step: int, outcomes: np.ndarray) -> None:
        right = ~(columns[nodes["feature"][split]] <= nodes["threshold"][split])
        outcomes = outcomes | right.view(np.uint8) * np.uint8(1 << step)
        leaves = []
        for child in nodes["children"][:, split].tolist():
            if child in leaf_numbers:
                leaves.append(leaf_numbers[child])
            else:
                descend(child, step + 1, outcomes)
        if leaves:
            # Two leaves of one split lie behind the same tests, so they are looked up as one.
            table = tables[leaves].sum(axis=0)
            places = outcomes.astype(np.intp)
            for first in np.flatnonzero(is_first[leaves[0]]):
                sums[features[leaves[0]][first]] += table[first].take(
                    places, mode="wrap"
                )

    descend(paths[0, 0], 0, np.zeros(columns.shape[1], np.uint8))


def compute_shap_values(nodes: Nodes, rows: np.ndarray) -> np.ndarray:
    """Per row and feature, the exact Shapley value of the sum of the leaves reached.

    An unknown feature sends a row down both sides of a split, in proportion to the training rows
    (Lundberg, Erion and Lee, 2018). If every feature is known with probability t, a row thus
    reaches a leaf with a weight that is a product over the leaf's features: (1 - t) × the share,
    plus t if the row is in range. A Shapley value is the integral of that polynomial's partial
    derivative from 0 to 1 (Owen, 1972), which a few Gauss-Legendre points give exactly.

    The weights are carried down each tree once and the weighted leaves are summed up once, as in
    Linear TreeShap (Yu and others, 2022). In a short tree the tests above a leaf have far fewer
    outcomes than a batch has rows, so the integral is taken once per outcome, as in Fast TreeSHAP
    (Yang, 2021). A deep tree is cut into small branches, and of the many rows that a branch cannot
    tell apart only one is walked. The nodes must come from ``with_paths``.
    """
    columns = np.ascontiguousarray(rows.T)
    sums = np.zeros_like(columns)
    for start, end in pairwise([*nodes["roots"], len(nodes["value"])]):
        own = np.arange(start, end)
        if len(rows) and len(splits := own[nodes["children"][0, own] != own]):
            if (paths := _shallow_leaf_paths(nodes, start)) is None:
                _add_tree(nodes, splits, columns, sums)
            else:
                _add_short_tree(nodes, paths, columns, sums)
    return sums.T
