"""Compare bitmask scoring of boosted trees against row-by-row tree traversal."""

import numpy as np
import pyarrow as pa
import pytest

from faultsieve.operators import attribution, trees
from faultsieve.operators.trees import Columns, Forest, SparseRows

RNG = np.random.default_rng(3)
FEATURE_VALUES = [-np.inf, -1.0, 0.0, 0.5, 2.0, np.inf]
# Synthetic rows with explicit NaNs, duplicate feature indexes, and features that no tree splits on.
ROW_FEATURE_INDEXES = [
    sorted(RNG.integers(0, 9, RNG.integers(0, 8)).tolist()) for _ in range(150)
]
ROW_ENTRIES = [
    [(feature, RNG.choice([*FEATURE_VALUES, np.nan])) for feature in row]
    for row in ROW_FEATURE_INDEXES
]
SPARSE_ROWS = SparseRows(
    np.array([len(row) for row in ROW_FEATURE_INDEXES]),
    np.array([feature for row in ROW_FEATURE_INDEXES for feature in row], np.int32),
    np.array([x for row in ROW_ENTRIES for _, x in row]),
)


def make_random_tree(tree_id, num_splits):
    nodes = [{}]
    for _ in range(num_splits):
        leaf = RNG.choice([node for node in nodes[-9:] if not node])
        leaf |= {
            "feature_no": int(RNG.integers(1, 8)),
            "threshold": RNG.choice(FEATURE_VALUES),
        }
        leaf |= {"missing_left": bool(RNG.integers(2)), "left_place": len(nodes)}
        nodes += [{}, {}]
    null_fields = dict.fromkeys(
        ["feature_no", "threshold", "missing_left", "left_place", "leaf_value"]
    )
    populated_nodes = (node or {"leaf_value": RNG.normal()} for node in nodes)
    return [
        null_fields | node | {"tree": tree_id, "place": index}
        for index, node in enumerate(populated_nodes)
    ]


def traverse_tree(tree, entries):
    node = tree[0]
    while node["left_place"]:
        x = dict(entries).get(node["feature_no"], np.nan)
        node = tree[
            node["left_place"]
            + int(not node["missing_left"] if np.isnan(x) else x >= node["threshold"])
        ]
    return node["leaf_value"]


@pytest.mark.parametrize("rows_at_once", [70, 1000])
def test_staged_margins_exactly_match_tree_traversal(monkeypatch, rows_at_once):
    monkeypatch.setattr(trees, "_SCORED_ROWS", rows_at_once)
    random_trees = [
        make_random_tree(tree_id, num_splits)
        for tree_id, num_splits in enumerate([0, 1, 2, 7, 40, 0, 600, 3] * 5)
    ]
    forest = Forest(
        pa.Table.from_pylist([node for tree in random_trees for node in tree])
    )
    leaf_values = np.array(
        [
            [traverse_tree(tree, entries) for tree in random_trees]
            for entries in ROW_ENTRIES
        ]
    )
    for tree_counts in ([0, 1, 17, None, 99], [3], [0]):
        expected = [
            leaf_values[:, :count].sum(axis=1).tolist() for count in tree_counts
        ]
        assert (
            forest.staged_margins(Columns(SPARSE_ROWS), tree_counts).tolist()
            == expected
        )
    assert forest.margins(SPARSE_ROWS).tolist() == leaf_values.sum(axis=1).tolist()
    assert (
        forest.margins(SparseRows(*(array[:0] for array in SPARSE_ROWS))).tolist() == []
    )


def test_rows_with_identical_split_decisions_share_shapley_computation(monkeypatch):
    random_trees = [
        make_random_tree(tree_id, num_splits)
        for tree_id, num_splits in enumerate([2, 0, 70])
    ]
    for tree in random_trees:
        for node in reversed(tree):
            left_index = node["left_place"]
            node["units"] = (
                tree[left_index]["units"] + tree[left_index + 1]["units"]
                if left_index
                else 3
            )
    explainer = attribution._EnsembleExplainer(
        pa.Table.from_pylist([node for tree in random_trees for node in tree]),
        list("aabbccdde"),
    )
    calls = []
    original_edge_credits = attribution._TreeExplainer._edge_credits
    monkeypatch.setattr(
        attribution._TreeExplainer,
        "_edge_credits",
        lambda *args: calls.append(args) or original_edge_credits(*args),
    )
    shapley_values = explainer.shapley_values(SPARSE_ROWS)
    margins = [
        sum(traverse_tree(tree, entries) for tree in random_trees)
        for entries in ROW_ENTRIES
    ]
    assert shapley_values.sum(axis=1) + explainer.baseline == pytest.approx(margins)
    assert sum(decisions.shape[1] for _, decisions in calls if len(decisions) == 2) <= 4
