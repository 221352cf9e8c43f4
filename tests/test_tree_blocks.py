"""Tests for the results and memory usage of building boosted trees within a task."""

import pickle
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa

from faultsieve.operators import trees
from faultsieve.operators.trees import TrainingBlock, BinEdges, TreeBuilder, SparseRows


def sample(num_units, num_features=20):
    rng = np.random.default_rng(0)
    matrix = rng.integers(0, 8, (num_units, num_features)).astype(float)
    rows = SparseRows(
        np.full(num_units, num_features),
        np.tile(np.arange(num_features, dtype=np.int32), num_units),
        matrix.ravel(),
    )
    bin_edges = BinEdges(
        pa.table(
            {
                "feature_no": np.arange(num_features).repeat(8),
                "threshold": np.tile(np.arange(8.0), num_features),
            }
        )
    )
    return (
        bin_edges,
        rows,
        ((matrix[:, 0] > 5) ^ (rng.random(num_units) < 0.1)).astype(int),
        np.ones(num_units),
    )


def test_trees_are_independent_of_chunk_size_and_masking(monkeypatch):
    def fit_trees():
        bin_edges, *training_data = sample(500)
        block = TrainingBlock(bin_edges, *training_data)
        builder = TreeBuilder(bin_edges, 500, 4, 1.0, 0.5)
        records = []
        for _ in range(4):
            block.add(builder, tree := builder.grow(partial(block.histograms, builder)))
            records += builder.records(tree)
        return records, block.margins.tolist()

    expected = fit_trees()
    monkeypatch.setattr(trees, "_VALUES_AT_ONCE", 50)
    monkeypatch.setattr(trees, "_MASKED_NODES", 0)
    assert fit_trees() == expected


def test_block_size_and_tree_building_peak_memory_are_bounded():
    bin_edges, rows, labels, weights = sample(50_000)
    block = TrainingBlock(bin_edges, rows, labels, weights)
    builder = TreeBuilder(bin_edges, 50_000, 3, 1.0, 0.1)
    assert len(pickle.dumps(block)) < 6 * len(rows.xs)
    tracemalloc.start()
    builder.grow(partial(block.histograms, builder))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8 * len(rows.xs)
