"""Random forests of deep trees on sparse rows, parallelized by tree.

Spark's built-in estimator shuffles a dense histogram per node and partition, and 300 deep trees have millions of nodes.
Here the size-limited sample is binned across the cluster, and each task builds several complete trees from those bins.
The algorithm matches Spark's: Poisson bootstrap, per-node feature subsampling, Gini impurity, and missing values as 0.

Each feature is divided into two *signed features*: the magnitudes of its negative and of its positive values. A split
matches the values of one signed feature at or above a threshold, so zeros and missing values never have to be read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    explode,
    lit,
    sequence,
    size,
    struct,
    transform,
    zip_with,
)

from faultsieve.functions.arrays import drop_zero_entries
from faultsieve.functions.vectors import get_feature_arrays, get_vector_width
from faultsieve.operators.boosting import cut_points
from faultsieve.operators.linear import validate_matrix_size
from faultsieve.operators.partials import BLOCK_SCHEMA, serialize_block, unpacked
from faultsieve.operators.stages import FittedStage, make_param
from faultsieve.operators.trees import (
    ROW_COST,
    BinnedRows,
    BinEdges,
    SparseRows,
    find_run_boundaries,
)
from faultsieve.sources.storage import checkpoint, make_unique_path, write_and_reload

# One row per tree, with node arrays starting at the root. A unit goes to child ``left`` if its feature is below
# ``value``, and to ``left + 1`` otherwise. For a leaf, ``left`` is 0 and ``value`` is the failure rate.
TREE_SCHEMA = "tree int, feature_no array<int>, value array<double>, left array<int>"

_SUPPORTED_PARAMS = {
    "labelCol",
    "numTrees",
    "maxDepth",
    "maxBins",
    "featureSubsetStrategy",
    "cacheNodeIds",
    "seed",
}
_MAX_CELLS_PER_BATCH = 2**22
# A *tally* packs two counts into one integer: the unit count in the low bits, and the failure count from this bit up.
_FAILED_COUNT_SHIFT = 32


def is_supported_forest(learner: Estimator) -> bool:
    """Return whether the learner is a multi-tree forest that sets only params supported by ``fit_forest_by_tree``."""
    if not isinstance(learner, RandomForestClassifier):
        return False
    unsupported = [
        param
        for param in learner.params
        if learner.isSet(param) and param.name not in _SUPPORTED_PARAMS
    ]
    return (
        not unsupported
        and learner.getLabelCol() == "response"
        and learner.getNumTrees() > 1
    )


def resolve_features_per_split(strategy: str, width: int) -> int:
    """Convert Spark's ``featureSubsetStrategy`` to the number of features per split in a classification forest."""
    presets = {
        "auto": width**0.5,
        "sqrt": width**0.5,
        "log2": math.log2(width),
        "onethird": width / 3,
        "all": width,
    }
    if strategy.lower() in presets:
        return max(1, math.ceil(presets[strategy.lower()]))
    return min(
        width,
        int(strategy) if strategy.isdigit() else math.ceil(float(strategy) * width),
    )


class BinnedSample(NamedTuple):
    """A sample with ``width`` features, stored as ``blocks`` of binned rows that can be reused across forests."""

    width: int
    cuts: Broadcast
    blocks: DataFrame


def bin_sample(units: DataFrame, bins: int) -> BinnedSample:
    """Compute bin edges for a materialized, size-limited sample and bin it across the cluster."""
    indexes, xs = get_feature_arrays(units)
    rows = units.select(
        "id",
        "response",
        drop_zero_entries(struct(indexes.alias("indexes"), xs.alias("xs"))).alias(
            "row"
        ),
    )
    signed_indexes = zip_with(
        "row.indexes", "row.xs", lambda index, x: 2 * index + (x > 0).cast("int")
    )
    magnitudes = transform("row.xs", lambda x: F.abs(x))
    rows = checkpoint(
        rows.select(
            "id", "response", signed_indexes.alias("indexes"), magnitudes.alias("xs")
        )
    )
    edges_df = checkpoint(
        cut_points(rows.withColumns({"sample": lit(0), "bins": lit(bins)}))
    )
    validate_matrix_size(edges_df.count(), 8)
    edges_bc = units.sparkSession.sparkContext.broadcast(BinEdges(edges_df.toArrow()))
    return BinnedSample(
        get_vector_width(units),
        edges_bc,
        checkpoint(rows.mapInArrow(partial(_bin_batches, edges_bc), BLOCK_SCHEMA)),
    )


def fit_forest_by_tree(
    learner: RandomForestClassifier, units: DataFrame
) -> ForestModel:
    """Fit a forest on a materialized, size-limited sample.

    Each tree depends on the data, the seed and its index, not on which task builds it.
    """
    return grow_forest(learner, bin_sample(units, learner.getMaxBins()))


def grow_forest(learner: RandomForestClassifier, sample: BinnedSample) -> ForestModel:
    """Fit a forest on a sample already binned with the learner's ``maxBins``."""
    (width, edges_bc, blocks_df), spark, num_trees = (
        sample,
        sample.blocks.sparkSession,
        learner.getNumTrees(),
    )
    features_per_split = resolve_features_per_split(
        learner.getFeatureSubsetStrategy(), width
    )
    tree_params = (width, features_per_split, learner.getMaxDepth())
    seed = learner.getSeed() % 2**64
    num_tasks = min(num_trees, spark.sparkContext.defaultParallelism)

    def build_trees(key: tuple, blocks: pa.Table) -> pa.Table:
        builder = _TreeBuilder(
            edges_bc.value, list(unpacked(blocks.to_batches())), *tree_params
        )
        tree_ids = range(key[0].as_py(), num_trees, num_tasks)
        columns = zip(
            *(
                builder.grow(np.random.default_rng([seed, tree_id]))
                for tree_id in tree_ids
            ),
            strict=True,
        )
        return pa.table(
            [pa.array(tree_ids, pa.int32()), *map(list, columns)],
            ["tree", "feature_no", "value", "left"],
        )

    replicated_df = blocks_df.withColumn(
        "task", explode(sequence(lit(0), lit(num_tasks - 1)))
    ).repartitionById(num_tasks, "task")
    trees_df = write_and_reload(
        replicated_df.groupBy("task").applyInArrow(build_trees, TREE_SCHEMA),
        make_unique_path(spark, "forest"),
    )
    return ForestModel(trees_df, width=width)


class ForestModel(FittedStage):
    """A fitted forest stored as one row per tree. Adds ``probability``, the mean class distribution of a unit's leaves."""

    width = make_param("width", "the number of features", TypeConverters.toInt)
    DEFAULTS = {"width": 0}

    def __init__(self, table: DataFrame | None = None, **params: Any) -> None:
        super().__init__(table, **params)
        self._trees: Broadcast | None = None

    @property
    def numFeatures(self) -> int:
        """The number of features, named to match Spark ML models."""
        return self["width"]

    @staticmethod
    def chances(leaf_sums: np.ndarray, trees: int) -> np.ndarray:
        """Convert each unit's sum of leaf values to a failure probability, given the number of trees."""
        return leaf_sums / trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self._trees is None:
            validate_matrix_size(self.table.agg(F.sum(size("left"))).first()[0], 2)
            columns = self.table.toArrow().sort_by("tree").drop_columns("tree").columns
            arrays = [
                tuple(field.values.to_numpy() for field in tree)
                for tree in zip(*columns, strict=True)
            ]
            self._trees = dataset.sparkSession.sparkContext.broadcast(arrays)
        trees_bc = self._trees
        width = self["width"]
        to_probabilities = type(self).chances

        @arrow_udf("double")
        def predict_probability(indexes: pa.Array, xs: pa.Array) -> pa.Array:
            batch_size = max(1, _MAX_CELLS_PER_BATCH // width)
            batches = (
                SparseRows.of(indexes[i : i + batch_size], xs[i : i + batch_size])
                for i in range(0, len(xs), batch_size)
            )
            leaf_sums = np.concatenate(
                [
                    np.zeros(0),
                    *(
                        _sum_leaf_values(trees_bc.value, batch, width)
                        for batch in batches
                    ),
                ]
            )
            return pa.array(to_probabilities(leaf_sums, len(trees_bc.value)))

        score = predict_probability(*get_feature_arrays(dataset))
        return dataset.withColumn(
            "probability", array_to_vector(array(1 - score, score))
        )


class _TreeLevel(NamedTuple):
    """The active nodes at one depth, their ``rows``, and their non-empty ``bins``, sorted by node and then by bin.

    ``totals``, ``tallies`` and ``weights`` hold the packed counts per node, per bin and per sample row, respectively.
    """

    places: np.ndarray
    totals: np.ndarray
    rows: np.ndarray
    row_nodes: np.ndarray
    bins: np.ndarray
    bin_nodes: np.ndarray
    tallies: np.ndarray
    weights: np.ndarray


class _TreeBuilder:
    """Builds a tree level by level using histogram subtraction.

    Only the smaller sibling's histogram is computed from rows; subtracting it from the parent's gives the other.
    """

    def __init__(
        self,
        cuts: BinEdges,
        blocks: list[tuple],
        width: int,
        features_per_split: int,
        max_depth: int,
    ) -> None:
        ids, labels, lengths, bins = map(np.concatenate, zip(*blocks, strict=True))
        self._cuts = cuts
        self._width = width
        self._tried = features_per_split
        self._max_depth = max_depth
        self._rows = BinnedRows(lengths, bins)
        self._by_id = np.argsort(ids)
        self._count = len(cuts.features)
        self._units = 1 + (labels.astype(np.int64) << _FAILED_COUNT_SHIFT)
        self._side_ends = np.searchsorted(cuts.features, cuts.features, side="right")
        row_indexes = np.arange(len(ids), dtype=np.min_scalar_type(len(ids))).repeat(
            lengths
        )
        self._by_bin = row_indexes.take(np.argsort(bins, kind="stable"))
        self._bin_starts = np.append(
            0, np.bincount(bins, minlength=self._count).cumsum()
        )
        self._positions = np.empty(max(_MAX_CELLS_PER_BATCH, self._count), np.int32)

    def grow(
        self, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights = np.empty_like(self._units)
        weights[self._by_id] = rng.poisson(1.0, len(weights))
        weights *= self._units
        rows = np.flatnonzero(weights)
        bins = np.arange(self._count)
        root = np.zeros(1, np.intp)
        total = weights.sum(keepdims=True)
        level = _TreeLevel(
            root,
            total,
            rows,
            np.zeros_like(rows),
            bins,
            *np.zeros((2, len(bins)), np.int64),
            weights,
        )
        level = level._replace(tallies=self._tallies(level, rows, level.row_nodes))

        features, left_ids, values = *np.zeros(
            (2, 2 * len(rows) + 1), np.int32
        ), np.empty(2 * len(rows) + 1)
        values[0], num_nodes = _compute_failure_rates(total)[0], 1
        for _ in range(self._max_depth):
            nodes, bins, matched_tallies = self._best_splits(level, rng)
            if not len(nodes):
                break
            parents = level.places[nodes]
            is_positive = self._cuts.features[bins] % 2
            features[parents], left_ids[parents] = self._cuts.features[
                bins
            ] // 2, num_nodes + 2 * np.arange(len(nodes))
            thresholds = self._cuts.thresholds[bins]
            values[parents] = np.where(
                is_positive, thresholds, np.nextafter(-thresholds, 0)
            )
            child_ids = np.stack(
                [left_ids[parents] + is_positive, left_ids[parents] + 1 - is_positive]
            )
            totals = np.stack([matched_tallies, level.totals[nodes] - matched_tallies])
            values[child_ids], num_nodes = _compute_failure_rates(
                totals
            ), num_nodes + 2 * len(nodes)
            level = self._children(
                level, nodes, self._apart(level, nodes, bins), child_ids, totals
            )
        return (
            features[:num_nodes].copy(),
            values[:num_nodes].copy(),
            left_ids[:num_nodes].copy(),
        )

    def _best_splits(
        self, level: _TreeLevel, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nodes where a sampled feature reduces impurity, their best bins, and the matched rows' tallies."""
        bins = level.bins
        nodes = level.bin_nodes
        tallies = level.tallies
        if self._tried < self._width and len(bins):
            # The subset is sampled from all features, but only those present in the node's rows matter.
            bounds = find_run_boundaries(
                nodes * self._width + (self._cuts.features.take(bins) >> 1)
            )
            run_nodes = nodes.take(bounds[:-1])
            num_present = np.bincount(run_nodes)
            cutoffs = (
                num_present.cumsum()
                - num_present
                + rng.hypergeometric(
                    num_present, self._width - num_present, self._tried
                )
            )
            is_sampled = np.empty(len(run_nodes), bool)
            is_sampled[np.argsort(run_nodes + rng.random(len(run_nodes)) / 2)] = (
                np.arange(len(run_nodes)) < cutoffs.take(run_nodes)
            )
            (sampled_idx,) = is_sampled.repeat(np.diff(bounds)).nonzero()
            bins = bins.take(sampled_idx)
            nodes = nodes.take(sampled_idx)
            tallies = tallies.take(sampled_idx)
        if not len(bins):
            return nodes, bins, tallies

        bounds = find_run_boundaries(nodes * self._count + self._side_ends.take(bins))
        prefix_sums = tallies.cumsum()
        matched_tallies = (
            prefix_sums.take(bounds[1:] - 1).repeat(np.diff(bounds))
            - prefix_sums
            + tallies
        )
        (counts, failures), (node_counts, node_failures) = _counts(
            matched_tallies
        ), _counts(level.totals.take(nodes))
        # Within a node, this is proportional to the decrease in Gini impurity.
        gains = (failures * node_counts - node_failures * counts).astype(float) ** 2
        gains /= np.maximum(counts * (node_counts - counts), 1)
        bounds = find_run_boundaries(nodes)
        (best_idx,) = (
            gains == np.maximum.reduceat(gains, bounds[:-1]).repeat(np.diff(bounds))
        ).nonzero()
        best_idx = best_idx[find_run_boundaries(nodes[best_idx])[:-1]]
        best_idx = best_idx[gains[best_idx] > 0]
        return nodes[best_idx], bins[best_idx], matched_tallies[best_idx]

    def _apart(
        self, level: _TreeLevel, nodes: np.ndarray, bins: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the level's rows that match their node's split.

        Scans either the rows in the split's bins or the rows in the node, whichever is cheaper.
        """
        is_matched = np.zeros(len(self._units), bool)
        node_by_row = np.full(len(self._units), -1, np.int32)
        node_by_row[level.rows] = level.row_nodes
        starts = self._bin_starts[bins]
        ends = self._bin_starts[self._side_ends[bins]]
        scan_by_bin = ends - starts < ROW_COST * _counts(level.totals[nodes])[0]
        for node, start, end in zip(
            nodes[scan_by_bin].tolist(),
            starts[scan_by_bin],
            ends[scan_by_bin],
            strict=True,
        ):
            rows = self._by_bin[start:end].astype(np.intp)
            is_matched[rows.compress(node_by_row.take(rows) == node)] = True

        split_bins = np.full(len(level.places), -1)
        split_bins[nodes[~scan_by_bin]] = bins[~scan_by_bin]
        (scan_idx,) = (split_bins >= 0).take(level.row_nodes).nonzero()
        rows = level.rows.take(scan_idx)
        min_bins = split_bins.take(level.row_nodes.take(scan_idx))
        for chunk, lengths, row_bins in self._rows.parts(rows):
            in_range = (row_bins >= min_bins[chunk].repeat(lengths)) & (
                row_bins < self._side_ends.take(min_bins[chunk]).repeat(lengths)
            )
            is_matched[
                rows[chunk].take(
                    lengths.cumsum().searchsorted(in_range.nonzero()[0], side="right")
                )
            ] = True
        return is_matched.take(level.rows)

    def _children(
        self,
        level: _TreeLevel,
        nodes: np.ndarray,
        is_matched: np.ndarray,
        child_ids: np.ndarray,
        totals: np.ndarray,
    ) -> _TreeLevel:
        """Build the next level from the impure children of the split nodes.

        ``child_ids`` and ``totals`` list the children that match their split first, then their siblings.
        """
        counts, failures = _counts(totals)
        smaller_child = counts.argmin(axis=0)
        is_matched_larger = np.ones(len(level.places), bool)
        is_matched_larger[nodes] = smaller_child
        in_larger_child = is_matched == is_matched_larger.take(level.row_nodes)
        (smaller_idx,) = (~in_larger_child).nonzero()
        smaller_idx = smaller_idx[
            np.isin(level.row_nodes.take(smaller_idx), nodes, kind="table")
        ]
        smaller_tallies = self._tallies(
            level, level.rows.take(smaller_idx), level.row_nodes.take(smaller_idx)
        )
        by_size = np.stack([smaller_child, 1 - smaller_child]), np.arange(len(nodes))
        is_impure = ((failures > 0) & (failures < counts))[by_size]
        children = np.full((2, len(level.places)), -1)
        children[:, nodes] = np.where(
            is_impure, is_impure.cumsum().reshape(2, -1) - 1, -1
        )

        histograms = []
        for child_by_node, tallies in zip(
            children, (smaller_tallies, level.tallies - smaller_tallies), strict=True
        ):
            bin_nodes = child_by_node.take(level.bin_nodes)
            (nonempty_idx,) = ((tallies != 0) & (bin_nodes >= 0)).nonzero()
            histograms.append(
                (
                    level.bins.take(nonempty_idx),
                    bin_nodes.take(nonempty_idx),
                    tallies.take(nonempty_idx),
                )
            )
        row_nodes = children.take(in_larger_child * len(level.places) + level.row_nodes)
        (active_idx,) = (row_nodes >= 0).nonzero()
        rows = (level.rows.take(active_idx), row_nodes.take(active_idx))
        bins = map(np.concatenate, zip(*histograms, strict=True))
        return _TreeLevel(
            child_ids[by_size][is_impure],
            totals[by_size][is_impure],
            *rows,
            *bins,
            level.weights,
        )

    def _tallies(
        self, level: _TreeLevel, rows: np.ndarray, row_nodes: np.ndarray
    ) -> np.ndarray:
        """Compute the histogram of the given rows over the level's bins, as packed counts."""
        tallies = np.zeros_like(level.tallies)
        order = np.argsort(row_nodes, kind="stable")
        rows, row_nodes = rows.take(order), row_nodes.take(order)
        for first_node in range(
            0, len(level.places), step := len(self._positions) // max(1, self._count)
        ):
            bin_slice, row_slice = (
                slice(*nodes.searchsorted([first_node, first_node + step]))
                for nodes in (level.bin_nodes, row_nodes)
            )
            keys = (level.bin_nodes[bin_slice] - first_node) * self._count + level.bins[
                bin_slice
            ]
            self._positions[keys] = np.arange(bin_slice.start, bin_slice.stop)
            offsets = (row_nodes[row_slice] - first_node) * self._count
            weights = level.weights.take(rows[row_slice])
            for chunk, lengths, bins in self._rows.parts(rows[row_slice]):
                bins += offsets[chunk].repeat(lengths)
                np.add.at(
                    tallies,
                    self._positions.take(bins).astype(np.intp),
                    weights[chunk].repeat(lengths),
                )
        return tallies


def _bin_batches(
    cuts: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = SparseRows.of(batch["indexes"], batch["xs"])
        yield serialize_block(
            (
                batch["id"].to_numpy(),
                batch["response"].to_numpy(),
                rows.lengths,
                cuts.value.bins_of(rows),
            )
        )


def _counts(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tallies & (2**_FAILED_COUNT_SHIFT - 1), tallies >> _FAILED_COUNT_SHIFT


def _compute_failure_rates(tallies: np.ndarray) -> np.ndarray:
    counts, failures = _counts(tallies)
    return failures / np.maximum(counts, 1)


def _sum_leaf_values(trees: list[tuple], rows: SparseRows, width: int) -> np.ndarray:
    dense, leaf_sums = np.zeros((width, num_rows := len(rows.lengths))), np.zeros(
        num_rows
    )
    dense[rows.indexes, rows.owners] = rows.xs
    for features, values, left_ids in trees:
        leaves = np.zeros(num_rows, np.intp)
        active_rows = np.arange(num_rows)
        nodes = np.zeros(num_rows, np.intp)
        while len(active_rows):
            if not (left := left_ids.take(nodes)).all():
                leaves[active_rows] = nodes
                (internal_idx,) = left.nonzero()
                active_rows = active_rows.take(internal_idx)
                nodes = nodes.take(internal_idx)
                left = left.take(internal_idx)
            nodes = np.add(
                left,
                dense.take(features.take(nodes) * num_rows + active_rows)
                >= values.take(nodes),
                dtype=np.intp,
            )
        leaf_sums += values.take(leaves)
    return leaf_sums
