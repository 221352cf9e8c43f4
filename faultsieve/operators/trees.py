"""Second-order tree training and scoring on sparse rows (Chen and Guestrin, "XGBoost", 2016, sections 2.2 and 3.4).

``sums`` holds the row count, gradient sum and Hessian sum. Gradients and Hessians are quantized to integer multiples of
``grain``, so their sums are exact and a tree does not depend on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# L2 penalty on leaf values.
L2_REGULARIZATION = 1.0

_MAX_CELLS_PER_BATCH = 2**22
# Scoring limits: rows and stored values per batch, and approximate trees and nodes per tree group.
_SCORED_ROWS, _SCORED_VALUES = 2**14, 2**20
_TREES_AT_ONCE, _NODES_AT_ONCE = 2**4, 2**12
# Stored values per chunk, sized so that a chunk and its intermediate arrays fit in the CPU cache.
_VALUES_AT_ONCE = 2**15
# Trees with up to this many nodes are applied with a boolean mask per node, which is faster than row index lists.
_MASKED_NODES = 63
# Cost of reading all bins of one row, relative to reading one row of a single bin.
ROW_COST = 64


class SparseRows(NamedTuple):
    lengths: np.ndarray
    indexes: np.ndarray
    xs: np.ndarray

    @classmethod
    def of(cls, indexes: pa.ListArray, xs: pa.ListArray) -> SparseRows:
        return cls(
            *(
                array.to_numpy()
                for array in (indexes.value_lengths(), indexes.flatten(), xs.flatten())
            )
        )

    @property
    def owners(self) -> np.ndarray:
        """The row index of each stored value."""
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)

    def runs(self, max_rows: int) -> Iterator[SparseRows]:
        """Yield consecutive batches of at most ``max_rows`` rows. Empty input yields one empty batch."""
        offsets = np.append(0, self.lengths.cumsum())
        for start in range(0, max(1, len(self.lengths)), max_rows):
            batch = slice(
                offsets[start], offsets[min(start + max_rows, len(self.lengths))]
            )
            yield SparseRows(
                self.lengths[start : start + max_rows],
                self.indexes[batch],
                self.xs[batch],
            )


class BinEdges:
    """Histogram bins sorted by feature and threshold. Each spans from its threshold up to the feature's next one."""

    def __init__(self, table: pa.Table) -> None:
        self._keys = np.sort(
            _encode_sort_keys(
                table["feature_no"].to_numpy(), table["threshold"].to_numpy()
            )
        )
        self.features, self.thresholds = (
            self._keys.real.astype(np.int32),
            self._keys.imag.copy(),
        )

    def bins_of(self, rows: SparseRows) -> np.ndarray:
        """Return the bin index of each stored value. ``rows`` must come from the data the edges were fitted on."""
        bins = np.empty(len(rows.xs), np.min_scalar_type(len(self._keys)))
        for start in range(0, len(bins), _VALUES_AT_ONCE):
            chunk = slice(start, start + _VALUES_AT_ONCE)
            bins[chunk] = (
                np.searchsorted(
                    self._keys,
                    _encode_sort_keys(rows.indexes[chunk], rows.xs[chunk]),
                    side="right",
                )
                - 1
            )
        return bins


class Split(NamedTuple):
    """A node split. Stored values below ``bin`` go left; ``apart`` is the bin range sent opposite to missing values."""

    bin: int
    missing_left: bool
    apart: tuple[int, int]
    gain: float
    left_sums: np.ndarray


@dataclass
class Node:
    sums: np.ndarray
    split: Split | None = None


# Nodes keyed by number, in ascending order. The root is 1, and the children of n are 2n and 2n + 1.
Tree = dict[int, Node]


@dataclass(frozen=True)
class TreeBuilder:
    cuts: BinEdges
    total_weight: float
    max_depth: int
    min_leaf: float
    learning_rate: float

    @cached_property
    def grain(self) -> float:
        """The quantization step: the smallest power of two that keeps every sum exact in double precision."""
        return 2.0 ** (math.ceil(self.total_weight).bit_length() - 52)

    def grow(
        self, compute_histograms: Callable[[Tree, Sequence[int]], Iterator[np.ndarray]]
    ) -> Tree:
        """Grow a tree level-wise. ``compute_histograms`` yields each requested node's per-bin sums, with totals last.

        Uses histogram subtraction: only the smaller child is requested, and its sibling is derived from the parent.
        """
        (root_hist,) = compute_histograms({}, [1])
        tree = {1: Node(root_hist[:, -1].copy())}
        level = {
            1: (
                np.arange(root_hist.shape[1] - 1),
                root_hist[:, :-1],
                find_run_boundaries(self.cuts.features),
            )
        }
        while level:
            smaller_children = []
            for number, candidates in level.items():
                node, children = tree[number], (2 * number, 2 * number + 1)
                if self._may_split(tree, number) and (
                    split := self._best_split(node.sums, *candidates)
                ):
                    node.split = split
                    tree |= zip(
                        children,
                        (Node(split.left_sums), Node(node.sums - split.left_sums)),
                        strict=True,
                    )
                    if any(self._may_split(tree, child) for child in children):
                        smaller_children.append(
                            min(children, key=lambda child: tree[child].sums[0])
                        )
            parents, level = level, {}
            for number, hist in zip(
                smaller_children,
                compute_histograms(tree, smaller_children),
                strict=True,
            ):
                bins, parent_sums, bounds = parents.pop(number // 2)
                child_sums = hist.take(bins, axis=1)
                for child, sums in (
                    (number, child_sums),
                    (number ^ 1, parent_sums - child_sums),
                ):
                    if self._may_split(tree, child):
                        level[child] = self._usable(bins, sums, bounds)
        return dict(sorted(tree.items()))

    def leaf_value(self, node: Node) -> float:
        g, h = node.sums[1:] * self.grain
        return -self.learning_rate * g / (h + L2_REGULARIZATION)

    def records(self, tree: Tree) -> Iterator[dict]:
        """Yield one record per node. Numbers overflow 64 bits past depth 62, so ``place`` adds a sequential index."""
        positions = {number: position for position, number in enumerate(tree)}
        for number, node in tree.items():
            g, h = node.sums[1:] * self.grain
            row = {
                "place": positions[number],
                "node": number if number < 2**63 else None,
                "units": node.sums[0],
            }
            if split := node.split:
                row |= {
                    "feature_no": self.cuts.features[split.bin],
                    "threshold": self.cuts.thresholds[split.bin],
                }
                row |= {
                    "missing_left": split.missing_left,
                    "gain": split.gain,
                    "left_place": positions[2 * number],
                }
            yield row | {
                "g": g,
                "h": h,
                "leaf_value": None if split else self.leaf_value(node),
            }

    def _may_split(self, tree: Tree, number: int) -> bool:
        return (
            number.bit_length() <= self.max_depth
            and tree[number].sums[2] * self.grain >= 2 * self.min_leaf
        )

    def _usable(
        self, bins: np.ndarray, sums: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Prune bins that cannot split this subtree, and return the remaining bins, sums and feature boundaries.

        One child gets only rows where the feature is present, so their Hessian sum must reach ``min_leaf``. Pruning
        is skipped when few bins are unusable, because evaluating them is cheaper than filtering them out.
        """
        meets_min_weight = (
            np.add.reduceat(sums[2], bounds[:-1]) >= self.min_leaf / self.grain
        )
        is_usable = meets_min_weight.repeat(bounds[1:] - bounds[:-1]) & (sums[0] > 0)
        if np.count_nonzero(is_usable) > 0.85 * len(bins):
            return bins, sums, bounds
        bins = bins.take(usable_idx := is_usable.nonzero()[0])
        return (
            bins,
            sums.take(usable_idx, axis=1),
            find_run_boundaries(self.cuts.features.take(bins)),
        )

    def _best_split(
        self, total: np.ndarray, bins: np.ndarray, sums: np.ndarray, bounds: np.ndarray
    ) -> Split | None:
        """Find the best bin and default direction. Ties prefer sending missing values right, then the lowest bin."""
        if not len(bins):
            return None
        prefix_sums = np.zeros((2, len(bins) + 1), np.int64)
        widths = bounds[1:] - bounds[:-1]
        sums[1:].cumsum(axis=1, out=prefix_sums[:, 1:])

        # The non-default child (no missing values) gets the feature's bins below the candidate, or those from it on.
        nondefault_sums = np.empty((2, 2, len(bins)))
        boundary_sums = prefix_sums.take(bounds, axis=1)
        nondefault_sums[:, 0] = prefix_sums[:, :-1] - boundary_sums[:, :-1].repeat(
            widths, axis=1
        )
        nondefault_sums[:, 1] = (
            boundary_sums[:, 1:].repeat(widths, axis=1) - prefix_sums[:, :-1]
        )
        (g, h), (g_nondefault, h_nondefault), l2 = (
            total[1:].astype(float),
            nondefault_sums,
            L2_REGULARIZATION / self.grain,
        )
        g_default = g - g_nondefault
        h_default = h - h_nondefault
        meets_min_weight = (
            np.minimum(h_nondefault, h_default) >= self.min_leaf / self.grain
        )
        for g_child, h_child in ((g_nondefault, h_nondefault), (g_default, h_default)):
            g_child *= g_child
            h_child += l2
            g_child /= h_child
        scores = np.add(g_nondefault, g_default, out=g_nondefault)
        scores *= meets_min_weight & (sums[0] > 0)

        missing_left, best = divmod(int(scores.argmax()), len(bins))
        if (gain := (scores[missing_left, best] - g * g / (h + l2)) * self.grain) <= 0:
            return None
        start, end = bounds[bounds.searchsorted(best, side="right") - 1 :][:2]
        left_sums = (
            total - sums[:, best:end].sum(axis=1)
            if missing_left
            else sums[:, start:best].sum(axis=1)
        )
        nondefault_range = (
            (bins[best], bins[end - 1] + 1)
            if missing_left
            else (bins[start], bins[best])
        )
        return Split(
            int(bins[best]), bool(missing_left), nondefault_range, gain, left_sums
        )


class BinnedRows:
    """Bin indexes of sparse rows in row-major order, stored in the smallest dtype that fits."""

    def __init__(self, lengths: np.ndarray, bins: np.ndarray) -> None:
        self.lengths = lengths
        self.bins = bins
        self._ends = np.cumsum(lengths)

    def parts(self, rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the given rows in chunks, each as a slice into ``rows``, the row lengths and the bin indexes."""
        lengths = self.lengths.take(rows)
        ends = lengths.cumsum()
        offsets = self._ends.take(rows) - ends
        for chunk in _chunk_slices(ends):
            positions = offsets[chunk].repeat(lengths[chunk])
            positions += np.arange(
                ends[chunk.stop - 1] - len(positions), ends[chunk.stop - 1]
            )
            yield chunk, lengths[chunk], self.bins.take(positions).astype(np.intp)

    def have_any(self, rows: np.ndarray, first: int, end: int) -> np.ndarray:
        """Return a boolean mask of the given rows that have a bin in ``[first, end)``."""
        found = np.zeros(len(rows), bool)
        for chunk, lengths, bins in self.parts(rows):
            found[chunk][
                lengths.cumsum().searchsorted(
                    ((bins >= first) & (bins < end)).nonzero()[0], "right"
                )
            ] = True
        return found


class TrainingBlock:
    """Binned, labelled rows indexed by row and by bin, with their ``margins`` from the trees fitted so far.

    Disabling ``by_row`` halves memory use, at the cost of one full scan for each batch of requested nodes.
    """

    def __init__(
        self,
        edges: BinEdges,
        rows: SparseRows,
        labels: np.ndarray,
        weights: np.ndarray,
        by_row: bool = True,
    ) -> None:
        bins = edges.bins_of(rows)
        self._by_row = BinnedRows(rows.lengths, bins) if by_row else None
        row_ids = np.arange(len(labels), dtype=np.min_scalar_type(len(labels))).repeat(
            rows.lengths
        )
        self._by_bin = row_ids.take(np.argsort(bins, kind="stable"))
        self._bin_starts = np.append(
            0, np.bincount(bins, minlength=len(edges.features))
        ).cumsum(dtype=np.int32)
        self._labels = labels
        self._weights = weights
        self.margins = np.zeros(len(labels))
        self._members: dict[int, np.ndarray] = {}
        self._terms: np.ndarray | None = None

    def histograms(
        self, builder: TreeBuilder, tree: Tree, node_numbers: Sequence[int]
    ) -> Iterator[np.ndarray]:
        if self._terms is None:
            # Pack each row's gradient and Hessian into a complex number to gather and sum both in one operation.
            probs = sigmoid(self.margins)
            scales = self._weights / builder.grain
            self._terms = _encode_sort_keys(
                np.rint(scales * (probs - self._labels)),
                np.rint(scales * probs * (1 - probs)),
            )
        if self._by_row is None and 1 not in node_numbers:
            yield from self._sum_by_bin(
                [self._rows_at(tree, number) for number in node_numbers]
            )
            return
        for number in node_numbers:
            rows = self._rows_at(tree, number)
            grad_hess = self._terms.take(rows)
            sums = np.zeros((3, len(self._bin_starts)), np.int64)
            totals = np.zeros(len(self._bin_starts), complex)
            if number == 1:
                sums[0, :-1] = np.diff(self._bin_starts)
                self._sum_all_rows(np.flatnonzero(sums[0]), totals)
            else:
                for chunk, lengths, bins in self._by_row.parts(rows):
                    np.add.at(sums[0], bins, 1)
                    np.add.at(totals, bins, grad_hess[chunk].repeat(lengths))
            sums[0, -1], totals[-1] = len(rows), grad_hess.sum()
            sums[1], sums[2] = totals.real, totals.imag
            yield sums

    def add(self, builder: TreeBuilder, tree: Tree) -> None:
        """Add a fitted tree's leaf values to the margins."""
        leaf_values = {
            number: builder.leaf_value(node)
            for number, node in tree.items()
            if not node.split
        }
        if len(tree) <= _MASKED_NODES:
            self.margins += np.take(list(leaf_values.values()), self._leaf_places(tree))
        else:
            for number, value in leaf_values.items():
                self.margins[self._rows_at(tree, number)] += value
        self._members, self._terms = {}, None

    def _sum_all_rows(self, nonempty_bins: np.ndarray, totals: np.ndarray) -> None:
        """Sum gradients and Hessians per bin into ``totals``. A bin's rows are contiguous, avoiding a scatter-add."""
        starts = self._bin_starts.take(nonempty_bins)
        ends = self._bin_starts.take(nonempty_bins + 1)
        for chunk in _chunk_slices(ends):
            grad_hess = self._terms.take(
                self._by_bin[starts[chunk.start] : ends[chunk.stop - 1]]
            )
            totals[nonempty_bins[chunk]] = np.add.reduceat(
                grad_hess, starts[chunk] - starts[chunk.start]
            )

    def _sum_by_bin(self, node_rows: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the histograms of several nodes in one scan. Their row sets must be disjoint."""
        width = len(self._bin_starts)
        row_to_node = np.zeros(len(self.margins), np.min_scalar_type(len(node_rows)))
        counts = np.zeros((len(node_rows), width), np.int64)
        totals = np.zeros((len(node_rows), width), complex)
        for i, rows in enumerate(node_rows):
            row_to_node[rows], counts[i, -1], totals[i, -1] = (
                i + 1,
                len(rows),
                self._terms.take(rows).sum(),
            )
        is_selected = row_to_node > 0
        offsets = (row_to_node.astype(np.intp) - 1) * width
        for chunk in _chunk_slices(self._bin_starts[1:]):
            bounds = self._bin_starts[chunk.start : chunk.stop + 1]
            row_ids = self._by_bin[bounds[0] : bounds[-1]].astype(np.intp)
            selected_idx = is_selected.take(row_ids).nonzero()[0]
            rows = row_ids.take(selected_idx)
            bin_sizes = np.diff(selected_idx.searchsorted(bounds - bounds[0]))
            flat_idx = offsets.take(rows) + np.arange(chunk.start, chunk.stop).repeat(
                bin_sizes
            )
            np.add.at(counts.ravel(), flat_idx, 1)
            np.add.at(totals.ravel(), flat_idx, self._terms.take(rows))
        return np.stack(
            [counts, totals.real.astype(np.int64), totals.imag.astype(np.int64)], axis=1
        )

    def _leaf_places(self, tree: Tree) -> np.ndarray:
        """Return the leaf index of each row. Only suitable for small trees."""
        node_masks = {1: np.ones(len(self.margins), bool)}
        leaf_idx = np.zeros(len(self.margins), np.uint8)
        for number, node in tree.items():
            if node.split:
                left_mask = node_masks[number] & self._goes_left(node.split)
                node_masks |= {
                    2 * number: left_mask,
                    2 * number + 1: node_masks.pop(number) ^ left_mask,
                }
        for i, number in enumerate(sorted(node_masks)):
            leaf_idx += node_masks[number].view(np.uint8) * i
        return leaf_idx

    def _goes_left(self, split: Split) -> np.ndarray:
        goes_left = np.full(len(self.margins), split.missing_left)
        nondefault_rows = self._by_bin[
            self._bin_starts[split.apart[0]] : self._bin_starts[split.apart[1]]
        ]
        goes_left[nondefault_rows.astype(np.intp)] = not split.missing_left
        return goes_left

    def _rows_at(self, tree: Tree, number: int) -> np.ndarray:
        if number == 1:
            return np.arange(len(self.margins))
        if number not in self._members:
            rows = self._rows_at(tree, number // 2)
            split = tree[number // 2].split
            num_nondefault = (
                self._bin_starts[split.apart[1]] - self._bin_starts[split.apart[0]]
            )
            if self._by_row is not None and ROW_COST * len(rows) < num_nondefault:
                is_left = (
                    self._by_row.have_any(rows, *split.apart) != split.missing_left
                )
            else:
                is_left = self._goes_left(split).take(rows)
            self._members |= {
                number & ~1: rows.compress(is_left),
                number | 1: rows.compress(~is_left),
            }
        return self._members[number]


class Columns:
    """Sparse rows in column-major order, built once and shared across forests. NaN is treated as missing."""

    def __init__(self, rows: SparseRows) -> None:
        self.count = len(rows.lengths)
        row_ids = rows.owners
        is_valid = ~np.isnan(rows.xs)
        # Deduplicate repeated features within a row, keeping the last value.
        is_valid[:-1] &= (rows.indexes[1:] != rows.indexes[:-1]) | (
            row_ids[1:] != row_ids[:-1]
        )
        features = rows.indexes.take(valid_idx := is_valid.nonzero()[0])
        order = valid_idx.take(
            features.astype(np.min_scalar_type(features.max(initial=0))).argsort(
                kind="stable"
            )
        )
        self.features = rows.indexes.take(order)
        self.xs = rows.xs.take(order)
        self.owners = row_ids.take(order)
        self.words, self.bits = self.owners >> 6, np.uint64(1) << (
            self.owners & 63
        ).astype(np.uint64)

    def dense(self, features: np.ndarray) -> np.ndarray:
        """Return a dense feature-by-row matrix. ``features`` must be sorted in ascending order."""
        dense = np.full((len(features), self.count), np.nan)
        idx = np.isin(self.features, features).nonzero()[0]
        dense[features.searchsorted(self.features.take(idx)), self.owners.take(idx)] = (
            self.xs.take(idx)
        )
        return dense


class Forest:
    """A tree ensemble stored as flat arrays. Row sets are bitmasks, so a split is applied to 64 rows at a time."""

    def __init__(self, nodes: pa.Table) -> None:
        nodes = nodes.sort_by([("tree", "ascending"), ("place", "ascending")])

        def get_column(name: str, fill_value: object) -> np.ndarray:
            return nodes[name].fill_null(fill_value).to_numpy()

        positions = get_column("place", 0)
        left_idx = get_column("left_place", 0)
        self._roots = np.flatnonzero(positions == 0)
        internal = np.flatnonzero(left_idx)
        splits = (
            get_column("feature_no", 0)[internal],
            get_column("threshold", 0.0)[internal],
            get_column("missing_left", True)[internal],
        )
        self._tests = _SplitConditions(*splits)
        cond_ids = np.zeros(len(nodes), np.int32)
        values = get_column("leaf_value", 0.0)
        cond_ids[internal] = self._tests.numbers
        group_ids = (
            self._roots // _NODES_AT_ONCE
            + np.arange(len(self._roots)) // _TREES_AT_ONCE
        )
        bounds = np.append(self._roots, len(nodes))[
            find_run_boundaries(group_ids)
        ].tolist()
        self._groves = [
            _TreeGroup(positions[a:b], left_idx[a:b], cond_ids[a:b], values[a:b])
            for a, b in pairwise(bounds)
        ]

    def margins(self, rows: SparseRows, trees: int | None = None) -> np.ndarray:
        """Sum each row's leaf values over the first ``trees`` trees. The result is independent of the other rows."""
        return np.concatenate(
            [
                self.staged_margins(batch, [trees])[0]
                for batch in iter_column_batches(rows, [self])
            ]
        )

    def staged_margins(
        self, columns: Columns, tree_counts: Sequence[int | None]
    ) -> np.ndarray:
        """Compute the margins for each of ``tree_counts`` in a single pass over the trees."""
        margins = np.zeros((len(tree_counts), columns.count))
        num_trees = max(len(self._roots[:n]) for n in tree_counts)
        if not num_trees or not columns.count:
            return margins
        cond_masks = self._tests.passing_rows(columns)
        group_iter = iter(self._groves)
        codes = []
        while sum(map(len, codes)) < num_trees:
            codes.append(next(group_iter).leaves(cond_masks))
        groups = self._groves[: len(codes)]
        codes = np.concatenate(codes)[:num_trees, : columns.count]
        values = np.concatenate([g.values for g in groups])
        sizes = np.concatenate([g.sizes for g in groups])
        offsets = (sizes.cumsum() - sizes)[:num_trees]
        for start in range(
            0, columns.count, step := max(1, _VALUES_AT_ONCE // num_trees)
        ):
            leaf_values = values.take(
                np.add(codes[:, start : start + step].T, offsets, order="C")
            )
            for stage_margins, count in zip(margins, tree_counts, strict=True):
                leaf_values[:, :count].sum(
                    axis=1, out=stage_margins[start : start + step]
                )
        return margins

    @property
    def rows_at_once(self) -> int:
        """The batch size that keeps the bitmasks and leaf codes within a few tens of megabytes."""
        num_masks = max(
            [
                len(self._tests.keys),
                16 * len(self._roots),
                *(group.masks for group in self._groves),
                1,
            ]
        )
        return 64 * max(1, _MAX_CELLS_PER_BATCH // num_masks)


class _SplitConditions:
    """Deduplicated split conditions. Matching rows go right, and ``numbers`` maps each split to its condition.

    ``keys`` holds the sorted (feature, threshold) pairs. Each feature starts with a ``-inf`` sentinel for lower values.
    """

    def __init__(
        self, features: np.ndarray, thresholds: np.ndarray, missing_left: np.ndarray
    ) -> None:
        self._features = np.unique(features)
        split_keys = _encode_sort_keys(features, thresholds)
        self.keys = np.union1d(
            split_keys,
            _encode_sort_keys(self._features, np.full(len(self._features), -np.inf)),
        )
        self._bounds, self._thresholds = (
            find_run_boundaries(self.keys.real),
            self.keys.imag.copy(),
        )
        distinct, self.numbers = np.unique(
            2 * self.keys.searchsorted(split_keys) + missing_left, return_inverse=True
        )
        self._own, missing_left = np.divmod(distinct, 2)
        self._other = self._bounds[
            self._bounds.searchsorted(self._own, side="right") - 1 + missing_left
        ]
        self._flips = np.where(missing_left, np.uint64(0), ~np.uint64(0))[:, None]

    def passing_rows(self, columns: Columns) -> np.ndarray:
        """Return a row bitmask per condition. XORing two prefix masks gives the rows with values between their keys."""
        num_words = -(-columns.count // 64)
        prefix_masks = np.zeros((len(self.keys) + 1, num_words), np.uint64)
        key_idx = np.zeros(len(columns.xs), np.intp)
        starts, ends = (
            columns.features.searchsorted(self._features, side).tolist()
            for side in ("left", "right")
        )
        for start, end, (first, last) in zip(
            starts, ends, pairwise(self._bounds.tolist()), strict=True
        ):
            if start < end:
                key_idx[start:end] = (
                    self._thresholds[first:last].searchsorted(
                        columns.xs[start:end], "right"
                    )
                    + first
                )
        # Features that no condition uses go into the first mask, which cancels out in the XOR.
        np.add.at(
            prefix_masks.ravel(), key_idx * num_words + columns.words, columns.bits
        )
        np.bitwise_xor.accumulate(prefix_masks, out=prefix_masks)
        cond_masks = prefix_masks.take(self._own, axis=0)
        cond_masks ^= prefix_masks.take(self._other, axis=0)
        cond_masks ^= self._flips
        return cond_masks


class _TreeGroup:
    """Trees scored together. ``values`` holds each tree's leaf values by leaf code, and ``sizes`` their lengths.

    With leaves ordered left to right, a split's mask holds the rows whose leaf is in or after its right subtree. A
    leaf's code is the Gray code of its rank. Adjacent codes differ by one bit, so each mask toggles exactly one bit.
    """

    def __init__(
        self,
        positions: np.ndarray,
        left_idx: np.ndarray,
        cond_ids: np.ndarray,
        values: np.ndarray,
    ) -> None:
        is_internal = left_idx > 0
        tree_ids = np.cumsum(positions == 0) - 1
        roots = np.flatnonzero(positions == 0)
        left_idx = np.arange(len(positions)) - positions + left_idx
        levels = []
        level = roots
        while len(level := level[is_internal[level]]):
            levels.append(level)
            level = np.concatenate([left_idx[level], left_idx[level] + 1])
        num_leaves = np.ones(len(positions), np.intp)
        for level in reversed(levels):
            num_leaves[level] = (
                num_leaves[left_idx[level]] + num_leaves[left_idx[level] + 1]
            )

        # Mask 0 is empty and mask 1 has all rows. A node's rows are its include mask minus its exclude mask.
        ranks = np.zeros_like(num_leaves)
        include = np.ones_like(num_leaves)
        exclude = np.zeros_like(num_leaves)
        self._levels, num_masks = [], 2
        for level in levels:
            left, mask_ids = left_idx[level], np.arange(
                num_masks, num_masks := num_masks + len(level)
            )
            self._levels.append(
                (
                    slice(mask_ids[0], num_masks),
                    include[level],
                    exclude[level],
                    cond_ids[level],
                )
            )
            ranks[left], ranks[left + 1] = ranks[level], ranks[level] + num_leaves[left]
            include[left], exclude[left], include[left + 1], exclude[left + 1] = (
                include[level],
                mask_ids,
                mask_ids,
                exclude[level],
            )

        internal = np.concatenate([roots[:0], *levels])
        by_rank = np.zeros((len(roots), num_leaves.max()), np.int32)
        by_rank[tree_ids[internal], ranks[left_idx[internal] + 1]] = np.arange(
            2, num_masks
        )
        self._flipping = [
            by_rank[:, 2**bit :: 2 ** (bit + 1)]
            for bit in range(int(num_leaves.max() - 1).bit_length())
        ]
        self.masks = num_masks
        self.sizes = np.intp(1) << np.frexp(num_leaves[roots] - 1)[1]
        self.values, offsets = (
            np.zeros(self.sizes.sum()),
            self.sizes.cumsum() - self.sizes,
        )
        self.values[(offsets[tree_ids] + (ranks ^ ranks >> 1))[~is_internal]] = values[
            ~is_internal
        ]

    def leaves(self, cond_masks: np.ndarray) -> np.ndarray:
        """Return the leaf code for each tree and row."""
        masks = np.empty((self.masks, cond_masks.shape[1]), np.uint64)
        masks[0], masks[1] = 0, ~np.uint64(0)
        for level_slice, include, exclude, cond_ids in self._levels:
            goes_right = cond_masks.take(cond_ids, axis=0)
            goes_right &= masks.take(include, axis=0)
            np.bitwise_or(
                goes_right, masks.take(exclude, axis=0), out=masks[level_slice]
            )
        codes = np.zeros(
            (len(self.sizes), 64 * cond_masks.shape[1]),
            np.min_scalar_type(self.sizes.max() - 1),
        )
        for mask_ids in reversed(self._flipping):
            bits = np.bitwise_xor.reduce(masks.take(mask_ids, axis=0), axis=1).astype(
                "<u8", copy=False
            )
            codes += codes
            codes += np.unpackbits(bits.view(np.uint8), axis=1, bitorder="little")
        return codes


def iter_column_batches(
    rows: SparseRows, forests: Sequence[Forest]
) -> Iterator[Columns]:
    """Split the rows into column-major batches small enough for every forest. Always yields at least one batch."""
    max_rows = min(
        _SCORED_ROWS, max(1, _SCORED_VALUES * len(rows.lengths) // max(1, len(rows.xs)))
    )
    return map(
        Columns,
        rows.runs(min([max_rows, *(forest.rows_at_once for forest in forests)])),
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-margins, 700)))


def compute_log_losses(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, np.where(labels == 1, -margins, margins))


def find_run_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def _chunk_slices(ends: np.ndarray) -> list[slice]:
    """Group lists, given by their end offsets, into chunks of about ``_VALUES_AT_ONCE`` values."""
    if len(ends) and ends[-1] <= _VALUES_AT_ONCE:
        return [slice(0, len(ends))]
    return [
        slice(*bounds)
        for bounds in pairwise(find_run_boundaries(ends // _VALUES_AT_ONCE).tolist())
    ]


def _encode_sort_keys(features: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Pack (feature, value) pairs into complex numbers, which sort by real part and then by imaginary part."""
    return (
        np.column_stack([features, values])
        .astype(np.float64, copy=False)
        .view(np.complex128)
        .ravel()
    )
