"""Explain boosted-tree predictions with exact Shapley values (Lundberg, Erion and Lee, 2018).

A *player* is a feature or a feature group, such as a station. When a player is absent from a coalition, a unit follows
both branches of its splits, weighted by the fraction of training units in each. The probability of reaching a leaf is
then a product with one factor per player, and the Shapley values of a product are integrals of polynomials (Owen,
1972). Gauss-Legendre quadrature evaluates these exactly with a few points, so each tree needs one top-down and one
bottom-up pass regardless of the number of coalitions. Units with the same decision at every split share those passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    avg,
    col,
    count_if,
    explode,
    get,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

from faultsieve.functions.arrays import nested_literal
from faultsieve.functions.vectors import get_feature_arrays
from faultsieve.operators.boosting import BoostedModel, collect_nodes
from faultsieve.operators.learners import predict
from faultsieve.operators.trees import Columns, SparseRows, find_run_boundaries

# Array size limit per batch: nodes x quadrature points x units.
_TERMS_PER_BATCH = 2**15
# Array size limit per batch: features (or one tree's splits) x units.
_CELLS_PER_BATCH = 2**22


def explain_predictions(
    model: BoostedModel, units: DataFrame, players: Sequence[str]
) -> DataFrame:
    """Score the units and attribute each score to the players. ``players`` lists each feature's player, in order.

    ``contributions`` maps each player used in a split to its log-odds contribution. The contributions plus
    ``baseline``, the mean log odds of the training units, sum to the log odds of ``score``. ``cause`` is the player
    with the largest contribution (ties broken by name), or null if no contribution is positive. Requires no shuffle
    and supports streaming DataFrames.
    """
    explainer = _EnsembleExplainer(collect_nodes(model.nodes()), players)
    explainer_bc = units.sparkSession.sparkContext.broadcast(explainer)

    @arrow_udf("array<double>")
    def shapley_values(indexes: pa.Array, xs: pa.Array) -> pa.Array:
        values = explainer_bc.value.shapley_values(SparseRows.of(indexes, xs))
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
        )

    names = nested_literal(explainer.names, "array<string>")
    values = col("contributions")
    cause = when(
        array_max(values) > 0,
        get(names, array_position(values, array_max(values)).cast("int") - 1),
    )
    scored_df = predict(
        model,
        units.withColumn("contributions", shapley_values(*get_feature_arrays(units))),
    )
    return scored_df.withColumns(
        {
            "baseline": lit(explainer.baseline),
            "cause": cause,
            "contributions": map_from_arrays(names, values),
        }
    )


def summarize_alarms_by_cause(explained_df: DataFrame) -> DataFrame:
    """Aggregate explained, labelled units by ``player``, counting the ``alarms`` and ``true_alarms`` it caused.

    ``mean_effect`` is the mean absolute contribution. ``mean_if_failed`` and ``mean_if_passed`` are signed means, null
    when the class has no units. ``precision`` is null when there are no alarms.
    """
    exploded_df = explained_df.select(
        "response",
        "prediction",
        "cause",
        explode("contributions").alias("player", "adds"),
    )
    is_alarm = (col("prediction") == 1) & (col("cause") == col("player"))
    is_failed = col("response") == 1
    return exploded_df.groupBy("player").agg(
        count_if(is_alarm).alias("alarms"),
        count_if(is_alarm & is_failed).alias("true_alarms"),
        try_divide(count_if(is_alarm & is_failed), count_if(is_alarm)).alias(
            "precision"
        ),
        avg(F.abs("adds")).alias("mean_effect"),
        avg(when(is_failed, col("adds"))).alias("mean_if_failed"),
        avg(when(~is_failed, col("adds"))).alias("mean_if_passed"),
    )


class _EnsembleExplainer:
    """Sums Shapley values over all trees. ``names`` is the sorted list of players used in any split."""

    def __init__(self, nodes: pa.Table, players: Sequence[str]) -> None:
        nodes, players = nodes.sort_by(
            [("tree", "ascending"), ("place", "ascending")]
        ), np.array(players, object)
        tree_offsets = find_run_boundaries(nodes["tree"].to_numpy()).tolist()
        self._trees = [
            _TreeExplainer(nodes[start:end], players)
            for start, end in pairwise(tree_offsets)
        ]
        self._features = np.unique(nodes["feature_no"].drop_null().to_numpy())
        self.names = sorted(set(players[self._features]))
        self.baseline = float(sum(tree.baseline for tree in self._trees))
        self._places = [
            [self.names.index(name) for name in tree.names] for tree in self._trees
        ]

    def shapley_values(self, rows: SparseRows) -> np.ndarray:
        """Return Shapley values with one row per unit and one column per player in ``names``."""
        cells_per_unit = max(
            1, len(self._features), *(len(tree.features) for tree in self._trees)
        )
        return np.concatenate(
            [
                self._summed(Columns(batch)).T
                for batch in rows.runs(max(1, _CELLS_PER_BATCH // cells_per_unit))
            ]
        )

    def _summed(self, columns: Columns) -> np.ndarray:
        dense = columns.dense(self._features)
        values = np.zeros((len(self.names), columns.count))
        for tree, player_ids in zip(self._trees, self._places, strict=True):
            if player_ids and columns.count:
                pattern_values, pattern_ids = tree.shapley_values(
                    dense[self._features.searchsorted(tree.features)]
                )
                for player_id, player_values in zip(
                    player_ids, pattern_values, strict=True
                ):
                    values[player_id] += player_values.take(pattern_ids)
        return values


class _TreeExplainer:
    """Computes Shapley values for one tree. Each node represents its incoming edge, owned by the parent split's player.

    ``_earlier`` is the nearest ancestor edge with the same player, or the root. ``_shares`` is the cumulative product
    of the training-unit fractions along that player's edges. ``features`` holds the feature of each split.
    """

    def __init__(self, nodes: pa.Table, players: np.ndarray) -> None:
        def get_column(name: str, fill_value: object) -> np.ndarray:
            return nodes[name].fill_null(fill_value).to_numpy()

        self._left = get_column("left_place", 0)
        self._values = get_column("leaf_value", 0.0)
        cover = get_column("units", 0)
        internal = np.flatnonzero(self._left)
        self._splits = np.cumsum(self._left > 0) - 1
        self.features = get_column("feature_no", 0)[internal]
        self._thresholds = get_column("threshold", 0.0)[internal, None]
        self._missing_right = ~get_column("missing_left", True)[internal, None]
        names, split_players = np.unique(players[self.features], return_inverse=True)
        self.names = names.tolist()
        self._parents = np.arange(len(nodes))
        edge_players = np.full(len(nodes), -1)
        for children in (self._left[internal], self._left[internal] + 1):
            self._parents[children], edge_players[children] = internal, split_players
        self._by_player = np.argsort(edge_players, kind="stable")[1:]
        self._player_starts = np.searchsorted(
            edge_players[self._by_player], np.arange(len(names))
        )

        self._earlier = self._parents.copy()
        while (
            unresolved := (edge_players[self._earlier] != edge_players)
            & (edge_players[self._earlier] >= 0)
        ).any():
            self._earlier[unresolved] = self._parents[self._earlier[unresolved]]

        self._levels, level = [], np.zeros(1, int)
        self._shares = np.ones(len(nodes))
        reach_probs = np.ones(len(nodes))
        num_path_players = np.zeros(len(nodes), int)
        while len(left_children := self._left[level[self._left[level] > 0]]):
            self._levels.append(
                level := np.concatenate([left_children, left_children + 1])
            )
            parents = self._parents[level]
            prev_edges = self._earlier[level]
            self._shares[level] = (
                self._shares[prev_edges] * cover[level] / cover[parents]
            )
            reach_probs[level] = reach_probs[parents] * cover[level] / cover[parents]
            num_path_players[level] = num_path_players[parents] + (
                edge_players[prev_edges] < 0
            )
        self.baseline = float(reach_probs @ self._values)

        # With n players on a path the integrand has degree n - 1, so n / 2 quadrature points integrate it exactly.
        points, weights = np.polynomial.legendre.leggauss(
            (num_path_players.max(initial=1) + 1) // 2
        )
        self._points = (points[:, None] + 1) / 2
        self._weights = weights[:, None] / 2

    def shapley_values(self, xs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return Shapley values by player and distinct decision pattern, along with each unit's pattern ID.

        ``xs`` holds the feature values and has shape (splits, units).
        """
        decisions = (xs >= self._thresholds) | (np.isnan(xs) & self._missing_right)
        pattern_ids = np.zeros(xs.shape[1], np.int64)
        for start in range(0, len(decisions), 32):
            for decision in decisions[start : start + 32]:
                pattern_ids += pattern_ids + decision
            _, unique_idx, pattern_ids = np.unique(
                pattern_ids, return_index=True, return_inverse=True
            )
        batch_size = max(1, _TERMS_PER_BATCH // (len(self._values) * len(self._points)))
        batches = (
            decisions.take(unique_idx[start : start + batch_size], axis=1)
            for start in range(0, len(unique_idx), batch_size)
        )
        contributions = (
            self._edge_credits(batch)[self._by_player] for batch in batches
        )
        return (
            np.hstack(
                [
                    np.add.reduceat(edge_values, self._player_starts)
                    for edge_values in contributions
                ]
            ),
            pattern_ids,
        )

    def _edge_credits(self, decisions: np.ndarray) -> np.ndarray:
        """Return each edge's contribution to its player, with shape (nodes, units).

        For the leaves below it, an edge supersedes the same player's previous edge.
        """
        follows_edges = np.ones((len(self._values), decisions.shape[1]), bool)
        for level in self._levels:
            goes_right = decisions[
                self._splits[self._parents[level[: len(level) // 2]]]
            ]
            follows_edges[level] = follows_edges[self._earlier[level]] & np.concatenate(
                [~goes_right, goes_right]
            )

        # At quadrature point t, each player is in the coalition with probability t.
        deltas = (follows_edges - self._shares[:, None])[:, None]
        factors = self._shares[:, None, None] + deltas * self._points
        payoffs = factors / factors[self._earlier]
        for level in self._levels:
            payoffs[level] *= payoffs[self._parents[level]]
        payoffs *= self._values[:, None, None]
        for left_children, right_children in (
            np.split(level, 2) for level in reversed(self._levels)
        ):
            payoffs[self._parents[left_children]] = (
                payoffs[left_children] + payoffs[right_children]
            )
        slopes = deltas * self._weights / factors
        return np.einsum("npu,npu->nu", payoffs, slopes - slopes[self._earlier])
