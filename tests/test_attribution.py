"""Test score attributions against exact Shapley values computed over all coalitions."""

import math
from itertools import combinations

import numpy as np
import pytest

from faultsieve.operators import attribution
from faultsieve.operators.boosting import Booster
from faultsieve.plans import explanations
from faultsieve.sources.storage import create_local_dataframe
from tests.support import load
from tests.test_boosting import make_units_df, goes_left


@pytest.fixture(scope="module")
def fitted(spark):
    """Fit deep trees on six sensor features with interaction effects, so that paths split on a feature repeatedly."""
    rng = np.random.default_rng(5)
    matrix = np.where(
        rng.random((600, 6)) < 0.25, np.nan, rng.integers(-4, 8, (600, 6)) / 4
    )
    matrix[0] = np.nan
    labels = (
        (np.nansum(matrix[:, :4], axis=1) > 1.5)
        ^ np.isnan(matrix[:, 4])
        ^ (rng.random(600) < 0.1)
    )
    units_df = make_units_df(spark, matrix, labels.astype(int), np.ones(600))
    return (
        matrix,
        units_df,
        Booster(trees=4, max_depth=9, learning_rate=0.5).fit(units_df),
    )


def compute_exact_shapley_values(nodes, features, players):
    """Return the baseline (empty coalition value) and each player's Shapley value by enumerating all coalitions."""

    def compute_expected_value(tree, node_id, coalition):
        node = nodes[tree, node_id]
        if node.gain is None:
            return node.leaf_value
        if players[node.feature_no] in coalition:
            child_offset = int(
                not goes_left(
                    features[node.feature_no], node.threshold, node.missing_left
                )
            )
            return compute_expected_value(tree, 2 * node_id + child_offset, coalition)
        children = (2 * node_id, 2 * node_id + 1)
        return (
            sum(
                nodes[tree, child].units
                * compute_expected_value(tree, child, coalition)
                for child in children
            )
            / node.units
        )

    names = sorted({players[node.feature_no] for node in nodes.values() if node.gain})
    coalitions = [
        frozenset(members)
        for size in range(len(names) + 1)
        for members in combinations(names, size)
    ]
    coalition_values = {
        coalition: sum(
            compute_expected_value(tree, 1, coalition)
            for tree, node_id in nodes
            if node_id == 1
        )
        for coalition in coalitions
    }
    return coalition_values[frozenset()], {
        name: sum(
            (coalition_values[coalition | {name}] - coalition_values[coalition])
            / len(names)
            / math.comb(len(names) - 1, len(coalition))
            for coalition in coalitions
            if name not in coalition
        )
        for name in names
    }


def assert_contributions_sum_to_log_odds(attributions):
    for row in attributions:
        log_odds = math.log(row.score / (1 - row.score))
        assert row.baseline + sum(row.contributions.values()) == pytest.approx(
            log_odds, abs=1e-9
        )
        positive_contributors = sorted(
            (-value, name) for name, value in row.contributions.items() if value > 0
        )
        assert row.cause == (
            positive_contributors[0][1] if positive_contributors else None
        )


@pytest.mark.parametrize(
    ("players", "trees"), [("abcdef", 4), ("zzyxyz", 3), ("aaaaaa", 1)]
)
def test_contributions_match_exact_shapley_values(fitted, players, trees):
    matrix, units_df, model = fitted
    nodes = {
        (node.tree, node.node): node
        for node in model.table.collect()
        if node.tree < trees
    }
    attributions = sorted(
        attribution.explain_predictions(
            model.first_trees(trees), units_df, list(players)
        ).collect()
    )
    assert len(attributions) == len(matrix)
    assert_contributions_sum_to_log_odds(attributions)
    for row in attributions[::40]:
        baseline, shapley_values = compute_exact_shapley_values(
            nodes, matrix[row.id], players
        )
        assert (row.baseline, row.contributions) == (
            pytest.approx(baseline),
            pytest.approx(shapley_values, abs=1e-10),
        )


def test_contributions_are_independent_of_partitioning_and_batch_size(fitted, setting):
    _, units_df, model = fitted
    expected = sorted(
        attribution.explain_predictions(
            model, units_df.coalesce(1), list("abcdef")
        ).collect()
    )
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    actual = sorted(
        attribution.explain_predictions(
            model, units_df.repartition(5), list("abcdef")
        ).collect()
    )
    assert [row.contributions for row in actual] == [
        pytest.approx(row.contributions) for row in expected
    ]


def test_plan_has_no_shuffle_and_computes_shapley_values_once(fitted):
    _, units_df, model = fitted
    plan = (
        attribution.explain_predictions(model, units_df, list("abcdef"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan
    assert plan.count("shapley_values(") == 1


@pytest.mark.parametrize("kept", ["response = 0", "false"])
def test_trees_without_splits_produce_no_cause_or_contributions(fitted, kept):
    _, units_df, _ = fitted
    attributions = attribution.explain_predictions(
        Booster(trees=2).fit(units_df.filter(kept)), units_df, list("abcdef")
    ).collect()
    assert_contributions_sum_to_log_odds(attributions)
    assert {(row.cause, len(row.contributions)) for row in attributions} == {(None, 0)}


def test_alarm_is_attributed_only_to_its_cause(spark):
    rows = [
        (1, 1, "a", 3.0, 1.0),
        (0, 1, "a", 2.0, -1.0),
        (0, 0, "b", -2.0, 0.5),
        (0, 0, None, -3.0, -2.5),
    ]
    attributions_df = create_local_dataframe(
        spark, rows, "response int, prediction int, cause string, a double, b double"
    )
    summary_df = attribution.summarize_alarms_by_cause(
        attributions_df.selectExpr("*", "map('a', a, 'b', b) as contributions")
    )
    assert sorted(summary_df.collect()) == [
        ("a", 2, 1, 0.5, 2.5, 3.0, -1.0),
        ("b", 0, 0, None, 1.25, 1.0, -1.0),
    ]


@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
def test_explains_every_unit_in_sample_submission(spark, request, data):
    data_dir = request.getfixturevalue(data)
    attributions = explanations.explained_scores(spark, data_dir, trees=10).collect()
    assert sorted(row.id for row in attributions) == sorted(
        load(data_dir, "sample_submission")["id"].to_pylist()
    )
    assert_contributions_sum_to_log_odds(attributions)


def test_station_with_most_alarms_increases_log_odds_of_holdout_failures(
    spark, medium_data
):
    stations = explanations.alarms_by_station(spark, medium_data).collect()
    top_station = max(stations, key=lambda station: station.alarms)
    assert top_station.mean_if_failed > max(0, top_station.mean_if_passed)
    assert (
        sum(station.true_alarms for station in stations)
        > 0.3 * sum(station.alarms for station in stations)
        > 0
    )
