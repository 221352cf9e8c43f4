"""Compare jobs that have no exact SQL equivalent against brute-force results."""

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from faultsieve.operators import profile
from faultsieve.plans import exploration, exploration_sql, voting
from tests.support import load, compute_mcc, run_duckdb_query, rows


@pytest.mark.parametrize("data", ["medium_data", "odd_data", "empty_data"])
def test_distinct_estimates_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = rows(exploration.approx_distinct_values(spark, data_dir))
    exact_counts = rows(run_duckdb_query(data_dir, exploration_sql.DISTINCT_VALUES))
    for actual, expected in zip(estimates, exact_counts, strict=True):
        assert actual == (*expected[:2], pytest.approx(expected[2], rel=0.05))


def test_distinct_estimates_are_accurate_for_sequential_values(spark):
    units_df = spark.range(300_000)
    wide_df = units_df.select("id", (col("id") / 7).alias("l0_s0_f0"))
    categorical_df = units_df.select(
        "id", lit(1).alias("col_no"), (col("id") + 2**60).alias("code")
    )
    estimates = rows(profile.estimate_distinct_values(wide_df, wide_df, categorical_df))
    assert [row[2] for row in estimates] == pytest.approx([300_000] * 3, rel=0.05)


@pytest.mark.parametrize("data", ["medium_data", "odd_data", "empty_data"])
def test_approx_quantiles_are_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = rows(run_duckdb_query(data_dir, exploration_sql.SORTED_TIMES_SPENT))
    estimates = rows(exploration.approx_time_spent_quantiles(spark, data_dir))
    for actual, (station, response, times) in zip(estimates, groups, strict=True):
        assert actual[:3] == (station, response, len(times))
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[3:], strict=True):
            min_rank = max(1, math.floor((quantile - 0.002) * len(times)))
            max_rank = math.ceil((quantile + 0.002) * len(times))
            assert estimate in times[min_rank - 1 : max_rank]


@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
def test_greedy_selection_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    labels = dict(rows(load(data_dir, "train_numeric").select(["id", "response"])))
    votes = defaultdict(lambda: defaultdict(set))
    for name, id_, response in rows(load(data_dir, "backtest_files")):
        votes[name][id_].add(response)

    def compute_vote_mcc(files):
        vote_margins = [
            sum(
                -1 if 0 in votes[name][id_] else 1 in votes[name][id_] for name in files
            )
            for id_ in labels
        ]
        return round(
            compute_mcc(list(labels.values()), [margin > 0 for margin in vote_margins]),
            9,
        )

    selected, scores = [], []
    while remaining := sorted(set(votes) - set(selected)):
        selected.append(
            max(remaining, key=lambda name: compute_vote_mcc([*selected, name]))
        )
        scores.append(compute_vote_mcc(selected))
    assert rows(voting.greedy_voter_selection(spark, data_dir)) == [
        (
            step + 1,
            name,
            pytest.approx(scores[step], abs=1e-9),
            step == scores.index(max(scores)),
        )
        for step, name in enumerate(selected)
    ]
