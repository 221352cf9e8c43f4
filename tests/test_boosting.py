"""Tests for second-order gradient boosting, using an exhaustive split search as the reference."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col, least, lit

from faultsieve.operators import boosting, learners, partials, sampling
from faultsieve.operators.boosting import BoostedModel, Booster
from faultsieve.operators.sampling import Sample
from faultsieve.plans.sampling import rate_restored_folds
from faultsieve.sources.storage import create_local_dataframe
from tests.support import load, rows

UNIT_SCHEMA = "id long, response int, cost double, indexes array<int>, xs array<double>"
NODE_COLUMNS = (
    "tree",
    "node",
    "units",
    "g",
    "h",
    "feature_no",
    "threshold",
    "missing_left",
    "gain",
    "leaf_value",
)


def make_units_df(spark, matrix, labels, weights):
    present_indexes = [np.flatnonzero(~np.isnan(row)) for row in matrix]
    sparse_rows = (
        (indexes.tolist(), row[indexes].tolist())
        for row, indexes in zip(matrix, present_indexes, strict=True)
    )
    return create_local_dataframe(
        spark,
        [(i, labels[i], weights[i], *row) for i, row in enumerate(sparse_rows)],
        UNIT_SCHEMA,
    )


@pytest.fixture(scope="module")
def plant():
    """Generate features, labels and weights. Failures depend on high or missing readings, with 5% label noise."""
    rng = np.random.default_rng(3)
    matrix = np.where(
        rng.random((400, 5)) < 0.3, np.nan, rng.integers(-4, 8, (400, 5)) / 4
    )
    labels = ((matrix[:, 0] > 1) | np.isnan(matrix[:, 1]) & (matrix[:, 2] <= 0)) ^ (
        rng.random(400) < 0.05
    )
    return matrix, labels.astype(int), rng.uniform(0.5, 3, 400)


def goes_left(values, threshold, missing_left):
    return np.where(np.isnan(values), missing_left, values < threshold)


def verify_trees_and_predict(
    nodes_df, matrix, labels, weights, max_depth, min_leaf=1, rate=0.1
):
    """Verify each node against an exhaustive split search and return the predicted probabilities."""
    nodes_by_key = {row[:2]: row for row in nodes_df.select(*NODE_COLUMNS).collect()}
    margins = np.zeros(len(labels))

    def node_score(mask):
        return g[mask].sum() ** 2 / (h[mask].sum() + 1)

    def verify_node(tree_id, node_id, mask):
        node = nodes_by_key.pop((tree_id, node_id))
        gains = [0]
        assert node[2:5] == pytest.approx(
            (mask.sum(), g[mask].sum(), h[mask].sum()), abs=1e-8
        )
        for values in matrix.T if node_id < 2 ** max_depth else []:
            for threshold in np.unique(values[mask & ~np.isnan(values)]):
                for left in (
                    goes_left(values, threshold, missing_left)
                    for missing_left in (False, True)
                ):
                    if min(h[mask & left].sum(), h[mask & ~left].sum()) >= min_leaf:
                        gains.append(
                            node_score(mask & left)
                            + node_score(mask & ~left)
                            - node_score(mask)
                        )
        assert (node.gain or 0) == pytest.approx(max(gains), abs=1e-8)
        if node.gain is None:
            assert node[5:] == (
                *[None] * 4,
                pytest.approx(-rate * g[mask].sum() / (h[mask].sum() + 1)),
            )
            margins[mask] += node.leaf_value
            return
        left = goes_left(matrix[:, node.feature_no], node.threshold, node.missing_left)
        assert (node.gain, node.leaf_value) == (
            pytest.approx(
                node_score(mask & left) + node_score(mask & ~left) - node_score(mask),
                abs=1e-8,
            ),
            None,
        )
        verify_node(tree_id, 2 * node_id, mask & left)
        verify_node(tree_id, 2 * node_id + 1, mask & ~left)

    for tree_id in range(1 + max(tree_id for tree_id, _ in nodes_by_key)):
        probabilities = 1 / (1 + np.exp(-margins))
        g, h = weights * (probabilities - labels), weights * probabilities * (
            1 - probabilities
        )
        verify_node(tree_id, 1, np.ones(len(labels), bool))
    assert not nodes_by_key
    return 1 / (1 + np.exp(-margins))


def scores(model, units_df):
    return [
        score
        for _, score in rows(learners.predict(model, units_df).select("id", "score"))
    ]


def test_splits_and_scores_match_exhaustive_search(spark, plant):
    units_df = make_units_df(spark, *plant)
    boosters = [Booster(trees=6, max_depth=100, weight="cost")]
    boosters.append(Booster(trees=4, max_depth=2, min_leaf=20, learning_rate=1))
    (deep,), (shallow,) = boosting.fit_boosters_in_parallel(
        units_df, boosters, [Sample(lit(True))]
    )
    assert scores(deep, units_df) == pytest.approx(
        verify_trees_and_predict(deep.table, *plant, max_depth=100)
    )
    assert scores(shallow, units_df) == pytest.approx(
        verify_trees_and_predict(
            shallow.table, *plant[:2], 1, max_depth=2, min_leaf=20, rate=1
        )
    )
    assert scores(deep.first_trees(2), units_df) == pytest.approx(
        verify_trees_and_predict(deep.table.where("tree < 2"), *plant, 100)
    )
    assert len(deep.table.inputFiles()) == len(boosters)


def test_distributed_fit_matches_single_task_fit(spark, monkeypatch, plant):
    monkeypatch.setattr(partials, "FAN_IN", 2)
    monkeypatch.setattr(boosting, "_TREES_PER_TABLE", 2)
    monkeypatch.setattr(boosting, "_BINS_PER_PASS", 1)
    units_df = make_units_df(spark, *plant)
    booster = Booster(trees=3, max_depth=3, bins=8, weight="cost")
    assert rows(
        boosting.fit_distributed(units_df.repartition(3), booster).table
    ) == rows(booster.fit(units_df).table)


def test_fit_ignores_units_outside_its_sample(spark, plant):
    matrix, labels, weights = plant
    booster = Booster(trees=3, bins=4)
    in_sample = col("id") < 200
    modified_df = make_units_df(
        spark, np.vstack([matrix[:200], matrix[200:] * 0.37 - 5]), labels, weights
    )
    ((model, other_model),) = boosting.fit_boosters_in_parallel(
        modified_df, [booster], [Sample(in_sample), Sample(~in_sample)]
    )
    assert (
        rows(model.table)
        == rows(booster.fit(modified_df.where(in_sample)).table)
        != rows(other_model.table)
    )


def test_cut_points_are_limited_and_separate_rare_values(spark):
    values = array((col("id") ** 2).cast("double"), least("id", lit(3)).cast("double"))
    sparse_df = (
        spark.range(1000)
        .withColumn("xs", values)
        .selectExpr("0 sample", "10 bins", "array(0, 1) indexes", "xs")
    )
    expected = [(0, float(start**2)) for start in range(0, 1000, 200)] + [
        (1, float(code)) for code in range(4)
    ]
    assert sorted(boosting.cut_points(sparse_df).drop("sample").collect()) == expected


def test_trees_grow_past_node_id_limit_and_distinguish_zero_from_missing(
    spark, tmp_path
):
    failed_rows = [(i, 1, 1.0, [i // 5], [0.0]) for i in range(350)]
    units_df = create_local_dataframe(
        spark,
        [*failed_rows, *((i, 0, 1.0, [], []) for i in range(350, 5000))],
        UNIT_SCHEMA,
    )
    Booster(trees=1, max_depth=100).fit(units_df).save(str(tmp_path / "model"))
    model = BoostedModel.load(str(tmp_path / "model"))
    assert (
        model["max_depth"],
        model.table.count(),
        model.table.where("node is null").count(),
    ) == (100, 141, 16)
    assert learners.Score.of(learners.predict(model, units_df)).mcc == 1


def test_empty_fit_predicts_base_score_and_invalid_params_raise(spark, plant):
    units_df = make_units_df(spark, *plant)
    for fit_fn in (
        Booster.fit,
        lambda booster, empty_df: boosting.fit_distributed(empty_df, booster),
    ):
        assert set(
            scores(fit_fn(Booster(trees=2), units_df.where("id < 0")), units_df)
        ) == {0.5}
    with pytest.raises(ValueError, match="depth"):
        Booster(depth=3)
    with pytest.raises(Exception, match="the weight of unit"):
        Booster(weight="-cost").fit(units_df)


def test_early_stopping_truncates_at_lowest_weighted_validation_loss(spark, plant):
    units_df = make_units_df(spark, *plant)
    booster = Booster(
        trees=200, learning_rate=0.5, weight="cost", validation_share=0.25, patience=4
    )
    model = booster.fit(units_df)
    is_validation = sampling.draw_validation_split(units_df, 0.25)
    losses = model.validation_losses()
    assert 1 < model["trees"] == np.argmin(losses) + 1 == len(losses) - 4

    val_pdf = (
        learners.predict(model, units_df.where(is_validation)).toArrow().to_pandas()
    )
    assert (
        np.bincount(val_pdf.response).tolist() == (np.bincount(plant[1]) // 4).tolist()
    )
    assert min(losses) == pytest.approx(
        np.average(
            -np.log(abs(1 - val_pdf.response - val_pdf.score)), weights=val_pdf.cost
        )
    )
    reference_model = booster.copy(
        {booster.validation_share: 0, booster.trees: model["trees"]}
    ).fit(units_df.where(~is_validation))
    assert scores(reference_model, units_df) == scores(model, units_df)


@pytest.mark.parametrize("trees", [3, 200])
def test_distributed_early_stopping_matches_single_task_fit(spark, plant, trees):
    units_df = make_units_df(spark, *plant).repartition(2)
    params = {
        "max_depth": 2,
        "learning_rate": 1,
        "weight": "cost",
        "validation_share": 0.25,
        "patience": 2,
    }
    single_task, distributed = (
        Booster(trees=trees, all_units=all_units, **params).fit(units_df)
        for all_units in (False, True)
    )
    assert distributed.validation_losses() == pytest.approx(
        single_task.validation_losses()
    )
    assert distributed["trees"] == single_task["trees"] < 20
    assert rows(distributed.table.drop("validation_loss")) == rows(
        single_task.table.drop("validation_loss")
    )


def test_grid_search_can_mix_capped_and_uncapped_fits(spark, setting, plant):
    setting("spark.faultsieve.fitRows", 50)
    units_df = make_units_df(spark, *plant)
    samples = [Sample(col("id") < 300), Sample(col("id") >= 300)]
    boosters = learners.build_booster_grid(
        trees=[1], max_depth=[1], all_units=[True, False]
    )
    models = [
        *(
            fit_fn()
            for fit_fn in learners.build_fit_functions(units_df, boosters, samples)
        ),
        learners.fit(boosters[0], units_df),
    ]
    assert [model.table.where("node = 1").first().units for model in models] == [
        300,
        100,
        50,
        50,
        400,
    ]
