"""Tests and helpers for model training and evaluation, using small tree counts."""

import numpy as np
import pyarrow as pa
import pytest

from faultsieve.functions.metrics import SCORERS
from faultsieve.operators import learners
from faultsieve.operators.boosting import Booster
from faultsieve.plans.features import load_training_features
from faultsieve.plans.sampling import fold_size_plan
from faultsieve.sources.storage import create_local_dataframe
from faultsieve.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    copy_data_dir,
    load,
    compute_mcc,
    rows,
    save,
    replace_column,
)


@pytest.fixture(scope="module")
def stumps(spark):
    return learners.create_gbt_classifier(trees=2, max_depth=3)


def validate_holdout_result(result_df):
    units_pdf = result_df.toArrow().to_pandas()
    holdout_pdf, train_pdf = (
        units_pdf[units_pdf.usage == usage] for usage in ("holdout", "kept")
    )
    assert (len(units_pdf), units_pdf.id.nunique(), len(holdout_pdf)) == (
        4990,
        4990,
        998,
    )
    assert len(train_pdf) == 21 * (
        units_pdf.response.sum() - holdout_pdf.response.sum()
    )
    assert (units_pdf.prediction.notna() == (units_pdf.usage == "holdout")).all()
    assert units_pdf.holdout_mcc.unique() == pytest.approx(
        [compute_mcc(holdout_pdf.response, holdout_pdf.prediction)]
    )
    assert units_pdf.holdout_mcc[0] > 0.25
    return holdout_pdf


def copy_with_flipped_labels(source_dir, target_dir, ids):
    numeric_table, ids = load(source_dir, "train_numeric"), set(ids)
    labels = zip(
        numeric_table["id"].to_pylist(),
        numeric_table["response"].to_pylist(),
        strict=True,
    )
    flipped_labels = [1 - label if id_ in ids else label for id_, label in labels]
    return copy_data_dir(
        source_dir,
        target_dir,
        train_numeric=replace_column(numeric_table, "response", flipped_labels),
    )


def test_scorers_return_expected_metrics(spark):
    scored_df = create_local_dataframe(
        spark,
        [(1, 0.9), (1, 0.5), (0, 0.6), (0, 0.0), (0, 0.1)],
        "label int, score double",
    )
    metrics = scored_df.agg(
        *[
            scorer(scored_df.label, scored_df.score).alias(name)
            for name, scorer in SCORERS.items()
        ]
    ).first()
    assert metrics.asDict() == pytest.approx({"mcc": 1 / 6, "f1": 0.5, "brier": -0.126})


def test_similar_ratios_get_distinct_keys(spark, small_data):
    keys_df = (
        fold_size_plan(spark, small_data, ratios=[0.3, 0.35])
        .select("passed_per_failed")
        .distinct()
    )
    assert sorted(key for (key,) in keys_df.collect()) == pytest.approx(
        [1 / 0.35, 1 / 0.3]
    )


def test_truncated_model_matches_model_trained_with_fewer_trees(spark, small_data):
    units_df = load_training_features(spark, small_data).vectors()
    small_model, large_model = (
        learners.fit(Booster(trees=num_trees, max_depth=2), units_df)
        for num_trees in (2, 4)
    )
    assert_rows_equal(
        learners.predict(large_model.first_trees(2), units_df),
        learners.predict(small_model, units_df),
    )


def test_max_depth_is_capped_at_spark_limit(spark):
    assert learners.create_gbt_classifier(max_depth=100).getMaxDepth() == 30


def validate_search_result(result_df, expected_params):
    candidates = result_df.collect()
    assert [row[:-3] for row in candidates] == expected_params
    best_candidate = max(candidates, key=lambda row: row.mean_mcc)
    for row in candidates:
        assert row.mean_mcc == pytest.approx(
            np.average(row.fold_mcc, weights=[1698, 1645, 1645])
        )
        assert row.best == (row is best_candidate)
    return best_candidate
