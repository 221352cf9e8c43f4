"""Check that computation shared by the models in an ensemble or grid search runs only once."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from faultsieve.functions.vectors import to_vector, build_width_metadata
from faultsieve.operators import forests, learners
from faultsieve.operators.boosting import Booster
from faultsieve.operators.sampling import Sample, build_rate_restored_folds
from faultsieve.sources.storage import checkpoint, create_local_dataframe
from tests.support import rows


@pytest.fixture(scope="module")
def units(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (400, 4)) / 2
    labels = ((matrix[:, 0] + matrix[:, 1] > 2) | (rng.random(400) < 0.03)).astype(int)
    sparse_rows = [
        (id_, labels[id_], row.nonzero()[0].tolist(), row[row != 0].tolist())
        for id_, row in enumerate(matrix)
    ]
    sparse_df = create_local_dataframe(
        spark,
        sparse_rows,
        "id long, response int, indexes array<int>, xs array<double>",
    ).coalesce(2)
    features_col = to_vector(col("indexes"), col("xs"), 4).alias(
        "features", metadata=build_width_metadata(4)
    )
    return checkpoint(sparse_df.select("id", "response", features_col))


def test_ensemble_members_are_scored_in_one_udf_call(units):
    deep = Booster(trees=5).fit(units)
    shallow = Booster(trees=3, max_depth=1).fit(units)
    models = [deep, shallow, deep.first_trees(2)]
    member_scores = np.array(
        [rows(learners.predict(model, units).select("id", "score")) for model in models]
    )[:, :, 1]
    ensemble_df = learners.predict_ensemble(models, units)
    assert np.array(rows(ensemble_df.select("id", "score", "spread")))[
        :, 1:
    ] == pytest.approx(
        np.c_[member_scores.mean(axis=0), member_scores.std(axis=0)], abs=1e-8
    )
    assert (
        ensemble_df._jdf.queryExecution().optimizedPlan().toString().count("chances(")
        == 1
    )


def test_forest_search_computes_cut_points_once_per_sample(units, monkeypatch):
    monkeypatch.setattr(learners, "UNITS_PER_TASK", 200)
    candidates = [
        learners.create_random_forest(2, subset_strategy)
        for subset_strategy in ("sqrt", "1.0")
    ]
    expected = [rows(learners.fit(forest, units).table) for forest in candidates]
    calls = []
    original_cut_points = forests.cut_points
    monkeypatch.setattr(
        forests,
        "cut_points",
        lambda sample_df: calls.append(sample_df) or original_cut_points(sample_df),
    )
    assert [
        rows(fit_fn().table)
        for fit_fn in learners.build_fit_functions(
            units, candidates, [Sample(lit(True))]
        )
    ] == expected
    assert len(calls) == 1
