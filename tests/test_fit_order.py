"""Tests for the order in which grid search fits are scheduled and returned."""

from pyspark.sql.functions import col

from faultsieve.operators import boosting, learners
from faultsieve.operators.boosting import Booster
from faultsieve.operators.sampling import Sample


def test_most_expensive_fits_start_first_and_models_keep_grid_order(spark):
    units_df = spark.range(90).selectExpr(
        "id", "int(id % 3 = 0) response", "array(0) indexes", "array(double(id % 3)) xs"
    )
    samples = [Sample(col("id") < 20), Sample(col("id") >= 20)]
    models_by_booster = boosting.fit_boosters_in_parallel(
        units_df, learners.build_booster_grid(trees=[1], max_depth=[1, 2]), samples
    )
    roots = [
        (model["max_depth"], model.table.filter("node = 1").first())
        for models in models_by_booster
        for model in models
    ]
    assert [(depth, root.units, root.fit) for depth, root in roots] == [
        (1, 20, 3),
        (1, 70, 1),
        (2, 20, 2),
        (2, 70, 0),
    ]
