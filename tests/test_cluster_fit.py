"""Tests for the size, partitioning and caching of training blocks in a distributed fit."""

import pickle
from functools import partial

from faultsieve.operators import boosting, trees
from faultsieve.operators.boosting import Booster
from faultsieve.operators.trees import TrainingBlock, TreeBuilder
from tests.support import rows
from tests.test_tree_blocks import sample


def test_block_without_row_layout_is_smaller_and_builds_same_trees(monkeypatch):
    monkeypatch.setattr(trees, "_VALUES_AT_ONCE", 300)

    def fit_and_measure_block(by_row):
        bin_edges, *training_data = sample(2000)
        block = TrainingBlock(bin_edges, *training_data, by_row=by_row)
        builder = TreeBuilder(bin_edges, 2000, 9, 1.0, 0.5)
        records = []
        for _ in range(3):
            block.add(builder, tree := builder.grow(partial(block.histograms, builder)))
            records += builder.records(tree)
        return (records, block.margins.tolist()), len(pickle.dumps(block))

    (full_result, full_size), (bin_only_result, bin_only_size) = fit_and_measure_block(
        True
    ), fit_and_measure_block(False)
    assert bin_only_result == full_result
    assert bin_only_size < 0.75 * full_size


def test_each_pass_runs_one_task_wave_over_cached_multi_batch_blocks(
    spark, setting, monkeypatch
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    sc = spark.sparkContext
    passes = []
    original_summed = boosting.summed
    num_partitions = sc.defaultParallelism + 3
    cached_rdd_ids = set(sc._jsc.getPersistentRDDs())
    columns = (
        "id",
        "int(id % 7 = 0) response",
        "array(0) indexes",
        "array(double(id % 7)) xs",
    )
    units_df = spark.range(
        20 * num_partitions, numPartitions=num_partitions
    ).selectExpr(*columns)

    def spy_on_summed(partials_rdd, zero):
        passes.append(
            (
                partials_rdd.getNumPartitions(),
                partials_rdd.count(),
                partials_rdd.prev.is_cached,
            )
        )
        return original_summed(partials_rdd, zero)

    monkeypatch.setattr(boosting, "summed", spy_on_summed)
    booster = Booster(trees=2, max_depth=1)
    assert rows(boosting.fit_distributed(units_df, booster).table) == rows(
        booster.fit(units_df).table
    )
    assert passes == [(sc.defaultParallelism, num_partitions, True)] * 2
    assert set(sc._jsc.getPersistentRDDs()) <= cached_rdd_ids
