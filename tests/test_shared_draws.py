"""Check that multiple samples share scans of the input and that validation data is prepared only once."""

import uuid
from functools import partial

import pyarrow as pa
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultsieve.operators import boosting, sampling, trees
from faultsieve.operators.sampling import Sample

NUM_PARTITIONS = 4


def make_labelled_df(spark):
    return spark.range(2000).selectExpr("id", "int(id % 11 = 0) response")


def run_and_count_jobs(spark, action):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def select_lowest_hash_ids(units_df, purpose, class_sizes):
    """Return the IDs with the lowest salted hashes per class, given (passed, failed) counts in `class_sizes`."""
    salt = lit(sampling.derive_salt(sampling.SEED, purpose)).cast("bigint")
    sorted_rows = units_df.orderBy(xxhash64(salt, "id")).collect()
    ids_by_class = (
        [row.id for row in sorted_rows if row.response == label] for label in (0, 1)
    )
    return {
        id_
        for class_ids, size in zip(ids_by_class, class_sizes, strict=True)
        for id_ in class_ids[:size]
    }


def test_capping_multiple_samples_shares_scans(spark, setting):
    setting("spark.faultsieve.fitRows", 100)
    units_df = make_labelled_df(spark)
    samples = [
        Sample(col("id") % NUM_PARTITIONS != fold, 1500)
        for fold in range(NUM_PARTITIONS)
    ]
    _, baseline_job_count = run_and_count_jobs(
        spark, lambda: sampling.cap_samples(units_df, samples[:1])
    )
    small_sample = Sample(col("id") < 7, 7)
    (uncapped, *capped_samples), job_count = run_and_count_jobs(
        spark, lambda: sampling.cap_samples(units_df, [small_sample, *samples])
    )
    assert job_count < 2 * baseline_job_count
    assert uncapped.size == units_df.where(uncapped.holds).count() == 7
    for sample, capped in zip(samples, capped_samples, strict=True):
        expected = select_lowest_hash_ids(
            units_df.where(sample.holds), "stratified", (90, 10)
        )
        assert {row.id for row in units_df.where(capped.holds).collect()} == expected


def test_drawing_multiple_validation_splits_shares_scans(spark):
    units_df = make_labelled_df(spark)
    predicates = [col("id") % NUM_PARTITIONS != fold for fold in range(NUM_PARTITIONS)]
    _, baseline_job_count = run_and_count_jobs(
        spark, lambda: sampling.draw_validation_split(units_df, 0.2)
    )
    split_specs = [
        (predicates[0], 0.0, sampling.SEED),
        *((predicate, 0.2, sampling.SEED) for predicate in predicates),
    ]
    (empty_split, *splits), job_count = run_and_count_jobs(
        spark, lambda: sampling.draw_validation_splits(units_df, split_specs)
    )
    assert job_count < 2 * baseline_job_count
    assert units_df.where(empty_split).isEmpty()
    for predicate, is_validation in zip(predicates, splits, strict=True):
        counts = sampling.ClassCounts.of(units_df.where(predicate))
        expected = select_lowest_hash_ids(
            units_df.where(predicate),
            "validation",
            (counts.passed // 5, counts.failed // 5),
        )
        assert {
            row.id for row in units_df.where(predicate & is_validation).collect()
        } == expected


def test_validation_rows_are_converted_to_columns_once_per_fit(spark, monkeypatch):
    conversions = []
    original_columns_cls = trees.Columns
    monkeypatch.setattr(
        trees,
        "Columns",
        lambda rows: conversions.append(rows) or original_columns_cls(rows),
    )
    units = [
        {
            "response": i % 2,
            "indexes": [0],
            "xs": [float(i % 2)],
            "weight": 1.0,
            "validates": i < 10,
        }
        for i in range(60)
    ]
    bin_edges = trees.BinEdges(
        pa.table({"feature_no": [0, 0], "threshold": [0.0, 1.0]})
    )
    build_node_table = partial(
        boosting._build_node_table,
        to_arrow_schema(StructType.fromDDL(boosting.NODE_SCHEMA)),
        0,
    )
    params = boosting.Booster.DEFAULTS | {"trees": 5}
    assert (
        len(
            list(
                boosting._boost_in_task(
                    params, pa.Table.from_pylist(units), bin_edges, build_node_table
                )
            )
        )
        == 5
    )
    assert len(conversions) == 1
