import pyarrow as pa
import pyarrow.csv
import pytest

from faultsieve.operators.features import reading_blocks
from faultsieve.plans import features, features_sql
from faultsieve.sources.buckets import bucket_count_for_bytes
from faultsieve.sources.tables import read_table
from faultsieve.sources.versions import COMMIT_MARKER
from tests.support import (
    assert_rows_equal,
    copy_data_dir,
    load,
    get_physical_plan,
    run_duckdb_query,
    rows,
    save,
    replace_column,
)


def test_block_is_rebuilt_only_when_incomplete_or_source_changed(
    spark, odd_data, tmp_path
):
    data_dir = copy_data_dir(odd_data, tmp_path / "data")
    cache_dir = tmp_path / "the plant's cache"

    def refresh_cache(blocks=features.BLOCKS):
        previous_mtimes = {
            file: file.stat().st_mtime_ns for file in cache_dir.glob("*/*/*/*")
        }
        report = features.refresh_feature_cache(
            spark, data_dir, str(cache_dir), blocks
        ).collect()
        assert all(
            file.stat().st_mtime_ns == mtime for file, mtime in previous_mtimes.items()
        )
        written_blocks = {
            file.parts[-4]
            for file in cache_dir.glob("*/*/*/*")
            if file not in previous_mtimes
        }
        assert {row.block for row in report if row.built} == written_blocks - {"labels"}
        return written_blocks

    assert refresh_cache(features.BLOCKS[:3]) == {
        "labels",
        "numeric",
        "presence",
        "categorical",
    }
    assert refresh_cache() == {"time"}
    assert refresh_cache() == set()
    next(cache_dir.glob(f"presence/*/*/{COMMIT_MARKER}")).unlink()
    assert refresh_cache() == {"presence"}
    save(load(data_dir, "train_date").slice(5), data_dir, "train_date")
    assert refresh_cache() == {"time"}
    assert_rows_equal(
        features.train_feature_build(spark, data_dir, str(cache_dir)),
        run_duckdb_query(data_dir, features_sql.TRAINING_FEATURES),
    )


def test_blocks_join_without_shuffle_and_only_selected_blocks_are_read(spark, odd_data):
    training_features = features.load_training_features(spark, odd_data)
    plan = get_physical_plan(training_features.sparse_rows())
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (4, 0)
    plan = get_physical_plan(training_features.only(["time"]).sparse_rows())
    assert [
        name
        for name in features.BLOCKS
        if f"ReadSchema: struct<id:bigint,{name}:" in plan
    ] == ["time"]
    assert "Join" not in get_physical_plan(training_features.labels)


def test_stored_vectors_preserve_explicit_zeros_without_python_udf(
    spark, monkeypatch, odd_data
):
    training_features = features.load_training_features(spark, odd_data)
    monkeypatch.delattr("pyspark.sql.functions.arrow_udf")
    actual = [
        (*fields, vec.size, vec.indices.tolist(), vec.values.tolist())
        for *fields, vec in training_features.stored_vectors().collect()
    ]
    assert sorted(actual) == rows(run_duckdb_query(odd_data, features_sql.SPARSE_ROWS))


def test_csv_inputs_produce_same_features(spark, odd_data, tmp_path):
    for name in ("train_numeric", "train_date", "train_categorical"):
        table = load(odd_data, name)
        pyarrow.csv.write_csv(
            table.rename_columns([c.upper() for c in table.column_names]),
            tmp_path / f"{name}.csv",
        )
    assert_rows_equal(
        features.train_feature_build(spark, str(tmp_path)),
        run_duckdb_query(odd_data, features_sql.TRAINING_FEATURES),
    )


@pytest.mark.parametrize(
    ("name", "column", "value"),
    [
        ("train_numeric", "response", 2),
        ("train_numeric", "response", None),
        ("train_categorical", "col_no", 901),
    ],
)
def test_out_of_range_value_fails_feature_build(
    spark, odd_data, tmp_path, name, column, value
):
    table = load(odd_data, name)
    data_dir = copy_data_dir(
        odd_data,
        tmp_path,
        **{name: replace_column(table, column, [value] * table.num_rows)},
    )
    with pytest.raises(Exception, match=f"{column} of unit"):
        features.train_feature_build(spark, data_dir)


@pytest.mark.parametrize("name", ["test_numeric", "test_date"])
def test_rejects_scoring_tables_with_mismatched_layout(spark, odd_data, tmp_path, name):
    table = load(odd_data, name)
    reordered = table.select([0, 2, 1, *range(3, table.num_columns)])
    with_extra_column = table.append_column(
        "l9_s99_f999", pa.nulls(table.num_rows, pa.float64())
    )
    for i, invalid_table in enumerate([reordered, with_extra_column]):
        with pytest.raises(ValueError, match="differ from the training layout"):
            features.scoring_feature_build(
                spark,
                copy_data_dir(odd_data, tmp_path / str(i), **{name: invalid_table}),
            )


def test_bucket_size_stays_bounded_as_table_grows():
    assert all(
        size / bucket_count_for_bytes(size) <= 2**23
        for size in (27 * 10**6, 270 * 10**6, 1620 * 10**6)
    )


def test_presence_flags_skip_whole_stage_codegen(spark, small_data):
    presence_df = reading_blocks(
        read_table(spark, small_data, "train_numeric")
    ).table.select("presence")
    assert get_physical_plan(presence_df).startswith("Project")


def test_table_dir_override_rebuilds_only_affected_block(spark, odd_data, tmp_path):
    cache_dir = str(tmp_path / "cache")
    date_table = load(odd_data, "train_date").slice(5)
    features.refresh_feature_cache(spark, odd_data, cache_dir)
    save(date_table, tmp_path / "corrected", "train_date")
    report_df = features.refresh_feature_cache(
        spark, odd_data, cache_dir, table_dirs={"train_date": f"{tmp_path}/corrected"}
    )
    assert [row.block for row in report_df.collect() if row.built] == ["time"]
    expected_df = features.refresh_feature_cache(
        spark,
        copy_data_dir(odd_data, tmp_path / "whole", train_date=date_table),
        cache_dir,
    )
    assert_rows_equal(report_df.drop("built"), expected_df.drop("built").toArrow())
