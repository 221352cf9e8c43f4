"""Check that streaming jobs match their reference SQL regardless of micro-batch boundaries or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from faultsieve.operators.boosting import Booster
from faultsieve.streaming import (
    features,
    features_sql,
    ingest,
    ingest_sql,
    voting,
    voting_sql,
)
from tests.support import (
    TABLES,
    assert_rows_equal,
    run_checks_concurrently,
    load,
    run_duckdb_query,
    save,
)

STREAMING_JOBS = {
    ingest.stream_csv_ingest: (["csv_lines"], ingest_sql.LINES_PER_DAY),
    ingest.stream_latest_units: (["csv_lines"], ingest_sql.LATEST_UNITS),
    ingest.stream_column_fill: (["svm_lines"], ingest_sql.ARCHIVE_COLUMN_FILL),
    features.stream_closest_label_ratio: (
        ["train_date", "train_numeric"],
        features_sql.BUCKET_RATIOS,
    ),
    features.stream_time_spent: (["test_date"], features_sql.TIME_SPENT_PER_PERIOD),
    features.stream_unseen_codes: (["test_categorical"], features_sql.UNSEEN_CODES),
    voting.stream_majority_vote: (["submission_files"], voting_sql.RUNNING_VOTE_COUNTS),
    voting.stream_mcc_monitor: (["backtest_files"], voting_sql.RUNNING_FILE_SCORES),
}
parametrize_streaming_jobs = pytest.mark.parametrize(
    "job", STREAMING_JOBS, ids=lambda job: job.__name__
)


class IncrementalDataSource:
    """A data directory where each streamed table is written incrementally as three files of randomly ordered rows."""

    def __init__(self, source, folder, streamed_tables):
        self.source = source
        self.folder = str(folder)
        self.streamed = streamed_tables
        for name in set(TABLES) - set(streamed_tables):
            save(load(source, name), folder, name)

    def deliver(self, *parts, rows=None):
        for name in self.streamed:
            table = load(self.source, name)
            target_dir = Path(self.folder, f"{name}.parquet")
            permutation = random.Random(name).sample(
                range(table.num_rows), table.num_rows
            )
            target_dir.mkdir(exist_ok=True)
            for part in parts:
                pq.write_table(
                    table.take(permutation[part::3][:rows]),
                    target_dir / f"delivery-{part}.parquet",
                )


def simulate_crash_before_commit(work_dir, batch):
    """Delete a batch's commit log entries to simulate a crash between the sink write and the checkpoint commit."""
    for commits_dir in Path(work_dir).glob("checkpoints/*/commits"):
        (commits_dir / str(batch)).unlink()
        (commits_dir / f".{batch}.crc").unlink(missing_ok=True)


@parametrize_streaming_jobs
def test_single_batch_matches_reference_sql(spark, small_data, empty_data, job):
    def assert_matches_sql(data_dir):
        assert_rows_equal(
            job(spark.newSession(), data_dir),
            run_duckdb_query(data_dir, STREAMING_JOBS[job][1]),
        )

    run_checks_concurrently(assert_matches_sql, small_data, empty_data)


@parametrize_streaming_jobs
def test_result_matches_reference_sql_after_late_rows_and_batch_replay(
    spark, setting, odd_data, tmp_path, job
):
    setting("spark.faultsieve.filesPerBatch", 1)
    streamed_tables, sql = STREAMING_JOBS[job]
    source = IncrementalDataSource(odd_data, tmp_path / "data", streamed_tables)
    work_dir = str(tmp_path / "work")
    source.deliver(0, 1)
    job(spark, source.folder, work_dir)
    simulate_crash_before_commit(work_dir, batch=1)
    source.deliver(2)
    assert_rows_equal(
        job(spark, source.folder, work_dir), run_duckdb_query(odd_data, sql)
    )

    if job is voting.stream_mcc_monitor:
        assert {
            batch_dir.name for batch_dir in Path(work_dir).glob("scores/batch=*")
        } == {"batch=0", "batch=1", "batch=2"}
    if job in (ingest.stream_csv_ingest, ingest.stream_latest_units):
        part_file = next(Path(work_dir, "units").rglob("*.parquet"))
        assert (
            pq.read_schema(part_file).names[:242]
            == load(odd_data, "train_numeric").column_names
        )


def test_unseen_codes_are_correct_when_known_codes_exceed_broadcast_limit(
    spark, setting, odd_data
):
    setting("spark.faultsieve.broadcastRows", 2)
    assert_rows_equal(
        features.stream_unseen_codes(spark, odd_data),
        run_duckdb_query(odd_data, features_sql.UNSEEN_CODES),
    )


def test_join_state_holds_only_unmatched_ids(spark, odd_data, tmp_path):
    source = IncrementalDataSource(
        odd_data, tmp_path / "data", ["train_date", "train_numeric"]
    )
    work_dir = tmp_path / "work"
    for parts in ([0], [1, 2]):
        source.deliver(*parts)
        features.stream_closest_label_ratio(spark, source.folder, str(work_dir))
        date_ids, label_ids = (
            set(load(source.folder, name)["id"].to_pylist()) for name in source.streamed
        )
        state_df = (
            spark.read.format("statestore")
            .option("operatorId", 1)
            .load(str(work_dir / "checkpoints/counts"))
        )
        buffered_ids = [
            id_ for row in state_df.collect() for id_ in row.value.groupState.ids
        ]
        assert sorted(buffered_ids) == sorted(date_ids ^ label_ids)


def test_single_unit_batch_writes_one_row_and_state_is_stored_on_disk(
    spark, small_data, tmp_path
):
    source = IncrementalDataSource(small_data, tmp_path / "data", ["submission_files"])
    work_dir = tmp_path / "work"
    for parts, row_limit in (([0, 1], None), ([2], 1)):
        source.deliver(*parts, rows=row_limit)
        voting.stream_majority_vote(spark, source.folder, str(work_dir))
    assert pq.read_table(work_dir / "ballots/batch=1").num_rows == 1
    assert list(work_dir.glob("checkpoints/ballots/state/**/2.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
