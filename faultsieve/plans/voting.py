"""Jobs that combine prediction files by majority vote and evaluate which files to include in the ensemble."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer

from faultsieve.functions.metrics import confusion_counts, mcc
from faultsieve.operators import stations, voting
from faultsieve.sources.storage import make_unique_path, resolve_output_dir
from faultsieve.sources.submissions import (
    check_submission_folder,
    read_submission,
    read_submission_folder,
    write_submission,
    write_submission_folder,
)
from faultsieve.sources.tables import read_labels, read_table

log = logging.getLogger(__name__)


def majority_vote_submission(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write and return the majority vote of the submissions in ``folder`` for the units in the template.

    If ``folder`` is omitted, the ``submission_files`` table is first exported to a new folder. Malformed lines are
    reported, and a file with no usable votes fails the job.
    """
    if folder is None:
        folder = make_unique_path(spark, "submissions")
        write_submission_folder(read_table(spark, data_dir, "submission_files"), folder)
    else:
        check_submission_folder(spark, folder)
    output = resolve_output_dir(spark, output, "submission")
    votes_df = voting.ballots(read_submission_folder(spark, folder))
    write_submission(
        voting.tally(read_table(spark, data_dir, "sample_submission"), votes_df), output
    )
    log.info("wrote the vote to %s", output)
    return read_submission(spark, output)


def submission_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each submission against the template for duplicate, invalid, conflicting, unexpected and missing rows."""
    return voting.audit_files(
        read_table(spark, data_dir, "submission_files"),
        read_table(spark, data_dir, "sample_submission"),
    )


def contested_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units on which the submissions disagree, with the files that were outvoted."""
    return voting.contested(read_table(spark, data_dir, "submission_files"))


def voter_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement between submissions. Near-duplicates add voting weight but no new information."""
    return voting.agreement(read_table(spark, data_dir, "submission_files"))


def mcc_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the backtested models by Matthews correlation."""
    return voting.score_files(*_read_backtests_and_labels(spark, data_dir))


def vote_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each threshold for the number of votes required to predict a failure."""
    return voting.threshold_sweep(*_read_backtests_and_labels(spark, data_dir))


def leave_one_voter_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the majority vote, excluding one file at a time."""
    return voting.leave_one_out(*_read_backtests_and_labels(spark, data_dir))


def greedy_voter_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ensemble by greedy forward selection, adding the file that gives the best backtest score at each step."""
    return voting.greedy_selection(*_read_backtests_and_labels(spark, data_dir))


def vote_mcc_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the majority vote per station to find where the ensemble underperforms."""
    routes_df = stations.compute_routes(
        read_table(spark, data_dir, "train_numeric"), keep=["id", "response"]
    )
    unit_votes_df = voting.ballots_of(
        routes_df, voting.ballots(read_table(spark, data_dir, "backtest_files"))
    )
    return (
        unit_votes_df.select(
            explode_outer("route").alias("station"),
            "response",
            voting.majority().alias("prediction"),
        )
        .filter(col("station").isNotNull())
        .groupBy("station")
        .agg(*confusion_counts(col("response"), col("prediction")))
        .withColumn("mcc", mcc())
    )


def _read_backtests_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "backtest_files"), read_labels(spark, data_dir)
