"""Streaming jobs over predictions: the running majority vote and each model's running score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit, when

from faultsieve.functions.metrics import mcc
from faultsieve.operators import voting
from faultsieve.operators.joins import join_units
from faultsieve.operators.sampling import failed, passed
from faultsieve.plans.features import LABELS, load_or_build_blocks
from faultsieve.sources.storage import resolve_output_dir
from faultsieve.sources.tables import read_stream, read_table
from faultsieve.streaming.runner import materialize_aggregate, state_on_disk


def stream_majority_vote(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain each file's vote per unit in the ``ballots`` table and return the tally for the submission template."""
    work_dir = resolve_output_dir(spark, work_dir, "stream-vote")
    ballot_stream = voting.ballots(read_stream(spark, data_dir, "submission_files"))
    with state_on_disk(spark):
        ballots = materialize_aggregate(ballot_stream, ["id"], work_dir, "ballots")
    return voting.tally(read_table(spark, data_dir, "sample_submission"), ballots)


def stream_mcc_monitor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each file's confusion matrix and Matthews correlation to the ``scores`` table after every micro-batch.

    A later 0 overrides a file's 1, so votes are mutable. Two immutable events are deduplicated and counted instead:
    a file voted on a unit, and it voted 0. The number of positive votes is the difference between those counts.
    """
    work_dir = resolve_output_dir(spark, work_dir, "stream-monitor")
    labels = load_or_build_blocks(spark, data_dir, [LABELS], f"{work_dir}/fixed")[
        LABELS
    ].features.table
    votes = read_stream(spark, data_dir, "backtest_files").filter(
        col("response").isin(0, 1)
    )
    event_types = when(col("response") == 0, lit(["voted", "said 0"])).otherwise(
        lit(["voted"])
    )
    events = join_units(
        votes.select(
            "file_name", "id", explode(event_types).alias("fact")
        ).dropDuplicates(),
        labels,
    )

    fn, tn, actual_positives, actual_negatives = (
        count_if((col("fact") == event) & label)
        for event in ("said 0", "voted")
        for label in (failed(), passed())
    )
    counts = {
        "tp": actual_positives - fn,
        "fp": actual_negatives - tn,
        "tn": tn,
        "fn": fn,
    }
    scores = events.groupBy("file_name").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    with state_on_disk(spark):
        return materialize_aggregate(
            scores.withColumn("mcc", mcc()), ["file_name"], work_dir, "scores"
        )
