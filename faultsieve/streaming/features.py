"""Streaming jobs that update features incrementally or detect values not seen during fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, count

from faultsieve.layout import SensorLayout
from faultsieve.operators import stations, time_risk
from faultsieve.operators.cells import filter_stored_codes
from faultsieve.operators.joins import join_lookup
from faultsieve.operators.onehot import CATEGORY, categories
from faultsieve.operators.time_risk import CLOSENESS, PLACE
from faultsieve.sources.storage import checkpoint, resolve_output_dir
from faultsieve.sources.tables import read_stream, read_table
from faultsieve.streaming.pairing import join_streams_by_id
from faultsieve.streaming.runner import materialize_aggregate, state_on_disk


def stream_closest_label_ratio(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    closeness: int = CLOSENESS,
) -> DataFrame:
    """Update the time feature's ``counts`` table and return each bucket with its windowed label ratio.

    A unit is counted once both its timestamps and its label have arrived. Only unmatched units stay in the join state.
    """
    work_dir = resolve_output_dir(spark, work_dir, "stream-time-risk")
    dates, numeric = (
        read_stream(spark, data_dir, name) for name in ("train_date", "train_numeric")
    )
    units = join_streams_by_id(
        time_risk.sparse_times(dates), numeric.select("id", "response")
    )
    with state_on_disk(spark):
        counts = materialize_aggregate(
            time_risk.count_times(units, SensorLayout.of(dates)),
            PLACE,
            work_dir,
            "counts",
        )
    return time_risk.bucket_ratios(counts, closeness)


def stream_time_spent(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the count, mean and maximum of time spent, grouped by station and integer arrival time bucket."""
    period_stats = (
        stations.time_spent(read_stream(spark, data_dir, "test_date"))
        .groupBy("station", col("first_time").cast("bigint").alias("bucket"))
        .agg(
            count("*").alias("units"),
            avg("time_spent").alias("mean_spent"),
            F.max("time_spent").alias("max_spent"),
        )
    )
    return materialize_aggregate(
        period_stats,
        PLACE,
        resolve_output_dir(spark, work_dir, "stream-time-spent"),
        "periods",
    )


def stream_unseen_codes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the ``unseen`` table of unit counts for each category that one-hot encoding would drop as unknown.

    Known categories are filtered out first, so the deduplication state holds only the few unknown entries.
    """
    work_dir = resolve_output_dir(spark, work_dir, "stream-unseen")
    vocabulary = checkpoint(
        categories(read_table(spark, data_dir, "train_categorical"))
    )
    vocab_size, known_columns = vocabulary.agg(
        count("*"), collect_set("col_no")
    ).first()
    code_stream = filter_stored_codes(read_stream(spark, data_dir, "test_categorical"))
    # These counts identify hot keys and are only needed when the vocabulary is too large to broadcast.
    key_counts = (
        filter_stored_codes(read_table(spark, data_dir, "test_categorical"))
        .groupBy(*CATEGORY)
        .count()
    )
    entries = join_lookup(
        code_stream, vocabulary, vocab_size, CATEGORY, "left_anti", key_counts
    ).dropDuplicates()
    counts = entries.groupBy(*CATEGORY).agg(
        count("*").alias("units"), F.min("id").alias("least_id")
    )
    with state_on_disk(spark):
        unseen_counts = materialize_aggregate(counts, CATEGORY, work_dir, "unseen")
    return unseen_counts.withColumn("new_column", ~col("col_no").isin(known_columns))
