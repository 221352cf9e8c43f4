"""Row numbers and running totals over groups that are too large for one task.

A regular window function sorts each group in a single task. Here the rows are range-partitioned into sorted partitions
of similar size, and each is processed independently and offset by the totals of the preceding partitions. ``within``
must define only a few large groups, such as classes or sensor columns, so the totals table has at most one row per
partition plus one per group and is safe to broadcast. ``order_by`` must be unique within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from faultsieve.sources.storage import checkpoint


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_no``, numbered consecutively from 1 within each group, and ``row_count``, the group size."""
    sorted_df = _range_partition_and_sort(df, [*within, *order_by])
    partitioned_df = checkpoint(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    stats_df = partitioned_df.groupBy("_range", *within).agg(
        count("*").alias("size"), F.min("_place").alias("first_place")
    )
    offsets_df = stats_df.select(
        "_range",
        *within,
        (_sum_preceding_partitions("size", within) + 1 - F.col("first_place")).alias(
            "_shift"
        ),
        _sum_all_partitions("size", within).alias("row_count"),
    )
    joined_df = partitioned_df.join(broadcast(offsets_df), ["_range", *within])
    return joined_df.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias("row_no"), "row_count"
    )


def with_running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """For each value column, add the inclusive running total ``<col>_so_far`` and the group total ``<col>_total``."""
    partitioned_df = checkpoint(_range_partition_and_sort(df, [*within, *order_by]))
    totals_df = partitioned_df.groupBy("_range", *within).agg(
        *[F.sum(col).alias(col) for col in value_cols]
    )
    offsets_df = totals_df.select(
        "_range",
        *within,
        *[
            _sum_preceding_partitions(col, within).alias(f"_{col}_before")
            for col in value_cols
        ],
        *[_sum_all_partitions(col, within).alias(f"{col}_total") for col in value_cols],
    )
    window = (
        Window.partitionBy("_range", *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(broadcast(offsets_df), ["_range", *within]).select(
        *df.columns,
        *[
            (F.col(f"_{col}_before") + F.sum(col).over(window)).alias(f"{col}_so_far")
            for col in value_cols
        ],
        *[f"{col}_total" for col in value_cols],
    )


def _range_partition_and_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``keys``, adding the partition id as ``_range``.

    Partition bounds come from a sample, so the result must be checkpointed before it is read twice.
    """
    return (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_range", spark_partition_id())
    )


def _sum_preceding_partitions(value_col: str, within: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(window), lit(0))


def _sum_all_partitions(value_col: str, within: Sequence[str]) -> Column:
    return F.sum(value_col).over(Window.partitionBy(*within))
