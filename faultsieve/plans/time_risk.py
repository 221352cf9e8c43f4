"""Jobs for the supervised time features. Failures cluster in time, so the labels of nearby units are predictive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from faultsieve.operators import time_risk
from faultsieve.operators.time_risk import CLOSENESS
from faultsieve.sources.tables import read_labels, read_table


def time_bucket_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fitted state: timestamp counts for passed and failed units per station and integer time bucket."""
    return time_risk.bucket_counts(*_read_dates_and_labels(spark, data_dir))


def closest_label_ratio(
    spark: SparkSession, data_dir: str, closeness: int = CLOSENESS
) -> DataFrame:
    """Compute the station's smoothed failure rate in a window around each training timestamp, including that timestamp."""
    dates_df, labels_df = _read_dates_and_labels(spark, data_dir)
    return time_risk.cell_ratios(
        dates_df, time_risk.bucket_counts(dates_df, labels_df), closeness
    )


def closest_label_ratio_new_units(
    spark: SparkSession, data_dir: str, closeness: int = CLOSENESS
) -> DataFrame:
    """Compute the station's smoothed failure rate in a window around each test timestamp, using the training data."""
    counts_df = time_bucket_label_counts(spark, data_dir)
    return time_risk.cell_ratios(
        read_table(spark, data_dir, "test_date"), counts_df, closeness
    )


def closest_label_ratio_without_self(
    spark: SparkSession, data_dir: str, closeness: int = CLOSENESS
) -> DataFrame:
    """Compute the smoothed failure rate around each training visit, excluding the unit itself to prevent label leakage."""
    return time_risk.visit_ratios_of_others(
        *_read_dates_and_labels(spark, data_dir), closeness
    )


def closest_label_rate_per_unit(
    spark: SparkSession, data_dir: str, closeness: int = CLOSENESS
) -> DataFrame:
    """Compute, for each labelled unit, the failure rate over all visits in the time windows around its own."""
    return time_risk.unit_rates(*_read_dates_and_labels(spark, data_dir), closeness)


def closest_label_rate_by_label(
    spark: SparkSession, data_dir: str, closeness: Sequence[int] = (1, 3, 10)
) -> DataFrame:
    """Average the per-unit failure rate by class and ``closeness``, with and without the unit's own label to measure leakage."""
    return time_risk.rates_by_label(*_read_dates_and_labels(spark, data_dir), closeness)


def station_throughput(
    spark: SparkSession, data_dir: str, closeness: int = CLOSENESS
) -> DataFrame:
    """Count the timestamps and distinct units in each window. Despite its name, ``units_estimate`` is exact."""
    throughput_df = time_risk.window_throughput(
        read_table(spark, data_dir, "train_date"), closeness
    )
    return throughput_df.withColumnRenamed("units", "units_estimate")


def _read_dates_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "train_date"), read_labels(spark, data_dir)
