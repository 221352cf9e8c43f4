"""Exploratory reports to review before training: size, sparsity, ID alignment and failure rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, sort_array

from faultsieve.operators import archive, failure_analysis, profile
from faultsieve.operators.cells import union_tables
from faultsieve.settings import CATEGORY_COLUMNS, READING_COLUMNS
from faultsieve.sources.tables import read_archive_lines, read_labels, read_table

DATASET_SPLITS = ("train", "test")


def sparsity_report(
    spark: SparkSession, data_dir: str, text: str | None = None
) -> DataFrame:
    """Compute the archive's class balance and histograms of fill counts per column and per unit.

    ``text`` is an optional path to plain text, such as ``svm_export`` output, to read instead of the archive table.
    """
    width = READING_COLUMNS.get(spark)
    units = archive.get_valid_units(
        archive.parse_lines(read_archive_lines(spark, data_dir, text), width)
    )
    return profile.compute_sparsity_histograms(units, width)


def sparsity_levels(
    spark: SparkSession, data_dir: str, text: str | None = None
) -> DataFrame:
    """Count the archive's columns and units, and list the distinct fill counts (levels) for each.

    Few levels across many columns indicate that sensors report in groups. Both lists are bounded by the row width.
    """
    return (
        sparsity_report(spark, data_dir, text)
        .filter(col("section") != "label")
        .groupBy("section")
        .agg(
            F.sum("n").alias("members"),
            count("*").alias("distinct_levels"),
            sort_array(collect_list("bin")).alias("levels"),
        )
    )


def label_and_date_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed and failed units, and summarize timestamp coverage for each class."""
    return failure_analysis.summarize_classes(
        read_labels(spark, data_dir), read_table(spark, data_dir, "train_date")
    )


def matrix_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, stored cell count and density of the six input matrices, for capacity planning."""

    def compute_shape(name: str) -> DataFrame:
        table = read_table(spark, data_dir, name)
        is_wide = not name.endswith("categorical")
        shape = (
            profile.compute_wide_shape(table)
            if is_wide
            else profile.compute_category_shape(table, CATEGORY_COLUMNS.get(spark))
        )
        return shape.select(lit(name).alias("matrix"), "*")

    return union_tables(
        compute_shape(f"{split}_{kind}")
        for split in DATASET_SPLITS
        for kind in ("numeric", "date", "categorical")
    )


def file_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units missing from a split's numeric, date or submission table, which would break positional alignment."""

    def compute_membership(split: str) -> DataFrame:
        tables = {
            f"in_{kind}": f"{split}_{kind}"
            for kind in ("numeric", "date", "categorical")
        }
        if split == "test":
            tables["in_template"] = "sample_submission"
        flags = profile.compute_id_membership(
            {flag: read_table(spark, data_dir, name) for flag, name in tables.items()}
        )
        return flags.select(lit(split).alias("dataset"), "*")

    units = compute_membership("train").unionByName(
        compute_membership("test"), allowMissingColumns=True
    )
    return units.filter(~col("in_numeric") | ~col("in_date") | ~col("in_template"))


def nonmissing_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-missing, zero and distinct readings in each numeric training column."""
    return profile.profile_column_values(read_table(spark, data_dir, "train_numeric"))


def nonmissing_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings, timestamps and category codes of each labelled unit."""
    return profile.count_values_per_unit(*_read_training_tables(spark, data_dir))


def train_test_fill_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fill rate of each numeric and date column between the training and test sets."""
    return union_tables(
        profile.compute_fill_drift(
            *(
                read_table(spark, data_dir, f"{split}_{kind}")
                for split in DATASET_SPLITS
            )
        )
        for kind in ("numeric", "date")
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each training column, which is its width after one-hot encoding."""
    return profile.estimate_distinct_values(*_read_training_tables(spark, data_dir))


def station_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's failure rate, and show how many units are missed by checking only its first column."""
    return failure_analysis.compute_station_failure_rates(
        read_table(spark, data_dir, "train_numeric")
    )


def route_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate of each route through the stations."""
    return failure_analysis.compute_route_failure_rates(
        read_table(spark, data_dir, "train_numeric")
    )


def category_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate of each category to identify predictive one-hot features."""
    categorical = read_table(spark, data_dir, "train_categorical")
    return failure_analysis.compute_category_failure_rates(
        categorical, read_labels(spark, data_dir)
    )


def sensor_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each sensor, separately for passed and failed units."""
    return failure_analysis.compute_sensor_stats(
        read_table(spark, data_dir, "train_numeric")
    )


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations over the units with both readings, to find redundant sensors."""
    return profile.compute_column_correlations(
        read_table(spark, data_dir, "train_numeric")
    )


def sensor_threshold_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that best predicts failure for each sensor."""
    return failure_analysis.find_best_thresholds(
        read_table(spark, data_dir, "train_numeric")
    )


def time_spent_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum time spent at stations, by label."""
    return failure_analysis.summarize_time_spent(
        read_table(spark, data_dir, "train_date"), read_labels(spark, data_dir)
    )


def approx_time_spent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of the time spent at each station, by label."""
    dates = read_table(spark, data_dir, "train_date")
    labels = read_labels(spark, data_dir)
    return failure_analysis.estimate_time_spent_quantiles(
        dates, labels, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def failed_unit_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all recorded values of the failed units for root cause analysis."""
    return failure_analysis.extract_failed_unit_cells(
        *_read_training_tables(spark, data_dir)
    )


def _read_training_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, f"train_{kind}")
        for kind in ("numeric", "date", "categorical")
    ]
