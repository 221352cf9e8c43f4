"""Parse and format the LIBSVM-style archive: one labelled unit per line, as ``label index:value index:value ...``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    replace,
)

from faultsieve.functions import text
from faultsieve.layout import SensorLayout
from faultsieve.operators.cells import with_computed_once


def parse_lines(lines_df: DataFrame, num_features: int) -> DataFrame:
    """Parse ``line_text`` into a ``row`` struct and add ``reason``, the validation error (null for valid lines).

    Null, empty and comment-only lines are dropped.
    """
    line = col("line_text")
    tokenized_df = with_computed_once(
        lines_df.filter(text.clean_svm_line(line) != ""),
        "tokens",
        text.tokenize_svm_line(line),
    )
    parsed_df = with_computed_once(
        tokenized_df, "row", text.parse_svm_row(col("tokens"))
    ).drop("tokens")
    return parsed_df.withColumn(
        "reason", text.svm_validation_error(col("row"), num_features)
    )


def get_valid_units(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines with ``response``, 1-based ``indexes`` and ``readings``. Explicit zeros are kept."""
    return (
        parsed_df.filter(col("reason").isNull())
        .select("*", "row.*")
        .drop("line_text", "row", "reason")
    )


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reason").isNotNull()).drop("row")


def format_lines(wide_df: DataFrame) -> DataFrame:
    """Format each labelled unit as ``line_text`` and count its index:value ``pairs``."""
    line = text.format_svm_line(col("response"), SensorLayout.of(wide_df).columns)
    num_pairs = octet_length("line_text") - octet_length(
        replace(col("line_text"), lit(":"))
    )
    lines_df = wide_df.select("id", "response", line.alias("line_text"))
    return lines_df.select("id", "response", num_pairs.alias("pairs"), "line_text")


def compute_column_stats(units: DataFrame) -> DataFrame:
    """For each index present, count the units and failed units that store a value, and compute the min and max."""
    return (
        units.select("response", inline(arrays_zip("indexes", "readings")))
        .groupBy(col("indexes").alias("col_no"))
        .agg(
            count("*").alias("stored"),
            count_if(col("response") == 1).alias("stored_failed"),
            F.min("readings").alias("low"),
            F.max("readings").alias("high"),
        )
    )
