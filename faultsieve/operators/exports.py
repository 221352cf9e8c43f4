"""Parse raw CSV exports into units and cells.

Input rows have the columns ``line_id``, ``file_name``, ``line_no``, ``exported_at`` and ``line_text``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    transform,
    when,
)

from faultsieve.functions import text
from faultsieve.functions.arrays import name_at
from faultsieve.layout import SensorLayout
from faultsieve.operators.cells import with_computed_once
from faultsieve.operators.joins import join_units, anti_join_units
from faultsieve.sources.storage import checkpoint

# Sort key that determines the latest export of a unit.
RECENCY_COLUMNS = ("exported_at", "line_id")


def data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(col("line_no") != 1)


def validate_lines(lines_df: DataFrame, width: int) -> DataFrame:
    """Return the data lines with a rejection ``reason``, which is null for valid lines."""
    return with_computed_once(
        data_lines(lines_df),
        "reason",
        text.csv_validation_error(col("line_text"), width),
    )


def valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the valid lines with their parsed ``id`` and ``response``."""
    line = col("line_text")
    valid = validated_df.filter(col("reason").isNull()).drop("reason")
    return valid.withColumns(
        {"id": text.parse_csv_id(line), "response": text.parse_csv_label(line)}
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their text, rejection ``reason`` and number of ``fields``."""
    return validated_df.filter(col("reason").isNotNull()).withColumn(
        "fields", text.csv_field_count(col("line_text"))
    )


def scan_labels(lines_df: DataFrame, width: int) -> DataFrame:
    """Return ``line_id``, ``id`` and ``response`` for lines of the expected width, without splitting the readings."""
    validated_df = with_computed_once(
        data_lines(lines_df),
        "reason",
        text.csv_structure_error(col("line_text"), width),
    )
    return valid_lines(validated_df).select("line_id", "id", "response")


def parse_lines(validated_df: DataFrame, width: int) -> DataFrame:
    """Replace each valid line's text with a ``unit`` struct of ``id``, ``response`` and the non-empty ``cells``."""
    line = col("line_text")
    is_valid = col("reason").isNull()
    cells = transform(
        text.extract_csv_reading_fields(line, width),
        lambda field, index: when(
            field != "",
            struct(index.alias("col_no"), field.cast("double").alias("reading")),
        ),
    )
    unit = struct(
        text.parse_csv_id(line).alias("id"),
        text.parse_csv_label(line).alias("response"),
        array_compact(cells).alias("cells"),
    )
    return validated_df.withColumns(
        {"unit": when(is_valid, unit), "line_text": when(~is_valid, line)}
    )


def explode_line_cells(parsed_df: DataFrame, layout: SensorLayout) -> DataFrame:
    """Explode parsed lines into one row per cell, with its ``column_name`` and ``reading``."""
    cells_df = parsed_df.select(
        "line_id", "unit.id", "unit.response", inline("unit.cells")
    )
    return cells_df.select(
        "line_id",
        name_at(layout.columns, "col_no").alias("column_name"),
        "id",
        "reading",
        "response",
    )


def line_units(
    valid: DataFrame, layout: SensorLayout, keep: Sequence[str]
) -> DataFrame:
    """Parse valid lines into the schema of the wide training table, followed by the ``keep`` columns."""
    fields_df = valid.withColumn(
        "fields", text.extract_csv_reading_fields(col("line_text"), layout.width)
    )
    reading_exprs = [
        f"if(fields[{index}] = '', null, double(fields[{index}])) as {name}"
        for index, name in enumerate(layout.columns)
    ]
    return fields_df.selectExpr("id", *reading_exprs, "response", *keep)


def get_latest_lines(valid: DataFrame) -> DataFrame:
    """Return the latest line for each id, with the id's number of ``versions``.

    Uses an aggregate rather than a window so that heavily duplicated ids are reduced on the map side.
    Readings stay unparsed until after deduplication because the raw text is smaller than the parsed row.
    """
    latest = F.max(struct(*RECENCY_COLUMNS, "response", "line_text")).alias("newest")
    return (
        valid.groupBy("id")
        .agg(latest, count("*").alias("versions"))
        .select("id", "newest.*", "versions")
    )


def with_provenance(wide_df: DataFrame) -> DataFrame:
    """Initialize the provenance columns that ``upsert_lines`` maintains, on a wide table with no exports applied."""
    return wide_df.withColumns(
        {
            "origin": lit("kept"),
            "exported_at": lit(None).cast("timestamp"),
            "line_id": lit(None).cast("bigint"),
        }
    )


def upsert_lines(
    target_df: DataFrame, valid: DataFrame, layout: SensorLayout
) -> DataFrame | None:
    """Upsert each id's latest line, replacing only older target rows. Return ``None`` if nothing changes."""
    current_df = target_df.select(
        "id", "origin", struct(*RECENCY_COLUMNS).alias("current")
    )
    candidates_df = join_units(get_latest_lines(valid), current_df, "left")
    origin = when(col("origin").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    is_newer = col("current.line_id").isNull() | (
        struct(*RECENCY_COLUMNS) > col("current")
    )
    changes_df = checkpoint(candidates_df.filter(is_newer).withColumn("origin", origin))
    num_changes = changes_df.count()
    if not num_changes:
        return None
    unchanged_df = anti_join_units(target_df, changes_df, num_changes)
    return unchanged_df.unionByName(
        line_units(changes_df, layout, keep=["origin", *RECENCY_COLUMNS])
    )


def audit_files(lines_df: DataFrame, layout: SensorLayout) -> DataFrame:
    """Validate each file's header and count its valid lines, rejected lines, failed-unit lines and distinct units."""
    line = col("line_text")
    is_header = col("line_no") == 1
    line_status = (
        when(
            is_header,
            when(
                text.csv_header_matches(line, ["id", *layout.columns, "response"]),
                "header",
            ),
        )
        .when(text.csv_validation_error(line, layout.width).isNotNull(), "rejected")
        .when(text.parse_csv_label(line) == 1, "failed")
        .otherwise("passed")
    )
    is_valid = col("verdict").isin("passed", "failed")
    return (
        with_computed_once(lines_df, "verdict", line_status)
        .groupBy("file_name")
        .agg(
            bool_or(col("verdict").eqNullSafe("header")).alias("header_ok"),
            count_if(is_valid).alias("valid_lines"),
            count_if(col("verdict") == "rejected").alias("rejected_lines"),
            count_if(col("verdict") == "failed").alias("failed_lines"),
            count_distinct(when(is_valid, text.parse_csv_id(line))).alias("units"),
        )
    )
