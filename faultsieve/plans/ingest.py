"""Jobs that process the raw text inputs: the plant's CSV exports and the sparse archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from faultsieve.functions.arrays import l1_norm, drop_missing_values
from faultsieve.layout import SensorLayout
from faultsieve.operators import archive, exports
from faultsieve.settings import READING_COLUMNS
from faultsieve.sources.storage import (
    make_unique_path,
    resolve_output_dir,
    write_and_reload,
)
from faultsieve.sources.tables import read_sensor_layout, read_table
from faultsieve.sources.versions import VersionedTable


def csv_ingest_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the CSV exports into the ``cells`` and ``labels`` tables, and write invalid lines to ``quarantine``."""
    output = resolve_output_dir(spark, output, "ingest")
    layout = read_sensor_layout(spark, data_dir, "train_numeric")
    validated_df = exports.validate_lines(
        read_table(spark, data_dir, "csv_lines"), layout.width
    )
    parsed_df = write_and_reload(
        exports.parse_lines(validated_df, layout.width),
        make_unique_path(spark, "parsed-exports"),
    )
    exports.rejected_lines(parsed_df.drop("unit")).write.parquet(f"{output}/quarantine")
    parsed_df.filter("reason is null").select(
        "line_id", "unit.id", "unit.response"
    ).write.parquet(f"{output}/labels")
    return write_and_reload(
        exports.explode_line_cells(parsed_df, layout), f"{output}/cells"
    )


def csv_label_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the id and label from every CSV line that has both, without validating its readings."""
    return exports.scan_labels(
        read_table(spark, data_dir, "csv_lines"), READING_COLUMNS.get(spark)
    )


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid CSV lines and return them with their rejection reasons."""
    validated_df = exports.validate_lines(
        read_table(spark, data_dir, "csv_lines"), READING_COLUMNS.get(spark)
    )
    quarantine_df = write_and_reload(
        exports.rejected_lines(validated_df),
        resolve_output_dir(spark, output, "quarantine"),
    )
    return quarantine_df.select("line_id", "file_name", "line_no", "reason", "fields")


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file's header and count its valid and rejected lines."""
    return exports.audit_files(
        read_table(spark, data_dir, "csv_lines"),
        read_sensor_layout(spark, data_dir, "train_numeric"),
    )


def csv_upsert_units(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the CSV exports into a versioned copy of the training table, and return a summary per unit.

    The first run creates the copy with the exports already merged. Later runs with the same ``output`` apply only
    lines newer than the stored records, and publish no new version if there are none.
    """
    numeric_df = read_table(spark, data_dir, "train_numeric")
    layout = SensorLayout.of(numeric_df)
    base_df = exports.with_provenance(numeric_df)
    table = VersionedTable(
        spark, resolve_output_dir(spark, output, "units"), base_df.schema
    )
    is_initial_load = not table.exists()

    valid_df = exports.valid_lines(
        exports.validate_lines(read_table(spark, data_dir, "csv_lines"), layout.width)
    )
    merged_df = exports.upsert_lines(
        base_df if is_initial_load else table.read(), valid_df, layout
    )
    if merged_df is not None:
        table.replace(merged_df)
    elif is_initial_load:
        table.replace(base_df)

    units_df = table.read().select(
        "id",
        "origin",
        "line_id",
        "response",
        drop_missing_values(layout.columns).alias("readings"),
    )
    readings = col("readings")
    return units_df.withColumns(
        {"stored": size(readings), "abs_sum": l1_norm(readings)}
    ).drop("readings")


def svm_parse_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the archive into labelled sparse rows, keeping explicit zeros. Invalid lines are quarantined in ``output``."""
    parsed_df = archive.parse_lines(
        read_table(spark, data_dir, "svm_lines"), READING_COLUMNS.get(spark)
    )
    text_if_invalid = when(col("reason").isNotNull(), col("line_text"))
    parsed_df = write_and_reload(
        parsed_df.withColumn("line_text", text_if_invalid),
        make_unique_path(spark, "parsed-archive"),
    )
    archive.get_invalid_lines(parsed_df).write.parquet(
        resolve_output_dir(spark, output, "quarantine")
    )
    return archive.get_valid_units(parsed_df)


def svm_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the training table as text files in the archive format, and return each unit's line."""
    lines_df = write_and_reload(
        archive.format_lines(read_table(spark, data_dir, "train_numeric")),
        make_unique_path(spark, "lines"),
    )
    lines_df.select("line_text").write.text(
        resolve_output_dir(spark, output, "archive")
    )
    return lines_df
