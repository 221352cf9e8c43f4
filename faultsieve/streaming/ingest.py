"""Streaming ingestion of raw text: CSV exports and the sparse archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    size,
    unix_seconds,
)

from faultsieve.functions import text
from faultsieve.functions.arrays import count_non_null
from faultsieve.operators import archive, exports
from faultsieve.settings import READING_COLUMNS
from faultsieve.sources.storage import resolve_output_dir
from faultsieve.sources.tables import read_sensor_layout, read_stream
from faultsieve.streaming.runner import (
    create_append_writer,
    run_available_now,
    materialize_aggregate,
    state_on_disk,
)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append valid lines to the wide ``units`` table and invalid ones to ``quarantine``; return daily counts."""
    work_dir = resolve_output_dir(spark, work_dir, "stream-ingest")
    layout = read_sensor_layout(spark, data_dir, "train_numeric")
    validated_lines = exports.validate_lines(
        read_stream(spark, data_dir, "csv_lines"), layout.width
    )
    non_empty_fields = array_remove(
        text.extract_csv_reading_fields(col("line_text"), layout.width), ""
    )
    valid_df = exports.valid_lines(validated_lines).withColumn(
        "stored", size(non_empty_fields)
    )
    streams = {
        "units": exports.line_units(
            valid_df, layout, keep=[*exports.RECENCY_COLUMNS, "stored"]
        ),
        "quarantine": exports.rejected_lines(validated_lines),
    }
    run_available_now(
        work_dir,
        **{
            name: create_append_writer(df, f"{work_dir}/{name}")
            for name, df in streams.items()
        },
    )

    units, quarantine = (
        spark.read.schema(df.schema).parquet(f"{work_dir}/{name}")
        for name, df in streams.items()
    )
    lines = units.select("exported_at", "response", "stored").unionByName(
        quarantine.select("exported_at", "reason"), allowMissingColumns=True
    )
    utc_day = date_from_unix_date(
        floor(unix_seconds("exported_at") / 86400).cast("int")
    )
    return lines.groupBy(utc_day.alias("export_day")).agg(
        count("response").alias("valid_lines"),
        count("reason").alias("rejected_lines"),
        count_if(col("response") == 1).alias("failed_lines"),
        coalesce(F.sum("stored"), lit(0)).alias("readings"),
    )


def stream_latest_units(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the latest measurements per unit in the wide ``units`` table, handling out-of-order exports."""
    work_dir = resolve_output_dir(spark, work_dir, "stream-latest")
    layout = read_sensor_layout(spark, data_dir, "train_numeric")
    lines = read_stream(spark, data_dir, "csv_lines")
    latest_lines = exports.get_latest_lines(
        exports.valid_lines(exports.validate_lines(lines, layout.width))
    )
    to_wide = partial(
        exports.line_units, layout=layout, keep=[*exports.RECENCY_COLUMNS, "versions"]
    )
    with state_on_disk(spark):
        units = materialize_aggregate(latest_lines, ["id"], work_dir, "units", to_wide)
    reading_count = count_non_null(layout.columns).alias("stored")
    return units.select(
        "id", "line_id", "exported_at", "response", reading_count, "versions"
    )


def stream_column_fill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain per-column completeness statistics as the archive grows."""
    parsed_lines = archive.parse_lines(
        read_stream(spark, data_dir, "svm_lines"), READING_COLUMNS.get(spark)
    )
    stats = archive.compute_column_stats(archive.get_valid_units(parsed_lines))
    return materialize_aggregate(
        stats, ["col_no"], resolve_output_dir(spark, work_dir, "stream-fill"), "columns"
    )
