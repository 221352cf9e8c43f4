"""Input table readers. Each table is ``<name>.parquet`` or ``<name>.csv``, a file or a directory of part files."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64
from pyspark.sql.types import StructType

from faultsieve.layout import SensorLayout
from faultsieve.settings import CATEGORY_COLUMNS, FILES_PER_BATCH
from faultsieve.sources.storage import HadoopFileSystem, escape_glob
from faultsieve.sources.wide_csv import read_wide_csv

# Explicit schemas for the narrow tables. All other tables are wide and derive their schema from their header.
SCHEMAS = {
    "train_categorical": "id bigint, col_no int, code bigint",
    "test_categorical": "id bigint, col_no int, code bigint",
    "categorical_columns": "col_no bigint, station string",
    "sample_submission": "id bigint, response int",
    "submission_files": "file_name string, id bigint, response int",
    "backtest_files": "file_name string, id bigint, response int",
    "csv_lines": "line_id bigint, file_name string, line_no bigint, exported_at timestamp, line_text string",
    "svm_lines": "line_no bigint, line_text string",
}


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    fs = HadoopFileSystem(spark)
    for extension in ("parquet", "csv"):
        path = f"{data_dir}/{name}.{extension}"
        if fs.exists(path):
            return path
    raise FileNotFoundError(f"{data_dir} has neither {name}.parquet nor {name}.csv")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = resolve_table_path(spark, data_dir, name)
    if name not in SCHEMAS:
        return read_wide_table(spark, path)
    reader = spark.read.schema(SCHEMAS[name])
    if path.endswith(".parquet"):
        return reader.parquet(path)
    return reader.options(header=True, enforceSchema=False, mode="FAILFAST").csv(path)


def read_wide_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide table as Parquet if the path ends in ``.parquet``, otherwise as CSV."""
    if not path.rstrip("/").endswith(".parquet"):
        return read_wide_csv(spark, path)
    return spark.read.schema(_wide_parquet_schema(spark, path)).parquet(path)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``id`` and ``response`` for the training units. Column pruning avoids decoding the readings."""
    return read_table(spark, data_dir, "train_numeric").select("id", "response")


def read_category_stations(spark: SparkSession, data_dir: str) -> dict[int, str | None]:
    """Map each categorical column, in order, to its station, or to None if missing from ``categorical_columns``."""
    stations = dict.fromkeys(range(1, CATEGORY_COLUMNS.get(spark) + 1))
    try:
        columns_df = read_table(spark, data_dir, "categorical_columns")
    except FileNotFoundError:
        return stations
    stations_df = (
        columns_df.filter(col("col_no").between(1, len(stations)))
        .groupBy("col_no")
        .agg(F.min("station"))
    )
    return stations | dict(stations_df.collect())


def read_archive_lines(
    spark: SparkSession, data_dir: str, text_path: str | None = None
) -> DataFrame:
    """Read sparse archive lines from a text file or directory if given, otherwise from the ``svm_lines`` table."""
    return (
        spark.read.text(text_path).toDF("line_text")
        if text_path
        else read_table(spark, data_dir, "svm_lines")
    )


def read_sensor_layout(spark: SparkSession, data_dir: str, name: str) -> SensorLayout:
    return SensorLayout.of(read_table(spark, data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table as a file stream, processing the oldest files first."""
    path = f"{data_dir}/{name}.parquet"
    schema = SCHEMAS.get(name) or _wide_parquet_schema(spark, path)
    if not HadoopFileSystem(spark).is_folder(path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    # By default Spark ignores files over a week older than the newest one seen, which could drop late-arriving files.
    reader = spark.readStream.options(
        maxFilesPerTrigger=FILES_PER_BATCH.get(spark), maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(path)


def fingerprint(
    spark: SparkSession, data_dir: str, names: Sequence[str], settings: object = None
) -> str:
    """Return a hash of the settings and the path, size and modification time of every file in the given tables."""
    paths = [resolve_table_path(spark, data_dir, name) for name in names]
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    file_summary = files_df.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return hashlib.sha256(
        repr((list(names), tuple(file_summary), settings)).encode()
    ).hexdigest()[:24]


def _wide_parquet_schema(spark: SparkSession, path: str) -> StructType:
    header = [name.lower() for name in spark.read.parquet(path).columns]
    return SensorLayout.from_header(header).schema(labelled="response" in header)
