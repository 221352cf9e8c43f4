"""Storage utilities for the cluster's shared file system."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """Return this library's subdirectory of ``spark.checkpoint.dir``. The setting is optional only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="faultsieve-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/faultsieve"


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> str:
    """Return ``output_dir`` if set; otherwise generate a unique path and log it so the user can find the output."""
    if output_dir:
        return output_dir
    default_dir = make_unique_path(spark, purpose)
    log.warning("no folder was given for the %s; using %s", purpose, default_dir)
    return default_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint to shared storage so that the data, row order and partitioning survive executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_dense_parquet(df: DataFrame, path: str) -> None:
    """Write a new Parquet table with lossless compression tuned for arrays of doubles.

    These values rarely repeat, so dictionary encoding and Snappy save little space. Zstandard also compresses their
    similar exponents, even at its fastest level.
    """
    options = {
        "parquet.enable.dictionary": False,
        "parquet.compression.codec.zstd.level": 1,
    }
    df.write.options(**options).parquet(path, compression="zstd")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows (e.g. scores or a header), using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame by scanning an empty list of files."""
    return spark.read.schema(schema).parquet()


def numbers(spark: SparkSession, column_name: str, start: int, stop: int) -> DataFrame:
    """Return a small integer range, such as all column numbers, as a single-partition DataFrame."""
    return spark.range(start, stop, numPartitions=1).selectExpr(
        f"int(id) as {column_name}"
    )


class HadoopFileSystem:
    """Thin wrapper around the Hadoop FileSystem API that resolves the file system from each path."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def uri(self, path: str) -> str:
        """Return the absolute, URL-encoded URI, matching how Spark reports input file paths."""
        return self._locate(self.absolute(path))[1].toUri().toString()

    def glob(self, directory: str, pattern: str) -> list[str]:
        fs, hadoop_path = self._locate(f"{escape_glob(directory)}/{pattern}")
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(f"{path} exists, and is not overwritten")
        temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"could not create {path}")

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
