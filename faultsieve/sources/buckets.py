"""Parquet tables bucketed by ``id``. Tables with equal bucket counts can be joined without a shuffle.

Spark reads bucketing metadata only from its catalog, so each directory is temporarily registered as an external table
in the current database while it is written or its scan is planned. Dropping the table leaves its files intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, UserDefinedType

from faultsieve.sources.storage import HadoopFileSystem, checkpoint, make_unique_path

# Sparse columns expand to about 20x their Parquet size in memory, and each task sorts an entire bucket.
BYTES_PER_BUCKET = 2**23
MAX_BUCKETS = 2**16
# Split small tables into up to this many smaller buckets to preserve parallelism.
SMALL_BUCKETS, BYTES_PER_SMALL_BUCKET = 8, 2**18
# Approximate Parquet size of one unit's readings.
BYTES_PER_UNIT = 2**6


def bucket_count_for_bytes(table_bytes: int) -> int:
    """Return a power-of-two bucket count, which stays stable across small changes in table size."""
    large, small = (
        2 ** (table_bytes // size).bit_length()
        for size in (BYTES_PER_BUCKET, BYTES_PER_SMALL_BUCKET)
    )
    return max(min(large, MAX_BUCKETS), min(small, SMALL_BUCKETS))


def bucket_count_for_units(num_units: int) -> int:
    """Estimate the bucket count from the number of units when no file size is available yet."""
    return bucket_count_for_bytes(num_units * BYTES_PER_UNIT)


def materialize_buckets(df: DataFrame, num_buckets: int) -> DataFrame:
    """Materialize a bucketed table in the shared directory and read it back, preserving column metadata.

    Falls back to a checkpoint for ML vector columns, which cannot be declared in table DDL.
    """
    if any(isinstance(field.dataType, UserDefinedType) for field in df.schema):
        return checkpoint(df)
    spark = df.sparkSession
    write_buckets(
        df,
        path := HadoopFileSystem(spark).absolute(make_unique_path(spark, "units")),
        num_buckets,
    )
    columns = [
        col(f"`{field.name}`").alias(field.name, metadata=field.metadata)
        for field in df.schema
    ]
    return read_buckets(spark, path, df.schema, num_buckets).select(*columns)


def write_buckets(df: DataFrame, path: str, num_buckets: int) -> None:
    """Write one sorted file per bucket to a new directory. ``path`` must be absolute."""
    writer = (
        df.repartition(num_buckets, "id")
        .write.format("parquet")
        .bucketBy(num_buckets, "id")
        .sortBy("id")
    )
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, path=path)


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, num_buckets: int
) -> DataFrame:
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"create table {table_name} ({columns_ddl}) using parquet "
            f"clustered by (id) sorted by (id) into {num_buckets:d} buckets location '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"faultsieve_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"drop table if exists {table_name}")
