"""Shared sinks and helpers for running streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from faultsieve.sources.storage import HadoopFileSystem, empty_table, escape_glob

_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context. Explicit session settings take precedence."""
    unset_keys = [key for key in _ROCKSDB_CONF if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_CONF[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(work_dir: str, **writers: DataStreamWriter) -> None:
    """Run the writers concurrently on all available data, each with a checkpoint directory named after it."""
    queries = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", f"{work_dir}/checkpoints/{name}"
            )
            queries.append(checkpointed_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def create_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Create a writer that appends to a Parquet table. The file sink's metadata log ensures exactly-once output."""
    return df.writeStream.format("parquet").option("path", path)


def materialize_aggregate(
    agg_df: DataFrame,
    keys: Sequence[str],
    work_dir: str,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Write each micro-batch's updates to a streaming aggregate and return the latest row per key.

    Updated rows pass through ``transform`` and are appended to the ``batch=<batch_id>`` partition of ``table_name``.
    They hold totals rather than deltas, so replaying a batch after a restart does not change the result.
    """
    spark = agg_df.sparkSession
    path = f"{work_dir}/{table_name}"

    def prepare_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return transform(batch_df).withColumn("batch", lit(batch_id).cast("bigint"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        prepare_batch(batch_df, batch_id).write.partitionBy("batch").parquet(
            path, mode="append"
        )

    run_available_now(
        work_dir,
        **{
            table_name: agg_df.writeStream.outputMode("update").foreachBatch(
                write_batch
            )
        },
    )
    reader = spark.read.schema(
        prepare_batch(empty_table(spark, agg_df.schema), 0).schema
    )
    return get_latest_rows(
        reader.parquet(
            *([escape_glob(path)] if HadoopFileSystem(spark).exists(path) else [])
        ),
        keys,
    )


def get_latest_rows(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``batch`` per key. Filter on ``batch`` first to get an earlier snapshot."""
    row = struct(*changelog.drop("batch").columns)
    return (
        changelog.groupBy(*keys).agg(max_by(row, "batch").alias("row")).select("row.*")
    )
