"""Uniformly shuffle and shard a corpus with a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket and writes it. The concatenated buckets form a uniform permutation, split evenly into shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from faultsieve.llm.batches import runs, rebatch_by_key
from faultsieve.llm.frames import materialize, quoted_columns, estimate_num_partitions
from faultsieve.operators.joins import join_lookup
from faultsieve.operators.ordering import with_running_totals

BUCKET_BYTES = 32 * 2**20
# Use a fixed minimum even for a small corpus, so the output order does not depend on cluster size.
MIN_BUCKETS = 512

_ID_BYTES = 8
_BUCKETS_PER_TASK = 4


def record_size(text: Column) -> Column:
    """Return the record size in bytes: the UTF-8 length of the text (0 for null) plus the size of the ID."""
    return coalesce(octet_length(text), lit(0)).cast("long") + _ID_BYTES


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle all rows into new ``path/shard=<n>`` directories and return their ``record``, ``slot`` and ``shard``.

    ``record`` is a struct of all input columns, regardless of their names. Shard row counts differ by at most one.
    Slots are contiguous from 0 and follow file name and row order within a shard. Every row is written exactly once,
    including duplicates and rows with a null ID or text. Identical texts are distributed like any others.

    The order depends only on the seed, IDs and texts, unless a row has enough duplicates to skew a bucket. Buckets
    are sized by text length, so lower ``bucket_bytes`` if other columns are large. Empty input produces no shards.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = docs.sparkSession
    records = docs.select(
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        record_size(col("text")).alias("size"),
        struct(*quoted_columns(docs)).alias("record"),
    )
    records, shuffle_keys = _salt_duplicate_records(records, bucket_bytes)
    num_rows, total_bytes = shuffle_keys.agg(
        count("*"), coalesce(F.sum("size"), lit(0))
    ).first()
    num_buckets = max(MIN_BUCKETS, math.ceil(total_bytes / bucket_bytes))
    bucket = pmod("draw", lit(num_buckets)).alias("bucket")

    bucket_counts = with_running_totals(
        shuffle_keys.groupBy(bucket).count(), ["count"], ["bucket"]
    )
    bucket_offsets = bucket_counts.select(
        "bucket", (col("count_so_far") - col("count")).alias("position")
    )
    bucketed_df = join_lookup(
        records.select(bucket, "draw", "record"),
        bucket_offsets,
        num_buckets,
        ["bucket"],
        key_counts=bucket_counts,
    )

    # Assign adjacent buckets to the same partition so each task writes a contiguous range to one or a few shards.
    num_partitions = min(
        num_buckets,
        estimate_num_partitions(spark, total_bytes, _BUCKETS_PER_TASK * bucket_bytes),
    )
    partitioned_df = bucketed_df.repartitionById(
        num_partitions, expr(f"int(bucket * {num_partitions} div {num_buckets})")
    )
    shuffled_df = partitioned_df.sortWithinPartitions(
        "bucket", "draw", "record.doc_id"
    ).mapInArrow(
        partial(_shuffle_buckets, seed), bucketed_df.select("record", "position").schema
    )

    shard = expr(f"int(position * {num_shards} div {max(num_rows, 1)})")
    slot = expr(
        f"position - (bigint(shard) * {num_rows} + {num_shards - 1}) div {num_shards}"
    )
    sharded_df = shuffled_df.withColumn("shard", shard).select(
        "record", slot.alias("slot"), "shard"
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return spark.read.schema(sharded_df.schema).parquet(path)


def fisher_yates(size: int, rng: np.random.Generator) -> list[int]:
    """Return a uniform random permutation of ``range(size)`` using the Fisher-Yates shuffle."""
    permutation = list(range(size))
    for i, j in enumerate(rng.integers(np.arange(size), size).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _salt_duplicate_records(
    records: DataFrame, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Salt skewed shuffle keys (``draw``) and return the records plus a separate DataFrame of their keys and sizes.

    Duplicate rows cannot be distinguished by content, so their input position is used as the salt. Salted rows are
    materialized to keep their keys stable across later reads.
    """
    shuffle_keys = materialize(records.drop("record"), "draws")
    duplicate_sizes = shuffle_keys.groupBy("draw").agg(
        (F.sum("size") - F.max("size")).alias("repeated_bytes")
    )
    skewed_keys = materialize(
        duplicate_sizes.filter(8 * col("repeated_bytes") > bucket_bytes).select("draw"),
        "crowding-draws",
    )
    if not (num_skewed := skewed_keys.count()):
        return records, shuffle_keys
    skewed_df = join_lookup(records, skewed_keys, num_skewed, ["draw"], "left_semi")
    salted_df = materialize(
        skewed_df.withColumn("draw", xxhash64("draw", monotonically_increasing_id())),
        "repeats",
    )
    return (
        join_lookup(
            records, skewed_keys, num_skewed, ["draw"], "left_anti"
        ).unionByName(salted_df),
        join_lookup(
            shuffle_keys, skewed_keys, num_skewed, ["draw"], "left_anti"
        ).unionByName(salted_df.drop("record")),
    )


def _shuffle_buckets(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Shuffle each bucket, converting ``position`` from the bucket's start offset to each row's global position."""
    for table in rebatch_by_key(batches, "bucket"):
        for start, stop in runs(table["bucket"].to_numpy()):
            bucket = table.slice(start, stop - start)
            rng = np.random.default_rng([seed % 2**64, bucket["bucket"][0].as_py()])
            records = bucket["record"].take(fisher_yates(len(bucket), rng))
            positions = bucket["position"].to_numpy() + np.arange(len(bucket))
            yield from pa.table({"record": records, "position": positions}).to_batches()
