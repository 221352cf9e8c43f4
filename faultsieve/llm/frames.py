"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from faultsieve.operators.joins import join_lookup
from faultsieve.sources.storage import make_unique_path, write_and_reload

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and the given columns, to avoid name collisions with intermediate columns."""
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )


def select_binary_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` cast to binary, so tasks can skip decoding and validation."""
    return select_text(docs).withColumn("text", col("text").cast("binary"))


def words(text: Column) -> Column:
    """Split a text into words. A null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` reads it for each array element."""
    return transform(array(value), func)[0]


def content_key(*extra_cols: str) -> Column:
    """Build a key that distinguishes documents even if their ids are null or duplicated.

    The key is a struct, so equality comparisons on it are null-safe.
    """
    hash_inputs = [
        expr
        for name in ("text", *extra_cols)
        for expr in (isnull(name), col(name).cast("string"))
    ]
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(*hash_inputs).alias("content"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns with quoted names, since a name may contain dots or backticks."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed once and survives executor loss."""
    return write_and_reload(df, make_unique_path(df.sparkSession, name))


def deduplicate_by_key(df: DataFrame, key: str, decisions: DataFrame) -> DataFrame:
    """Return one row for each key marked ``kept``. ``decisions`` holds that flag and the row ``count`` for every key.

    Only rows with duplicate keys are shuffled, unless there are too many dropped or duplicate keys to broadcast.
    """
    affected_keys = materialize(
        decisions.filter("count > 1 or not kept"), "dropped-or-repeated"
    )
    num_affected, num_duplicated = affected_keys.agg(
        count("*"), count_if("kept")
    ).first()
    unique_df = (
        join_lookup(
            df, affected_keys.select(key), num_affected, [key], "left_anti", decisions
        )
        if num_affected
        else df
    )
    if not num_duplicated:
        return unique_df
    duplicates_df = join_lookup(
        df,
        affected_keys.filter("kept").select(key),
        num_duplicated,
        [key],
        "left_semi",
        decisions,
    )
    return unique_df.union(duplicates_df.dropDuplicates([key]))


def estimate_num_partitions(
    spark: SparkSession, total_size: int, max_per_task: int
) -> int:
    """Return the session's shuffle partition count, increased if needed to keep each task within ``max_per_task``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_size / max_per_task),
    )
