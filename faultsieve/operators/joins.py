"""Join helpers for the jobs: joins on unit id, and skew-aware joins to fitted lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from faultsieve.settings import MAX_BROADCAST_ROWS
from faultsieve.sources.storage import checkpoint

# A key is hot if it accounts for more than 1 / MAX_HOT_KEYS of the rows, which also caps the number of hot keys.
MAX_HOT_KEYS = 10_000


def join_units(
    left_df: DataFrame,
    right_df: DataFrame,
    how: str = "inner",
    right_rows: int | None = None,
) -> DataFrame:
    """Join two DataFrames that have at most a few rows per ``id``, so the join key cannot be skewed.

    Both sides grow with the data, so the right side is broadcast only if it is narrow and its row count is known and
    within the limit. The join strategy is always hinted because the optimizer assumes equally sized columns, which
    badly underestimates a two-column projection of a wide, sparse file.
    """
    can_broadcast = right_rows is not None and right_rows <= MAX_BROADCAST_ROWS.get(
        right_df.sparkSession
    )
    return left_df.join(
        right_df.hint("broadcast" if can_broadcast else "merge"), "id", how
    )


def anti_join_units(wide_df: DataFrame, ids_df: DataFrame, num_ids: int) -> DataFrame:
    """Return the rows whose ``id`` is not in ``ids_df``, which holds ``num_ids`` distinct ids.

    Uses a hash join, so each task holds only its partition of the ids and streams the wide rows. Sorting those rows
    would cost 8 bytes per null cell, which the compressed sizes used to plan shuffle partitions do not reflect.
    """
    can_broadcast = num_ids <= MAX_BROADCAST_ROWS.get(ids_df.sparkSession)
    return wide_df.join(
        ids_df.select("id").hint("broadcast" if can_broadcast else "shuffle_hash"),
        "id",
        "left_anti",
    )


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    lookup_rows: int,
    join_keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a materialized lookup table with one row per key.

    A lookup table within the broadcast limit is broadcast to avoid shuffling the facts. Otherwise only its hot-key
    rows are broadcast, and the remaining facts, now free of skew, are shuffled. If the facts are expensive to scan,
    pass ``key_counts`` with the ``count`` of each of their keys, computed from a narrower table.
    """
    join_keys = list(join_keys)
    broadcast_limit = MAX_BROADCAST_ROWS.get(lookup_df.sparkSession)
    if lookup_rows <= broadcast_limit:
        return facts_df.join(broadcast(lookup_df), join_keys, how)

    counts_df = (
        facts_df.groupBy(*join_keys).count() if key_counts is None else key_counts
    )
    total_rows = (
        facts_df.count()
        if key_counts is None
        else counts_df.agg(F.sum("count")).first()[0]
    )
    hot_counts_df = counts_df.filter(
        col("count") * min(MAX_HOT_KEYS, broadcast_limit) > total_rows
    )
    # Struct equality is null-safe for its fields, so hot keys containing nulls also skip the shuffle.
    hot_keys_df = broadcast(
        checkpoint(hot_counts_df.select(struct(*join_keys).alias("_hot_key")))
    )
    if hot_keys_df.isEmpty():
        return facts_df.join(lookup_df.hint("merge"), join_keys, how)
    is_hot = struct(*join_keys) == col("_hot_key")
    hot_lookup_df = broadcast(lookup_df.join(hot_keys_df, is_hot, "left_semi"))
    hot_df = facts_df.join(hot_keys_df, is_hot, "left_semi").join(
        hot_lookup_df, join_keys, how
    )
    cold_df = facts_df.join(hot_keys_df, is_hot, "left_anti").join(
        lookup_df.hint("merge"), join_keys, how
    )
    return hot_df.unionByName(cold_df)
