"""Near-duplicate text detection with SimHash fingerprints and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016). Each bit position is assigned a
vector of ``radius + 1`` bits, and each non-zero vector ``v`` defines a mask of the positions whose vector is not
orthogonal to it. Any ``radius`` vectors have a common orthogonal ``v``, so two fingerprints within the radius match on
every bit of that mask and collide in its hash table. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from faultsieve.llm.batches import rebatch_by_key
from faultsieve.llm.components import (
    LINK_SCHEMA,
    connected_components,
    build_spanning_links,
    union_components,
)
from faultsieve.llm.frames import (
    content_key,
    unique_column_name,
    materialize,
    deduplicate_by_key,
    quoted_columns,
    estimate_num_partitions,
    select_text,
)
from faultsieve.operators.joins import join_lookup

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
HASH_SEED = 42
# Maximum fingerprints compared pairwise in one bucket. Larger buckets are split with finer masks, with no recall loss.
MAX_BUCKET_SIZE = 2048

_ENTRIES_PER_TASK = 4_000_000
_SHINGLES_PER_BATCH = 65_535


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``fingerprint`` (signed 64-bit), ``component_id``, ``kept`` and the content ``key`` per row.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the minimum ID in the row's
    component. Null, empty and blank texts have fingerprint 0 and therefore share a component. Rows with a null ID are
    linked normally; ``component_id`` is null only if every ID in the component is null. ``kept`` marks the document
    with the minimum ID in each component, with ties broken by text hash. Duplicate rows get identical results, and
    empty input produces empty output.
    """
    if shingle_words < 1 or not 0 <= radius < 16 or bucket_limit < 2**radius:
        raise ValueError(
            "needs a shingle of at least one word, a radius of 0 to 15 and buckets of 2^radius or more"
        )
    keyed_df = select_text(docs).select(
        content_key().alias("key"), col("text").cast("binary")
    )
    fingerprints = keyed_df.mapInArrow(
        partial(_fingerprint_batches, shingle_words),
        "key struct<doc_id: long, content: long>, fingerprint long",
    )
    doc_fingerprints = materialize(fingerprints, "fingerprints")

    distinct_fingerprints = materialize(
        doc_fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    roots = connected_components(
        find_fingerprint_links(distinct_fingerprints, radius, bucket_limit)
    ).toDF("fingerprint", "root")
    members_df = join_lookup(
        doc_fingerprints, roots, roots.count(), ["fingerprint"], "left"
    ).withColumns(
        {
            "root": coalesce("root", "fingerprint"),
            "rank": struct(isnull("key.doc_id").alias("last"), "key"),
        }
    )
    component_stats = members_df.groupBy("root").agg(
        F.min("rank").alias("first"), count("*").alias("rows")
    )
    representatives = materialize(
        component_stats.filter("rows > 1").drop("rows"), "first-members"
    )
    min_rank = coalesce("first", "rank")
    return join_lookup(
        members_df, representatives, representatives.count(), ["root"], "left"
    ).select(
        "key.doc_id",
        "fingerprint",
        min_rank["key"]["doc_id"].alias("component_id"),
        (min_rank == col("rank")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component found by ``find_simhash_duplicates``."""
    key_col = unique_column_name(docs, "key")
    components = find_simhash_duplicates(docs, shingle_words, radius)
    keep_flags = components.groupBy(col("key").alias(key_col), "kept").count()
    return deduplicate_by_key(
        docs.withColumn(key_col, content_key()), key_col, keep_flags
    ).select(*quoted_columns(docs))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bitwise majority of the XXH64 hashes of all word shingles, after ASCII lowercasing."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


@lru_cache(maxsize=4096)
def covering_masks(radius: int, agreed: int = 0) -> tuple[int, ...]:
    """Return signed masks extending ``agreed`` such that any ``radius`` bits outside it are excluded by some mask."""
    # Sort odd-weight vectors first, starting with the unit vectors, so even a few free bits spread well over all masks.
    vectors = sorted(
        range(1, 2 ** (radius + 1)),
        key=lambda vector: (vector.bit_count() % 2 == 0, vector.bit_count()),
    )
    free_bits = [
        -(2**63) if position == 63 else 2**position
        for position in range(64)
        if not agreed >> position & 1
    ]
    return tuple(
        agreed
        + sum(
            bit
            for bit, vector in zip(free_bits, cycle(vectors))
            if (vector & mask_vector).bit_count() % 2
        )
        for mask_vector in vectors
    )


def find_fingerprint_links(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return links that yield the same connected components as linking all fingerprint pairs within ``radius``.

    ``fingerprints`` must be distinct and materialized. Bucket sizes are counted before the shuffle. Members of an
    oversized bucket already match on its mask, so it is split with new covering masks over the remaining bits. Each
    round roughly halves the remaining bits, and splitting repeats until every bucket is within ``bucket_limit``.
    """
    masks = covering_masks(radius)
    num_partitions = estimate_num_partitions(
        fingerprints.sparkSession, fingerprints.count() * len(masks), _ENTRIES_PER_TASK
    )
    exploded_masks = explode(array(*[lit(mask).cast("long") for mask in masks]))
    entries = fingerprints.repartition(num_partitions, "fingerprint").select(
        "fingerprint", exploded_masks.alias("mask")
    )

    levels: list[DataFrame] = []
    while True:
        masked_bits = col("fingerprint").bitwiseAND(col("mask"))
        entries = entries.withColumn(
            "bucket", xxhash64(lit(len(levels)), "mask", masked_bits)
        )
        bucket_sizes = entries.groupBy("bucket").count()
        oversized_buckets = materialize(
            bucket_sizes.filter(col("count") > bucket_limit).select("bucket"),
            "crowded-buckets",
        )
        if not (num_oversized := oversized_buckets.count()):
            break
        levels.append(
            join_lookup(
                entries, oversized_buckets, num_oversized, ["bucket"], "left_anti"
            )
        )
        oversized_entries = join_lookup(
            entries, oversized_buckets, num_oversized, ["bucket"], "left_semi"
        )
        split_entries = oversized_entries.mapInArrow(
            partial(_split_oversized_buckets, radius), "fingerprint long, mask long"
        )
        entries = materialize(split_entries.distinct(), "finer-buckets")

    for level in levels:
        entries = entries.unionByName(level)
    buckets = (
        entries.select("bucket", "fingerprint")
        .repartition(num_partitions, "bucket")
        .sortWithinPartitions("bucket")
    )
    return buckets.mapInArrow(partial(_link_buckets, radius), LINK_SCHEMA)


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            fingerprint(text.as_py() or b"", shingle_words) for text in batch["text"]
        ]
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
        )


def _split_oversized_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        parent_masks, inverse_indices = np.unique(
            batch["mask"].to_numpy(), return_inverse=True
        )
        masks = np.array(
            [covering_masks(radius, mask) for mask in parent_masks.tolist()], np.int64
        )[inverse_indices]
        repeated_fingerprints = np.repeat(
            batch["fingerprint"].to_numpy(), masks.shape[1]
        )
        yield pa.record_batch(
            {"fingerprint": repeated_fingerprints, "mask": masks.ravel()}
        )


def _link_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link fingerprints within ``radius`` in each bucket, comparing rows at increasing offsets across all buckets."""
    for table in rebatch_by_key(batches, "bucket"):
        bucket_ids = table["bucket"].to_numpy()
        fingerprints = table["fingerprint"].to_numpy()
        bucket_ends = np.searchsorted(bucket_ids, bucket_ids, side="right")
        roots = rows = np.arange(len(table))
        offset = 1
        while len(rows := rows[rows + offset < bucket_ends[rows]]):
            matches = rows[
                np.bitwise_count(
                    (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
                )
                <= radius
            ]
            roots = union_components(roots, matches, matches + offset)
            offset += 1
        yield build_spanning_links(fingerprints, roots)
