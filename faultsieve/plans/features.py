"""Jobs that build the feature matrix and the individual station features."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, size, struct
from pyspark.sql.types import StructType

from faultsieve.functions.arrays import l1_norm
from faultsieve.functions.metrics import count_where
from faultsieve.layout import SensorLayout
from faultsieve.operators import stations
from faultsieve.operators.features import (
    FeatureSet,
    build_features,
    category_block,
    reading_blocks,
    time_block,
)
from faultsieve.operators.learners import run_concurrently
from faultsieve.operators.sampling import failed
from faultsieve.settings import CATEGORY_COLUMNS
from faultsieve.sources.buckets import (
    bucket_count_for_bytes,
    read_buckets,
    write_buckets,
)
from faultsieve.sources.storage import HadoopFileSystem, get_shared_dir
from faultsieve.sources.tables import (
    fingerprint,
    read_sensor_layout,
    read_table,
    resolve_table_path,
)
from faultsieve.sources.versions import VersionedDirectory

log = logging.getLogger(__name__)

# Part of the cache key. Increment it whenever a code change alters the meaning of a feature.
FEATURE_FORMAT_VERSION = 2

# Feature blocks in matrix column order. Labels are cached the same way, as a block with no features.
BLOCKS = ("numeric", "presence", "categorical", "time")
LABELS = "labels"

# Maps each table kind to the blocks derived from it and the function that builds them.
_BLOCK_SOURCES: dict[str, tuple[Sequence[str], Callable[[DataFrame], FeatureSet]]] = {
    "numeric": ((LABELS, "numeric", "presence"), reading_blocks),
    "categorical": (("categorical",), category_block),
    "date": (("time",), time_block),
}


@dataclass(frozen=True)
class CachedBlock:
    """A cached feature block. ``built`` is true if it had to be built after a cache miss."""

    features: FeatureSet
    built: bool


def load_or_build_blocks(
    spark: SparkSession,
    data_dir: str,
    block_names: Sequence[str],
    cache_dir: str | None = None,
    split: str = "train",
    table_dirs: Mapping[str, str] | None = None,
) -> dict[str, CachedBlock]:
    """Load each requested block from its own cache, first building any that are missing or stale.

    A block's cache key fingerprints the files of its source table, so changes to other tables do not invalidate it.
    All blocks share the same bucketing by id, so they join to each other or to a micro-batch without being shuffled.
    ``table_dirs`` overrides ``data_dir`` for individual tables, for example to read corrected copies.
    """
    if unknown := sorted(set(block_names) - {LABELS, *BLOCKS}):
        raise ValueError(f"the blocks are {BLOCKS}, not {unknown}")
    fs = HadoopFileSystem(spark)
    source_dirs = {f"{split}_{kind}": data_dir for kind in _BLOCK_SOURCES} | dict(
        table_dirs or {}
    )
    cache_root = fs.absolute(cache_dir or f"{get_shared_dir(spark)}/features")
    num_buckets = bucket_count_for_bytes(
        fs.size(
            resolve_table_path(
                spark, source_dirs[f"{split}_numeric"], f"{split}_numeric"
            )
        )
    )

    def load_table_blocks(kind: str) -> dict[str, CachedBlock]:
        table, (table_blocks, build) = f"{split}_{kind}", _BLOCK_SOURCES[kind]
        key = fingerprint(
            spark,
            source_dirs[table],
            [table],
            (FEATURE_FORMAT_VERSION, CATEGORY_COLUMNS.get(spark)),
        )
        caches = {
            name: VersionedDirectory(spark, f"{cache_root}/{name}/{key}")
            for name in table_blocks
            if name in block_names
        }
        missing = [name for name, cache in caches.items() if cache.latest() is None]
        table_features = (
            build(read_table(spark, source_dirs[table], table)) if missing else None
        )

        def load_or_build_block(name: str) -> CachedBlock:
            if name in missing:
                log.info(
                    "building the block %s of %s/%s", name, source_dirs[table], table
                )
                _save_block(caches[name], table_features, name, num_buckets)
            return CachedBlock(_load_block(spark, caches[name]), name in missing)

        return dict(
            zip(
                caches,
                run_concurrently(spark, load_or_build_block, caches),
                strict=True,
            )
        )

    kinds = [
        kind
        for kind, (table_blocks, _) in _BLOCK_SOURCES.items()
        if set(table_blocks) & set(block_names)
    ]
    return {
        name: block
        for blocks in run_concurrently(spark, load_table_blocks, kinds)
        for name, block in blocks.items()
    }


def stack_blocks(blocks: dict[str, CachedBlock]) -> FeatureSet:
    """Join the cached blocks column-wise into one feature set for the units in the labels block."""
    stacked = reduce(FeatureSet.beside, (block.features for block in blocks.values()))
    return replace(stacked, label_table=blocks[LABELS].features.table)


def load_training_features(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    with_times: bool = True,
) -> FeatureSet:
    """Load the labelled feature matrix from cached blocks, rebuilding any whose source data has changed."""
    block_names = [LABELS, *(BLOCKS if with_times else BLOCKS[:-1])]
    return stack_blocks(load_or_build_blocks(spark, data_dir, block_names, cache_dir))


def refresh_feature_cache(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    blocks: Sequence[str] = BLOCKS,
    table_dirs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Refresh the given blocks and return one summary row per ``block``, including whether this run ``built`` it.

    Metrics are the stored ``cells``, ``units`` with any cells, ``failed_cells`` from failed units, and ``abs_sum`` of all values.
    """
    cached_blocks = load_or_build_blocks(
        spark, data_dir, [LABELS, *blocks], cache_dir, table_dirs=table_dirs
    )

    def summarise_block(name: str) -> Column:
        values = col(name)["xs"]
        cell_count = size(values).cast("bigint")
        return struct(
            lit(name).alias("block"),
            lit(cached_blocks[name].built).alias("built"),
            count_where(lit(True), cell_count).alias("cells"),
            count_where(cell_count > 0).alias("units"),
            count_where(failed(), cell_count).alias("failed_cells"),
            count_where(lit(True), l1_norm(values)).alias("abs_sum"),
        )

    return (
        stack_blocks(cached_blocks)
        .table.agg(array(*map(summarise_block, blocks)).alias("blocks"))
        .select(inline("blocks"))
    )


def build_scoring_features(
    spark: SparkSession,
    data_dir: str,
    units: DataFrame | None = None,
    with_times: bool = True,
) -> FeatureSet:
    """Build feature blocks in the training layout for the test units, or for ``units`` if given."""
    tables = [
        read_test_table(spark, data_dir, kind) for kind in _get_table_kinds(with_times)
    ]
    return build_features(*tables, units=units)


def read_test_table(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read a test table. For wide tables, validate that the sensor columns match the training table."""
    test_df = read_table(spark, data_dir, f"test_{kind}")
    if kind != "categorical":
        read_sensor_layout(spark, data_dir, f"train_{kind}").require_same(
            SensorLayout.of(test_df)
        )
    return test_df


def train_feature_build(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return one labelled row per training unit and stored feature, using the feature cache."""
    return (
        load_training_features(spark, data_dir, cache_dir)
        .cells()
        .select("id", "feature_no", "block", "x", "response")
    )


def scoring_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per test unit and stored feature, using the same feature indexes as training."""
    return build_scoring_features(spark, data_dir).cells()


def assemble_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one labelled sparse row per training unit from the input tables, bypassing the cache."""
    features = build_features(
        *(
            read_table(spark, data_dir, f"train_{kind}")
            for kind in _get_table_kinds(with_times=True)
        )
    )
    return features.sparse_rows().select(
        "id", "response", lit(features.width).alias("width"), "indexes", "xs"
    )


def station_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations each training unit visited, based on a reading in the station's first column."""
    return stations.compute_station_presence(
        read_table(spark, data_dir, "train_numeric")
    )


def station_presence_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations each training unit visited, based on a reading in any of the station's columns."""
    return stations.compute_station_presence(
        read_table(spark, data_dir, "train_numeric"), rule="any"
    )


def time_spent_by_station(
    spark: SparkSession, data_dir: str, include_last: bool = False
) -> DataFrame:
    """Compute dwell time per training unit and station, as defined for the model features."""
    time_spent_df = stations.time_spent(
        read_table(spark, data_dir, "train_date"), include_last=include_last
    )
    return time_spent_df.select("id", "station", "station_no", "time_spent")


def time_spent_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time per training unit and station, including the station's last column."""
    return time_spent_by_station(spark, data_dir, include_last=True)


def station_visit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training unit's station visits in chronological order, with the wait times between them."""
    return stations.build_visit_timeline(read_table(spark, data_dir, "train_date"))


def _get_table_kinds(with_times: bool) -> list[str]:
    return (
        ["numeric", "categorical", "date"] if with_times else ["numeric", "categorical"]
    )


def _save_block(
    cache: VersionedDirectory, features: FeatureSet, name: str, num_buckets: int
) -> None:
    column, widths = (
        ("response", {}) if name == LABELS else (name, {name: features.widths[name]})
    )
    block_df = features.table.select("id", column)
    with cache.publish() as version:
        write_buckets(block_df, version.path, num_buckets)
        version.notes.update(
            widths=widths, schema=block_df.schema.jsonValue(), buckets=num_buckets
        )


def _load_block(spark: SparkSession, cache: VersionedDirectory) -> FeatureSet:
    version = cache.latest()
    block_df = read_buckets(
        spark,
        version.path,
        StructType.fromJson(version.notes["schema"]),
        version.notes["buckets"],
    )
    return FeatureSet(block_df, version.notes["widths"])
