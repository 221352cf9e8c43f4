"""Connected components via small-star/large-star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).

Each edge points from a node to a parent with a smaller id. Small-star partitions edges by node and runs union-find in
each task. Large-star repoints each edge to its parent's smallest parent. That step is a join in which the roots of
large components are hot keys, looked up without a shuffle. No task needs to hold an entire component, and the edge
count never grows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)

from faultsieve.llm.frames import materialize, estimate_num_partitions
from faultsieve.operators.joins import join_lookup

LINK_SCHEMA = "node long, parent long"
LINKS_PER_PARTITION = 500_000


def connected_components(
    links: DataFrame, links_per_part: int = LINKS_PER_PARTITION
) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest id in its component. Roots get no row of their own.

    ``links`` has two non-null id columns. Edge direction, duplicates and self-loops are ignored. All edges from a node
    to smaller ids go to the same task, so pass a spanning tree for each group rather than all of its pairs.
    """
    oriented_df = links.select(
        greatest(*links.columns).alias("node"), least(*links.columns).alias("parent")
    )
    links = materialize(oriented_df.filter("node != parent"), "links")
    num_links = links.count()
    if num_links == 0:
        return links.toDF("node", "root")
    partition_key = pmod(
        xxhash64("node"),
        lit(estimate_num_partitions(links.sparkSession, num_links, links_per_part)),
    )

    while True:
        small_star_df = links.groupBy(partition_key).applyInArrow(
            _small_star, LINK_SCHEMA
        )
        # Each partition contributes at most one parent per node.
        parents_df = materialize(
            small_star_df.groupBy("node").agg(collect_set("parent").alias("parents")),
            "stars",
        )
        num_nodes, max_parents = parents_df.agg(
            count("*"), F.max(size("parents"))
        ).first()

        min_parent_df = parents_df.select(
            col("node").alias("parent"), array_min("parents").alias("above")
        )
        joined_df = join_lookup(
            parents_df.select("node", explode("parents").alias("parent")),
            min_parent_df,
            num_nodes,
            ["parent"],
            "left",
        )
        if max_parents == 1 and not joined_df.filter("above is not null").count():
            return min_parent_df.toDF("node", "root")
        links = joined_df.select("node", coalesce("above", "parent").alias("parent"))


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into a union-find forest and return it. ``roots[i]`` is the smallest index in the component of i."""
    while True:
        left, right = roots[left], roots[right]
        needs_union = left != right
        if not needs_union.any():
            return roots
        left = left[needs_union]
        right = right[needs_union]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def build_spanning_links(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Link each id in a local forest to the smallest id in its tree, which is enough to preserve the components."""
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    parents = min_ids[roots]
    return pa.record_batch(
        {"node": ids[ids != parents], "parent": parents[ids != parents]}
    )


def _small_star(links: pa.Table) -> pa.Table:
    ids, endpoints = np.unique(
        [links["node"].to_numpy(), links["parent"].to_numpy()], return_inverse=True
    )
    return pa.table(
        build_spanning_links(
            ids, union_components(np.arange(len(ids)), *endpoints.reshape(2, -1))
        )
    )
