"""A Merkle manifest of a corpus: one root hash that commits to all documents, and an inclusion proof for each.

Each source has a tree over its documents ordered by id, and a top-level tree combines the per-source roots
(*subroots*). Until a level has a single node, each group of 16 nodes (the last may be smaller) is replaced by the
SHA-256 of their concatenated hex digests.

Proofs (the ``witness`` column) are built incrementally. A task streams an aligned block of nodes into pending groups,
one per level, and each completed group extends the proofs of all leaves below it. The block roots are processed the
same way, tier by tier, and their proofs are propagated back down. This distributes a source of any size across all
tasks. Proofs can be larger than short documents, so per-document proofs are built in the last step and never shuffled.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from faultsieve.llm.batches import runs, rebatch_by_key
from faultsieve.llm.frames import materialize, estimate_num_partitions
from faultsieve.operators.joins import join_lookup
from faultsieve.operators.ordering import with_row_numbers

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
# Number of tree levels per block. Does not affect any digest.
BLOCK_LEVELS = 2

_NODES_PER_TASK = 500_000
_PROOF_BATCH_SIZE = 1024
_NODE_COLUMNS = ("tree", "position", "size", "digest")
_NODE_SCHEMA = "tree long, position long, size long, digest string"
_PROOF_SCHEMA = "array<struct<before: string, after: string>>"

# One pair per level: the concatenated digests of the left siblings and of the right siblings.
MerkleProof = list[tuple[str, str]]


def leaf_digest(**overrides: Column) -> Column:
    """Hash a row's ``LEAF_FIELDS``, with optional overrides. Each is encoded as 'byte_count:value', or '-' if null."""
    values = [overrides.get(name, col(name)).cast("string") for name in LEAF_FIELDS]
    encoded = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*[coalesce(value, lit("-")) for value in encoded]), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest root only if the document is unchanged."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """``entries`` has a row per document: ``doc_id``, ``source``, ``leaf``, ``presented``, ``subroot``, ``witness``."""

    root: str | None
    entries: DataFrame

    def verified(self) -> DataFrame:
        """Add ``root``, ``folded_root`` (recomputed from the presented leaf) and ``verified`` (whether they match)."""
        computed_root = compute_root_from_proof(col("presented"), col("witness"))
        entries = self.entries.withColumns(
            {"root": lit(self.root).cast("string"), "folded_root": computed_root}
        )
        return entries.withColumn(
            "verified", col("folded_root").eqNullSafe(col("root"))
        )


def build_manifest(
    docs: DataFrame, presented: Column | None = None, block_levels: int = BLOCK_LEVELS
) -> Manifest:
    """Build the manifest of all rows. ``presented`` is the leaf digest of a copy of each row to verify against it.

    Sources are ordered by their UTF-8 bytes and documents by id, both nulls first, with ties broken by leaf digest.
    Duplicate rows each get a leaf. Null and empty values hash differently, texts are hashed in full, and columns
    outside ``LEAF_FIELDS`` are ignored. A single node is its own root and adds no proof step. An empty input produces
    no entries and a root of None.
    """
    return _build_manifest_from_leaves(docs, leaf_digest(), presented, block_levels)


def extend_manifest(entries: DataFrame, root: str | None, docs: DataFrame) -> Manifest:
    """Add ``docs`` to a manifest using its stored entries, without rereading the existing texts.

    The result equals a full rebuild over both inputs, regardless of where the new ids and sources sort. A redelivered
    row therefore becomes a second leaf, and either input may be empty. Raises ``ValueError`` if the stored leaves do
    not reproduce ``root`` because an entry was changed, removed or duplicated. Stored ids and sources are trusted as
    long as they preserve the leaf order.
    """
    key_cols = [col("doc_id").cast("long"), col("source").cast("string")]
    # Materialize a snapshot so that validation and extension read the same leaves.
    stored = materialize(entries.select(*key_cols, "leaf"), "stored-leaves")
    if (
        actual_root := _build_manifest_from_leaves(
            stored, col("leaf"), None, BLOCK_LEVELS
        ).root
    ) != root:
        raise ValueError(f"the entries give the root {actual_root}, not {root}")
    return _build_manifest_from_leaves(
        stored.union(docs.select(*key_cols, leaf_digest())),
        col("leaf"),
        None,
        BLOCK_LEVELS,
    )


def _build_manifest_from_leaves(
    docs: DataFrame, leaf: Column, presented: Column | None, block_levels: int
) -> Manifest:
    if block_levels < 1:
        raise ValueError(f"a block spans at least one level, not {block_levels}")
    leaves, sources = _assign_leaf_positions(
        docs, leaf, lit(None).cast("string") if presented is None else presented
    )
    num_sources, num_leaves, max_tree_size = sources.agg(
        count("*"), F.sum("size"), F.max("size")
    ).first()
    source_trees = _TreeTiers(leaves, num_leaves or 0, max_tree_size or 0, block_levels)

    ranked = with_row_numbers(
        source_trees.tops.select("tree", "digest"), order_by=["tree"]
    )
    node_cols = {
        "below": col("tree"),
        "tree": lit(0),
        "position": col("row_no") - 1,
        "size": col("row_count"),
    }
    top_tree = _TreeTiers(
        ranked.withColumns(node_cols), num_sources, num_sources, block_levels
    )
    root = top_tree.tops.first()

    subroots = top_tree.witnessed(
        top_tree.tops.withColumn("witness", array().cast(_PROOF_SCHEMA))
    )
    entries = source_trees.witnessed(subroots.withColumn("tree", col("below")))
    entries = entries.withColumnsRenamed({"digest": "leaf", "top": "subroot"})
    presented_col = col("leaf" if presented is None else "presented").alias("presented")
    return Manifest(
        root and root.digest,
        entries.select("doc_id", "source", "leaf", presented_col, "subroot", "witness"),
    )


def audit_copy(
    corpus_copy: DataFrame, entries: DataFrame, root: str | None
) -> DataFrame:
    """Reconcile a later copy of a corpus against a manifest's stored entries. Only ``root`` needs to be trusted.

    Returns one row per ``doc_id`` on either side (null counts as one id) with three counts: ``proven`` rows match an
    entry whose proof verifies against the root, ``unproven`` rows do not, and ``unmatched`` entries prove no row. Each
    entry proves at most one row, so a duplicate added later is unproven. ``status`` is 'added' if there are unproven
    rows, 'missing' if there are unmatched entries, 'changed' if there are both, and 'intact' otherwise.

    Two empty inputs return no rows. Neither texts nor proofs are shuffled. A row that was removed or duplicated
    together with its entry can only be detected by rebuilding the root.
    """
    doc_id = col("doc_id").cast("long")
    is_valid = compute_root_from_proof(col("leaf"), col("witness")) == lit(root).cast(
        "string"
    )
    expected = entries.select(
        doc_id, when(is_valid, col("leaf")).alias("leaf"), lit(True).alias("is_entry")
    )
    combined = expected.union(corpus_copy.select(doc_id, leaf_digest(), lit(False)))
    counts = combined.groupBy("doc_id", "leaf").agg(
        count_if("is_entry").alias("listed"), count_if(~col("is_entry")).alias("found")
    )
    proven = F.sum(least("listed", "found"))
    unproven = F.sum("found") - proven
    unmatched = F.sum("listed") - proven
    status = (
        when((unproven > 0) & (unmatched > 0), "changed")
        .when(unproven > 0, "added")
        .when(unmatched > 0, "missing")
        .otherwise("intact")
    )
    return counts.groupBy("doc_id").agg(
        proven.alias("proven"),
        unproven.alias("unproven"),
        unmatched.alias("unmatched"),
        status.alias("status"),
    )


class MerkleTreeBuilder:
    """Builds a tree of a given height from left to right, keeping one pending group of subtrees per level."""

    def __init__(self, height: int) -> None:
        self._open: list[list[tuple[str, list[MerkleProof]]]] = [
            [] for _ in range(height + 1)
        ]

    def append(self, digest: str, proofs: list[MerkleProof], level: int = 0) -> None:
        """Add a subtree and the partial proofs of its leaves, which are extended in place as groups complete."""
        self._open[level].append((digest, proofs))
        if len(self._open[level]) == FAN_OUT:
            self._complete(level)

    def finish(self) -> str:
        """Flush all pending groups, even if they are not full, and return the root digest."""
        for level in range(len(self._open) - 1):
            if self._open[level]:
                self._complete(level)
        ((root, _),) = self._open[-1]
        return root

    def _complete(self, level: int) -> None:
        siblings, self._open[level] = self._open[level], []
        concatenated = "".join(digest for digest, _ in siblings)
        leaf_proofs = []
        for idx, (digest, proofs) in enumerate(siblings):
            step = (
                concatenated[: idx * len(digest)],
                concatenated[(idx + 1) * len(digest) :],
            )
            for proof in proofs:
                proof.append(step)
            leaf_proofs += proofs
        self.append(
            hashlib.sha256(concatenated.encode()).hexdigest(), leaf_proofs, level + 1
        )


class _TreeTiers:
    """Materialized tree nodes (``tree``, ``position``, tree ``size``, ``digest``) and the tiers of block roots above.

    Tree ids are spaced at least the tree's size apart, so the tree id plus the block index is a unique block key.
    """

    def __init__(
        self, nodes: DataFrame, num_nodes: int, max_tree_size: int, levels: int
    ) -> None:
        self._levels = levels
        self._block = FAN_OUT**levels
        self._total = num_nodes
        self._tiers = []
        while max_tree_size > 1 or not self._tiers:
            blocks = self._in_blocks(
                self._keyed(nodes).select("key", *_NODE_COLUMNS), len(self._tiers)
            )
            roots = blocks.mapInArrow(
                partial(_compute_block_roots, levels), _NODE_SCHEMA
            )
            self._tiers.append(nodes)
            nodes = materialize(roots, "block-roots")
            max_tree_size = math.ceil(max_tree_size / self._block)
        self.tops = nodes

    def witnessed(self, roots: DataFrame) -> DataFrame:
        """Return the leaves with their tree's root (``top``) and full proof (``witness``), given the roots' proofs."""
        parents = roots.withColumns({"position": lit(0), "top": col("digest")})
        for tier, nodes in reversed(list(enumerate(self._tiers))):
            # Pass each block root's proof down as a header row with a null position, which sorts first in its block.
            headers = parents.select(
                (col("tree") + col("position")).alias("key"), "top", "witness"
            )
            combined = self._keyed(nodes).unionByName(headers, allowMissingColumns=True)
            schema = combined.schema.toNullable()
            compute_proofs = partial(
                _compute_block_proofs,
                self._levels,
                to_arrow_type(schema["witness"].dataType),
            )
            parents = self._in_blocks(combined, tier).mapInArrow(compute_proofs, schema)
        return parents

    def _keyed(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("key", expr(f"tree + position div {self._block}"))

    def _in_blocks(self, df: DataFrame, tier: int) -> DataFrame:
        num_partitions = estimate_num_partitions(
            df.sparkSession, self._total // self._block**tier, _NODES_PER_TASK
        )
        # Only the lowest tier outputs far more data than it reads, so AQE may coalesce the other tiers' partitions.
        shuffled = (
            df.repartition("key")
            if tier or self._total <= self._block
            else df.repartition(num_partitions, "key")
        )
        return shuffled.sortWithinPartitions("key", "position")


def _assign_leaf_positions(
    docs: DataFrame, leaf: Column, presented: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the positioned leaf nodes and one row per source tree. A tree's id is the rank of its first leaf."""
    entry_cols = [
        col("doc_id").cast("long"),
        col("source").cast("string"),
        presented.alias("presented"),
    ]
    # A unique row id lets range partitioning split a long run of duplicate rows.
    hashed = docs.select(
        *entry_cols, leaf.alias("digest"), monotonically_increasing_id().alias("copy")
    )
    source_key = coalesce(concat(lit("+"), "source"), lit("")).cast("binary")
    keyed = materialize(hashed, "leaves").withColumn("name", source_key)
    ranked = with_row_numbers(keyed, order_by=["name", "doc_id", "digest", "copy"])
    trees = materialize(
        ranked.groupBy("name").agg(
            F.min("row_no").alias("tree"), count("*").alias("size")
        ),
        "trees",
    )
    leaves = join_lookup(ranked, trees, trees.count(), ["name"]).withColumn(
        "position", col("row_no") - col("tree")
    )
    return leaves.select(*_NODE_COLUMNS, "doc_id", "source", "presented"), trees


def _block_height(tree_size: int, levels: int) -> int:
    """Return a block's height, which can be less than ``levels`` only if the whole tree fits in one block."""
    return next(
        (height for height in range(levels) if tree_size <= FAN_OUT**height), levels
    )


def _compute_block_roots(
    levels: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_size = FAN_OUT**levels
    for table in rebatch_by_key(batches, "key"):
        (trees, positions, sizes, digests), roots = (
            table[name].to_pylist() for name in _NODE_COLUMNS
        ), []
        for start, stop in runs(table["key"].to_numpy()):
            builder = MerkleTreeBuilder(_block_height(sizes[start], levels))
            for digest in digests[start:stop]:
                builder.append(digest, [])
            roots.append(
                (
                    trees[start],
                    positions[start] // block_size,
                    -(-sizes[start] // block_size),
                    builder.finish(),
                )
            )
        yield pa.record_batch(list(zip(*roots, strict=True)), names=_NODE_COLUMNS)


def _compute_block_proofs(
    levels: int, kind: pa.DataType, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(_PROOF_BATCH_SIZE)
    )
    for table in rebatch_by_key(chunks, "key"):
        digests = table["digest"].to_pylist()
        proofs = []
        header_indices = []
        for header_idx, stop in runs(table["key"].to_numpy()):
            builder, block_proofs = (
                MerkleTreeBuilder(
                    _block_height(table["size"][header_idx + 1].as_py(), levels)
                ),
                [],
            )
            for digest in digests[header_idx + 1 : stop]:
                block_proofs.append(proof := [])
                builder.append(digest, [proof])
            builder.finish()
            parent_proof = [
                (step["before"], step["after"])
                for step in table["witness"][header_idx].as_py()
            ]
            proofs += (proof + parent_proof for proof in block_proofs)
            header_indices += [header_idx] * len(block_proofs)
        nodes = table.drop_columns(["top", "witness"]).filter(
            table["position"].is_valid()
        )
        nodes = nodes.append_column(
            "top", table["top"].take(header_indices)
        ).combine_chunks()
        yield from nodes.append_column("witness", pa.array(proofs, kind)).to_batches()
