"""Build a prefix trie over conversations to estimate the savings from prefix caching.

Each conversation is encoded as a *path* with one fixed-width step per turn, so sorting the paths yields a depth-first
traversal of the trie. Sampled splitters range-partition that order into shards. Any node that spans multiple shards
is a prefix of some splitter, so the trie of the splitters (the *skeleton*) is the only state shared between shards.
The skeleton is broadcast, each shard computes its local nodes in a single traversal, and the partial aggregates for
skeleton nodes are summed across shards. The number of passes is independent of trie depth, and a hot prefix or a
heavily duplicated conversation is spread over many shards instead of causing skew.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    lpad,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultsieve.llm.frames import materialize, estimate_num_partitions, uniform
from faultsieve.operators.joins import join_lookup

TURNS_PER_SHARD = 1_000_000

# Sizes in bytes. Each step is a 128-bit hash of the turn followed by the length of its text.
_STEP, _LENGTH = 20, 4
_SAMPLES_PER_SHARD = 16
# Byte budget for sampled paths. Long paths are truncated, which can skew shard sizes but never affects correctness.
_SAMPLE_BYTES = 2**27
_ROWS_PER_BATCH = 4096
_ROOT_NODE = 0
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_TRAVERSAL_SCHEMA = (
    "node int, parent_node int, conv_id long, depth long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, first_end long, ends string, parent_conv_id long"
)


def collect_turns(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate (``conv_id``, ``turn``, ``role``, ``text``) rows into one row per conversation with a ``turns`` array.

    Turns are ordered by turn number (nulls first), then by role and text. A null role or text becomes an empty string,
    duplicate rows are kept as duplicate turns, and rows with a null ``conv_id`` are dropped. ``keys`` are additional
    grouping columns to include in the output.
    """
    message_columns = [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    ]
    turns = transform(
        sort_array(collect_list(struct("turn", *message_columns))),
        lambda turn: turn.dropFields("turn"),
    )
    return (
        rows.where("conv_id is not null")
        .groupBy(*keys, "conv_id")
        .agg(turns.alias("turns"))
    )


def build_prefix_trie(
    conversations: DataFrame, turns_per_shard: int = TURNS_PER_SHARD
) -> DataFrame:
    """Return one row per distinct prefix of the conversations (``conv_id``, and ``turns`` of ``role`` and ``text``).

    The root has ``depth`` 0. ``n_convs`` counts the conversations that share a node's prefix. Their minimum id labels
    the node: it is the node's ``conv_id`` and the ``parent_conv_id`` of its ``n_children`` children. ``n_leaves`` and
    ``saved_tokens`` cover the node's subtree, including the node itself. Each node saves the length of its last turn's
    text, in code points, for all but one of its conversations. ``ends_sha256`` is the hash of the ascending,
    comma-separated ids of the conversations that end at the node.

    Conversations with null or empty ``turns`` end at the root, a null role or text is treated as empty, and rows with
    a null id are dropped. All other rows are counted, including duplicates. Empty input produces no nodes. Texts are
    read once, in full, and are never shuffled.
    """
    encoded = conversations.select(
        col("conv_id").cast("long"), _encode_path(col("turns")).alias("path")
    )
    paths = materialize(encoded.where("conv_id is not null"), "trie-paths")
    skeleton = _SplitterTrie(_sample_splitters(paths, turns_per_shard))
    skeleton_broadcast = paths.sparkSession.sparkContext.broadcast(skeleton)

    sharded_paths = paths.mapInArrow(
        partial(_assign_shards, skeleton_broadcast),
        "conv_id long, path binary, shard int",
    )
    sorted_shards = sharded_paths.repartitionById(
        skeleton.shards, "shard"
    ).sortWithinPartitions("shard", "path", "conv_id")
    traverse = partial(
        _traverse_shards,
        skeleton_broadcast,
        to_arrow_schema(StructType.fromDDL(_TRAVERSAL_SCHEMA)),
    )
    shard_nodes = materialize(
        sorted_shards.mapInArrow(traverse, _TRAVERSAL_SCHEMA), "trie-shards"
    )

    partial_aggregates = shard_nodes.where("node is not null")
    totals = partial_aggregates.groupBy("node", "parent_node", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
    )
    # Partial hashes cannot be merged, so hash incrementally: each shard's ids arrive as one chunk and are not buffered.
    id_chunks = (
        partial_aggregates.where("ends != ''")
        .select("node", "first_end", "ends")
        .repartition("node")
    )
    id_chunks = id_chunks.sortWithinPartitions(
        "node", "first_end", substring_index("ends", ",", -1).cast("long")
    )
    hashes = id_chunks.mapInArrow(_hash_ends, "node int, ends_sha256 string")
    skeleton_size = len(skeleton.last_shards)
    skeleton_nodes = join_lookup(
        totals, hashes, skeleton_size, ["node"], "left"
    ).fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])

    local_nodes = shard_nodes.where("node is null").withColumn(
        "ends_sha256", sha2("ends", 256)
    )
    parent_lookup = totals.select(
        col("node").alias("parent_node"), col("conv_id").alias("parent_name")
    )
    nodes = join_lookup(
        local_nodes.unionByName(skeleton_nodes, allowMissingColumns=True),
        parent_lookup,
        skeleton_size,
        ["parent_node"],
        "left",
    )
    parent_conv_id = coalesce("parent_conv_id", "parent_name").alias("parent_conv_id")
    return nodes.select(
        "conv_id", "depth", parent_conv_id, *_SUM_COLUMNS, "ends_sha256"
    )


class _SplitterTrie:
    """Trie of the splitters. Each (path, id) splitter is the inclusive lower bound of a shard after the first."""

    def __init__(self, splitters: Sequence[tuple[bytes, int]]) -> None:
        self.splitters = splitters
        self.shards = len(splitters) + 1
        self.children: dict[tuple[int, bytes], int] = {}
        self.last_shards = {_ROOT_NODE: len(splitters)}
        for shard, (path, _) in enumerate(splitters, start=1):
            node = _ROOT_NODE
            for step in _steps(path):
                node = self.children.setdefault((node, step), len(self.children) + 1)
                self.last_shards[node] = shard


@dataclass(slots=True)
class _OpenNode:
    """A node on the traversal stack. ``node`` is its skeleton node id, or None if it is local to the shard."""

    step: bytes
    node: int | None
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)
    # Rows of completed children, buffered until this node's minimum conv_id is known.
    waiting: list[tuple] = field(default_factory=list)


def _encode_path(turns: Column) -> Column:
    def encode_turn(turn: Column) -> Column:
        role, text = (
            coalesce(turn[name].cast("string"), lit("")) for name in ("role", "text")
        )
        digest = sha2(
            concat(octet_length(role).cast("string"), lit(":"), role, text), 256
        )
        return concat(
            substring(digest, 1, 2 * (_STEP - _LENGTH)),
            lpad(F.hex(length(text)), 2 * _LENGTH, "0"),
        )

    return unhex(concat_ws("", transform(turns, encode_turn)))


def _steps(path: bytes) -> list[bytes]:
    return [path[start : start + _STEP] for start in range(0, len(path), _STEP)]


def _sample_splitters(
    paths: DataFrame, turns_per_shard: int
) -> list[tuple[bytes, int]]:
    """Return sorted shard boundaries that roughly balance the turns per shard, using a sample of bounded size."""
    weight = length("path") / _STEP + 1
    total_weight = paths.agg(F.sum(weight)).first()[0] or 0
    num_shards = estimate_num_partitions(
        paths.sparkSession, total_weight, turns_per_shard
    )
    target_samples = num_shards * _SAMPLES_PER_SHARD
    max_path_bytes = max(1, _SAMPLE_BYTES // (2 * target_samples * _STEP)) * _STEP
    sampled_paths = paths.where(
        uniform(0, "conv_id", "path") * total_weight < target_samples * weight
    ).limit(2 * target_samples)
    keys = sampled_paths.select(
        substring("path", 1, max_path_bytes), "conv_id"
    ).collect()
    sample = sorted((bytes(path), conv_id) for path, conv_id in keys)
    return sorted(
        {
            sample[shard * len(sample) // num_shards]
            for shard in range(1, num_shards)
            if sample
        }
    )


def _assign_shards(
    skeleton: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shard_ids = [
            bisect_right(skeleton.value.splitters, key)
            for key in _rows([batch], "path", "conv_id")
        ]
        yield batch.append_column("shard", pa.array(shard_ids, pa.int32()))


def _rows(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in names), strict=True)
    )


def _traverse_shards(
    skeleton: Broadcast, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, conversations in groupby(
        _rows(batches, "shard", "path", "conv_id"), itemgetter(0)
    ):
        nodes = _traverse_shard(skeleton.value, shard, conversations)
        while chunk := list(islice(nodes, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)


def _traverse_shard(
    skeleton: _SplitterTrie, shard: int, conversations: Iterable[tuple[int, bytes, int]]
) -> Iterator[tuple]:
    """Traverse one sorted shard depth-first, streaming a row for each node that has conversations in the shard."""
    stack: list[_OpenNode] = []

    def pop_node() -> Iterator[tuple]:
        current = stack.pop()
        parent = stack[-1] if stack else None
        # Apply once-per-node adjustments only in the node's last shard, to avoid double counting. Longer paths sort
        # after their prefix, so that shard sees a child if the node has any.
        if current.node is None or skeleton.last_shards[current.node] == shard:
            current.n_leaves += not current.n_children
            current.saved_tokens -= int.from_bytes(current.step[-_LENGTH:])
            if parent:
                parent.n_children += 1
        current.n_convs += len(current.ends)
        current.saved_tokens += current.n_convs * int.from_bytes(
            current.step[-_LENGTH:]
        )

        sums = [getattr(current, name) for name in _SUM_COLUMNS]
        end_ids = ",".join(map(str, current.ends))
        row = (
            current.node,
            parent and parent.node,
            current.conv_id,
            len(stack),
            *sums,
            min(current.ends, default=None),
            end_ids,
        )
        yield from ((*child, current.conv_id) for child in current.waiting)
        if parent and parent.node is None:
            parent.waiting.append(row)
        else:
            yield *row, None
        if parent:
            parent.conv_id = min(parent.conv_id, current.conv_id)
            parent.n_convs += current.n_convs
            parent.n_leaves += current.n_leaves
            parent.saved_tokens += current.saved_tokens

    for _, path, conv_id in conversations:
        steps, prefix_length = [b"", *_steps(path)], 0
        while (
            prefix_length < min(len(steps), len(stack))
            and steps[prefix_length] == stack[prefix_length].step
        ):
            prefix_length += 1
        while len(stack) > prefix_length:
            yield from pop_node()
        for step in steps[prefix_length:]:
            stack.append(
                _OpenNode(
                    step,
                    (
                        skeleton.children.get((stack[-1].node, step))
                        if stack
                        else _ROOT_NODE
                    ),
                    conv_id,
                )
            )
        stack[-1].ends.append(conv_id)
    while stack:
        yield from pop_node()


def _hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = {}
    for node, id_chunks in groupby(_rows(batches, "node", "ends"), itemgetter(0)):
        digest = hashlib.sha256()
        for index, (_, end_ids) in enumerate(id_chunks):
            digest.update(f",{end_ids}".encode() if index else end_ids.encode())
        hashes[node] = digest.hexdigest()
    yield pa.record_batch(
        {
            "node": pa.array(hashes, pa.int32()),
            "ends_sha256": pa.array(hashes.values(), pa.string()),
        }
    )
