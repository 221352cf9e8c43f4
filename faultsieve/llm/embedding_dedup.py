"""Near-duplicate vectors by sorted projection passes (after Charikar, "Similarity Estimation Techniques", 2002).

Each pass orders the vectors by the concatenated signs of its own random projections, so that similar ones come to lie
close together, and compares each with a window of those that follow. The verified pairs of all passes are united into
components. A window cannot see all pairs of a group that is larger than itself, so the links inside each component are
then counted exactly.

The number of passes assumes that two vectors are compared whenever they fall into one cell, that is, agree in their
label and in the leading signs of a pass. In a cluster a cell holds far more than a window. Such crowded cells are
compared in full, in tiles, so what lies around a pair cannot hide it. If they held links that the windows missed,
further lots of passes search the crowded cells until one merges nothing.

Most vectors have no near duplicate, and shuffling them once per pass would be most of the cost. So the passes first run
on short signatures, and only the suspects, which have a similar signature in some window, are moved to be verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    expr,
    forall,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from faultsieve.llm.batches import runs, get_text_buffer
from faultsieve.llm.components import (
    LINK_SCHEMA,
    connected_components,
    build_spanning_links,
    union_components,
)
from faultsieve.llm.frames import bind_once, materialize
from faultsieve.operators.joins import join_units, join_lookup
from faultsieve.operators.ordering import with_row_numbers

SIMILARITY_THRESHOLD = 0.93
WINDOW_SIZE = 256
# The least chance that the passes find a lone pair right at the threshold, however the vectors are spread.
TARGET_RECALL = 0.999
# The most vectors on either side of one exact comparison.
TILE_SIZE = 1024
# The signs in a signature, and the chance that those of a pair right at the threshold differ too much to be noticed.
SIGNATURE_BITS = 256
PREFILTER_MISS_RATE = 1e-6

_WINDOWS_PER_BLOCK = 4
# One task compares all signatures of a cell of up to so many windows. In a larger cell every row is a suspect.
_WINDOWS_PER_PREFILTER = 8
# Passes that share a shuffle. More of them run one lot after the other, which bounds the disk in use.
_PASSES_PER_BATCH = 12
_SORT_COLUMNS = ("pass", "group", "code", "high")


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    window: int = WINDOW_SIZE,
    passes: int | None = None,
    tile: int = TILE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Per row of ``vec_id``, ``embedding`` and ``label``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Rows of equal label and length are linked if their cosine, in double precision, is at least the threshold.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the least id reachable, and the row with that
    id is kept. A row links with nothing if its id, label or vector is null, or its vector is empty, zero, or has a null
    or non-finite entry. Repeated rows are copies like any others, and no rows give none. By default ``passes`` follows
    from ``RECALL`` and the size of the largest label. Vectors that crowd into a narrow cone without being linked cost
    quadratic work.
    """
    if not 0 < threshold < 1 or min(window, tile) < 1:
        raise ValueError(
            "the threshold lies between 0 and 1, and windows and tiles hold at least one vector"
        )
    rows = _keyed(vectors)
    # Exact copies collapse before the shuffle. The stored numbers stay the same for every later read.
    copies = rows.filter("key is not null").groupBy("key", "group", "vector")
    distinct = copies.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = materialize(
        distinct.withColumn("id", monotonically_increasing_id()), "distinct-vectors"
    )

    largest = distinct.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    numbers = range(passes or estimate_num_passes(largest, threshold, window))
    lots = [
        numbers[first : first + _PASSES_PER_BATCH]
        for first in numbers[::_PASSES_PER_BATCH]
    ]
    signs = max(largest // window, 1).bit_length() - 1
    screened = [
        materialize(
            suspect_ids(distinct, lot, threshold, window, seed, signs), "suspect-ids"
        )
        for lot in lots
    ]
    marks = (
        reduce(DataFrame.unionByName, screened)
        .distinct()
        .withColumn("suspect", lit(True))
    )
    candidates = join_units(
        distinct, marks, "left", sum(ids.count() for ids in screened)
    )
    candidates = materialize(
        candidates.filter("suspect or copies > 1"), "candidate-vectors"
    )

    suspects = candidates.filter("suspect")
    links = [
        materialize(
            _find_window_links(suspects, lot, threshold, window, seed), "window-links"
        )
        for lot in lots
    ]
    roots = connected_components(reduce(DataFrame.unionByName, links)).toDF(
        "id", "root"
    )
    while lots:
        before = roots
        for lot in lots:
            cells = _hash_vectors(suspects, lot, seed).select(
                "id", _lsh_bucket_key(signs)
            )
            roots = _merge_oversized_buckets(
                suspects, cells, roots, threshold, window, tile
            )
        lots = (
            []
            if roots is before
            else [range(lots[-1].stop, lots[-1].stop + _PASSES_PER_BATCH)]
        )

    linked = roots.unionByName(roots.select(col("root").alias("id"), "root").distinct())
    members = join_units(candidates.drop("suspect"), linked, "left").filter(
        "root is not null or copies > 1"
    )
    members = materialize(
        members.withColumn("root", coalesce("root", "id")), "linked-vectors"
    )
    found = materialize(_count_links(members, threshold, tile), "link-counts")

    keys = materialize(rows.select("vec_id", "key"), "vector-keys")
    component = coalesce("component_id", "vec_id")
    return join_lookup(keys, found, found.count(), ["key"], "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        col("vec_id").eqNullSafe(component).alias("kept"),
    )


def estimate_num_passes(
    vectors: int,
    threshold: float = SIMILARITY_THRESHOLD,
    window: int = WINDOW_SIZE,
    recall: float = TARGET_RECALL,
) -> int:
    """A pair meets in a window if it shares about log2(vectors / window) leading signs. One window needs one pass."""
    if vectors <= window + 1:
        return 1
    meets = (1 - math.acos(threshold) / math.pi) ** math.log2(vectors / window)
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def max_hamming_distance(threshold: float = SIMILARITY_THRESHOLD) -> int:
    """The most bits in which the signatures of a linked pair may differ. That number is binomial, by the angle."""
    differs = math.acos(threshold) / math.pi
    bits = SIGNATURE_BITS
    chances = [
        math.comb(bits, apart) * differs**apart * (1 - differs) ** (bits - apart)
        for apart in range(bits + 1)
    ]
    return int(np.searchsorted(np.cumsum(chances), 1 - PREFILTER_MISS_RATE))


def suspect_ids(
    distinct: DataFrame,
    passes: range,
    threshold: float,
    window: int,
    seed: int,
    signs: int = 64,
) -> DataFrame:
    """The ``id`` of each row of ``id``, ``group``, ``key`` and ``vector`` that these passes might link.

    Its partner may lie in its window, or anywhere in its cell of so many leading ``signs``.
    Leaving the other rows out only brings the suspects closer in each order, so a pair still shares its window.
    """
    hashed = _hash_vectors(distinct, passes, seed)
    ordered = (
        hashed.repartitionByRange(*_SORT_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
        .select("id", "signature", _lsh_bucket_key(signs))
    )
    return ordered.mapInArrow(
        partial(_prefilter_partition, window, max_hamming_distance(threshold)),
        "id long",
    ).distinct()


def _keyed(vectors: DataFrame) -> DataFrame:
    """``group`` is equal for rows that may be compared, and ``key`` for exact copies. It is null for unusable rows."""
    vector = col("embedding")
    is_finite = forall(vector, lambda entry: F.abs(entry) < math.inf)
    usable = (
        isnotnull("vec_id")
        & isnotnull("label")
        & is_finite
        & exists(vector, lambda entry: entry != 0)
    )
    key = struct(
        *[xxhash64(lit(half), "label", vector).alias(half) for half in ("high", "low")]
    )
    return vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        when(usable, key).alias("key"),
        xxhash64("label", F.size(vector)).alias("group"),
        vector.alias("vector"),
    )


def _hash_vectors(distinct: DataFrame, passes: range, seed: int) -> DataFrame:
    return distinct.select("id", "group", "key.high", "vector").mapInArrow(
        partial(_compute_lsh_codes, passes, seed),
        "id long, group long, high long, signature binary, pass long, code long",
    )


def _lsh_bucket_key(signs: int) -> Column:
    """Equal for the rows of one pass and group that share so many leading signs. They are adjacent in the order."""
    leading = shiftrightunsigned("code", 64 - signs) if signs else lit(0)
    return xxhash64("pass", "group", leading).alias("cell")


def _find_window_links(
    distinct: DataFrame, passes: range, threshold: float, window: int, seed: int
) -> DataFrame:
    """The order is cut into blocks of equal size, whatever the labels' sizes, and each reads a window into the next."""
    ranked = with_row_numbers(
        _hash_vectors(distinct, passes, seed).drop("signature"), order_by=_SORT_COLUMNS
    )
    size = _WINDOWS_PER_BLOCK * window
    blocks = array_distinct(
        array(expr(f"row_no div {size}"), expr(f"(row_no - {window}) div {size}"))
    )
    placed = join_units(ranked, distinct.select("id", "vector")).select(
        explode(blocks).alias("block"),
        "row_no",
        xxhash64("pass", "group").alias("run"),
        "id",
        "vector",
    )
    return placed.groupBy("block").applyInArrow(
        lambda block: _link_block(block, threshold, window), LINK_SCHEMA
    )


def _merge_oversized_buckets(
    suspects: DataFrame,
    cells: DataFrame,
    roots: DataFrame,
    threshold: float,
    window: int,
    tile: int,
) -> DataFrame:
    """The roots after adding the links in each cell too large for a window, or ``roots`` itself if none merges any.

    The rows of a cell's largest component need no comparing with each other, so a crowd of near copies costs linear
    work. The others, the strays, fill the cell's first tiles, and each of those meets every tile of the cell once.
    """
    cells = materialize(
        join_units(cells, roots, "left").withColumn("root", coalesce("root", "id")),
        "cells",
    )
    parts = cells.groupBy("cell", "root").count()
    sizes = parts.groupBy("cell").agg(
        F.sum("count").alias("size"), F.max(struct("count", "root")).alias("main")
    )
    crowds = sizes.filter(f"size > {window + 1} and size > main.count").select(
        "cell",
        col("main.root").alias("main_root"),
        ceil(col("main.count") / tile).alias("main_tiles"),
        ceil((col("size") - col("main.count")) / tile).alias("stray_tiles"),
    )
    crowds = materialize(crowds, "crowds")
    if not (count := crowds.count()):
        return roots

    is_stray = col("root") != col("main_root")
    draw = xxhash64("id")
    strays = col("stray_tiles")
    own = when(is_stray, pmod(draw, strays)).otherwise(
        strays + pmod(draw, "main_tiles")
    )
    met = when(is_stray, strays + col("main_tiles")).otherwise(strays)
    placed = join_units(
        join_lookup(cells, crowds, count, ["cell"]), suspects.select("id", "vector")
    ).select(
        "cell",
        "root",
        "vector",
        own.alias("own"),
        explode(sequence(lit(0), met - 1)).alias("other"),
    )
    paired = placed.withColumns(
        {"first": F.least("own", "other"), "second": greatest("own", "other")}
    )
    links = paired.groupBy("cell", "first", "second").applyInArrow(
        lambda rows: _link_tiles(rows, threshold), LINK_SCHEMA
    )
    links = materialize(links, "crowd-links")
    if links.isEmpty():
        return roots
    return connected_components(links.unionByName(roots.toDF("node", "parent"))).toDF(
        "id", "root"
    )


def _count_links(members: DataFrame, threshold: float, tile: int) -> DataFrame:
    """Per ``key`` of a member of a component: ``n_links`` and ``component_id``. No pair leaves a task.

    Members within half the threshold's angle of the component's mean direction form its core. By the triangle
    inequality they all link with each other, so a crowd of near copies costs no comparisons. Only the others, the
    fringe, are compared with all members, in tiles that spread over the cluster.
    """
    entries = members.select(
        "root", posexplode(_normalize_vector(col("vector"))).alias("place", "entry")
    )
    sums = entries.groupBy("root", "place").agg(F.sum("entry").alias("entry"))
    centre = _normalize_vector(
        sort_array(collect_list(struct("place", "entry")))["entry"]
    )
    centres = materialize(sums.groupBy("root").agg(centre.alias("centre")), "centres")
    # A centre is as large as a row of a narrow table for each of its entries.
    size = centres.agg(F.sum(F.size("centre"))).first()[0] or 0
    in_core = (
        _dot_product(_normalize_vector(col("vector")), col("centre"))
        >= math.cos(math.acos(threshold) / 2) + 1e-9
    )
    members = join_lookup(members, centres, size, ["root"]).withColumn(
        "core", coalesce(in_core, lit(False))
    )
    members = materialize(members.drop("centre"), "cores")

    components = members.groupBy("root").agg(
        F.min("vec_id").alias("component_id"),
        F.sum(when(col("core"), col("copies"))).alias("core_rows"),
        ceil(count_if(~col("core")) / tile).alias("fringe_tiles"),
        ceil(F.count("*") / tile).alias("all_tiles"),
    )
    components = materialize(components, "components")
    members = join_lookup(members, components, components.count(), ["root"])

    def side(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.select(
            *("root", "key", "component_id", "copies", "core", "vector"),
            lit(own == "fringe").alias("asks"),
            pmod("key.high", f"{own}_tiles").alias(f"{own}_tile"),
            explode(sequence(lit(0), col(f"{other}_tiles") - 1)).alias(f"{other}_tile"),
        )

    tiles = side(members.filter("not core"), "fringe", "all").unionByName(
        side(members.filter("fringe_tiles > 0"), "all", "fringe")
    )
    compared = tiles.groupBy("root", "fringe_tile", "all_tile").applyInArrow(
        lambda rows: _count_tile_neighbours(rows, threshold),
        "key struct<high: long, low: long>, component_id long, near long",
    )
    by_core = members.filter("core").select(
        "key", "component_id", col("core_rows").alias("near")
    )
    return (
        compared.unionByName(by_core)
        .groupBy("key", "component_id")
        .agg((F.sum("near") - 1).alias("n_links"))
    )


def _compute_lsh_codes(
    passes: range, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Per vector and pass: its signature, and the signs of the pass's 64 projections as a number, the first highest."""
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            alike = batch.filter(pa.array(lengths == length))
            units = _normalize_rows(alike["vector"])
            narrow = alike.drop_columns("vector")
            signs = pa.py_buffer(
                _compute_sign_bits(units, SIGNATURE_BITS, [seed, 0, 1])
            )
            signatures = pa.Array.from_buffers(
                pa.binary(SIGNATURE_BITS // 8), len(alike), [None, signs]
            )
            narrow = narrow.append_column("signature", signatures.cast(pa.binary()))
            for number in passes:
                codes = (
                    _compute_sign_bits(units, 64, [seed, number])
                    .view(">i8")
                    .ravel()
                    .astype(np.int64)
                )
                numbered = narrow.append_column(
                    "pass", pa.array(np.full(len(alike), number))
                )
                yield numbered.append_column("code", pa.array(codes))


def _compute_sign_bits(units: np.ndarray, bits: int, seed: list[int]) -> np.ndarray:
    planes = np.random.default_rng(seed).normal(size=(units.shape[1], bits))
    return np.packbits(units @ planes > 0, axis=1)


def _prefilter_partition(
    window: int, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream through a sorted range. The window and cell at either end are suspects too, as they go on elsewhere."""
    held: list[pa.RecordBatch] = []
    seen = 0
    first_cell = None
    most = _WINDOWS_PER_PREFILTER * window
    for batch in filter(len, batches):
        rows = pa.concat_batches([*held, batch])
        words = (
            get_text_buffer(rows["signature"])[0]
            .view(np.uint64)
            .reshape(len(rows), -1)
            .T.copy()
        )
        cells = rows["cell"].to_numpy()
        first_cell = first_cell if seen else cells[0]
        suspect = (np.arange(len(rows)) < (window if seen < window else 0)) | (
            cells == first_cell
        )
        for gap in range(1, min(window + 1, len(rows))):
            similar = (
                np.bitwise_count(words[:, gap:] ^ words[:, :-gap]).sum(
                    axis=0, dtype=np.uint16
                )
                <= limit
            )
            suspect[gap:] |= similar
            suspect[:-gap] |= similar
        for start, stop in runs(cells):
            if stop - start > window + 1:
                suspect[start:stop] |= stop - start > most or _has_similar_signature(
                    words[:, start:stop], limit
                )
        yield rows.select(["id"]).filter(pa.array(suspect))
        in_last_cell = min(np.count_nonzero(cells == cells[-1]), most)
        held, seen = [rows[-max(window, in_last_cell) :]], seen + len(batch)
    yield from (last.select(["id"]) for last in held)


def _has_similar_signature(words: np.ndarray, limit: int) -> np.ndarray:
    """Per column of signature words, whether another one differs from it in at most ``limit`` bits."""
    apart = sum(
        np.bitwise_count(word[:, None] ^ word).astype(np.uint16) for word in words
    )
    return np.count_nonzero(apart <= limit, axis=1) > 1


def _link_block(block: pa.Table, threshold: float, window: int) -> pa.Table:
    block = block.sort_by("row_no")
    least = np.arange(len(block))
    for start, stop in runs(block["run"].to_numpy()):
        units = _normalize_rows(block["vector"][start:stop].combine_chunks())
        for first in range(0, len(units), window):
            left, right = np.nonzero(
                units[first : first + window] @ units[first : first + 2 * window].T
                >= threshold
            )
            in_window = (left < right) & (right <= left + window)
            least = union_components(
                least, start + first + left[in_window], start + first + right[in_window]
            )
    return pa.table(build_spanning_links(block["id"].to_numpy(), least))


def _link_tiles(rows: pa.Table, threshold: float) -> pa.Table:
    """Links between the components that touch across two tiles, or inside a tile that meets itself."""
    own = rows["own"].to_numpy()
    other = rows["other"].to_numpy()
    first = np.flatnonzero(own <= other)
    second = np.flatnonzero(own >= other)
    units = _normalize_rows(rows["vector"].combine_chunks())
    left, right = np.nonzero(units[first] @ units[second].T >= threshold)
    roots, places = np.unique(rows["root"].to_numpy(), return_inverse=True)
    return pa.table(
        build_spanning_links(
            roots,
            union_components(
                np.arange(len(roots)), places[first[left]], places[second[right]]
            ),
        )
    )


def _count_tile_neighbours(rows: pa.Table, threshold: float) -> pa.Table:
    """The rows near each fringe vector, itself included, and the fringe rows near each core vector."""
    asks = rows["asks"].to_numpy()
    fringe = np.flatnonzero(asks)
    others = np.flatnonzero(~asks)
    units = _normalize_rows(rows["vector"].combine_chunks())
    copies = rows["copies"].to_numpy()
    linked = units[fringe] @ units[others].T >= threshold
    near = np.zeros(len(rows), np.int64)
    near[fringe] = linked @ copies[others]
    near[others] = (copies[fringe] @ linked) * rows["core"].to_numpy()[others]
    return rows.select(["key", "component_id"]).append_column("near", pa.array(near))


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as unit rows. Scaling by the largest entry first keeps the squares in range."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _normalize_vector(vector: Column) -> Column:
    """The same as an expression. A zero vector, as a mean may be, becomes nulls."""

    def divided(entries: Column, by: Column) -> Column:
        return bind_once(
            by,
            lambda divisor: transform(
                entries, lambda entry: try_divide(entry.cast("double"), divisor)
            ),
        )

    scaled = divided(vector, array_max(transform(vector, lambda entry: F.abs(entry))))
    return bind_once(
        scaled, lambda entries: divided(entries, sqrt(_dot_product(entries, entries)))
    )


def _dot_product(one: Column, other: Column) -> Column:
    return aggregate(
        zip_with(one, other, lambda x, y: x * y),
        lit(0.0),
        lambda total, term: total + term,
    )
