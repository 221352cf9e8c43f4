"""Bin-pack tokenized documents into fixed-capacity sequences using large-item matching, then best-fit decreasing.

At most two pieces longer than a third of the capacity fit in a sequence, so these are matched greedily: the largest is
paired with the largest piece that still fits. The smaller pieces are then placed, largest first, in the smallest gap
that can hold them.

Pieces of equal length are interchangeable, so the whole corpus is planned at once from a histogram of lengths. The plan
is a list of runs whose size depends on the capacity rather than the corpus size, and each piece is mapped to its slot
by its rank among pieces of the same length. No space is wasted at partition boundaries.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from faultsieve.llm.batches import rebatch_by_text_size
from faultsieve.llm.frames import materialize, quoted_columns, select_text
from faultsieve.llm.tokens import ID_BYTES, pack_ids, shared_encoder
from faultsieve.operators.joins import join_units
from faultsieve.operators.ordering import with_row_numbers
from faultsieve.sources.storage import create_local_dataframe

SEQUENCE_CAPACITY = 2048

_TEXT_BATCH_BYTES = 2**21
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


class PlacementRun(NamedTuple):
    """Equal-length pieces with consecutive ranks, assigned ``per_sequence`` at a time to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and return ``doc_id``, ``piece``, ``start``, ``length`` and packed ``ids``.

    Only documents longer than the capacity are split; the first piece may be shorter and the rest are full. A null or
    empty text yields just ``end_id``. Each row is treated as a separate document, even if its id is null or duplicated.
    """
    end_bytes = pack_ids([end_id])

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _TEXT_BATCH_BYTES):
            encoder, pieces = shared_encoder(vocabulary), []
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True
            ):
                ids = encoder.encode(text) + end_bytes
                num_tokens = len(ids) // ID_BYTES
                for piece_idx, stop in enumerate(
                    range(num_tokens % capacity or capacity, num_tokens + 1, capacity)
                ):
                    start = max(stop - capacity, 0)
                    pieces.append(
                        (
                            doc_id,
                            piece_idx,
                            start,
                            stop - start,
                            ids[start * ID_BYTES : stop * ID_BYTES],
                        )
                    )
            yield pa.record_batch(list(zip(*pieces, strict=True)), schema=_PIECE_SCHEMA)

    return select_text(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in it, overwriting these columns if present.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to the capacity. Pieces of equal length are
    placed in id order. Other columns, such as the token ids, are materialized once and excluded from the ranking step.
    An empty input returns no rows.
    """
    row_struct = struct(*quoted_columns(pieces.drop("sequence_id", "offset"))).alias(
        "whole"
    )
    materialized = materialize(
        pieces.select(monotonically_increasing_id().alias("id"), row_struct), "pieces"
    )
    metadata = materialized.select("id", "whole.doc_id", "whole.piece", "whole.length")

    length_counts = dict(metadata.groupBy("length").count().collect())
    schema = ", ".join(f"{name} long" for name in PlacementRun._fields)
    runs = create_local_dataframe(
        pieces.sparkSession, plan_sequences(length_counts, capacity), schema
    )
    placements = (
        with_row_numbers(
            metadata, order_by=["doc_id", "piece", "id"], within=["length"]
        )
        .join(broadcast(runs), "length")
        .withColumn("in_run", col("row_no") - 1 - col("first_rank"))
        .filter("in_run >= 0 and in_run < pieces")
        .selectExpr(
            "id",
            "first_sequence + in_run div per_sequence as sequence_id",
            "first_offset + in_run % per_sequence * length as offset",
        )
    )
    return join_units(materialized, placements).select(
        "whole.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its packed ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int = SEQUENCE_CAPACITY
) -> list[PlacementRun]:
    """Compute the placement runs for all pieces from the number of pieces of each length."""
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan = _PackingPlan(length_counts, capacity)
    plan.match([length for length in length_counts if 3 * length > capacity])
    for length in sorted(length_counts, reverse=True):
        plan.best_fit(length)
    return plan.runs


class _PackingPlan:
    """Tracks identically filled sequences as a single range, so one step can place any number of pieces."""

    def __init__(self, length_counts: Mapping[int, int], capacity: int) -> None:
        self.runs: list[PlacementRun] = []
        self._counts = length_counts
        self._left = dict(length_counts)
        self._capacity = capacity
        self._sequences = 0
        # Sorted tuples of (free space, first sequence id, number of sequences).
        self._gaps: list[tuple[int, int, int]] = []

    def match(self, lengths: list[int]) -> None:
        pending, remaining = sorted(lengths), self._left
        while pending:
            largest = pending[-1]
            num_candidates = bisect_right(
                pending,
                self._capacity - largest,
                hi=len(pending) - (remaining[largest] == 1),
            )
            matched = (
                [largest, pending[num_candidates - 1]] if num_candidates else [largest]
            )
            num_sequences = min(
                remaining[length] // matched.count(length) for length in matched
            )
            free_space = self._capacity
            first_sequence = self._open(num_sequences)
            for length in matched:
                free_space = self._place(
                    length, free_space, first_sequence, num_sequences, per_sequence=1
                )
                if not remaining[length]:
                    del pending[bisect_left(pending, length)]
            self._leave(free_space, first_sequence, num_sequences)

    def best_fit(self, length: int) -> None:
        """Place the remaining pieces of this length. A sequence stays the best fit until no more of them fit in it."""
        while remaining := self._left[length]:
            gap_idx = bisect_left(self._gaps, (length,))
            if gap_idx < len(self._gaps):
                free_space, first_sequence, num_sequences = self._gaps.pop(gap_idx)
            else:
                num_sequences = max(1, remaining // (self._capacity // length))
                free_space = self._capacity
                first_sequence = self._open(num_sequences)
            per_sequence = min(free_space // length, remaining)
            num_used = min(num_sequences, remaining // per_sequence)
            self._leave(
                self._place(length, free_space, first_sequence, num_used, per_sequence),
                first_sequence,
                num_used,
            )
            self._leave(free_space, first_sequence + num_used, num_sequences - num_used)

    def _open(self, num_sequences: int) -> int:
        self._sequences += num_sequences
        return self._sequences - num_sequences

    def _place(
        self,
        length: int,
        free_space: int,
        first_sequence: int,
        num_sequences: int,
        per_sequence: int,
    ) -> int:
        """Record a placement run and return the free space left in each of its sequences."""
        rank = self._counts[length] - self._left[length]
        num_pieces = num_sequences * per_sequence
        self.runs.append(
            PlacementRun(
                length,
                rank,
                num_pieces,
                first_sequence,
                per_sequence,
                self._capacity - free_space,
            )
        )
        self._left[length] -= num_pieces
        return free_space - length * per_sequence

    def _leave(self, free_space: int, first_sequence: int, num_sequences: int) -> None:
        if free_space and num_sequences:
            insort(self._gaps, (free_space, first_sequence, num_sequences))
