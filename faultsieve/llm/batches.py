"""Helpers for processing Arrow record batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most ``target_bytes`` of ``text`` plus one document. Documents are never split."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        for start, stop in runs(lengths_to_offsets(lengths) // target_bytes):
            yield batch.slice(start, stop - start)


def get_text_buffer(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets. Null is treated as empty."""
    binary = text.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` so that no group is split. The caller must limit the group size."""
    pending: list[pa.RecordBatch] = []
    pending_key = None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.argmax(keys == keys[-1]))
        if last_group_start or (pending and pending_key != keys[-1]):
            yield pa.Table.from_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
        pending_key = keys[-1]
    if pending:
        yield pa.Table.from_batches(pending)


def runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the ``(start, stop)`` indexes of each run of consecutive equal keys."""
    boundaries = (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()
    return pairwise([0, *boundaries, len(keys)] if len(keys) else [])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths
