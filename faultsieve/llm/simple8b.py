"""Simple-8b encoding of token IDs (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of each 64-bit word are a selector for the number of codes packed into the other 60, starting at the
least significant bit. Each ID is encoded as ``id + 1``. Code 0 is an escape for IDs too large to justify widening the
neighboring codes; these are stored in order in a separate array. Words never span blocks, and each block's word and
escape offsets are stored, so blocks can be decoded independently or in bulk with vectorized operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from faultsieve.llm.batches import lengths_to_offsets

# Codes per word and bits per code, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BITS = 60 // SELECTOR_COUNTS

IDS_PER_BLOCK = 1024
# IDs whose code needs more bits than this are escaped, so a word can hold at least four codes.
CODE_BITS = 15


@dataclass(frozen=True)
class EncodedIds:
    """An encoded sequence of ``size`` IDs. Both offset arrays have one entry per block plus a final end offset."""

    size: int
    block_ids: int
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the IDs in ``[start, stop)``, decoding only the blocks that contain them."""
        stop = self.size if stop is None else stop
        start_block = start // self.block_ids
        stop_block = -(-stop // self.block_ids)
        ids = _unpack(
            self.words[self.word_offsets[start_block] : self.word_offsets[stop_block]]
        )
        is_escaped = ids == 0
        ids -= 1
        ids[is_escaped] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[stop_block]
        ]
        return ids[start - start_block * self.block_ids :][: stop - start]


def encode(
    ids: np.ndarray, ids_per_block: int = IDS_PER_BLOCK, code_bits: int = CODE_BITS
) -> EncodedIds:
    """Encode unsigned 32-bit IDs greedily, packing as many codes into each word as any selector allows."""
    if not 1 <= code_bits <= 32:
        raise ValueError(f"a code has 1 to 32 bits, not {code_bits}")
    escape_indices = np.flatnonzero(ids >= 2**code_bits - 1)
    codes = ids + np.uint32(1)
    codes[escape_indices] = 0
    block_bounds = np.append(np.arange(0, len(ids), ids_per_block), len(ids))
    selectors = _find_densest_selectors(codes, block_bounds)

    # Each word's start depends on the previous word, so vectorize across blocks, advancing one word per iteration.
    is_word_start = np.zeros(len(ids), bool)
    positions = block_bounds[:-1]
    block_ends = block_bounds[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        positions, block_ends = (
            positions[positions < block_ends],
            block_ends[positions < block_ends],
        )
    word_starts = np.flatnonzero(is_word_start)

    escapes = ids[escape_indices]
    return EncodedIds(
        size=len(ids),
        block_ids=ids_per_block,
        word_offsets=np.searchsorted(word_starts, block_bounds),
        escape_offsets=np.searchsorted(escape_indices, block_bounds),
        words=_pack(codes, word_starts, selectors[word_starts]),
        escapes=escapes.astype("<u2" if escapes.max(initial=0) < 2**16 else "<u4"),
    )


def _find_densest_selectors(codes: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the smallest selector that fits a word starting at each position. All larger selectors also fit."""
    remaining_in_block = np.repeat(
        block_bounds[1:].astype(np.int32), np.diff(block_bounds)
    ) - np.arange(len(codes), dtype=np.int32)
    max_bits = np.frexp(codes)[1].astype(np.uint8)
    selectors = np.full(len(codes), len(SELECTOR_COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        count = int(SELECTOR_COUNTS[selector])
        bits = int(SELECTOR_BITS[selector])
        extra_codes = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        max_bits = np.maximum(max_bits[:-extra_codes], max_bits[extra_codes:])
        selectors[: len(max_bits)] -= (max_bits <= bits) & (
            remaining_in_block[: len(max_bits)] >= count
        )
    return selectors


def _pack(
    codes: np.ndarray, word_starts: np.ndarray, selectors: np.ndarray
) -> np.ndarray:
    words = selectors.astype("<u8") << 60
    for selector in np.flatnonzero(SELECTOR_BITS):
        word_indices = np.flatnonzero(selectors == selector)
        bits = int(SELECTOR_BITS[selector])
        selected_starts = word_starts[word_indices]
        packed = words[word_indices]
        for slot in range(SELECTOR_COUNTS[selector]):
            packed |= codes[selected_starts + slot].astype(np.uint64) << (slot * bits)
        words[word_indices] = packed
    return words


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> 60).astype(np.uint8)
    counts = SELECTOR_COUNTS[selectors]
    word_starts = lengths_to_offsets(counts)
    codes = np.zeros(counts.sum(), "<u4")
    for selector in np.flatnonzero(SELECTOR_BITS):
        word_indices = np.flatnonzero(selectors == selector)
        bits = int(SELECTOR_BITS[selector])
        selected_starts = word_starts[word_indices]
        packed = words[word_indices]
        for slot in range(SELECTOR_COUNTS[selector]):
            codes[selected_starts + slot] = (packed >> (slot * bits)) & (2**bits - 1)
    return codes
