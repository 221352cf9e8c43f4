import math
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultsieve.llm import packing, queries
from faultsieve.llm.tokens import pack_ids, vocabulary_path
from tests.llm.corpus import (
    bag,
    document,
    odd_documents,
    prose,
    table,
    encode_text,
    write_table,
)


def compute_reference_packing(lengths, capacity):
    """Run the same bin-packing algorithm as `plan_sequences`, placing one piece at a time."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop()])
        if candidates := [
            length for length in large_lengths if length + bins[-1][0] <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            bins[-1].append(candidates[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [bin_ for bin_ in bins if sum(bin_) + length <= capacity]:
            max(candidates, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def validate_and_count_tokens(placements, capacity):
    """Assert that pieces have no gaps or overlaps, and return the sorted per-sequence token counts."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values(), default=0) <= capacity
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    return sorted(end_offsets.values())


@settings(max_examples=500)
@given(st.integers(1, 30), st.data())
def test_histogram_plan_matches_reference_packing(capacity, data):
    counts = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 12)))
    placements, ranks = [], defaultdict(list)
    for run in packing.plan_sequences(counts, capacity):
        ranks[run.length] += range(run.first_rank, run.first_rank + run.pieces)
        positions = (divmod(i, run.per_sequence) for i in range(run.pieces))
        placements += [
            (
                run.first_sequence + seq_index,
                run.first_offset + slot * run.length,
                run.length,
            )
            for seq_index, slot in positions
        ]
    assert ranks == {length: list(range(count)) for length, count in counts.items()}
    assert validate_and_count_tokens(placements, capacity) == sorted(
        map(sum, compute_reference_packing(list(Counter(counts).elements()), capacity))
    )


def test_plan_stays_small_for_a_trillion_pieces():
    assert (
        len(
            packing.plan_sequences(
                {length: 10**12 // (length + 99) for length in range(1, 2049)}
            )
        )
        < 20_000
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.plan_sequences({9: 1}, 8)


def test_splits_only_long_documents_and_packs_near_optimally(spark, tmp_path):
    docs = [
        *odd_documents(),
        *(document(size, " a" * size) for size in (2046, 2047, 2048, 4095)),
    ]
    expected = Counter()
    for doc_id, text, *_ in docs:
        token_ids = [*encode_text(text), 0]
        start = 0
        piece_index = 0
        while start < len(token_ids):
            length = (len(token_ids) - start) % 2048 or 2048
            expected[
                doc_id,
                piece_index,
                start,
                length,
                zlib.crc32(pack_ids(token_ids[start : start + length])),
            ] += 1
            start = start + length
            piece_index = piece_index + 1

    result_df = queries.best_fit_packing(spark, write_table(tmp_path, docs))
    assert bag(result_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    token_counts = validate_and_count_tokens(
        result_df.select("sequence_id", "offset", "length").collect(), 2048
    )
    assert len(token_counts) <= math.ceil(sum(token_counts) / 2048) + 1


def test_sequences_contain_documents_at_recorded_offsets(spark, setting, tmp_path):
    setting("spark.faultsieve.broadcastRows", 2)
    texts = {i: prose(i, 1 + i % 12) for i in range(60)}
    docs_df = table(spark, tmp_path, [document(*entry) for entry in texts.items()])
    pieces_df = packing.split_into_pieces(
        docs_df, vocabulary_path(), end_id=9, capacity=64
    )
    actual = {}
    for sequence in packing.assemble_sequences(
        packing.pack_pieces(pieces_df, capacity=64)
    ).collect():
        end_offsets = [*sequence.offsets[1:], 64]
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, end_offsets, strict=True
        ):
            actual[doc_id] = sequence.ids[4 * start : 4 * end]
    assert actual == {
        doc_id: pack_ids([*encode_text(text), 9]) for doc_id, text in texts.items()
    }


def test_empty_table_returns_no_pieces(spark, empty_corpus):
    assert queries.best_fit_packing(spark, empty_corpus).collect() == []
