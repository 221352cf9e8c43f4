import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultsieve.llm import queries, simple8b, token_files
from faultsieve.llm.tokens import pack_ids, vocabulary_path
from tests.llm.corpus import bag, odd_documents, encode_text

variable_width_ids = st.integers(0, 32).flatmap(
    lambda bits: st.integers(0, 2**bits - 1)
)
token_runs = st.tuples(variable_width_ids, st.sampled_from([1, 2, 7, 300]))


@settings(deadline=None)
@given(
    st.lists(token_runs, max_size=12),
    st.sampled_from([1, 50, 1024]),
    st.sampled_from([1, 15, 32]),
    st.data(),
)
def test_simple8b_round_trips_full_arrays_and_slices(runs, block_size, code_bits, data):
    ids = np.array(
        [value for value, run_length in runs for _ in range(run_length)], np.uint32
    )
    encoded = simple8b.encode(ids, block_size, code_bits)
    assert encoded.decode().tolist() == ids.tolist()
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert encoded.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_simple8b_word_layout_matches_documented_format():
    encoded = simple8b.encode(
        np.array([0] * 60 + [4094, 1, 50_000, 3, 4] + [20_000, 6], np.uint32)
    )
    payload_60x1 = 2**60 - 1
    payload_5x12 = 4095 | 2 << 12 | 0 << 24 | 4 << 36 | 5 << 48
    assert encoded.words.tolist() == [
        2 << 60 | payload_60x1,
        11 << 60 | payload_5x12,
        14 << 60 | 20_001 | 7 << 30,
    ]
    assert encoded.escapes.tobytes() == (50_000).to_bytes(2, "little")


def test_documents_round_trip_in_doc_id_order(spark, odd_corpus):
    result_df = queries.simple8b_token_files(spark, odd_corpus)
    encoded = [
        (doc_id, [*encode_text(text), 2]) for doc_id, text, *_ in odd_documents()
    ]
    expected = Counter(
        (doc_id, len(ids), zlib.crc32(pack_ids(ids))) for doc_id, ids in encoded
    )
    assert bag(result_df, "doc_id", "n_tokens", "ids_crc32") == expected
    starts, sizes, doc_ids = zip(
        *sorted(bag(result_df, "start", "n_tokens", "doc_id")), strict=True
    )
    assert list(starts) == list(accumulate(sizes[:-1], initial=0))
    assert list(doc_ids) == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in encoded if doc_id is not None),
    ]


def test_files_are_readable_via_index_with_or_without_spark(
    spark, odd_corpus, tmp_path
):
    output_dir = tmp_path / "token files"
    docs_df = queries.read_corpus_table(spark, odd_corpus)
    token_files.write_token_files(
        docs_df, str(output_dir), vocabulary_path(), 2, segment_text_bytes=3000
    )
    # Simulate a truncated file left by a task attempt on a lost executor.
    (output_dir / "tokens-000000-000000000000.s8b").write_bytes(b"S8B1 cut short")

    index = pq.read_table(output_dir / "index").sort_by("start").to_pylist()
    stream = []
    assert len(index) > len({entry["file"] for entry in index}) > 1
    for entry in index:
        data = (output_dir / entry["file"]).read_bytes()[entry["offset"] :][
            : entry["bytes"]
        ]
        segment = token_files.Segment.from_bytes(data)
        stream += [segment.document(i).tobytes() for i in range(len(segment.ends))]
    assert stream == [
        row.ids
        for row in token_files.read_token_files(spark, str(output_dir))
        .orderBy("start")
        .collect()
    ]
    assert sum(entry["bytes"] for entry in index) < 0.55 * sum(map(len, stream))
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs_df, str(output_dir), vocabulary_path(), 2)


def test_empty_table_produces_empty_stream(spark, empty_corpus):
    assert queries.simple8b_token_files(spark, empty_corpus).collect() == []
