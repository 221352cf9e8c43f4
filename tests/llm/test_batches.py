import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from faultsieve.llm.batches import get_text_buffer, rebatch_by_text_size, rebatch_by_key

text_lists = st.lists(st.none() | st.text(max_size=9), max_size=12)


@given(text_lists, st.integers(1, 30))
def test_rebatch_by_text_size_preserves_text_bytes(texts, target_bytes):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    actual = []
    for output_batch in rebatch_by_text_size([batch], target_bytes):
        data, offsets = get_text_buffer(output_batch["text"])
        assert offsets[-2] <= target_bytes
        actual += [
            text_bytes.tobytes().decode()
            for text_bytes in np.split(data, offsets[1:-1])
        ]
    assert actual == [text or "" for text in texts]


@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5))
def test_rebatch_by_key_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    keys_per_batch = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")
    ]
    assert [key for batch_keys in keys_per_batch for key in batch_keys] == keys
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))
    assert all(len(set(batch_keys)) <= batch_size + 1 for batch_keys in keys_per_batch)
