import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from faultsieve.llm import queries, sharding
from tests.llm.corpus import as_documents, bag, document, odd_documents, table


def assert_contiguous_shard_slots(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert set(sizes) <= set(range(num_shards))
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    expected_slots = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_edge_case_rows_are_written_exactly_once(spark, odd_corpus, tmp_path):
    result_df = queries.shuffled_shards(spark, odd_corpus, str(tmp_path / "out"))
    assert_contiguous_shard_slots(result_df.collect(), 24)
    assert bag(
        result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(
        (
            doc_id,
            len((text or "").encode()) + 8,
            zlib.crc32((text or "").encode()),
            "rows",
            None,
        )
        for doc_id, text, *_ in odd_documents()
    )
    assert as_documents(
        spark.read.parquet(str(tmp_path / "out")).select("record.*")
    ) == Counter(odd_documents())


def test_order_is_random_and_depends_only_on_seed(spark, setting, tmp_path):
    docs = [document(doc_id, "same text") for doc_id in range(3000)]

    def get_shuffled_ids(name, rows, num_files, seed):
        sharding.write_shards(
            table(spark, tmp_path / name, rows, parts=num_files),
            str(tmp_path / name / "out"),
            7,
            seed,
        )
        files = sorted(Path(tmp_path, name, "out").glob("shard=*/*.parquet"))
        return [
            record["doc_id"]
            for file in files
            for record in pq.read_table(file)["record"].to_pylist()
        ]

    baseline = get_shuffled_ids("first", docs, 3, seed=1)
    setting("spark.sql.shuffle.partitions", 3)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    assert get_shuffled_ids("again", docs[::-1], 2, seed=1) == baseline
    assert sorted(baseline) == list(range(3000))
    for other_order in (
        range(3000),
        baseline[1:] + baseline[:1],
        get_shuffled_ids("other", docs, 3, seed=2),
    ):
        assert abs(np.corrcoef(baseline, other_order)[0, 1]) < 0.07


def test_order_matches_reference_two_pass_shuffle(spark, tmp_path):
    docs, buckets, expected_order = (
        [document(i, f"text {i % 7}") for i in range(4000)],
        defaultdict(list),
        [],
    )
    for doc_id, text, *_ in docs:
        row_hash = 42
        for field in (struct.pack("<i", 5), struct.pack("<q", doc_id), text.encode()):
            row_hash = xxh64_intdigest(field, row_hash)
        buckets[row_hash % sharding.MIN_BUCKETS].append((row_hash ^ 2**63, doc_id))
    for bucket, members in sorted(buckets.items()):
        ids = [doc_id for _, doc_id in sorted(members)]
        rng = np.random.default_rng([5, bucket])
        for i, j in enumerate(rng.integers(range(len(ids)), len(ids))):
            ids[i], ids[j] = ids[j], ids[i]
        expected_order += ids
    sharded_df = sharding.write_shards(
        table(spark, tmp_path, docs), str(tmp_path / "out"), 8, seed=5
    )
    assert bag(sharded_df, "record.doc_id", "shard", "slot") == {
        (doc_id, *divmod(i, 500)): 1 for i, doc_id in enumerate(expected_order)
    }


def test_hot_key_rows_are_distributed_across_shards(spark, setting, tmp_path):
    setting("spark.faultsieve.broadcastRows", 2)
    docs = [document(7, "hot")] * 400 + [document(i, f"text {i}") for i in range(800)]
    sharded_df = sharding.write_shards(
        table(spark, tmp_path, docs), str(tmp_path / "out"), 4, bucket_bytes=1000
    )
    assert_contiguous_shard_slots(sharded_df.collect(), 4)
    assert as_documents(sharded_df.select("record.*")) == Counter(docs)
    assert all(
        60 < count < 140
        for count in bag(sharded_df.filter("record.text = 'hot'"), "shard").values()
    )


def test_fisher_yates_is_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(
        tuple(sharding.fisher_yates(4, rng)) for _ in range(24_000)
    )
    assert list(permutation_counts.values()) == pytest.approx([1000] * 24, rel=0.12)


def test_empty_table_produces_no_shards(spark, empty_corpus):
    assert queries.shuffled_shards(spark, empty_corpus).collect() == []
