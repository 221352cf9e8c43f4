import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import coalesce, col, lit, replace

from faultsieve.llm import merkle, queries
from tests.llm.corpus import bag, document, odd_documents, table, write_table
from tests.support import count_shuffled_rows


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_reference_leaf_hash(doc):
    doc_id, text, lang, source, n_chars = doc
    values = (doc_id, source, lang, n_chars, text)
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_reference_tree(digests):
    """Return the Merkle root and each leaf's inclusion proof (left and right siblings at each level)."""
    positions, proofs = range(len(digests)), [[] for _ in digests]
    while len(digests) > 1:
        for pos, proof in zip(positions, proofs, strict=True):
            proof.append(
                (
                    "".join(digests[pos - pos % 16 : pos]),
                    "".join(digests[pos + 1 : pos - pos % 16 + 16]),
                )
            )
        positions = [pos // 16 for pos in positions]
        digests = [
            sha256("".join(digests[start : start + 16]))
            for start in range(0, len(digests), 16)
        ]
    return digests[0], proofs


def build_reference_manifest(docs):
    """Return the Merkle root and a Counter of (doc_id, leaf, subroot, proof) tuples."""
    docs_by_source = defaultdict(list)
    for doc in sorted(
        docs,
        key=lambda doc: (doc[0] is not None, doc[0], compute_reference_leaf_hash(doc)),
    ):
        docs_by_source[b"" if doc[3] is None else b"+" + doc[3].encode()].append(doc)
    source_groups = [source_docs for _, source_docs in sorted(docs_by_source.items())]
    subtrees = [
        build_reference_tree([compute_reference_leaf_hash(doc) for doc in source_docs])
        for source_docs in source_groups
    ]
    root, subroot_proofs = build_reference_tree([subroot for subroot, _ in subtrees])
    return root, Counter(
        (doc[0], compute_reference_leaf_hash(doc), subroot, (*proof, *subroot_proof))
        for source_docs, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs, strict=True
        )
        for doc, proof in zip(source_docs, proofs, strict=True)
    )


def collect_manifest(manifest):
    rows = manifest.entries.collect()
    return manifest.root, Counter(
        (row.doc_id, row.leaf, row.subroot, tuple(map(tuple, row.witness)))
        for row in rows
    )


@pytest.mark.parametrize(
    ("leaves", "height"),
    [(1, 0), (2, 1), (16, 1), (17, 2), (256, 2), (257, 3), (4097, 4)],
)
def test_incremental_build_matches_reference_tree(leaves, height):
    digests = [sha256(str(i)) for i in range(leaves)]
    proofs = [[] for _ in range(leaves)]
    builder = merkle.MerkleTreeBuilder(height)
    for i, (digest, proof) in enumerate(zip(digests, proofs, strict=True), start=1):
        builder.append(digest, [proof])
        assert len(proofs[0]) == sum(i >= 16**level for level in (1, 2, 3))
    assert (builder.finish(), proofs) == build_reference_tree(digests)


@pytest.mark.parametrize(("block_levels", "broadcast_rows"), [(1, 2), (2, 1000)])
def test_manifest_matches_reference_across_source_sizes(
    spark, setting, tmp_path, block_levels, broadcast_rows
):
    setting("spark.faultsieve.broadcastRows", broadcast_rows)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    source_sizes = {
        None: 2,
        "": 1,
        "\U0001f600": 16,
        "～": 17,
        "Web": 256,
        "hot": 513,
    } | {f"tiny {i}": 1 for i in range(12)}
    docs = [
        document(7 * i - 20, f"text {i}", source=name)
        for name, size in source_sizes.items()
        for i in range(size)
    ]
    manifest = merkle.build_manifest(
        table(spark, tmp_path, docs[::-1]), block_levels=block_levels
    )
    assert collect_manifest(manifest) == build_reference_manifest(docs)
    assert count_shuffled_rows(manifest.entries, "text") == 0


def test_edge_case_rows_are_included_and_only_modified_rows_fail_verification(
    spark, odd_corpus
):
    modified_digest = merkle.leaf_digest(
        text=coalesce(replace("text", lit("One"), lit("one")), lit(""))
    )
    manifest = merkle.build_manifest(
        queries.read_corpus_table(spark, odd_corpus), presented=modified_digest
    )
    assert collect_manifest(manifest) == build_reference_manifest(odd_documents())
    expected = Counter((doc[0], doc[1] not in (None, "One")) for doc in odd_documents())
    assert bag(manifest.verified(), "doc_id", "verified") == expected


def test_stored_manifest_detects_modified_document(spark, tmp_path):
    docs_df = table(spark, tmp_path, [document(i, f"text {i}") for i in range(40)])
    queries.corpus_manifest(spark, str(tmp_path)).write.parquet(
        str(tmp_path / "manifest")
    )
    manifest_df = spark.read.parquet(str(tmp_path / "manifest")).select(
        "doc_id", "witness", "root"
    )
    audit_df = (
        docs_df.select(*merkle.LEAF_FIELDS)
        .replace("text 7", "text 8")
        .join(manifest_df, "doc_id")
    )
    mismatched_df = audit_df.filter(
        merkle.compute_root_from_proof(merkle.leaf_digest(), col("witness"))
        != col("root")
    )
    assert bag(mismatched_df, "doc_id") == {(7,): 1}


def test_root_is_leaf_hash_for_single_document_and_none_for_empty_corpus(
    spark, tmp_path, empty_corpus
):
    (entry,) = (
        merkle.build_manifest(table(spark, tmp_path, [document(1, "alone")]))
        .verified()
        .collect()
    )
    assert (entry.root, entry.witness, entry.verified) == (
        compute_reference_leaf_hash(document(1, "alone")),
        [],
        True,
    )
    assert collect_manifest(
        merkle.build_manifest(queries.read_corpus_table(spark, empty_corpus))
    ) == (None, {})


def test_incremental_manifest_update_matches_full_rebuild(
    spark, tmp_path, odd_corpus, empty_corpus
):
    manifest_path, (root, _) = str(tmp_path / "manifest"), build_reference_manifest(
        odd_documents()
    )
    queries.corpus_manifest(spark, odd_corpus).write.parquet(manifest_path)
    sources = {doc[3] for doc in odd_documents()} | {"a new source"}
    new_docs = [
        document(3 * i - 5, f"late {i}", source=name)
        for name in sources
        for i in range(20)
    ]
    new_docs += odd_documents()[:3]
    extended_df = queries.corpus_manifest(
        spark, write_table(tmp_path, new_docs), manifest_path, root
    )
    assert collect_manifest(
        merkle.Manifest(extended_df.first().root, extended_df)
    ) == build_reference_manifest([*odd_documents(), *new_docs])

    entries_df = spark.read.parquet(manifest_path)
    empty_df = queries.read_corpus_table(spark, empty_corpus)
    assert collect_manifest(
        merkle.extend_manifest(entries_df.limit(0), None, empty_df)
    ) == (None, {})
    for corrupted_df in (
        entries_df.filter(col("leaf") != entries_df.first().leaf),
        entries_df.union(entries_df.limit(1)),
    ):
        with pytest.raises(ValueError, match=f"not {root}"):
            merkle.extend_manifest(corrupted_df, root, empty_df)
