"""Manifest audit tests. All documents and modifications are synthetic."""

from pyspark.sql.functions import col, lit, when

from faultsieve.llm import merkle
from faultsieve.sources.storage import create_local_dataframe, write_and_reload

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def test_audit_reports_all_changes_and_trusts_only_root_hash(spark, tmp_path):
    def create_corpus(texts):
        return create_local_dataframe(
            spark,
            [(doc_id, "web", None, 0, text) for doc_id, text in texts],
            DOCUMENT_SCHEMA,
        )

    def run_audit(copy_df, entries_df, root):
        return {
            doc_id: tuple(result)
            for doc_id, *result in merkle.audit_copy(
                copy_df, entries_df, root
            ).collect()
        }

    unchanged = [
        (None, "no id"),
        (10, None),
        (11, ""),
        (12, "é" * 300_000),
        *((i, f"text {i}") for i in range(20, 60)),
    ]
    manifest = merkle.build_manifest(
        create_corpus(
            [*unchanged, (1, "old"), (2, "gone"), (3, "once"), *[(4, "twice")] * 2]
        )
    )
    entries_df = write_and_reload(manifest.entries, str(tmp_path / "entries"))
    copy_df = create_corpus(
        [*unchanged, (1, "new"), *[(3, "once")] * 2, (4, "twice"), (5, "late")]
    ).withColumn("leaf", lit("x"))
    expected = {doc_id: (1, 0, 0, "intact") for doc_id, _ in unchanged} | {
        1: (0, 1, 1, "changed"),
        2: (0, 0, 1, "missing"),
        3: (1, 1, 0, "added"),
        4: (1, 0, 1, "missing"),
        5: (0, 1, 0, "added"),
    }
    assert run_audit(copy_df, entries_df, manifest.root) == expected

    new_leaf = copy_df.filter("doc_id = 1").select(merkle.leaf_digest()).first()[0]
    tampered_df = entries_df.withColumn(
        "leaf", when(col("doc_id") == 1, new_leaf).otherwise(col("leaf"))
    )
    assert run_audit(copy_df, tampered_df, manifest.root) == expected
    assert not any(
        num_verified
        for num_verified, *_ in run_audit(copy_df, entries_df, "0" * 64).values()
    )
    assert run_audit(copy_df.limit(0), entries_df.limit(0), None) == {}
