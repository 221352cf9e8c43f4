import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from faultsieve.llm import queries
from faultsieve.llm.tokens import pack_ids
from tests.llm.corpus import (
    as_documents,
    document,
    odd_documents,
    prose,
    table,
    encode_text,
    write_table,
)


def read_stage_outputs(spark, output_dir):
    return [
        spark.read.parquet(f"{output_dir}/*/{name}")
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]


def is_valid_card_number(digits):
    doubled = "".join(str(2 * int(digit)) for digit in digits[::2])
    return digits[0] in "23456" and sum(map(int, doubled + digits[1::2])) % 10 == 0


def test_each_stage_transforms_previous_stage_output(spark, medium_data, tmp_path):
    pieces_df = corpus_pipeline.run(
        spark, medium_data, f"{tmp_path}/out", f"{tmp_path}/raw"
    )
    docs_df = queries.read_corpus_table(spark, medium_data)
    stage_dfs = read_stage_outputs(spark, tmp_path)
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    raw, filtered, deduplicated, pseudonymised, mixed = (
        dict(df.select("doc_id", "text").collect()) for df in (docs_df, *stage_dfs)
    )
    labels = {
        row.doc_id: row
        for row in queries.read_corpus_table(spark, medium_data, "labels").collect()
    }

    assert deduplicated.items() < filtered.items() < raw.items()
    assert {labels[doc_id].quality for doc_id in filtered.keys() & labels.keys()} == {1}
    assert (
        len(set(deduplicated.values()))
        == len(deduplicated)
        > 0.95 * len(set(filtered.values()))
    )

    pii_pattern = r"\S+@\S+|\d{16}|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}"
    assert pseudonymised.keys() == deduplicated.keys()
    for doc_id, text in deduplicated.items():
        pii_values = [
            value
            for value in re.findall(pii_pattern, text)
            if not value.isdigit() or is_valid_card_number(value)
        ]
        assert (pseudonymised[doc_id] != text) == bool(pii_values)
        assert not [value for value in pii_values if value in pseudonymised[doc_id]]

    def compute_retention_rate(toxic):
        doc_ids = [
            doc_id
            for doc_id in pseudonymised.keys() & labels.keys()
            if labels[doc_id].toxic == toxic
        ]
        return sum(doc_id in mixed for doc_id in doc_ids) / len(doc_ids)

    assert mixed.items() < pseudonymised.items()
    assert (
        compute_retention_rate(toxic=1) < 0.5 < 0.97 < compute_retention_rate(toxic=0)
    )

    packed = defaultdict(bytes)
    for piece in pieces_df.orderBy("piece").collect():
        packed[piece.doc_id] += piece.ids
    assert packed == {
        doc_id: pack_ids([*encode_text(text), 0]) for doc_id, text in mixed.items()
    }


def test_edge_case_rows_pass_through_with_columns_preserved(
    spark, odd_corpus, tmp_path
):
    pieces_df = corpus_pipeline.run(
        spark, odd_corpus, f"{tmp_path}/out", f"{tmp_path}/raw"
    )
    assert sorted(path.name for path in tmp_path.glob("out/*")) == [
        "best_fit_packing",
        "domain_mixing",
        "pseudonyms",
    ]
    filtered, deduplicated, pseudonymised, mixed = map(
        as_documents, read_stage_outputs(spark, tmp_path)
    )
    assert filtered == Counter(
        doc for doc in odd_documents() if len((doc[1] or "").split()) >= 50
    )
    assert deduplicated == Counter({doc: 1 for doc in filtered if doc[0] != 28})
    assert [doc[0] for doc in pseudonymised - deduplicated] == [29]
    assert mixed <= pseudonymised
    assert pieces_df.filter("piece = 0").count() == mixed.total() > 0


def test_mixing_does_not_drop_clean_null_or_empty_documents_to_raise_toxic_share(
    spark, tmp_path
):
    # The toxic term is synthetic.
    rows = [
        document(i, prose(i, 30) + " you snorkwaffle" * (i < 20)) for i in range(2000)
    ]
    rows += [document(2000, None), document(2001, ""), document(None, None)]
    write_table(tmp_path, [(i, 1, int(i < 20)) for i in range(2000)], "labels")
    mixed_df = corpus_pipeline.mix_domains(
        spark, table(spark, tmp_path, rows), str(tmp_path)
    )
    assert mixed_df.count() == len(rows)


def test_empty_corpus_returns_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_cli_exits_when_secret_is_missing(
    spark, monkeypatch, odd_corpus, tmp_path, capsys
):
    monkeypatch.setattr(corpus_pipeline, "open_session", lambda job: spark)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(["--data", odd_corpus, "-o", str(tmp_path / "out")])
    assert queries.SECRET_CONFIG_KEY in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
