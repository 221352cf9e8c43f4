import random
import re
from collections import Counter

import duckdb

from faultsieve.llm import quality, queries
from faultsieve.llm.quality_sql import QUALITY_EVALUATION_SQL
from tests.llm.corpus import (
    as_documents,
    bag,
    document,
    odd_documents,
    prose,
    table,
    write_table,
)
from tests.support import (
    assert_rows_equal,
    run_checks_concurrently,
    load,
    get_physical_plan,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_metrics(text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_distinct_words(count):
    return " ".join(chr(97 + i // 26) + chr(97 + i % 26) + "ons" for i in range(count))


def test_counts_match_brute_force(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "a",
        "b",
        "ab",
        "|",
        "\U0001f600",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(200)]
    texts += [make_distinct_words(49), make_distinct_words(50), "a a a", "a a a a"]
    texts += [make_distinct_words(30) + " z" * repeats for repeats in (30, 31)]
    docs = [
        *odd_documents(),
        *(document(100 + i, text) for i, text in enumerate(texts)),
    ]
    result_df = queries.quality_rules(spark, write_table(tmp_path, docs))
    assert bag(result_df, "doc_id", *METRIC_COLUMNS) == Counter(
        (doc_id, *compute_reference_metrics(text)) for doc_id, text, *_ in docs
    )
    assert result_df.filter("kept is null or base_failed and kept").isEmpty()


def test_quality_rules_match_reference_sql(
    spark, medium_data, odd_corpus, empty_corpus
):
    def check(data_dir):
        with duckdb.connect() as conn:
            expected = conn.register("documents", load(data_dir, "documents")).sql(
                QUALITY_EVALUATION_SQL
            )
            assert_rows_equal(
                queries.quality_rules(spark, data_dir), expected.to_arrow_table()
            )

    run_checks_concurrently(check, medium_data, odd_corpus, empty_corpus)


def test_outlier_fences_are_per_group_and_not_skewed_by_duplicates(
    spark, setting, tmp_path
):
    setting("spark.faultsieve.broadcastRows", 2)

    def make_tabular_text(seed):
        return prose(seed).replace(" ", " | ")

    valid_docs = [
        *(document(i, prose(i)) for i in range(90)),
        *(document(100 + i, make_tabular_text(i), source="tables") for i in range(40)),
        *(
            document(200 + i, make_tabular_text(i), lang=None, source=None)
            for i in range(40)
        ),
        document(300, prose(300), source="rare"),
        document(301, prose(301), lang="rare"),
        document(302, make_tabular_text(302), lang=None, source="rare"),
    ]
    low_quality_docs = [
        *(document(1000 + i, make_tabular_text("flood")) for i in range(300)),
        document(1, prose(1).upper()),
        document(400, make_tabular_text(400), source="rare"),
        document(401, re.sub("[aeo]", "3", prose(401)), lang="rare"),
        document(402, prose(402) + "\nshare this" * 12),
    ]
    docs_df = table(spark, tmp_path, valid_docs + low_quality_docs)
    assert as_documents(quality.drop_low_quality(docs_df)) == Counter(valid_docs)


def test_distinct_texts_with_equal_metrics_all_contribute_to_fences(spark, tmp_path):
    words = make_distinct_words(60).split()
    texts = [
        " ".join(random.Random(seed).sample(words, 60)).replace(" ", " | ", 20)
        for seed in range(80)
    ]
    texts += [prose(seed) for seed in range(40)]
    data_dir = write_table(
        tmp_path, [document(*entry) for entry in enumerate(texts + texts[-1:] * 200)]
    )
    metrics_df = quality.compute_quality_metrics(
        queries.read_corpus_table(spark, data_dir)
    )
    fences_df = quality.fit_outlier_fences(
        metrics_df,
        quality.QUALITY_SIGNALS,
        quality.FENCE_MULTIPLIER,
        quality.MIN_GROUP_SIZE,
    )
    assert bag(fences_df, "depth", "documents") == {
        (0, 120): 1,
        (1, 120): 1,
        (2, 120): 1,
    }
    result_df = queries.quality_rules(spark, data_dir)
    # Most texts have a mean word length of 4, which puts the upper fence at 5.6.
    outlier_ids = {
        doc_id
        for doc_id, text in enumerate(texts)
        if len("".join(text.split())) > 5.6 * len(text.split())
    }
    assert {row.doc_id for row in result_df.filter("not kept").collect()} == outlier_ids
    with duckdb.connect() as conn:
        expected = conn.register("documents", load(data_dir, "documents")).sql(
            QUALITY_EVALUATION_SQL
        )
        assert_rows_equal(result_df, expected.to_arrow_table())


def test_outlier_fences_are_inclusive(spark, tmp_path):
    texts = [
        *(prose(seed) for seed in range(40)),
        *(make_distinct_words(64) + "#" * n_symbols for n_symbols in (16, 17)),
    ]
    docs_df = table(spark, tmp_path, [document(*entry) for entry in enumerate(texts)])
    result_df = quality.evaluate_quality(
        docs_df,
        [quality.QualitySignal("symbols", "n_symbols", "n_words", 1 / 32)],
        spreads=8,
    )
    assert bag(result_df.filter("not kept"), "doc_id") == {(41,): 1}


def test_handles_corpus_with_no_passing_documents(spark, tmp_path, empty_corpus):
    short_corpus = write_table(tmp_path, [document(1, "too short"), document(2, None)])
    assert bag(queries.quality_rules(spark, short_corpus), "doc_id", "kept") == {
        (1, False): 1,
        (2, False): 1,
    }
    assert queries.quality_rules(spark, empty_corpus).collect() == []


def test_quality_rules_match_labels(spark, medium_data):
    labels_df = queries.read_corpus_table(spark, medium_data, "labels")
    joined_df = (
        queries.quality_rules(spark, medium_data)
        .filter("not base_failed")
        .join(labels_df, "doc_id")
    )
    assert set(bag(joined_df, "quality", "kept")) == {(0, False), (1, True)}


def test_metrics_plan_tokenizes_once_without_shuffles_or_python_udfs(spark, odd_corpus):
    plan = get_physical_plan(
        quality.compute_quality_metrics(queries.read_corpus_table(spark, odd_corpus))
    )
    assert not [
        operator for operator in ("Exchange", "Python", "Arrow") if operator in plan
    ]
    assert plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1
