import random
from collections import Counter

import numpy as np
import pytest

from faultsieve.llm import mixing, queries
from faultsieve.llm.domains import (
    WEIGHTS_SCHEMA,
    DomainClassifier,
    fit_domain_classifier,
)
from faultsieve.sources.storage import create_local_dataframe
from tests.llm.corpus import as_documents, bag, document, odd_documents, prose, table
from tests.support import get_physical_plan

TOPIC_WORDS = {
    "law": "court judge appeal clause",
    "food": "oven flour simmer garlic",
    "sport": "goal coach league sprint",
}


@pytest.fixture
def by_one_word(spark):
    weights_df = create_local_dataframe(
        spark, [("oven", [9.0, 0.0]), ("court", [0.0, 9.0])], WEIGHTS_SCHEMA
    )
    return DomainClassifier(["food", "law"], weights_df, [[4, 0, 0], [0, 4, 0]])


@pytest.fixture(scope="module")
def members():
    """Return token counts and soft domain posteriors for 400 documents, skewed towards the first domain."""
    rng = np.random.default_rng(0)
    return rng.integers(0, 900, 400), rng.dirichlet([0.6, 0.15, 0.1], 400)


def fit_and_collect_rates(spark, doc_stats, *args, **kwargs):
    token_counts, posteriors = doc_stats
    rows = zip(
        range(400), [1] * 400, token_counts.tolist(), posteriors.tolist(), strict=True
    )
    stats_df = create_local_dataframe(
        spark, rows, "id long, rows long, tokens long, posteriors array<double>"
    ).coalesce(1)
    return np.array(
        [
            row.rate
            for row in sorted(
                mixing.fit_sampling_rates(stats_df, *args, **kwargs).collect()
            )
        ]
    )


def test_expected_token_counts_meet_feasible_targets(spark, members):
    token_counts, posteriors = members
    rates = fit_and_collect_rates(spark, members, [5, 4, 1], budget=0.8)
    np.testing.assert_allclose(
        (rates * token_counts) @ posteriors / token_counts.sum(),
        [0.4, 0.32, 0.08],
        atol=1e-3,
    )
    assert rates.min() >= 0


def test_infeasible_targets_yield_least_squares_optimum(spark, members, caplog):
    token_counts, posteriors = members
    rates = fit_and_collect_rates(spark, members, [0, 1, 1], budget=0.3, max_rate=2)
    residuals = (
        (rates * token_counts) @ posteriors
        - np.array([0, 0.15, 0.15]) * token_counts.sum()
    ) / (token_counts @ posteriors)
    gradients = posteriors @ residuals
    assert set(rates[gradients > 0.05]) == {0}
    assert set(rates[gradients < -0.1]) == {2}
    assert "misses its target" in caplog.text


def test_domain_totals_match_reference_coordinate_descent(spark, members):
    token_counts, posteriors = members
    domain_tokens = token_counts[:, None] * posteriors
    target_tokens = np.array([0, 0.15, 0.15]) * token_counts.sum()
    scaled = domain_tokens / np.sqrt(domain_tokens.sum(axis=0))
    rates = np.zeros(400)
    residual = -target_tokens / np.sqrt(domain_tokens.sum(axis=0))
    for i in np.tile(np.flatnonzero(token_counts), 100):
        best_rate = np.clip(
            rates[i] - scaled[i] @ residual / (scaled[i] @ scaled[i]), 0, 2
        )
        residual, rates[i] = residual + (best_rate - rates[i]) * scaled[i], best_rate
    actual_rates = fit_and_collect_rates(
        spark, members, [0, 1, 1], budget=0.3, max_rate=2
    )
    np.testing.assert_allclose(
        actual_rates @ domain_tokens,
        rates @ domain_tokens,
        atol=0.01 * target_tokens.sum(),
    )


def test_discriminative_word_weights_and_posteriors_match_naive_bayes(spark, tmp_path):
    # Synthetic vocabulary: 5,000 domain-specific words and one word shared by both domains.
    domain_words = {domain: [f"{domain}{i}" for i in range(2500)] for domain in "ab"}
    labels = [(i, "ab"[i % 2]) for i in range(60)]
    docs = [
        document(i, " ".join([*domain_words[domain], "and", f"once{i}"]))
        for i, domain in labels
    ]
    labels_df = create_local_dataframe(spark, labels, "doc_id long, domain string")
    classifier = fit_domain_classifier(table(spark, tmp_path, docs), labels_df)
    present_weight = np.log(31 / 16)
    absent_weight = np.log(1 / 16)
    weights = dict(classifier.weights.collect())
    assert sorted(weights) == sorted(domain_words["a"] + domain_words["b"])
    np.testing.assert_allclose(
        [weights[word] for word in domain_words["b"]],
        [[absent_weight, present_weight]] * 2500,
    )

    (result,) = classifier.posteriors(
        table(spark, tmp_path / "new", [document(1, "a7 a7 a2499 and b0 new")])
    ).collect()
    exp_logits = np.exp(
        classifier.calibration
        @ np.append(
            np.arcsinh(
                [2 * present_weight + absent_weight, present_weight + 2 * absent_weight]
            ),
            1,
        )
    )
    assert result.posteriors == pytest.approx(exp_logits / exp_logits.sum())


def test_classifier_generalises_from_bounded_sample(spark, tmp_path):
    rng = random.Random(1)
    topics = [rng.choices(list(TOPIC_WORDS), [4, 2, 1])[0] for _ in range(900)]
    texts = [
        " ".join([prose(i), *rng.sample(TOPIC_WORDS[topic].split(), 2)])
        for i, topic in enumerate(topics)
    ]
    docs_df = table(
        spark,
        tmp_path,
        [
            *(document(*entry) for entry in enumerate(texts)),
            document(900, "court oven"),
        ],
    )
    labels_df = create_local_dataframe(
        spark,
        [*enumerate(topics[:700]), (None, "law"), (3, None)],
        "doc_id long, domain string",
    )
    classifier = fit_domain_classifier(docs_df, labels_df, sample_documents=400)
    assert set(dict(classifier.weights.collect())) == set(
        " ".join(TOPIC_WORDS.values()).split()
    )

    scored_df = classifier.posteriors(docs_df)
    assert not [
        operator
        for operator in ("Python", "Arrow", "ExistingRDD")
        if operator in get_physical_plan(scored_df)
    ]
    results = scored_df.select("key.doc_id", "posteriors").collect()
    posteriors = {
        doc_id: dict(zip(classifier.domains, probabilities, strict=True))
        for doc_id, probabilities in results
    }
    assert all(
        posteriors[held_out_id][topics[held_out_id]] > 0.9
        for held_out_id in range(700, 900)
    )
    assert min(posteriors[900]["law"], posteriors[900]["food"]) > 0.1
    assert sum(posteriors[900].values()) == pytest.approx(1)


def test_sampled_corpus_matches_target_proportions(
    spark, setting, by_one_word, tmp_path
):
    setting("spark.faultsieve.broadcastRows", 2)
    rows = [document(i, "oven a b c" if i % 5 else "court a b c") for i in range(2000)]
    rows += [document(None, "court x y z")] * 3
    docs_df = table(spark, tmp_path, rows)
    plan_df = mixing.plan_mixture(
        docs_df, by_one_word, {"food": 1, "law": 1, "absent": 5}
    )
    copies_by_id = {row.doc_id: row.copies for row in plan_df.collect()}
    sampled_docs = as_documents(mixing.sample_mixture(docs_df, plan_df))
    assert sampled_docs == Counter(
        row for row in rows for _ in range(copies_by_id[row[0]])
    )
    assert Counter(row[1][:4] for row in sampled_docs.elements()) == pytest.approx(
        {"oven": 1000, "cour": 1000}, rel=0.05
    )


def test_largest_mixture_without_upsampling_keeps_entire_minority_domain(
    spark, by_one_word, tmp_path
):
    docs_df = table(
        spark, tmp_path, [document(i, "oven" if i % 5 else "court") for i in range(100)]
    )
    plan_df = mixing.plan_mixture(
        docs_df, by_one_word, {"food": 1, "law": 1}, budget=None, max_rate=1
    )
    assert bag(plan_df.selectExpr("double(round(rate, 2))")) == {
        (1.0,): 20,
        (0.25,): 80,
    }


def test_plan_covers_edge_case_rows_and_labels(spark, odd_corpus):
    plan_rows = queries.soft_domain_mixture(spark, odd_corpus).collect()
    expected = Counter(
        (doc[0], count) for doc, count in Counter(odd_documents()).items()
    )
    assert Counter((row.doc_id, row.rows) for row in plan_rows) == expected
    assert all(
        0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in plan_rows
    )
    assert all(sum(row.posteriors.values()) == pytest.approx(1) for row in plan_rows)


def test_samples_each_document_once_without_labels(spark, odd_corpus, empty_corpus):
    docs_df = queries.read_corpus_table(spark, odd_corpus)
    classifier = fit_domain_classifier(
        docs_df, queries.read_domain_labels(spark, empty_corpus)
    )
    assert set(
        bag(mixing.plan_mixture(docs_df, classifier, {"clean": 1}), "rate", "copies")
    ) == {(1.0, 1)}
    assert queries.soft_domain_mixture(spark, empty_corpus).collect() == []
