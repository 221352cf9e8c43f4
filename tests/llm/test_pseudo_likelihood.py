import math
import random
import re
import string
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from faultsieve.llm import neural, pseudo_likelihood, queries
from faultsieve.llm.pseudo_likelihood import TokenExamples
from faultsieve.llm.vocabulary import (
    NUM_SUFFIX_BUCKETS,
    UNSEEN_PSEUDOCOUNT,
    assign_token_ids,
    hash_tokens,
)
from faultsieve.llm.window_network import WindowNetwork
from tests.llm.corpus import bag, document, odd_documents, table

PHRASES = [
    "the red fox ran home",
    "a blue whale sang deep",
    "one old clock struck noon",
    "my green boat left port",
]


def tokenize_reference(text):
    return re.findall(rb"[0-9A-Za-z\x80-\xff]+|\S", (text or "").encode())


def make_sentences(seed, count=150):
    return ". ".join(random.Random(seed).choices(PHRASES, k=count))


def token_counts(texts):
    return Counter(hash_tokens(pa.array(texts))[0].tolist())


def log_probabilities(model, text):
    return TokenExamples.of(pa.array([text]), model.vocabulary).log_probabilities(
        model.vocabulary, model.network
    )


@pytest.fixture(scope="module")
def training_texts():
    rare_words = " ".join(f"rare{i}" for i in range(120) for _ in range(1 + i % 4))
    return [
        *(make_sentences(seed) for seed in range(400)),
        "a word seen once: quokka",
        rare_words,
    ]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory, training_texts):
    docs_df = table(
        spark,
        tmp_path_factory.mktemp("phrases"),
        [document(*entry) for entry in enumerate(training_texts)],
    )
    return pseudo_likelihood.fit_masked_model(docs_df, common_tokens=60)


@given(
    st.lists(st.none() | st.text("abé1 .\n\x00", max_size=12), min_size=1, max_size=6)
)
def test_token_hash_is_independent_of_position(texts):
    hashes, doc_indices = hash_tokens(pa.array(texts, pa.string()))
    tokens = [
        (doc_index, token)
        for doc_index, text in enumerate(texts)
        for token in tokenize_reference(text)
    ]
    assert doc_indices.tolist() == [doc_index for doc_index, _ in tokens]
    assert hashes.tolist() == [
        hash_tokens(pa.array([token]))[0][0] for _, token in tokens
    ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = WindowNetwork.random(
        inputs=5,
        neighbours=4,
        embedding=2,
        hidden=3,
        class_shares=np.ones(4) / 4,
        seed=0,
    )
    weights = rng.normal(size=len(network.weights))
    contexts = rng.integers(5, size=(9, 4))
    classes = np.arange(9) % 4

    def loss(delta):
        return (
            -WindowNetwork(weights + delta, network.shapes)
            .log_probabilities(contexts, classes)
            .sum()
        )

    expected = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        WindowNetwork(weights, network.shapes).gradient(contexts, classes),
        expected,
        atol=1e-6,
    )


def test_float32_probabilities_and_gradient_are_close_to_float64():
    rng = np.random.default_rng(0)
    network = WindowNetwork.random(
        inputs=5,
        neighbours=4,
        embedding=2,
        hidden=3,
        class_shares=np.ones(96) / 96,
        seed=0,
    )
    examples = rng.integers(5, size=(200, 4)), rng.integers(96, size=200)
    for stddev in (0.3, 2, 20):
        fp32_network = network.with_weights(rng.normal(0, stddev, len(network.weights)))
        fp64_network = WindowNetwork(
            fp32_network.weights.astype(float), fp32_network.shapes
        )
        expected = fp64_network.log_probabilities(*examples)
        assert fp32_network.log_probabilities(*examples) == pytest.approx(
            expected, rel=1e-3, abs=3e-4
        )
        error = np.linalg.norm(
            fp32_network.gradient(*examples) - fp64_network.gradient(*examples)
        )
        assert error < 1e-4 * np.linalg.norm(fp64_network.gradient(*examples))


def test_common_and_rare_token_counts_are_exact(model, training_texts):
    common = dict(
        zip(
            model.vocabulary.tokens.tolist(),
            model.vocabulary.counts.tolist(),
            strict=True,
        )
    )
    rare = dict(model.rare_counts.collect())
    assert len(common) + len(rare) == len(
        {token for text in training_texts for token in tokenize_reference(text)}
    )
    assert common | rare == token_counts(training_texts)
    assert len(common) <= 60
    assert (min(common.values()), max(rare.values())) == (4, 3)


def test_context_excludes_masked_token_and_probabilities_sum_to_one(
    model, training_texts
):
    vocabulary = model.vocabulary
    context, other_context = TokenExamples.of(
        pa.array(["the red fox ran home", "the red q ran home"]), vocabulary
    ).contexts[[2, 7]]
    assert context.tolist() == other_context.tolist()
    counts = dict.fromkeys(range(NUM_SUFFIX_BUCKETS), UNSEEN_PSEUDOCOUNT) | dict(
        token_counts(training_texts)
    )
    tokens = np.array(list(counts))
    classes = assign_token_ids(tokens, vocabulary.ranks(tokens))
    class_probs = np.exp(
        model.network.log_probabilities(np.tile(context, (len(tokens), 1)), classes)
    )
    assert (
        class_probs * list(counts.values()) / vocabulary.class_counts[classes]
    ).sum() == pytest.approx(1, abs=1e-4)


def test_probabilities_are_independent_of_other_texts_in_batch(model):
    weights = np.random.default_rng(0).normal(size=len(model.network.weights))
    random_model = replace(model, network=model.network.with_weights(weights))
    texts = [
        make_sentences(0, 25),
        None,
        "the red fox",
        "fox",
        make_sentences(1, 400),
        make_sentences(0, 25),
    ]
    batched = TokenExamples.of(
        pa.array(texts), random_model.vocabulary
    ).log_probabilities(random_model.vocabulary, random_model.network)
    unbatched = [log_probabilities(random_model, text) for text in texts if text]
    np.testing.assert_array_equal(batched, np.concatenate(unbatched))


def test_rare_tokens_use_exact_counts_and_unseen_tokens_use_pseudocount(
    spark, setting, model, training_texts, tmp_path
):
    setting("spark.faultsieve.broadcastRows", 3)
    texts = [
        "the red quokka ran rare0 rare1 rare2 rare2 rare3",
        "a wombat sang",
        "rare6 " * 50,
        "the red fox",
    ]
    scores = model.score(
        table(spark, tmp_path, [document(*entry) for entry in enumerate(texts)] * 2)
    ).collect()
    assert sorted(row.doc_id for row in scores) == [0, 0, 1, 1, 2, 2, 3, 3]
    counts = token_counts(training_texts)
    for row in scores:
        examples = TokenExamples.of(pa.array([texts[row.doc_id]]), model.vocabulary)
        frequencies = np.array(
            [
                counts.get(token, UNSEEN_PSEUDOCOUNT)
                for token in examples.tokens.tolist()
            ]
        )
        within_class_log_probs = np.log(
            frequencies / model.vocabulary.class_counts[examples.classes]
        )
        expected = within_class_log_probs + model.network.log_probabilities(
            examples.contexts, examples.classes
        )
        assert row.log_likelihood == pytest.approx(expected.sum(), rel=1e-4)


def test_score_matches_reference_sum_of_conditional_log_probabilities(
    spark, model, training_texts, tmp_path
):
    text = "the red quokka ran home. rare3 a wombat sang"
    counts = token_counts(training_texts)
    ranked_tokens = sorted(counts, key=lambda token: (-counts[token], token))
    embeddings, hidden_weights, hidden_bias, class_weights, class_bias = neural.parts(
        model.network.weights, model.network.shapes
    )

    def get_token_id(token, top_k):
        return (
            NUM_SUFFIX_BUCKETS + ranked_tokens.index(token)
            if token in ranked_tokens[:top_k]
            else token % NUM_SUFFIX_BUCKETS
        )

    tokens = [
        hash_tokens(pa.array([token]))[0].item() for token in tokenize_reference(text)
    ]
    expected = 0
    padded = [
        -1,
        -1,
        *(get_token_id(token, len(model.vocabulary.tokens)) for token in tokens),
        -1,
        -1,
    ]
    for i, token in enumerate(tokens):
        context = embeddings[padded[i : i + 2] + padded[i + 3 : i + 5]].reshape(-1, 1)
        exp_logits, class_id = np.exp(
            class_weights @ np.tanh(hidden_weights @ context + hidden_bias) + class_bias
        ).ravel(), get_token_id(token, 32)
        class_count = sum(
            count
            for other, count in counts.items()
            if get_token_id(other, 32) == class_id
        ) + 0.5 * (class_id < NUM_SUFFIX_BUCKETS)
        expected += math.log(
            exp_logits[class_id]
            / exp_logits.sum()
            * counts.get(token, 0.5)
            / class_count
        )
    (actual,) = model.score(table(spark, tmp_path, [document(1, text)])).collect()
    assert actual.log_likelihood == pytest.approx(expected, rel=1e-4)


def test_scores_do_not_depend_on_files_partitions_or_batches(
    spark, setting, medium_data, tmp_path
):
    docs = [
        tuple(row) for row in queries.read_corpus_table(spark, medium_data).collect()
    ]

    def fit_and_score(rows, num_files):
        docs_df = table(spark, tmp_path / str(num_files), rows, parts=num_files)
        assert docs_df.rdd.getNumPartitions() >= num_files
        fitted_model = pseudo_likelihood.fit_masked_model(docs_df, group_tokens=100_000)
        return dict(
            fitted_model.score(docs_df).select("doc_id", "log_likelihood").collect()
        )

    single_file_scores = fit_and_score(docs, 1)
    setting("spark.sql.files.minPartitionNum", 32)
    setting("spark.sql.files.openCostInBytes", 2**30)
    setting("spark.sql.shuffle.partitions", 3)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    assert fit_and_score(docs[::-1], 32) == pytest.approx(single_file_scores, rel=1e-5)


def test_groups_in_same_partition_train_independently(spark, model):
    broadcast_vocab = spark.sparkContext.broadcast(model.vocabulary)
    groups = [
        pa.record_batch(
            {"text": [make_sentences(n).encode()], "lot": [n], "group": [n]}
        )
        for n in range(3)
    ]
    expected = sum(
        pseudo_likelihood._train_partition(
            broadcast_vocab, model.network, 0.02, [group]
        )
        for group in groups
    )
    np.testing.assert_array_equal(
        pseudo_likelihood._train_partition(
            broadcast_vocab, model.network, 0.02, groups
        ),
        expected,
    )


def test_left_or_right_context_alone_predicts_token(model):
    def token_probability(text, position):
        return math.exp(log_probabilities(model, text)[position])

    assert (
        token_probability("noon. the red fox", 2)
        > 0.8
        > 0.2
        > token_probability("noon. the blue whale", 2)
    )
    assert (
        token_probability("fox ran home. a", 2)
        > 0.8
        > 0.2
        > token_probability("whale sang home. a", 2)
    )


def test_unseen_fluent_text_has_lower_perplexity_than_shuffled_text(
    spark, model, tmp_path
):
    fluent = make_sentences("unseen")
    shuffled = " ".join(random.Random(0).sample(fluent.split(), len(fluent.split())))
    texts = [fluent, shuffled, f"{fluent}. {shuffled}"]
    docs_df = table(
        spark, tmp_path, [document(*entry) for entry in enumerate(texts)], parts=1
    )
    scores = sorted(model.score(docs_df).collect())
    assert (
        scores[0].pseudo_perplexity
        < 1.2
        < scores[2].pseudo_perplexity
        < scores[1].pseudo_perplexity
    )
    assert scores[1].pseudo_perplexity > 20
    for text, row in zip(texts, scores, strict=True):
        log_probs = log_probabilities(model, text)
        assert (row.n_tokens, row.log_likelihood) == (
            len(log_probs),
            pytest.approx(log_probs.sum(), rel=1e-4),
        )


def test_context_lowers_perplexity_when_vocabulary_far_exceeds_class_count(
    spark, tmp_path
):
    # Synthetic vocabulary of 600 words, grouped into 120 fixed phrases.
    rng = random.Random(1)
    words = ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(600)]
    phrases = [" ".join(words[start : start + 5]) for start in range(0, len(words), 5)]
    fluent, *texts = (" ".join(rng.choices(phrases, k=300)) for _ in range(601))
    shuffled = " ".join(rng.sample(fluent.split(), len(fluent.split())))
    train_df = table(
        spark, tmp_path / "training", [document(*entry) for entry in enumerate(texts)]
    )
    holdout_df = table(
        spark,
        tmp_path / "unseen",
        [document(0, fluent), document(1, shuffled)],
        parts=1,
    )
    scores = sorted(
        pseudo_likelihood.fit_masked_model(train_df).score(holdout_df).collect()
    )
    # The words are equally frequent, so the unigram perplexity equals the vocabulary size.
    assert 10 * scores[0].pseudo_perplexity < len(words) < scores[1].pseudo_perplexity


def test_handles_edge_case_rows_and_empty_table(spark, odd_corpus, empty_corpus):
    result_df = queries.masked_pseudo_likelihood(spark, odd_corpus)
    assert bag(result_df, "doc_id", "n_tokens") == Counter(
        (doc[0], len(tokenize_reference(doc[1]))) for doc in odd_documents()
    )
    for row in result_df.collect():
        if row.n_tokens:
            assert (
                1
                < row.pseudo_perplexity
                == pytest.approx(math.exp(-row.log_likelihood / row.n_tokens))
            )
        else:
            assert (row.log_likelihood, row.pseudo_perplexity) == (0, None)
    assert queries.masked_pseudo_likelihood(spark, empty_corpus).collect() == []
