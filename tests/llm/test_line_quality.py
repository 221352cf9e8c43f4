"""Line quality tests. Low-quality text is generated by corrupting synthetic prose."""

import re
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultsieve.llm import line_quality, queries
from faultsieve.llm.crf import ChainCrf, fit_crf
from faultsieve.llm.line_quality import LineFeatures
from tests.llm.corpus import bag, document, odd_documents, prose, table, write_table
from tests.support import get_physical_plan

SEQUENCE_LENGTHS = np.array([3, 1, 6, 2])
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: re.sub("[a-n]", "7", text),
)


def junk(seed, words=120):
    return TEXT_CORRUPTIONS[seed % 3](prose(seed, words))


def write_labelled_corpus(directory, should_flip_label=lambda doc_id: False):
    labels = [(i, int((i % 4 > 0) != should_flip_label(i)), 0) for i in range(400)]
    write_table(directory, labels, "labels")
    return write_table(
        directory, [document(i, (prose if i % 4 else junk)(i)) for i in range(400)]
    )


@pytest.fixture(scope="module")
def classifier(spark, tmp_path_factory):
    data_dir = write_labelled_corpus(tmp_path_factory.mktemp("lines"))
    docs_df, labels_df = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    return line_quality.fit_line_classifier(docs_df, labels_df, sample_documents=250)


def enumerate_labellings(crf, features):
    """Return every possible labelling of one sequence and its probability under the CRF."""
    padded = np.pad(features, ((1, 1), (0, 0)))
    emissions = np.hstack([padded[:-2], padded[1:-1], padded[2:]]) @ crf.weights[4:]
    labellings = np.array(list(product((0, 1), repeat=len(features))))
    potentials = np.exp(
        [
            labels @ emissions + sum(crf.transitions[pair] for pair in pairwise(labels))
            for labels in labellings
        ]
    )
    return labellings, potentials / potentials.sum()


def test_marginals_and_likelihood_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=10))
    features = rng.normal(size=(12, 2))
    labels = rng.integers(2, size=12)
    marginals, loss = [], 0
    for seq_features, seq_labels in zip(
        *(
            np.split(array, SEQUENCE_LENGTHS.cumsum()[:-1])
            for array in (features, labels)
        ),
        strict=True
    ):
        labellings, probabilities = enumerate_labellings(crf, seq_features)
        marginals += list(probabilities @ labellings)
        loss -= np.log(probabilities[(labellings == seq_labels).all(axis=1)].item())
    assert crf.marginals(features, SEQUENCE_LENGTHS) == pytest.approx(marginals)
    assert crf.loss_and_gradient(features, SEQUENCE_LENGTHS, labels)[
        0
    ] == pytest.approx(loss)


def test_gradient_matches_finite_differences_and_vanishes_at_optimum():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=10)
    data = (rng.normal(size=(12, 2)), SEQUENCE_LENGTHS, rng.integers(2, size=12))

    def compute_loss(delta):
        return ChainCrf(weights + delta).loss_and_gradient(*data)[0]

    expected = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6 for step in 1e-6 * np.eye(10)
    ]
    assert ChainCrf(weights).loss_and_gradient(*data)[1] == pytest.approx(
        expected, abs=1e-6
    )
    fitted_crf = fit_crf(*data, penalty=0.5, steps=100)
    assert fitted_crf.loss_and_gradient(*data)[1] == pytest.approx(
        -0.5 * fitted_crf.weights, abs=0.01
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aB1é .#\n\r\x00", max_size=25), min_size=1, max_size=5
    )
)
def test_line_features_are_independent_of_batching(texts):
    batched = LineFeatures.of(pa.array(texts, pa.string()))
    unbatched = [LineFeatures.of(pa.array([text], pa.string())) for text in texts]
    assert batched.sizes.tolist() == [
        len(line) for text in texts for line in (text or "").split("\n")
    ]
    assert batched.features.shape == (batched.counts.sum(), line_quality.NUM_FEATURES)
    np.testing.assert_allclose(
        batched.features, np.vstack([lines.features for lines in unbatched])
    )


def test_detects_low_quality_lines_and_weights_score_by_length(
    spark, classifier, tmp_path
):
    good_lines, bad_lines = (
        [make_text(seed, 50).replace("\n", " ") for seed in range(900, 903)]
        for make_text in (prose, junk)
    )
    lines = [
        *good_lines,
        *bad_lines,
        *(prose(seed, 80).replace("\n", " ") for seed in (903, 904)),
    ]
    scores_df = classifier.score(
        table(spark, tmp_path, [document(1, "\n".join(lines))])
    )
    (result,) = scores_df.collect()
    assert [score > 0.5 for score in result.line_scores] == [
        line not in bad_lines for line in lines
    ]

    labellings, probabilities = enumerate_labellings(
        classifier.field, LineFeatures.of(pa.array(["\n".join(lines)])).features
    )
    assert result.score == pytest.approx(
        np.average(
            probabilities @ labellings, weights=[len(line) + 1 for line in lines]
        )
    )
    assert "Exchange" not in get_physical_plan(scores_df)


def test_line_score_depends_on_neighbouring_lines(spark, classifier, tmp_path):
    texts = [
        "\nof\n".join(make_text(seed, 40).replace("\n", " ") for seed in (900, 903))
        for make_text in (junk, prose)
    ]
    bad_context, good_context = sorted(
        classifier.score(table(spark, tmp_path, map(document, (0, 1), texts))).collect()
    )
    assert bad_context.line_scores[1] < good_context.line_scores[1]


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    results = sorted(
        queries.line_quality_scores(
            spark, write_labelled_corpus(tmp_path / "true")
        ).collect()
    )
    assert [(row.held_out, row.predicted) for row in results] == [
        (is_held_out(i), int(i % 4 > 0)) for i in range(400)
    ]
    flipped_dir = write_labelled_corpus(tmp_path / "flipped", is_held_out)
    assert sorted(queries.line_quality_scores(spark, flipped_dir).collect()) == results


def test_held_out_accuracy_on_large_corpus(spark, large_data):
    labels_df = queries.read_corpus_table(spark, large_data, "labels")
    held_out_df = queries.line_quality_scores(spark, large_data).filter("held_out")
    confusion_matrix = bag(
        held_out_df.join(labels_df, "doc_id"), "quality", "predicted"
    )
    assert all(
        confusion_matrix[label, label]
        > 0.95 * (confusion_matrix[label, 0] + confusion_matrix[label, 1])
        for label in (0, 1)
    )


def test_edge_case_rows_are_scored_and_identical_texts_score_equally(spark, odd_corpus):
    results = queries.line_quality_scores(spark, odd_corpus).collect()
    line_counts = [(row.doc_id or 0, len(row.line_scores)) for row in results]
    assert sorted(line_counts) == sorted(
        (doc[0] or 0, (doc[1] or "").count("\n") + 1) for doc in odd_documents()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in results
    )
    for same_text_ids in ((20, 21), (3, 28), (32,)):
        assert len({row.score for row in results if row.doc_id in same_text_ids}) == 1


def test_scores_are_half_without_labels_and_threshold_is_inclusive(
    spark, monkeypatch, tmp_path, empty_corpus
):
    monkeypatch.setattr(queries, "GOOD_SCORE", 0.5)
    write_table(tmp_path, [(1, None, 0), (2, 5, 0)], "labels")
    scores_df = queries.line_quality_scores(
        spark, write_table(tmp_path, odd_documents())
    )
    assert bag(scores_df, "score", "predicted") == {(0.5, 1): len(odd_documents())}
    assert queries.line_quality_scores(spark, empty_corpus).collect() == []
