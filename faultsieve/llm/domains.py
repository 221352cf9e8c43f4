"""A calibrated naive Bayes domain classifier for documents. Words are counted and scored with Spark SQL aggregates.

Each word counts once per document. Only words whose distribution across domains differs significantly from chance are
weighted, because in a long text the noise from thousands of other words would outweigh the few informative ones. Words
are not independent and their absence is also informative, so a small softmax regression calibrates the summed evidence
into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_repeat,
    asinh,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log,
    size,
    struct,
    transform,
    try_add,
    xxhash64,
)

from faultsieve.llm.frames import (
    content_key,
    bind_once,
    materialize,
    select_text,
    uniform,
    words,
)
from faultsieve.operators.joins import join_lookup
from faultsieve.sources.storage import empty_table

# Maximum number of labelled documents used to fit the classifier.
SAMPLE_DOCUMENTS = 10_000
# Limits the length of each word's weight vector. The vocabulary size is unbounded.
MAX_DOMAINS = 32
# Base G statistic threshold for feature selection. The effective threshold adds two per domain.
MIN_SIGNIFICANCE = 24.0
WEIGHTS_SCHEMA = "word string, weights array<double>"

_MIN_DOCUMENTS_PER_WORD = 3
_CALIBRATION_STEPS = 300
# Sentinel token added once per document. It cannot collide with a word, since words are never empty.
_DOCUMENT_MARKER = ""


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted domain classifier.

    ``weights`` is a materialized table of each selected ``word`` and its log-likelihood ratio for each domain.
    ``calibration`` holds the coefficients of each domain's logit, with the intercept last.
    """

    domains: list[str]
    weights: DataFrame
    calibration: list[list[float]]

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return the row count (``rows``), word count (``tokens``) and ``posteriors`` array per content ``key``.

        Texts are not truncated. A null or empty text is scored like any other text with no informative words.
        """
        keyed_df = select_text(docs).select(content_key().alias("key"), "text")
        logits = [
            sum(
                (col("evidence")[i] * coef for i, coef in enumerate(coefs)),
                lit(intercept),
            )
            for *coefs, intercept in self.calibration
        ]
        posteriors = _softmax(array(*logits).cast("array<double>")).alias("posteriors")
        return _compute_evidence(keyed_df, self.weights, len(self.domains)).select(
            "key", "rows", "tokens", posteriors
        )


def fit_domain_classifier(
    docs: DataFrame,
    labelled_df: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    seed: int = 0,
) -> DomainClassifier:
    """Fit on a seeded sample of at most ``sample_documents`` rows of ``labelled_df`` (``doc_id``, ``domain``).

    Label rows with a null or no matching document are ignored. A document with two labels is a training example for
    both domains, and duplicate texts count once. If there are no valid labels, the classifier has no domains.
    """
    labels = (
        labelled_df.select(col("doc_id").cast("long"), col("domain").cast("string"))
        .dropna()
        .distinct()
    )
    sample_key = uniform(seed, lit("labels"), "doc_id")
    candidates = labels.filter(sample_key * labels.count() < 2 * sample_documents)
    sample = broadcast(candidates.orderBy(sample_key, "domain").limit(sample_documents))
    examples = (
        select_text(docs)
        .join(sample, "doc_id")
        .groupBy("doc_id", "domain")
        .agg(F.min("text").alias("text"))
    )
    examples = materialize(
        examples.select("domain", "text").distinct(), "domain-examples"
    )

    domains = sorted(
        domain for (domain,) in examples.select("domain").distinct().collect()
    )
    if len(domains) > MAX_DOMAINS:
        raise ValueError(
            f"the labels name {len(domains)} domains; at most {MAX_DOMAINS} are supported"
        )
    if len(domains) < 2:
        return DomainClassifier(
            domains,
            empty_table(docs.sparkSession, WEIGHTS_SCHEMA),
            [[0.0] for _ in domains],
        )

    weights = _fit_word_weights(examples, domains)
    keyed_df = examples.select(
        struct("domain", xxhash64("text").alias("content")).alias("key"), "text"
    )
    scored = sorted(
        _compute_evidence(keyed_df, weights, len(domains))
        .select("key.domain", "evidence")
        .collect()
    )
    targets = np.array([[row.domain == domain for domain in domains] for row in scored])
    return DomainClassifier(
        domains,
        weights,
        _fit_calibration(np.array([[*row.evidence, 1.0] for row in scored]), targets),
    )


def _fit_word_weights(examples: DataFrame, domains: list[str]) -> DataFrame:
    doc_words = examples.select(
        "domain", explode(array_distinct(words(col("text")))).alias("word")
    )
    count_cols = [f"in_{i}" for i in range(len(domains))]
    counts = doc_words.groupBy("word").agg(
        count("*").alias("documents"),
        *[
            count_if(col("domain") == domain).alias(name)
            for domain, name in zip(domains, count_cols, strict=True)
        ],
    )
    counts = materialize(
        counts.filter(col("documents") >= _MIN_DOCUMENTS_PER_WORD), "domain-words"
    )
    totals = [(total or 0) + 1 for total in counts.agg(*map(F.sum, count_cols)).first()]

    expected_counts = [col("documents") * (total / sum(totals)) for total in totals]
    pairs = list(zip(map(col, count_cols), expected_counts, strict=True))
    g_statistic = 2 * sum(
        observed * log(greatest(observed, lit(1)) / expected)
        for observed, expected in pairs
    )
    weights = array(
        *[log((observed + 1) / (expected + 1)) for observed, expected in pairs]
    )
    significant_words = counts.filter(
        g_statistic >= MIN_SIGNIFICANCE + 2 * len(domains)
    )
    return materialize(
        significant_words.select("word", weights.alias("weights")), "telling-words"
    )


def _compute_evidence(
    keyed_df: DataFrame, weights: DataFrame, num_domains: int
) -> DataFrame:
    """Return ``rows``, ``tokens`` and the summed weights per ``key``, asinh-scaled to dampen the effect of length.

    As long as the weights can be broadcast, each document's words are aggregated map-side, so only one small row per
    document is shuffled.
    """
    zero_weights = array_repeat(lit(0.0), num_domains).alias("weights")
    lookup_df = weights.union(
        keyed_df.sparkSession.range(1, numPartitions=1).select(
            lit(_DOCUMENT_MARKER), zero_weights
        )
    )
    doc_words = keyed_df.select("key", words(col("text")).alias("words")).select(
        "key",
        size("words").cast("long").alias("tokens"),
        explode(array_append(array_distinct("words"), _DOCUMENT_MARKER)).alias("word"),
    )
    row_count = count_if(col("word") == _DOCUMENT_MARKER)
    evidence = array(
        *[asinh(F.sum(col("weights")[i]) / row_count) for i in range(num_domains)]
    )
    weighted_df = join_lookup(doc_words, lookup_df, lookup_df.count(), ["word"])
    return weighted_df.groupBy("key", "tokens").agg(
        row_count.alias("rows"), evidence.alias("evidence")
    )


def _softmax(logits: Column) -> Column:
    exps = bind_once(
        logits,
        lambda values: transform(values, lambda logit: exp(logit - array_max(values))),
    )
    return bind_once(
        exps,
        lambda values: transform(
            values, lambda x: x / aggregate(values, lit(0.0), try_add)
        ),
    )


def _fit_calibration(evidence: np.ndarray, targets: np.ndarray) -> list[list[float]]:
    """Fit a ridge softmax regression to the evidence, using Nesterov acceleration and Böhning's Hessian bound."""
    inverse_bound = np.linalg.inv(evidence.T @ evidence / 2 + np.eye(evidence.shape[1]))
    coefs = lookahead = np.zeros((evidence.shape[1], targets.shape[1]))
    for step in range(_CALIBRATION_STEPS):
        logits = evidence @ lookahead
        exps = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = (
            evidence.T @ (exps / exps.sum(axis=1, keepdims=True) - targets) + lookahead
        )
        prev_coefs = coefs
        coefs = lookahead - inverse_bound @ gradient
        lookahead = coefs + step / (step + 3) * (coefs - prev_coefs)
    return coefs.T.round(9).tolist()
