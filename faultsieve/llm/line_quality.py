"""A quality classifier that scores each line in the context of its neighbours and aggregates the scores per document.

A conditional random field (CRF) labels each line as good or bad. A document's score is the length-weighted mean of its
lines' probabilities of being good, that is, the expected fraction of the text that is worth keeping.

Labels are document-level, and each line inherits its document's label. From those alone the CRF would never see a label
transition, so it also trains on sequences spliced from a prefix of one document and a suffix of another.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, min_by, xxhash64

from faultsieve.llm.batches import (
    lengths_to_offsets,
    get_text_buffer,
    rebatch_by_text_size,
)
from faultsieve.llm.crf import ChainCrf, fit_crf
from faultsieve.llm.frames import select_binary_text, uniform
from faultsieve.llm.vocabulary import TEXT_BATCH_BYTES, hash_tokens

# Maximum number of labelled documents used to fit the CRF. Documents are not truncated.
SAMPLE_DOCUMENTS = 8_000
# Number of spliced sequences per sampled document.
SPLICE_FRACTION = 0.5
L2_PENALTY = 0.1
TRAINING_STEPS = 150

# Byte classes whose relative frequencies are used as line features. All remaining ASCII bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
    b"#*$%&@^~",
    b"|<>[]{}=/\\_",
    bytes(range(0xC0, 0x100)),
)
_CONTINUATION_CLASS = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (idx for idx, members in enumerate(_BYTE_CLASSES) if byte in members),
            _CONTINUATION_CLASS - (byte < 0x80),
        )
        for byte in range(256)
    ],
    np.int32,
)
_SENTENCE_END_BYTES = np.frombuffer(b".!?\"'", np.uint8)
_HASH_MULTIPLIER = np.int64(0x5851F42D4C957F2D)
NUM_FEATURES = _CONTINUATION_CLASS + 11


@dataclass(frozen=True)
class LineFeatures:
    """Line ``counts`` per text, with the ``sizes`` (in code points) and ``features`` of each line."""

    counts: np.ndarray
    sizes: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, text: pa.Array) -> LineFeatures:
        """Split texts on line feeds and extract features per document. A null text is treated as one empty line."""
        split = pc.split_pattern(text.cast(pa.large_binary()).fill_null(b""), "\n")
        lines = split.flatten()
        doc_idx = split.value_parent_indices().to_numpy()
        data, offsets = get_text_buffer(lines)
        num_classes = _CONTINUATION_CLASS + 1
        bins = np.repeat(
            np.arange(len(lines)) * num_classes, np.diff(offsets)
        ) + _BYTE_TO_CLASS.take(data)
        class_counts = np.bincount(bins, minlength=len(lines) * num_classes).reshape(
            -1, num_classes
        )[:, :_CONTINUATION_CLASS]
        sizes = class_counts.sum(axis=1)
        padded = np.append(data, np.uint8(0))

        tokens, line_idx = hash_tokens(lines)
        token_counts = np.bincount(line_idx, minlength=len(lines))
        starts = np.flatnonzero(line_idx[2:] == line_idx[:-2])
        trigrams = (
            tokens[starts] * _HASH_MULTIPLIER + tokens[starts + 1]
        ) * _HASH_MULTIPLIER + tokens[starts + 2]

        def token_fraction(matched_line_idx: np.ndarray) -> np.ndarray:
            return np.bincount(matched_line_idx, minlength=len(lines)) / np.maximum(
                token_counts, 1
            )

        columns = [
            np.sqrt(class_counts / np.maximum(sizes, 1)[:, None]),
            token_fraction(line_idx[_flag_duplicates(tokens, line_idx, "first")]),
            token_fraction(
                line_idx[
                    starts[_flag_duplicates(trigrams, doc_idx[line_idx[starts]], False)]
                ]
            ),
            _flag_duplicates(
                lines.dictionary_encode().indices.to_numpy(), doc_idx, False
            )
            & (token_counts > 0),
            np.log1p(sizes) / 8,
            np.log1p(sizes / np.maximum(token_counts, 1)) / 2,
            1 / (1 + token_counts),
            token_counts == 0,
            np.isin(padded[offsets[1:] - 1], _SENTENCE_END_BYTES) & (sizes > 0),
            (padded[offsets[:-1]] >= ord("A"))
            & (padded[offsets[:-1]] <= ord("Z"))
            & (sizes > 0),
            class_counts.max(axis=1) / np.maximum(sizes, 1),
            np.ones(len(lines)),
        ]
        return cls(
            split.value_lengths().to_numpy().astype(np.int64),
            sizes,
            np.column_stack(columns),
        )


@dataclass(frozen=True)
class LineClassifier:
    field: ChainCrf

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 and ``line_scores`` (each line's probability of being good).

        Scores depend only on the text, which is read in full, and need no shuffle. Each line is weighted by its length
        in code points plus one for the line ending. A null or empty text is scored as one empty line, duplicate rows
        get the same score, and an empty input returns no rows.
        """
        scored = select_binary_text(docs).mapInArrow(
            self._score, "doc_id long, score double, line_scores array<float>"
        )
        return scored.withColumn("score", F.round("score", 9))

    def _score(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, TEXT_BATCH_BYTES):
            lines = LineFeatures.of(batch["text"])
            good_probs = self.field.marginals(lines.features, lines.counts)
            starts = lengths_to_offsets(lines.counts)
            scores = np.add.reduceat(
                good_probs * (lines.sizes + 1), starts
            ) / np.add.reduceat(lines.sizes + 1, starts)
            line_scores = _to_list_array(good_probs.astype(np.float32), lines.counts)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "line_scores": line_scores}
            )


def fit_line_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    seed: int = 0,
) -> LineClassifier:
    """Fit on a seeded sample of at most ``sample_documents`` rows of ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Other label values and labels without a matching document are ignored. Duplicate labels are dropped, and a document
    with both labels yields one example for each. If several texts share an id, the one with the lowest hash is used.
    With no labels, every score is 0.5.
    """
    valid = labels.where(col("quality").isin(0, 1))
    valid = (
        valid.select(col("doc_id").cast("long"), col("quality").cast("int"))
        .dropna()
        .distinct()
    )
    rand = uniform(seed, lit("line labels"), "doc_id")
    sample = (
        valid.where(rand * valid.count() < 2 * sample_documents)
        .orderBy(rand, "quality")
        .limit(sample_documents)
    )
    labelled = (
        select_binary_text(docs)
        .join(broadcast(sample), "doc_id")
        .withColumn("content", xxhash64("text"))
    )
    featurized = labelled.mapInArrow(
        _extract_line_features,
        "doc_id long, quality int, content long, features array<float>",
    )
    examples = featurized.groupBy("doc_id", "quality").agg(
        min_by("features", "content").alias("features")
    )
    return LineClassifier(
        _train_crf(
            examples.toArrow().sort_by(
                [("doc_id", "ascending"), ("quality", "ascending")]
            ),
            seed,
        )
    )


def _train_crf(examples: pa.Table, seed: int) -> ChainCrf:
    doc_features = examples["features"].combine_chunks()
    rng = np.random.default_rng(seed)
    counts = doc_features.value_lengths().to_numpy().astype(np.int64) // NUM_FEATURES
    sequences = [
        range(start, start + count)
        for start, count in zip(lengths_to_offsets(counts), counts, strict=True)
    ]
    for prefix_doc, suffix_doc in rng.integers(
        max(len(counts), 1), size=(int(SPLICE_FRACTION * len(counts)), 2)
    ):
        end, start = rng.integers(counts[[prefix_doc, suffix_doc]])
        sequences.append(
            [*sequences[prefix_doc][: end + 1], *sequences[suffix_doc][start:]]
        )

    line_idx = np.array([idx for seq in sequences for idx in seq], np.intp)
    features = (
        doc_features.flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)[line_idx]
        .astype(np.float64)
    )
    labels = np.repeat(examples["quality"].to_numpy(), counts)[line_idx]
    return fit_crf(
        features,
        np.array([len(seq) for seq in sequences], np.int64),
        labels,
        L2_PENALTY,
        TRAINING_STEPS,
    )


def _extract_line_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, TEXT_BATCH_BYTES):
        lines = LineFeatures.of(batch["text"])
        features = _to_list_array(
            lines.features.astype(np.float32).ravel(), lines.counts * NUM_FEATURES
        )
        yield batch.drop_columns("text").append_column("features", features)


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _flag_duplicates(
    items: np.ndarray, groups: np.ndarray, keep: str | bool
) -> np.ndarray:
    """Return a mask of items duplicated within their group. With ``keep='first'``, flag only later occurrences."""
    return pd.Index(items * _HASH_MULTIPLIER + groups).duplicated(keep)
