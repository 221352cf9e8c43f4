"""Language identification with a byte-level bidirectional recurrent network.

The network predicts language probabilities for every byte, which are mean-pooled per document. Texts are split into
overlapping fixed-length windows, so that many can be processed in one batch regardless of their length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    create_map,
    element_at,
    least,
    lit,
    map_filter,
    map_from_arrays,
    when,
)

from faultsieve.llm.batches import (
    lengths_to_offsets,
    get_text_buffer,
    rebatch_by_text_size,
)
from faultsieve.llm.frames import select_text, uniform
from faultsieve.llm.gru import CONTEXT_SIZE, BidirectionalGru
from faultsieve.llm.neural import Adam

UNDETERMINED_LANGUAGE = "und"

# Training sample limits: documents per language and number of languages. Sampled texts are not truncated.
DOCUMENTS_PER_LANGUAGE = 2000
MAX_LANGUAGES = 256

EMBEDDING_DIM = 8
HIDDEN_DIM = 16
TRAINING_STEPS = 400
LEARNING_RATE = 0.03

_TRAINING_WINDOWS, _TRAINING_SPAN = 64, 48
_WINDOWS_AT_ONCE, _SPAN = 384, 256
_TEXT_BATCH_BYTES = 2**22
# The vocabulary is the byte values, with A-Z lowercased, plus a padding symbol for positions outside the text.
_BYTE_TO_SYMBOL = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint16)
_PADDING_SYMBOL = 256


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    network: BidirectionalGru

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, its probability (``score``) and ``byte_shares`` for each row.

        Predictions use only the text, without truncation. ``byte_shares`` maps each language to the fraction of bytes
        labelled with it, which reveals mixed-language documents. A text that is null or has no letters gets 'und', with
        score 0 and no shares, as does every text if the model has no languages. Ties, for a text or a byte, go to the
        language that sorts first. Duplicate rows get identical results, and empty input gives empty output.
        """
        is_classifiable = _has_letter() & lit(bool(self.languages))
        pooled_df = select_text(docs).withColumn(
            "text", when(is_classifiable, col("text")).cast("binary")
        )
        pooled_df = pooled_df.mapInArrow(
            self._pool, "doc_id long, probabilities array<double>, shares array<double>"
        )
        languages = array(*map(lit, self.languages or [UNDETERMINED_LANGUAGE]))
        max_prob = array_max("probabilities")
        top_language = element_at(
            languages, array_position("probabilities", max_prob).cast("int")
        )
        return pooled_df.select(
            "doc_id",
            when(max_prob > 0, top_language)
            .otherwise(UNDETERMINED_LANGUAGE)
            .alias("lang_pred"),
            least(F.round(max_prob, 5), lit(1.0)).alias("score"),
            map_filter(
                map_from_arrays(languages, "shares"), lambda _, share: share > 0
            ).alias("byte_shares"),
        )

    def label_bytes(self, text: str) -> list[str]:
        """Predict the language of each UTF-8 byte in ``text``."""
        window_batches = self._window_probabilities(*get_text_buffer(pa.array([text])))
        labels = (
            probabilities.argmax(axis=1).T[mask.T]
            for _, mask, probabilities in window_batches
        )
        return [
            self.languages[label] for batch_labels in labels for label in batch_labels
        ]

    def _pool(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_labels = max(len(self.languages), 1)
        for batch in rebatch_by_text_size(batches, _TEXT_BATCH_BYTES):
            data, offsets = get_text_buffer(batch["text"])
            prob_sums, byte_counts = np.zeros((2, len(batch), num_labels))
            for text_idx, mask, probabilities in self._window_probabilities(
                data, offsets
            ):
                max_probs = probabilities.max(axis=1)
                unassigned = mask
                for label in range(num_labels):
                    assigned = unassigned & (probabilities[:, label] == max_probs)
                    np.add.at(
                        byte_counts[:, label],
                        text_idx,
                        assigned.sum(axis=0, dtype=np.uint16),
                    )
                    unassigned = unassigned ^ assigned
                np.add.at(
                    prob_sums, text_idx, (probabilities * mask[:, None]).sum(axis=0).T
                )
            lengths, list_offsets = (
                np.maximum(np.diff(offsets), 1)[:, None],
                np.arange(len(batch) + 1, dtype=np.int32) * num_labels,
            )
            means, shares = (
                pa.ListArray.from_arrays(list_offsets, (total / lengths).ravel())
                for total in (prob_sums, byte_counts)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "probabilities": means, "shares": shares}
            )

    def _window_probabilities(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield text indices, valid-position masks and probabilities for batches of windows covering all texts."""
        window_counts = -(-np.diff(offsets) // _SPAN)
        text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = (
            np.arange(len(text_idx)) - lengths_to_offsets(window_counts)[text_idx]
        ) * _SPAN
        extractor = _WindowExtractor(data, offsets, _SPAN)
        for batch_start in range(0, len(text_idx), _WINDOWS_AT_ONCE):
            batch_slice = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            windows, mask = extractor.cut(text_idx[batch_slice], starts[batch_slice])
            yield text_idx[batch_slice], mask, self.network.probabilities(windows)


def fit_language_identifier(
    labelled_df: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    hidden_dim: int = HIDDEN_DIM,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on a seeded sample of the rows (``doc_id``, ``text``, ``lang``) with a language and at least one letter.

    The sample is stratified, with about ``documents_per_language`` full texts per language and never more than that on
    average. Training windows are sampled from anywhere in the texts. Duplicate rows count once, and empty input gives a
    model with no languages. The defaults suit a handful of languages; increase ``hidden_dim`` and ``steps`` for more.
    """
    df = select_text(labelled_df, col("lang").cast("string").alias("lang")).filter(
        col("lang").isNotNull()
    )
    lang_counts = (
        df.groupBy("lang").count().orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")

    stratum_size = create_map(
        *[lit(value) for pair in lang_counts for value in pair]
    ).cast("map<string, long>")[col("lang")]
    sample_rank = uniform(seed, "doc_id", "text") * stratum_size
    sampled_df = df.filter((sample_rank < documents_per_language) & _has_letter())
    sampled_df = sampled_df.select(
        sample_rank.alias("turn"), "lang", col("text").cast("binary")
    ).distinct()
    sample = (
        sampled_df.orderBy(*sampled_df.columns)
        .limit(documents_per_language * len(lang_counts))
        .collect()
    )
    return _train_identifier(
        [bytes(row.text) for row in sample],
        [row.lang for row in sample],
        hidden_dim,
        steps,
        seed,
    )


def _train_identifier(
    texts: Sequence[bytes],
    labels: Sequence[str],
    hidden_dim: int,
    steps: int,
    seed: int,
) -> LanguageIdentifier:
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    network = BidirectionalGru.random(
        _PADDING_SYMBOL + 1, max(len(languages), 1), EMBEDDING_DIM, hidden_dim, rng
    )
    if len(languages) < 2:
        return LanguageIdentifier(languages, network)

    data, offsets = get_text_buffer(pa.array(texts, pa.binary()))
    extractor = _WindowExtractor(data, offsets, _TRAINING_SPAN)
    optimizer = Adam(network.weights)
    one_hot = np.array(languages)[:, None] == np.array(labels)
    sampling_probs = (one_hot / one_hot.sum(axis=1, keepdims=True)).mean(axis=0)
    for step in range(steps):
        text_idx = rng.choice(len(texts), _TRAINING_WINDOWS, p=sampling_probs)
        starts = np.maximum(
            rng.integers(np.diff(offsets)[text_idx]) - _TRAINING_SPAN // 2, 0
        )
        windows, mask = extractor.cut(text_idx, starts)
        targets = (mask[:, None] & one_hot[:, text_idx]) / np.float32(mask.sum())
        _, gradient = network.loss_and_gradient(windows, targets)
        optimizer.step(
            gradient / max(1.0, float(np.linalg.norm(gradient))),
            LEARNING_RATE * (1 - step / steps),
        )
    return LanguageIdentifier(languages, network)


class _WindowExtractor:
    """Extracts windows of ``span`` labelled positions, plus their context, from a buffer of concatenated texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, span: int) -> None:
        self._places = np.arange(-CONTEXT_SIZE, span + CONTEXT_SIZE)[:, None]
        self._windows = sliding_window_view(
            np.pad(_BYTE_TO_SYMBOL[data], (CONTEXT_SIZE, span + CONTEXT_SIZE)),
            len(self._places),
        )
        self._bounds = offsets

    def cut(
        self, text_idx: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows at ``starts`` in the given texts, and a mask of the labelled positions inside the text."""
        window_start = self._bounds[text_idx] + starts
        text_end = self._bounds[text_idx + 1]
        mask = (self._places >= -starts) & (self._places < text_end - window_start)
        return (
            np.ascontiguousarray(
                np.where(mask, self._windows[window_start].T, _PADDING_SYMBOL)
            ),
            mask[CONTEXT_SIZE:-CONTEXT_SIZE],
        )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
