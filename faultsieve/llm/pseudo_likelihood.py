"""Score documents by masked pseudo-likelihood (Besag, 1975; Salazar et al., "Masked Language Model Scoring", 2020).

Each token is masked in turn and predicted from a context window on both sides, and the log-probabilities are summed.
The softmax is class-factored: a network predicts the token's class, and corpus counts give the probability of the
token within that class.

The model is trained on the full corpus. One pass counts all tokens, then the network trains for one epoch, split into
a few stages. In each stage, documents are hash-partitioned into groups with a fixed target token count. Every group
starts from the same weights and trains in hash order, and the resulting weights are averaged. The model is therefore
independent of the corpus's storage layout. Token counts are exact at any scale: counts of common tokens are broadcast,
and counts of rare tokens are joined to the documents.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    expr,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    try_divide,
)

from faultsieve.llm.batches import runs, rebatch_by_text_size, rebatch_by_key
from faultsieve.llm.frames import (
    select_binary_text,
    content_key,
    materialize,
    deduplicate_by_key,
    select_text,
    uniform,
)
from faultsieve.llm.neural import Adam
from faultsieve.llm.vocabulary import (
    MAX_COMMON_TOKENS,
    NUM_SUFFIX_BUCKETS,
    NUM_DEDICATED_EMBEDDINGS,
    TEXT_BATCH_BYTES,
    UNSEEN_PSEUDOCOUNT,
    Vocabulary,
    count_tokens,
    assign_token_ids,
    split_vocabulary,
    hash_tokens,
)
from faultsieve.llm.window_network import WindowNetwork
from faultsieve.operators.joins import join_units, join_lookup

# Number of context tokens on each side of the masked token.
CONTEXT_RADIUS = 2
EMBEDDING_DIM = 8
HIDDEN_DIM = 24
# Cumulative fraction of documents trained on by the end of each stage. The first stage is a short warm-up that aligns
# the hidden units across tasks before they train independently for longer.
STAGE_END_FRACTIONS = (1 / 16, 1 / 4, 1.0)
LEARNING_RATE = 0.02
# Maximum expected tokens per group. Smaller groups increase parallelism; larger ones learn more before averaging.
TOKENS_PER_GROUP = 2**20

_BATCH_SIZE = 1024
# Groups are read in chunks of roughly this many tokens. Each training step samples from all documents in its chunk.
_TOKENS_PER_CHUNK = 2**16
_NUM_SUM_BLOCKS = 256
# Task startup costs about a tenth of training one group, so each task trains several groups sequentially.
_GROUPS_PER_TASK = 8
# Fraction of rare-token occurrences sampled to detect hot keys. This affects only the join strategy, not the result.
_PROBE_FRACTION = 1 / 32


@dataclass(frozen=True)
class TokenExamples:
    """Per-token arrays for a batch of texts: hash, text index, rank, class and context embedding ids."""

    tokens: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    classes: np.ndarray
    contexts: np.ndarray

    @classmethod
    def of(cls, text: pa.Array, vocabulary: Vocabulary) -> TokenExamples:
        """Build one example per token. A context excludes the token itself and never crosses a text boundary."""
        tokens, text_indices = hash_tokens(text)
        ranks = vocabulary.ranks(tokens)
        positions = np.arange(len(tokens)) + CONTEXT_RADIUS * (text_indices + 1)
        padding_id = NUM_SUFFIX_BUCKETS + vocabulary.own_embeddings
        padded = np.full(
            positions.max(initial=0) + CONTEXT_RADIUS + 1,
            padding_id,
            np.min_scalar_type(padding_id),
        )
        padded[positions] = assign_token_ids(tokens, ranks, vocabulary.own_embeddings)
        contexts = np.stack(
            [
                padded[positions + offset]
                for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
                if offset
            ],
            axis=1,
        )
        return cls(
            tokens, text_indices, ranks, assign_token_ids(tokens, ranks), contexts
        )

    def log_probabilities(
        self, vocabulary: Vocabulary, network: WindowNetwork
    ) -> np.ndarray:
        """Return each token's log-probability given its context. For rare tokens, the caller must add the log count."""
        log_probs = (
            vocabulary.log_counts[self.ranks]
            - np.log(vocabulary.class_counts)[self.classes]
        )
        # Matrix multiplication rounding depends on row position. Batch each text separately so that identical texts
        # get identical scores.
        for text_start, text_stop in runs(self.owners):
            for start in range(text_start, text_stop, _BATCH_SIZE):
                batch = slice(start, min(start + _BATCH_SIZE, text_stop))
                log_probs[batch] += network.log_probabilities(
                    self.contexts[batch], self.classes[batch]
                )
        return log_probs


@dataclass(frozen=True)
class MaskedLanguageModel:
    vocabulary: Vocabulary
    rare_counts: DataFrame
    network: WindowNetwork

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` (summed over tokens) and ``pseudo_perplexity`` per row.

        Scores depend only on the text, so identical texts get identical scores. A text with no tokens, such as a null
        or empty one, has a log-likelihood of 0 and a null perplexity. Both tails of the distribution are worth
        inspecting: garbled text has high perplexity, and repetitive text has low perplexity.
        """
        model_broadcast = docs.sparkSession.sparkContext.broadcast(
            (self.vocabulary, self.network)
        )
        schema = "doc_id long, n_tokens long, in_task double, rare array<long>"
        partial_scores = select_binary_text(docs).mapInArrow(
            partial(_score, model_broadcast), schema
        )
        partial_scores = materialize(
            partial_scores.withColumn("id", monotonically_increasing_id()),
            "partial-scores",
        )

        # The rare-token count table is unbounded, so broadcast only the hot keys. Sum as decimals to make the result
        # independent of row order.
        rare_tokens = partial_scores.select("id", explode("rare").alias("token"))
        sampled_counts = (
            rare_tokens.sample(_PROBE_FRACTION, seed=0).groupBy("token").count()
        )
        with_counts = join_lookup(
            rare_tokens,
            self.rare_counts,
            sys.maxsize,
            ["token"],
            "left",
            materialize(sampled_counts, "hot-tokens"),
        )
        log_count = log(coalesce("count", lit(UNSEEN_PSEUDOCOUNT))).cast(
            "decimal(8, 6)"
        )
        rare_log_counts = with_counts.groupBy("id").agg(
            F.sum(log_count).cast("double").alias("joined")
        )

        log_likelihood = col("in_task") + coalesce("joined", lit(0.0))
        scores = join_units(partial_scores, rare_log_counts, "left").select(
            "doc_id", "n_tokens", log_likelihood.alias("log_likelihood")
        )
        return scores.withColumn(
            "pseudo_perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
        )


def fit_masked_model(
    docs: DataFrame,
    hidden_dim: int = HIDDEN_DIM,
    stage_end_fractions: Sequence[float] = STAGE_END_FRACTIONS,
    seed: int = 0,
    common_tokens: int = MAX_COMMON_TOKENS,
    num_dedicated_embeddings: int = NUM_DEDICATED_EMBEDDINGS,
    group_tokens: int = TOKENS_PER_GROUP,
) -> MaskedLanguageModel:
    """Fit a masked language model on every token of every row. A corpus with no tokens yields a uniform model.

    Rows with the same id and text all contribute to the token counts, but are deduplicated for training because hash
    partitioning cannot spread them across groups. The ``num_dedicated_embeddings`` most frequent tokens each get their
    own context embedding; all other tokens are bucketed by suffix.
    """
    texts = select_binary_text(docs)
    vocabulary, rare_counts = split_vocabulary(count_tokens(texts), common_tokens)
    vocabulary, total_tokens = (
        replace(vocabulary, own_embeddings=num_dedicated_embeddings),
        vocabulary.class_counts.sum(),
    )
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)
    num_embeddings = NUM_SUFFIX_BUCKETS + num_dedicated_embeddings + 1
    network = WindowNetwork.random(
        num_embeddings,
        2 * CONTEXT_RADIUS,
        EMBEDDING_DIM,
        hidden_dim,
        vocabulary.class_counts / total_tokens,
        seed,
    )

    keyed = select_text(docs).select(
        content_key().alias("key"), col("text").cast("binary")
    )
    deduplicated = deduplicate_by_key(
        keyed, "key", keyed.groupBy("key").count().withColumn("kept", lit(True))
    )
    training_docs = deduplicated.select(
        uniform(seed, "key.doc_id", "text").alias("draw"), "text"
    )
    for stage, (start, end) in enumerate(pairwise([0.0, *stage_end_fractions])):
        groups = _assign_training_groups(
            training_docs, start, end, total_tokens * (end - start), group_tokens
        )
        train = partial(
            _train_partition, vocabulary_broadcast, network, LEARNING_RATE / 2**stage
        )
        *weighted_sums, trained_tokens = _sum_over_partitions(
            groups, train, len(network.weights) + 1
        )
        if trained_tokens:
            network = network.with_weights(np.array(weighted_sums) / trained_tokens)
    vocabulary_broadcast.unpersist()
    return MaskedLanguageModel(vocabulary, rare_counts, network)


def _assign_training_groups(
    docs: DataFrame, start: float, end: float, stage_tokens: float, group_tokens: int
) -> DataFrame:
    """Assign a ``group`` and a chunk id (``lot``) to the texts whose ``draw`` is in ``[start, end)``.

    Each group is placed in a single partition, and partitions are sorted by ``draw``.
    """
    num_groups = math.ceil(stage_tokens / group_tokens)
    draw = col("draw")
    chunks_per_group = math.ceil(stage_tokens / num_groups / _TOKENS_PER_CHUNK)
    chunk_id = floor((draw - start) / (end - start) * (num_groups * chunks_per_group))
    stage_docs = docs.filter((draw >= start) & (draw < end)).withColumn("lot", chunk_id)
    num_partitions = min(
        num_groups,
        max(
            docs.sparkSession.sparkContext.defaultParallelism,
            math.ceil(num_groups / _GROUPS_PER_TASK),
        ),
    )
    grouped = stage_docs.withColumn("group", expr(f"int(lot div {chunks_per_group})"))
    return grouped.repartitionById(
        num_partitions, col("group") % num_partitions
    ).sortWithinPartitions("draw")


def _train_partition(
    shared: Broadcast,
    start: WindowNetwork,
    rate: float,
    batches: Iterable[pa.RecordBatch],
) -> np.ndarray:
    groups = groupby(_iter_chunks(batches), lambda chunk: chunk["group"][0].as_py())
    return sum(
        (_train_group(shared, start, rate, chunks) for _, chunks in groups),
        np.zeros(len(start.weights) + 1),
    )


def _train_group(
    shared: Broadcast,
    start: WindowNetwork,
    rate: float,
    chunks: Iterable[pa.RecordBatch],
) -> np.ndarray:
    """Train on one group and return the weights scaled by its token count, with that count appended."""
    network = start.with_weights(start.weights)
    optimizer, num_tokens = Adam(network.weights), 0
    for batch in rebatch_by_text_size(chunks, TEXT_BATCH_BYTES):
        examples = TokenExamples.of(batch["text"], shared.value)
        contexts = examples.contexts
        classes = examples.classes
        # Use strided mini-batches so that each step covers many documents.
        num_steps = -(-len(classes) // _BATCH_SIZE)
        for step in range(num_steps):
            optimizer.step(
                network.gradient(contexts[step::num_steps], classes[step::num_steps])
                / _BATCH_SIZE,
                rate,
            )
        num_tokens += len(classes)
    return np.append(network.weights, 1.0) * num_tokens


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "lot"):
        for start, stop in runs(table["lot"].to_numpy()):
            yield from table.slice(start, stop - start).combine_chunks().to_batches()


def _score(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary, network = shared.value
    for batch in rebatch_by_text_size(batches, TEXT_BATCH_BYTES):
        examples = TokenExamples.of(batch["text"], vocabulary)
        text_indices = examples.owners
        is_rare = examples.ranks < 0
        partial_scores = np.bincount(
            text_indices, examples.log_probabilities(vocabulary, network), len(batch)
        ).astype(np.float64)
        offsets = np.searchsorted(
            text_indices[is_rare], np.arange(len(batch) + 1)
        ).astype(np.int32)
        rare_tokens = pa.ListArray.from_arrays(offsets, examples.tokens[is_rare])
        token_counts = np.bincount(text_indices, minlength=len(batch))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": token_counts,
                "in_task": partial_scores,
                "rare": rare_tokens,
            }
        )


def _sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition and return the element-wise sum of the resulting vectors.

    The vectors are split into blocks, shuffled by block and summed as they stream in. This distributes the reduction
    across the cluster, so the driver collects only one vector regardless of the number of partitions.
    """

    def serialize_blocks(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if nonzero_blocks := {
            block: values.tobytes() for block, values in blocks.items() if values.any()
        }:
            yield pa.record_batch(
                {"block": list(nonzero_blocks), "values": list(nonzero_blocks.values())}
            )

    def compute_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from serialize_blocks(
            dict(enumerate(np.array_split(partition_fn(batches), _NUM_SUM_BLOCKS)))
        )

    def sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(
                batch["block"].to_pylist(), batch["values"], strict=True
            ):
                sums[block] = sums.get(block, 0) + np.frombuffer(values.as_py())
        yield from serialize_blocks(sums)

    total = np.zeros(size)
    schema = "block long, values binary"
    blocks = np.array_split(total, _NUM_SUM_BLOCKS)
    block_sums = (
        df.mapInArrow(compute_blocks, schema)
        .repartition("block")
        .mapInArrow(sum_blocks, schema)
    )
    for block, values in block_sums.collect():
        blocks[block] += np.frombuffer(values)
    return total
