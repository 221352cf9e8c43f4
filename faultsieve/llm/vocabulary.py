"""Exact corpus token counts as a distributed table, plus an in-memory lookup of the most frequent tokens."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, pmod

from faultsieve.llm.batches import get_text_buffer, rebatch_by_text_size
from faultsieve.llm.frames import materialize

# Maximum number of tokens held in memory by each task, at 16 bytes each. Rarer tokens are looked up with a join.
MAX_COMMON_TOKENS = 2**17
# A token modulo this value is a hash of its last two bytes. Tokens without a dedicated class use that suffix bucket.
NUM_SUFFIX_BUCKETS = 64
# Number of most frequent tokens that get a dedicated class.
NUM_DEDICATED_CLASSES = 32
# Number of most frequent tokens that get a dedicated embedding. The rest share their suffix bucket's embedding.
NUM_DEDICATED_EMBEDDINGS = 2048
# Pseudocount that each suffix bucket reserves for out-of-vocabulary tokens.
UNSEEN_PSEUDOCOUNT = 0.5
TEXT_BATCH_BYTES = 2**19

_LEVELS_PER_DOUBLING = 8
_HASH_BASE = 0x9E3779B97F4A7C15
_IS_WORD_BYTE = np.array(
    [byte >= 128 or bytes([byte]).isalnum() for byte in range(256)]
)
_IS_TOKEN_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class Vocabulary:
    """Common tokens and their counts in descending order of frequency, plus corpus-wide counts per class."""

    tokens: np.ndarray
    counts: np.ndarray
    class_counts: np.ndarray
    own_embeddings: int = NUM_DEDICATED_EMBEDDINGS

    def ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's frequency rank, or -1 if it is not a common token."""
        return self._index.get_indexer(tokens)

    @cached_property
    def log_counts(self) -> np.ndarray:
        """Log counts indexed by rank. Rank -1 maps to 0, so a rare token's log count can be added later."""
        return np.log(np.append(self.counts, 1))

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return a materialized table of each ``token`` and its ``count``. Null and empty texts yield no tokens."""
    partial_counts = docs.select(col("text").cast("binary")).mapInArrow(
        _count, "token long, count long"
    )
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
    )


def split_vocabulary(
    counts: DataFrame, common_tokens: int = MAX_COMMON_TOKENS
) -> tuple[Vocabulary, DataFrame]:
    """Split the counts into a vocabulary of at most ``common_tokens`` frequent tokens and a DataFrame of the rest.

    The cutoff is a bin boundary in a log-scale histogram of the counts, which avoids a sort and never splits ties.
    """
    level = floor(_LEVELS_PER_DOUBLING * log2("count"))
    suffix = pmod("token", lit(NUM_SUFFIX_BUCKETS))
    histogram = (
        counts.groupBy(level, suffix).agg(F.count("*"), F.sum("count")).collect()
    )
    levels, suffixes, num_tokens, occurrences = (
        np.array(histogram, np.int64).reshape(-1, 4).T
    )
    tokens_at_or_above = np.cumsum(np.bincount(levels, num_tokens)[::-1])
    is_common = level >= int(np.count_nonzero(tokens_at_or_above > common_tokens))

    common = (
        counts.where(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    hashes = common["token"].to_numpy()
    freqs = common["count"].to_numpy()
    dedicated_counts = np.bincount(
        hashes[:NUM_DEDICATED_CLASSES] % NUM_SUFFIX_BUCKETS,
        freqs[:NUM_DEDICATED_CLASSES],
        NUM_SUFFIX_BUCKETS,
    )
    suffix_counts = (
        np.bincount(suffixes, occurrences, NUM_SUFFIX_BUCKETS)
        - dedicated_counts
        + UNSEEN_PSEUDOCOUNT
    )
    return Vocabulary(
        hashes, freqs, np.append(suffix_counts, freqs[:NUM_DEDICATED_CLASSES])
    ), counts.where(~is_common)


def assign_token_ids(
    tokens: np.ndarray, ranks: np.ndarray, num_dedicated: int = NUM_DEDICATED_CLASSES
) -> np.ndarray:
    """Give the top ``num_dedicated`` tokens unique IDs after the suffix buckets, and the rest their bucket's ID."""
    return np.where(
        (ranks >= 0) & (ranks < num_dedicated),
        NUM_SUFFIX_BUCKETS + ranks,
        tokens & (NUM_SUFFIX_BUCKETS - 1),
    )


def hash_tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return each token's 64-bit hash and the index of its source text.

    A token is a run of ASCII letters, digits and non-ASCII characters, or any other single non-whitespace character.
    Polynomial hashes are computed as differences of prefix sums, which avoids looping over tokens.
    """
    data, offsets = get_text_buffer(text)
    in_word = _IS_WORD_BYTE.take(data)
    in_token = _IS_TOKEN_BYTE.take(data)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    first = np.flatnonzero(in_token & ~is_continuation[:-1])
    last = np.flatnonzero(in_token & ~is_continuation[1:])

    terms = _get_powers(_HASH_BASE, len(data)) * data
    prefix_sums = np.cumsum(terms)
    hashes = (prefix_sums[last] - prefix_sums[first] + terms[first]) * _get_powers(
        pow(_HASH_BASE, -1, 2**64), len(data)
    )[first]
    suffixes = data[np.maximum(last - 1, first)].astype(np.uint64) << 8 | data[last]
    tokens = _splitmix64(hashes) & (2**64 - NUM_SUFFIX_BUCKETS) | _splitmix64(
        suffixes
    ) & (NUM_SUFFIX_BUCKETS - 1)
    return tokens.view(np.int64), np.repeat(
        np.arange(len(text)), np.diff(np.searchsorted(first, offsets))
    )


def _get_powers(base: int, count: int) -> np.ndarray:
    return _compute_powers(base, max(count, 2 * TEXT_BATCH_BYTES))[:count]


@lru_cache(maxsize=2)
def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each value to a well-mixed unsigned 64-bit integer with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, TEXT_BATCH_BYTES):
        tokens, counts = np.unique(hash_tokens(batch["text"])[0], return_counts=True)
        yield pa.record_batch({"token": tokens, "count": counts})
