"""Quality filters with adaptive thresholds per language and source, implemented entirely as Spark SQL expressions.

Metrics are computed once per row. Per-task quantile sketches of each signal are merged by language and source, then
rolled up to the language and corpus levels. A document is rejected if any signal is an outlier for its group. The
thresholds are outlier fences rather than percentile cutoffs, so a clean group loses no documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from faultsieve.llm import sketches
from faultsieve.llm.frames import (
    WORD_PATTERN,
    content_key,
    unique_column_name,
    bind_once,
    materialize,
    quoted_columns,
    select_text,
    words,
)
from faultsieve.operators.joins import join_lookup

GROUP_COLUMNS = ("lang", "source")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Distance from the median to a fence, in multiples of the spread (5.4 standard deviations for a normal distribution).
FENCE_MULTIPLIER = 8.0
# Groups with fewer distinct documents fall back to the language-level fences, then to the corpus-level fences.
MIN_GROUP_SIZE = 30


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts. ``least_spread`` keeps the fences from collapsing when a group is nearly constant."""

    name: str
    count: str
    per: str
    least_spread: float
    low_is_bad: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.count, self.per)


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.2, low_is_bad=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.0125),
    QualitySignal("non_letters", "n_non_letters", "word_chars", 0.025),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.04),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.06),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.055),
)


def evaluate_quality(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
    spreads: float = FENCE_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return each row's ``compute_quality_metrics`` columns, its ``outlying`` signal names and a ``kept`` flag.

    A row is kept if it passes the base rules and has no outlier signals. Fences are inclusive. Null and empty texts
    have no words and fail the base rules. A null language or source forms its own group. Ids do not affect the result,
    duplicate rows get identical results, and empty input produces empty output.
    """
    metrics = materialize(compute_quality_metrics(docs), "quality-counts")
    fences = materialize(
        fit_outlier_fences(metrics, signals, spreads, min_group_size), "quality-fences"
    )

    fence_columns = []
    for depth in range(len(GROUP_COLUMNS), 0, -1):
        group_key = struct(*GROUP_COLUMNS[:depth])
        group_fences = fences.filter(col("depth") == depth).select(
            group_key.alias("group"), col("fences").alias(f"at_{depth}")
        )
        metrics = join_lookup(
            metrics.withColumn("group", group_key),
            group_fences,
            group_fences.count(),
            ["group"],
            "left",
        ).drop("group")
        fence_columns.append(f"at_{depth}")
    corpus_row = fences.filter("depth = 0").first()

    def is_outlier(index: int, signal: QualitySignal) -> Column:
        low, high = (
            coalesce(
                *[col(name)[index][bound] for name in fence_columns],
                lit(corpus_row and corpus_row.fences[index][bound]),
            )
            for bound in ("low", "high")
        )
        return ~signal.value.between(low, high)

    outlier_names = [
        when(is_outlier(index, signal), signal.name)
        for index, signal in enumerate(signals)
    ]
    evaluated = metrics.withColumn(
        "outlying", array_compact(array(*outlier_names))
    ).drop(*fence_columns)
    return evaluated.withColumn("kept", ~col("base_failed") & (size("outlying") == 0))


def drop_low_quality(docs: DataFrame, **settings) -> DataFrame:
    """Return the rows that pass ``evaluate_quality`` with the given settings, preserving all input columns."""
    key_column = unique_column_name(docs, "key")
    results = evaluate_quality(docs, **settings).select(
        col("key").alias(key_column), "kept"
    )
    rejected_keys = materialize(
        results.filter("not kept").select(key_column).distinct(), "rejected"
    )
    keyed = docs.withColumn(key_column, content_key(*GROUP_COLUMNS))
    key_counts = results.groupBy(key_column).count()
    return join_lookup(
        keyed,
        rejected_keys,
        rejected_keys.count(),
        [key_column],
        "left_anti",
        key_counts,
    ).select(*quoted_columns(docs))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's id, group columns, content ``key``, the counts used by the signals, and ``base_failed``.

    ``n_dup_lines`` counts the lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by a trigram that occurs more than once in the text. A text fails the base rules if it has fewer than
    50 words or more than half of them are repeated.
    """
    text = coalesce("text", lit(""))
    word_stats = bind_once(
        words(text),
        lambda tokens: struct(
            size(tokens).alias("all"),
            length(concat_ws("", tokens)).alias("chars"),
            _count_repeated_words(tokens).alias("repeated"),
        ),
    )
    line_stats = bind_once(
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        lambda lines: struct(
            size(lines).alias("all"), size(array_distinct(lines)).alias("different")
        ),
    )
    counts = {
        "n_words": col("words.all"),
        "word_chars": col("words.chars"),
        "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
        "n_dup_lines": col("lines.all") - col("lines.different"),
        "n_repeat_words": col("words.repeated"),
        "n_lines": col("lines.all"),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    parsed = select_text(
        docs, *[col(name).cast("string").alias(name) for name in GROUP_COLUMNS]
    )
    metrics = parsed.withColumns({"words": word_stats, "lines": line_stats}).select(
        "doc_id",
        *GROUP_COLUMNS,
        content_key(*GROUP_COLUMNS).alias("key"),
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def fit_outlier_fences(
    metrics: DataFrame,
    signals: Sequence[QualitySignal],
    spreads: float,
    min_group_size: int,
) -> DataFrame:
    """Compute each signal's ``fences`` per language and source (``depth`` 2), per language (1) and for the corpus (0).

    The sketches cover all documents that pass the base rules, deduplicated by language, source and text so that heavy
    duplication cannot skew the distribution. The spread is the distance from the median to the nearer quartile, which
    is robust as long as low-quality documents make up less than half of a group. The fences are independent of row
    order and partitioning, so results are deterministic across runs.
    """
    count_columns = sorted(
        {name for signal in signals for name in (signal.count, signal.per)}
    )
    distinct_docs = (
        metrics.filter("not base_failed")
        .select(*GROUP_COLUMNS, "key.content", *count_columns)
        .distinct()
    )
    signal_values = posexplode(array(*[signal.value for signal in signals])).alias(
        "signal", "value"
    )
    group_sketches = sketches.build_quantile_sketch(
        distinct_docs.select(*GROUP_COLUMNS, signal_values), [*GROUP_COLUMNS, "signal"]
    )

    rollup_keys = [*GROUP_COLUMNS, "depth", "signal"]
    rollup_sketches = group_sketches.withColumn(
        "depth", explode(sequence(lit(0), lit(len(GROUP_COLUMNS))))
    ).withColumns(
        {
            name: when(col("depth") > index, col(name))
            for index, name in enumerate(GROUP_COLUMNS)
        }
    )
    quartiles = sketches.quantiles(
        sketches.merge(rollup_sketches, rollup_keys), rollup_keys, (0.25, 0.5, 0.75)
    )
    group_stats = quartiles.groupBy(*GROUP_COLUMNS, "depth").agg(
        F.max("count").alias("documents"),
        *[
            F.max(when(col("signal") == index, col("quantiles"))).alias(s.name)
            for index, s in enumerate(signals)
        ],
    )

    def compute_fences(signal: QualitySignal) -> Column:
        q1, median, q3 = (col(signal.name)[index] for index in range(3))
        margin = spreads * greatest(
            least(median - q1, q3 - median), lit(signal.least_spread)
        )
        low = median - margin if signal.low_is_bad else lit(0.0)
        return struct(low.alias("low"), (median + margin).alias("high"))

    eligible_groups = group_stats.filter(
        (col("documents") >= min_group_size) | (col("depth") == 0)
    )
    return eligible_groups.select(
        *GROUP_COLUMNS,
        "depth",
        "documents",
        array(*map(compute_fences, signals)).alias("fences"),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Each trigram's hash (high bits) and position (low bits) are packed into a long, and sorting these finds candidate
    duplicates cheaply. Only the candidates are then sorted and compared as text, which makes the count exact.
    """

    def get_trigram(position: Column) -> list[Column]:
        return [
            get(tokens, position),
            get(tokens, position + 1),
            get(tokens, position + 2),
        ]

    def unpack_trigram(packed_key: Column) -> Column:
        position = packed_key.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(position)).alias("text"), position.alias("at")
        )

    trigram_starts = F.slice(tokens, 1, greatest(size(tokens) - 2, lit(0)))
    packed_keys = transform(
        trigram_starts,
        lambda _, position: shiftleft(xxhash64(*get_trigram(position)), 32).bitwiseOR(
            position
        ),
    )
    candidates = _filter_duplicate_entries(
        packed_keys, lambda packed_key: shiftright(packed_key, 32)
    )
    repeated_trigrams = _filter_duplicate_entries(
        transform(candidates, unpack_trigram), lambda entry: entry["text"]
    )
    covered_positions = transform(
        repeated_trigrams,
        lambda entry: array(entry["at"], entry["at"] + 1, entry["at"] + 2),
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by their key first."""
    return bind_once(
        sort_array(entries),
        lambda sorted_entries: F.filter(
            sorted_entries,
            lambda entry, index: key(entry).isin(
                key(get(sorted_entries, index - 1)), key(get(sorted_entries, index + 1))
            ),
        ),
    )
