"""Resample a corpus to target domain weights when domain membership is probabilistic.

A document with ``t`` tokens, posteriors ``p`` and sampling rate ``r`` contributes an expected ``r t p[d]`` tokens to
domain ``d``. Projected gradient descent fits one rate per document, between 0 and a cap, to minimize the squared error
between these totals and the targets. Each step is a single aggregation over all documents and collects only one value
per domain to the driver. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
)

from faultsieve.llm.domains import DomainClassifier
from faultsieve.llm.frames import (
    content_key,
    unique_column_name,
    materialize,
    quoted_columns,
    uniform,
)
from faultsieve.operators.joins import join_lookup

log = logging.getLogger(__name__)

MAX_RATE = 4.0
MAX_STEPS = 200
# The fit has converged when a step changes no domain's total by more than this fraction of its available tokens.
TOLERANCE = 2e-4

# Updates accumulate in one column expression. Materialize the rates at this interval to keep the query plan small.
_STEPS_PER_CHECKPOINT = 12


def plan_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    budget: float | None = 1.0,
    max_rate: float = MAX_RATE,
    seed: int = 0,
    ceilings: Collection[str] = (),
) -> DataFrame:
    """Return a sampling plan: ``doc_id``, ``tokens``, a ``posteriors`` map, ``rate``, ``copies``, ``rows`` and ``key``.

    ``targets`` are relative weights. Omitted domains get weight 0, and the weight of a domain missing from the corpus
    is redistributed to the others. ``budget`` is the mixture's token count as a multiple of the corpus's; None selects
    the largest that ``max_rate`` allows. Infeasible targets produce the closest mixture and log a warning. ``copies``
    is the stochastically rounded rate, determined by the seed and the content. Weights of domains in ``ceilings`` are
    upper bounds: if such a domain has too few tokens, it stays below its target instead of shrinking the mixture.

    Rows with the same id and text share one plan row: ``rows`` is their count, and ``copies`` applies to each. Texts
    without words, including null and empty ones, have zero weight and get the rate of a text with no informative
    words. If no weighted domain has any tokens, every rate is 1. An empty input returns no rows.
    """
    if (
        min(targets.values(), default=0) < 0
        or not any(targets.values())
        or max_rate <= 0
        or (budget or 0) < 0
    ):
        raise ValueError(
            "weights and budget must not be negative, and some weight and max_rate must be above 0"
        )
    members = materialize(classifier.posteriors(docs), "posteriors")
    weights = [targets.get(domain, 0.0) for domain in classifier.domains]
    ceiling_indices = [
        idx for idx, domain in enumerate(classifier.domains) if domain in ceilings
    ]
    rates_df = fit_sampling_rates(
        members, weights, budget, max_rate, ceilings=ceiling_indices
    )
    domain_names = array(*map(lit, classifier.domains)).cast("array<string>")
    return rates_df.select(
        "key.doc_id",
        "tokens",
        map_from_arrays(domain_names, "posteriors").alias("posteriors"),
        "rate",
        floor(col("rate") + uniform(seed, "key")).cast("int").alias("copies"),
        "rows",
        "key",
    )


def sample_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row as many times as its plan specifies, preserving all columns. Also applies to rows without text."""
    key_col = unique_column_name(docs, "key")
    copies_col = unique_column_name(docs, "copies")
    overrides = plan.filter("copies != 1").select(
        col("key").alias(key_col), col("copies").alias(copies_col)
    )
    overrides = materialize(overrides, "copies")
    key_counts = plan.select(col("key").alias(key_col), col("rows").alias("count"))
    joined = join_lookup(
        docs.withColumn(key_col, content_key()),
        overrides,
        overrides.count(),
        [key_col],
        "left",
        key_counts,
    )
    exploded = joined.withColumn(
        copies_col, explode(array_repeat(lit(0), coalesce(copies_col, lit(1))))
    )
    return exploded.select(*quoted_columns(docs))


def fit_sampling_rates(
    members: DataFrame,
    weights: Sequence[float],
    budget: float | None = 1.0,
    max_rate: float = MAX_RATE,
    tolerance: float = TOLERANCE,
    ceilings: Collection[int] = (),
) -> DataFrame:
    """Add ``rate`` to a materialized DataFrame of ``rows``, ``tokens`` and ``posteriors``, given a weight per domain.

    The loss sums each domain's squared residual divided by its available tokens, and distances between rates are
    token-weighted. With this scaling the gradient's Lipschitz constant is 1, so the step size needs no tuning and small
    domains converge as fast as large ones. ``ceilings`` holds the indices of domains that may stay below their target.
    """
    available = _expected_tokens(members, lit(1.0), len(weights)) if weights else []
    nonempty = [idx for idx, tokens in enumerate(available) if tokens > 0]
    if not (total_weight := sum(weights[idx] for idx in nonempty)):
        log.warning(
            "no domain with a weight has any tokens, so the corpus is left as it is"
        )
        return members.withColumn("rate", lit(1.0))
    shares = {idx: weights[idx] / total_weight for idx in nonempty}
    size_limits = {
        idx: max_rate * available[idx] / share for idx, share in shares.items() if share
    }
    max_size = min(
        (limit for idx, limit in size_limits.items() if idx not in ceilings),
        default=min(size_limits.values()),
    )
    mixture_size = max_size if budget is None else budget * sum(available)
    # Cap each target at what the domain can supply. An infeasible target would only oversample other domains.
    capped_targets = {
        idx: min(share * mixture_size, max_rate * available[idx])
        for idx, share in shares.items()
    }

    rate, prev_residuals = lit(
        min(mixture_size / sum(available), max_rate)
    ), dict.fromkeys(nonempty, math.inf)
    for step in range(MAX_STEPS + 1):
        totals = _expected_tokens(members, rate, len(weights))
        # Round away floating-point noise caused by the order in which partial sums are added.
        residuals = {
            idx: round((totals[idx] - capped_targets[idx]) / available[idx], 9)
            for idx in nonempty
        }
        if step == MAX_STEPS or all(
            abs(residuals[idx] - prev_residuals[idx]) <= tolerance for idx in nonempty
        ):
            break
        gradient = sum(
            col("posteriors")[idx] * residual for idx, residual in residuals.items()
        )
        rate, prev_residuals = (
            least(greatest(rate - gradient, lit(0.0)), lit(float(max_rate))),
            residuals,
        )
        if (step + 1) % _STEPS_PER_CHECKPOINT == 0:
            members = materialize(members.withColumn("rate", rate), "rates")
            rate = col("rate")

    targets = {
        idx: capped_targets[idx] if idx in ceilings else share * mixture_size
        for idx, share in shares.items()
    }
    max_error = max(abs(totals[idx] - target) for idx, target in targets.items()) / (
        mixture_size or 1
    )
    level = logging.WARNING if max_error > 0.01 else logging.INFO
    log.log(
        level,
        "after %d steps the worst domain misses its target by %.3f%% of the mixture",
        step,
        100 * max_error,
    )
    return members.withColumn("rate", rate)


def _expected_tokens(members: DataFrame, rate: Column, num_domains: int) -> list[float]:
    weighted = members.select(
        (rate * col("rows") * col("tokens")).alias("drawn"), "posteriors"
    )
    totals = weighted.agg(
        *[F.sum(col("drawn") * col("posteriors")[idx]) for idx in range(num_domains)]
    ).first()
    return [total or 0.0 for total in totals]
