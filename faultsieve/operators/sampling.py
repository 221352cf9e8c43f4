"""Exact-size random splits, undersamples and cross-validation folds over labelled units with unique ids.

A sample of size ``k`` consists of the ``k`` units with the smallest seeded id hashes. Once the ``k``-th smallest
hash is known, membership is a simple predicate on ``id`` and ``response``. A sample is therefore never
materialized, sorted or joined: it can filter any table of units, and it is deterministic regardless of row
order, partitioning or task retries.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count_if,
    expr,
    inline,
    least,
    lit,
    posexplode,
    when,
    xxhash64,
)

from faultsieve.functions.arrays import nested_literal
from faultsieve.operators.ordering import with_row_numbers
from faultsieve.settings import MAX_FIT_ROWS

log = logging.getLogger(__name__)

SEED = 42
HOLDOUT_SHARE = 0.2
# Ratio of failed to passed units in a training sample: 20 passed units per failure.
TRAINING_RATIO = 0.05
FOLDS = 3
# Exclusive upper bound for ensemble member seeds.
MEMBER_SEED_LIMIT = 32767

_LEAST_HASH, _GREATEST_HASH = -(2**63), 2**63 - 1


def failed() -> Column:
    return col("response") == 1


def passed() -> Column:
    return col("response") == 0


@dataclass(frozen=True)
class ClassCounts:
    passed: int
    failed: int

    @classmethod
    def of(cls, labels: DataFrame) -> ClassCounts:
        return cls(*labels.agg(count_if(passed()), count_if(failed())).first())

    @classmethod
    def of_parts(
        cls, labels: DataFrame, subsets: Sequence[Column]
    ) -> list[ClassCounts]:
        """Compute the class counts for each subset predicate in a single pass."""
        if not subsets:
            return []
        matches = labels.select(
            "response", posexplode(array(*subsets)).alias("part", "holds")
        ).filter("holds")
        counts = matches.groupBy("part").agg(count_if(passed()), count_if(failed()))
        counts_by_subset = {index: cls(*values) for index, *values in counts.collect()}
        return [counts_by_subset.get(index, cls(0, 0)) for index in range(len(subsets))]

    @property
    def units(self) -> int:
        return self.passed + self.failed

    def passed_to_keep(self, ratio: float) -> int:
        """Return the number of passed units needed for this failed-to-passed ratio, capped at those available."""
        if ratio <= 0:
            raise ValueError(
                f"the ratio of failed to passed units must be above 0, not {ratio}"
            )
        return min(self.passed, math.floor(self.failed / _to_fraction(ratio)))

    def share(self, fraction: float) -> ClassCounts:
        """Scale each class count by ``fraction``, rounding down."""
        return ClassCounts(
            *(
                math.floor(size * _to_fraction(fraction))
                for size in (self.passed, self.failed)
            )
        )

    def of_own_class(self) -> Column:
        """Return an expression for the size of each row's ``response`` class."""
        return when(failed(), self.failed).otherwise(self.passed).cast("bigint")


@dataclass(frozen=True)
class HashSample:
    """A sample of the units whose salted hash is at most ``cutoff``. Empty if ``cutoff`` is None."""

    salt: int
    cutoff: int | None

    def holds(self) -> Column:
        if self.cutoff is None:
            return lit(False)
        return _hash_id(lit(self.salt)) <= self.cutoff


def derive_salt(*parts: object) -> int:
    """Derive a 64-bit salt from a seed and a purpose tag. Samples with different salts are independent."""
    return int.from_bytes(
        hashlib.sha256(repr(parts).encode()).digest()[:8], "big", signed=True
    )


def draw(
    units: DataFrame,
    population: int,
    requests: Sequence[tuple[int, int]],
    slack: float = 6.0,
) -> list[HashSample]:
    """Draw one sample from the ``population`` units for each (salt, size) request, all in a single pass.

    The hash is one-to-one on 64-bit ids, so there are no ties. It is also uniform, so the ``k``-th smallest hash
    should lie within ``slack`` standard deviations of its expected value (Meng, "Scalable simple random sampling and
    stratified sampling", 2013). Hashes below that band are only counted; just the O(sqrt(k)) hashes inside it are
    shuffled and sorted. If the cutoff falls outside the band, the pass is retried with a wider one.
    """
    return _sample_subsets(
        units,
        [lit(True)],
        [_SampleRequest(0, population, *request) for request in requests],
        slack,
    )


@dataclass(frozen=True)
class Holdout:
    held_out: Column
    size: int


def split_holdout(
    units: DataFrame, fraction: float = HOLDOUT_SHARE, seed: int = SEED
) -> Holdout:
    """Hold out a fraction of the units, rounded up, without stratifying by label."""
    population = units.count()
    size = math.ceil(population * _to_fraction(fraction))
    (sample,) = draw(units, population, [(derive_salt(seed, "holdout"), size)])
    return Holdout(sample.holds(), size)


@dataclass(frozen=True)
class Undersamples:
    """Equal-size samples, each containing all failed units and its own random sample of passed units."""

    kept_counts: ClassCounts
    draws: list[HashSample]

    def kept(self, sample_index: int = 0) -> Column:
        return failed() | self.draws[sample_index].holds()

    def holding_unit(self) -> Column:
        """Return the indexes of the samples that contain the unit, in ascending order."""
        samples = nested_literal(
            [
                {"number": index, "salt": sample.salt, "cutoff": sample.cutoff}
                for index, sample in enumerate(self.draws)
            ],
            "array<struct<number: int, salt: bigint, cutoff: bigint>>",
        )
        return F.filter(
            samples, lambda sample: failed() | (_hash_id(sample.salt) <= sample.cutoff)
        )["number"]


def undersample(
    labels: DataFrame, ratio: float = TRAINING_RATIO, seeds: Sequence[int] = (SEED,)
) -> Undersamples:
    """Undersample the passed units to the given failed-to-passed ratio, once per seed."""
    counts = ClassCounts.of(labels)
    size = counts.passed_to_keep(ratio)
    samples = draw(
        labels.filter(passed()),
        counts.passed,
        [(derive_salt(seed, "undersample"), size) for seed in seeds],
    )
    return Undersamples(ClassCounts(size, counts.failed), samples)


def draw_stratified_samples(
    labels: DataFrame, subsets: Sequence[Column], size: int, seed: int = SEED
) -> list[Column]:
    """Return a predicate per subset that selects ``size`` random units, preserving the subset's class ratio.

    The failed count is rounded up. All subsets share the same two passes.
    """
    class_counts = ClassCounts.of_parts(labels, subsets)
    failed_sizes = [
        math.ceil(Fraction(size * counts.failed, max(counts.units, 1)))
        for counts in class_counts
    ]
    sizes = [ClassCounts(size - num_failed, num_failed) for num_failed in failed_sizes]
    return _sample_by_class(
        labels,
        subsets,
        class_counts,
        sizes,
        [derive_salt(seed, "stratified")] * len(subsets),
    )


def draw_validation_split(
    labels: DataFrame, fraction: float, seed: int = SEED
) -> Column:
    """Return a predicate that selects a random fraction of each class, rounded down."""
    return draw_validation_splits(labels, [(lit(True), fraction, seed)])[0]


def draw_validation_splits(
    labels: DataFrame, requests: Sequence[tuple[Column, float, int]]
) -> list[Column]:
    """Batch version of ``draw_validation_split``. All (subset, fraction, seed) requests share the same two passes."""
    for _, fraction, _ in requests:
        if not 0 <= fraction < 1:
            raise ValueError(
                f"a validation share is at least 0 and below 1, not {fraction}"
            )
    nonzero_requests = [request for request in requests if request[1]]
    class_counts = ClassCounts.of_parts(
        labels, subsets := [subset for subset, _, _ in nonzero_requests]
    )
    sizes = [
        counts.share(fraction)
        for counts, (_, fraction, _) in zip(class_counts, nonzero_requests, strict=True)
    ]
    predicates = iter(
        _sample_by_class(
            labels,
            subsets,
            class_counts,
            sizes,
            [derive_salt(seed, "validation") for *_, seed in nonzero_requests],
        )
    )
    return [next(predicates) if fraction else lit(False) for _, fraction, _ in requests]


@dataclass(frozen=True)
class Sample:
    """A model's training sample: its membership predicate and, if known, its size."""

    holds: Column
    size: int | None = None

    def within_bound(self, units: DataFrame) -> Sample:
        """Return the sample with its size, capped at ``spark.faultsieve.fitRows`` by seeded stratified sampling."""
        return cap_samples(units, [self])[0]


def cap_samples(units: DataFrame, samples: Sequence[Sample]) -> list[Sample]:
    """Batch version of ``Sample.within_bound``. All downsampling shares the same passes over the units."""
    limit = MAX_FIT_ROWS.get(units.sparkSession)
    sizes = [
        units.filter(sample.holds).count() if sample.size is None else sample.size
        for sample in samples
    ]
    capped = [
        Sample(sample.holds, size) for sample, size in zip(samples, sizes, strict=True)
    ]
    oversized = {
        index: sample for index, sample in enumerate(capped) if sample.size > limit
    }
    predicates = draw_stratified_samples(
        units, [sample.holds for sample in oversized.values()], limit
    )
    for (index, sample), predicate in zip(oversized.items(), predicates, strict=True):
        message = "fitting on %d of %d units, drawn at their class ratio, as %s asks"
        log.warning(message, limit, sample.size, MAX_FIT_ROWS.key)
        capped[index] = Sample(sample.holds & predicate, limit)
    return capped


def passed_per_failed(ratios: Sequence[float]) -> tuple[list[float], str]:
    """Return the reciprocal ratios for reporting and their column type: 'int' if all are integers, else 'double'."""
    inverses = [1 / _to_fraction(ratio) for ratio in ratios]
    if all(inverse.denominator == 1 for inverse in inverses):
        return list(map(int, inverses)), "int"
    return list(map(float, inverses)), "double"


@dataclass(frozen=True)
class TrainingSplit:
    """A holdout set and undersamples of the remaining units."""

    held_out: Column
    holdout_size: int
    samples: Undersamples

    def kept(self, sample_index: int = 0) -> Column:
        return ~self.held_out & self.samples.kept(sample_index)

    def refit(self, sample_index: int = 0) -> Column:
        """Select the training sample plus the held-out failures, which are too rare to leave out after evaluation."""
        return self.kept(sample_index) | failed()

    def usage(self) -> Column:
        return (
            when(self.held_out, "holdout")
            .when(self.kept(), "kept")
            .otherwise("dropped")
        )


def build_training_split(
    labels: DataFrame, ratio: float = TRAINING_RATIO, seeds: Sequence[int] = (SEED,)
) -> TrainingSplit:
    """Build a holdout set and one undersample per seed. The holdout ignores ``seeds`` so that scores are comparable."""
    holdout = split_holdout(labels)
    return TrainingSplit(
        holdout.held_out,
        holdout.size,
        undersample(labels.filter(~holdout.held_out), ratio, seeds),
    )


def generate_member_seeds(num_members: int, seed: int = SEED) -> list[int]:
    """Generate distinct seeds for ensemble members. A larger ensemble starts with the same seeds."""
    if not 0 < num_members <= MEMBER_SEED_LIMIT:
        raise ValueError(
            f"an ensemble has 1 to {MEMBER_SEED_LIMIT} members, not {num_members}"
        )
    seeds: dict[int, None] = {}
    attempts = count()
    while len(seeds) < num_members:
        seeds[derive_salt(seed, "member", next(attempts)) % MEMBER_SEED_LIMIT] = None
    return list(seeds)


def assign_stratified_folds(
    labels: DataFrame, num_folds: int = FOLDS, shuffle_seed: int | None = None
) -> DataFrame:
    """Split each class into contiguous folds, ordered by id or randomly if ``shuffle_seed`` is set.

    Adds ``class_rank`` (1-based) and ``fold`` (0-based). Earlier folds take the remainder.
    """
    sort_key = (
        col("id")
        if shuffle_seed is None
        else _hash_id(lit(derive_salt(shuffle_seed, "shuffle")))
    )
    ranked = with_row_numbers(
        labels.withColumn("_order", sort_key), order_by=["_order"], within=["response"]
    )
    return ranked.select(
        *labels.columns,
        col("row_no").alias("class_rank"),
        assign_even_split(num_folds).alias("fold"),
    )


def assign_even_split(num_splits: int) -> Column:
    """Map ``row_no`` to a 0-based split, dividing ``row_count`` rows evenly. Earlier splits take the remainder."""
    base_size = expr(f"row_count div {num_splits}")
    remainder = col("row_count") % num_splits
    boundaries = [
        base_size * split + least(remainder, lit(split))
        for split in range(1, num_splits)
    ]
    return _count_true([col("row_no") > boundary for boundary in boundaries])


@dataclass(frozen=True)
class FoldSize:
    """``test_failed`` and ``test_passed`` count undersampled test units; ``added`` units restore the failure rate."""

    train_units: int
    test_failed: int
    test_passed: int
    added: int

    @property
    def test_units(self) -> int:
        return self.test_failed + self.test_passed + self.added


def compute_fold_sizes(
    counts: ClassCounts, ratio: float = TRAINING_RATIO, num_folds: int = FOLDS
) -> list[FoldSize]:
    """Compute sizes for ``build_rate_restored_folds``. A fold adds at most as many units as undersampling dropped."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {num_folds}")
    sampled_passed = counts.passed_to_keep(ratio)
    sizes = []
    for fold in range(num_folds):
        test_failed, test_passed = (
            len(range(fold, total, num_folds))
            for total in (counts.failed, sampled_passed)
        )
        target_passed = (
            test_failed * counts.passed // counts.failed if counts.failed else 0
        )
        added = max(0, min(target_passed - test_passed, counts.passed - sampled_passed))
        if test_passed + added < target_passed:
            log.warning(
                "fold %d lacks the dropped units to reach the original failure rate",
                fold,
            )
        sizes.append(
            FoldSize(
                counts.failed + sampled_passed - test_failed - test_passed,
                test_failed,
                test_passed,
                added,
            )
        )
    return sizes


@dataclass(frozen=True)
class Fold:
    """Predicates for one fold. A dropped unit may be added to several test sets but is never used for training."""

    size: FoldSize
    train: Column
    own: Column
    added: Column

    @property
    def test(self) -> Column:
        return self.own | self.added

    @property
    def kept(self) -> Column:
        """Predicate for the full undersample, which is shared by all folds."""
        return self.train | self.own

    def usage(self) -> Column:
        return (
            when(self.own, "test")
            .when(self.train, "train")
            .when(self.added, "added")
            .otherwise("unused")
        )


def build_rate_restored_folds(
    labels: DataFrame,
    ratio: float = TRAINING_RATIO,
    num_folds: int = FOLDS,
    seed: int = SEED,
    shuffle: bool = False,
) -> list[Fold]:
    """Build stratified folds of the seed's undersample, topping up each test set to the original failure rate.

    Scores at the undersampled rate would be optimistic, because there are too few negatives to expose false positives.
    Passed units are assigned to folds at random; failed units by ascending id, or at random with ``shuffle``.
    """
    counts = ClassCounts.of(labels)
    sizes = compute_fold_sizes(counts, ratio, num_folds)

    passed_boundaries = list(accumulate(size.test_passed for size in sizes))
    requests = [
        (derive_salt(seed, "undersample"), boundary) for boundary in passed_boundaries
    ]
    passed_predicates = [
        sample.holds()
        for sample in draw(labels.filter(passed()), counts.passed, requests)
    ]
    failed_boundaries = list(accumulate(size.test_failed for size in sizes))
    failed_predicates = _first_n_failed_conditions(
        labels, failed_boundaries, seed if shuffle else None
    )

    cumulative_predicates = [
        when(failed(), if_failed).otherwise(if_passed)
        for if_failed, if_passed in zip(
            failed_predicates, passed_predicates, strict=True
        )
    ]
    is_sampled = cumulative_predicates[-1]
    assigned_fold = _count_true([~predicate for predicate in cumulative_predicates])
    requests = [
        (derive_salt(seed, "top-up", fold), size.added)
        for fold, size in enumerate(sizes)
    ]
    top_ups = draw(
        labels.filter(~is_sampled), counts.passed - passed_boundaries[-1], requests
    )
    return [
        Fold(
            size,
            train=is_sampled & (assigned_fold != fold),
            own=assigned_fold == fold,
            added=~is_sampled & top_ups[fold].holds(),
        )
        for fold, size in enumerate(sizes)
    ]


class _SampleRequest(NamedTuple):
    """A request for ``size`` of the ``population`` units in subset ``part``, optionally limited to one ``label``."""

    part: int
    population: int
    salt: int
    size: int
    label: int | None = None


def _sample_subsets(
    units: DataFrame,
    subsets: Sequence[Column],
    requests: Sequence[_SampleRequest],
    slack: float = 6.0,
) -> list[HashSample]:
    cutoffs = {
        request: _GREATEST_HASH
        for request in requests
        if request.size >= request.population
    }
    cutoffs |= {request: None for request in requests if request.size <= 0}
    while pending_requests := [
        request for request in dict.fromkeys(requests) if request not in cutoffs
    ]:
        if (
            slack**2
            > 16
            * (population := max(request.population for request in pending_requests))
            + 1000
        ):
            raise ValueError(
                f"there are fewer units than the {population} to draw from"
            )
        cutoffs |= _find_cutoffs_within_band(units, subsets, pending_requests, slack)
        slack *= 4
    return [HashSample(request.salt, cutoffs[request]) for request in requests]


def _sample_by_class(
    labels: DataFrame,
    subsets: Sequence[Column],
    class_counts: Sequence[ClassCounts],
    sizes: Sequence[ClassCounts],
    salts: Sequence[int],
) -> list[Column]:
    requests = []
    for index, (counts, size, salt) in enumerate(
        zip(class_counts, sizes, salts, strict=True)
    ):
        requests += [
            _SampleRequest(index, counts.failed, salt, size.failed, 1),
            _SampleRequest(index, counts.passed, salt, size.passed, 0),
        ]
    predicates = [
        sample.holds() for sample in _sample_subsets(labels, subsets, requests)
    ]
    return [
        when(failed(), if_failed).otherwise(if_passed)
        for if_failed, if_passed in zip(predicates[::2], predicates[1::2], strict=True)
    ]


def _first_n_failed_conditions(
    labels: DataFrame, sizes: Sequence[int], shuffle_seed: int | None
) -> list[Column]:
    """Return a predicate for the first n failed units for each size n. The last size must be the total failed count."""
    failed_ids = labels.filter(failed()).select("id")
    if shuffle_seed is not None:
        requests = [(derive_salt(shuffle_seed, "shuffle"), size) for size in sizes]
        return [sample.holds() for sample in draw(failed_ids, sizes[-1], requests)]
    boundary_rows = with_row_numbers(failed_ids, order_by=["id"]).filter(
        col("row_no").isin(list(sizes))
    )
    cutoff_ids = dict(boundary_rows.select("row_no", "id").collect())
    return [col("id") <= cutoff_ids[size] if size else lit(False) for size in sizes]


def _find_cutoffs_within_band(
    units: DataFrame,
    subsets: Sequence[Column],
    requests: Sequence[_SampleRequest],
    slack: float,
) -> dict[_SampleRequest, int]:
    def quantile_to_hash(quantile: float) -> int:
        return max(
            _LEAST_HASH, min(_GREATEST_HASH, _LEAST_HASH + int(quantile * 2**64))
        )

    bands = []
    for index, request in enumerate(requests):
        margin = slack * math.sqrt(request.size) + slack**2
        low, high = (
            quantile_to_hash((request.size + offset) / request.population)
            for offset in (-margin, margin)
        )
        bands.append(request._asdict() | {"number": index, "low": low, "high": high})
    band_schema = "array<struct<number: int, part: int, label: int, salt: long, size: long, low: long, high: long>>"

    label_col = (
        lit(None)
        if all(request.label is None for request in requests)
        else col("response")
    )
    flagged = units.select(
        "id", label_col.alias("response"), array(*subsets).alias("holds")
    )
    candidates = flagged.select("*", inline(nested_literal(bands, band_schema)))
    candidates = candidates.filter(
        "holds[part] and (label is null or label = response)"
    )
    hashed = candidates.withColumn("hash", _hash_id(col("salt")))
    in_band_hash = when(col("hash") >= col("low"), col("hash"))
    hash_counts = (
        hashed.filter(col("hash") <= col("high"))
        .groupBy("number", "size", in_band_hash.alias("cutoff"))
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("number").orderBy(asc_nulls_first("cutoff"))
    )
    ranked = hash_counts.withColumn("reached", cumulative_count)
    cutoff_rows = ranked.filter(
        "cutoff is not null and size between reached - count + 1 and reached"
    )
    return {
        requests[index]: cutoff
        for index, cutoff in cutoff_rows.select("number", "cutoff").collect()
    }


def _hash_id(salt: Column) -> Column:
    return xxhash64(salt.cast("bigint"), col("id").cast("bigint"))


def _count_true(conditions: Sequence[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), lit(0))


def _to_fraction(value: float) -> Fraction:
    """Convert a float to a fraction to avoid rounding error: 3 failures at ratio 0.05 must keep 60 units, not 59."""
    return Fraction(value).limit_denominator(10**9)
