"""Confusion matrix counts and the Matthews correlation coefficient (MCC), with 1 (failed) as the positive class."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}

# Scores equal to this many decimal places are tied, so floating-point error never affects model selection.
SCORE_DECIMALS = 9

# Aggregates labels and predicted failure probabilities into a score. Higher is better.
Scorer = Callable[[Column, Column], Column]


def count_where(condition: Column, weight: Column | None = None) -> Column:
    """Count the rows matching the condition, or sum their weights if given. The aggregate is never null."""
    if weight is None:
        return count_if(condition)
    return coalesce(F.sum(when(condition, weight)), lit(0))


def confusion_counts(
    label: Column, prediction: Column, weight: Column | None = None
) -> list[Column]:
    """Return the ``tp``, ``fp``, ``tn`` and ``fn`` aggregates, ignoring rows with a null label or prediction."""
    return [
        count_where((label == y_true) & (prediction == y_pred), weight).alias(name)
        for name, (y_true, y_pred) in CONFUSION_CELLS.items()
    ]


def mcc(counts: Sequence[Column] = ()) -> Column:
    """Compute the MCC from the counts (default: columns ``tp``, ``fp``, ``tn`` and ``fn``), or 0 if undefined.

    Uses doubles because the product of the marginal totals overflows a 64-bit integer at about 110,000 units.
    """
    tp, fp, tn, fn = (
        count.cast("double") for count in counts or map(col, CONFUSION_CELLS)
    )
    raw_mcc = try_divide(
        tp * tn - fp * fn, sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    )
    return greatest(lit(-1.0), least(lit(1.0), coalesce(raw_mcc, lit(0.0))))


def predicted(probability: Column) -> Column:
    """Convert a failure probability to a predicted label using a 0.5 threshold."""
    return (probability > 0.5).cast("int")


def mcc_scorer(label: Column, probability: Column) -> Column:
    return mcc(confusion_counts(label, predicted(probability)))


def f1_scorer(label: Column, probability: Column) -> Column:
    tp, fp, _, fn = confusion_counts(label, predicted(probability))
    return coalesce(try_divide(2 * tp, 2 * tp + fp + fn), lit(0.0))


def brier_scorer(label: Column, probability: Column) -> Column:
    """Compute the negated Brier score (mean squared error of the probabilities)."""
    return -coalesce(avg((probability - label) ** 2), lit(0.0))


SCORERS = {"mcc": mcc_scorer, "f1": f1_scorer, "brier": brier_scorer}


def round_score(score: str | Column) -> Column:
    """Round a score to the precision used for comparisons."""
    return F.round(score, SCORE_DECIMALS)
