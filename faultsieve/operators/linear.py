"""Linear algebra on tall matrices of sparse rows (``indexes``, ``xs``): the Gram matrix and logistic regression.

The rows stay on the executors. The driver collects only a square matrix whose size depends solely on the number of
features and is validated up front.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, lit

from faultsieve.operators.sampling import ClassCounts
from faultsieve.sources.storage import checkpoint

# 256 MB of doubles.
MAX_MATRIX_CELLS = 2**25

# Newton's method stops once the expected improvement falls below this fraction of the objective. The tolerance is
# tight enough that scores converge even for units with outlier readings.
NEWTON_TOLERANCE = 1e-11
MAX_NEWTON_STEPS = 100

_DENSE_BLOCK_ROWS = 2048


def validate_matrix_size(num_rows: int, num_cols: int) -> None:
    if num_rows * num_cols > MAX_MATRIX_CELLS:
        raise ValueError(
            f"a matrix of {num_rows} by {num_cols} is too large to hold in every task"
        )


def compute_gram_matrix(
    df: DataFrame,
    width: int,
    transform_fn: Callable[[np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Compute the Gram matrix ``X.T @ X``, first applying ``transform_fn``, if given, to each dense block of rows.

    Each task computes the Gram matrix of its partition. These are then summed row by row across the cluster.
    """
    validate_matrix_size(width, width)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for start in range(0, batch.num_rows, _DENSE_BLOCK_ROWS):
                indexes, xs = batch.slice(start, _DENSE_BLOCK_ROWS).columns
                block = np.zeros((len(indexes), width))
                block[
                    indexes.value_parent_indices().to_numpy(),
                    indexes.flatten().to_numpy(),
                ] = xs.flatten().to_numpy()
                block = transform_fn(block) if transform_fn else block
                total += block.T @ block
        nonzero_idx = np.flatnonzero(total.diagonal()).astype(np.int32)
        products = pa.ListArray.from_arrays(
            np.arange(len(nonzero_idx) + 1, dtype=np.int32) * width,
            total[nonzero_idx].ravel(),
        )
        yield pa.record_batch(
            [pa.array(nonzero_idx), products], ["feature_no", "products"]
        )

    # Each task's output is large regardless of its input size, so coalesce to a few tasks per core.
    spark = df.sparkSession
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    partials_df = (
        df.select("indexes", "xs")
        .coalesce(num_partitions)
        .mapInArrow(compute_partial_gram, "feature_no int, products array<double>")
    )
    products_sum = vector_to_array(Summarizer.sum(array_to_vector("products")))
    sums = (
        partials_df.groupBy("feature_no").agg(products_sum.alias("products")).toArrow()
    )
    gram = np.zeros((width, width))
    gram[sums["feature_no"].to_numpy()] = (
        sums["products"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    )
    return gram


@dataclass(frozen=True)
class LogisticFit:
    """A fitted logistic regression. ``objective`` is the total log loss plus half the squared L2 norm of the weights."""

    weights: list[float]
    intercept: float
    objective: float


def fit_logistic(df: DataFrame, width: int) -> LogisticFit | None:
    """Fit a logistic regression of ``response`` on the unscaled features. Return ``None`` if either class is missing.

    Each Newton step computes one weighted Gram matrix, and convergence takes only a few steps. Spark's
    ``LogisticRegression`` rescales rare features internally, which makes the L2 penalty so ill-conditioned that it
    still has not converged after a thousand iterations.
    """
    # Three extra columns follow the features: a constant 1 for the intercept, the label, and a slot for the loss.
    augmented_df = checkpoint(
        df.select(
            "response",
            concat("indexes", lit([width, width + 1])).alias("indexes"),
            concat("xs", array(lit(1.0), col("response").cast("double"))).alias("xs"),
        )
    )
    class_counts = ClassCounts.of(augmented_df)
    if not (class_counts.passed and class_counts.failed):
        return None
    penalty_mask = np.append(np.ones(width), 0.0)

    best_coefs = np.append(
        np.zeros(width), math.log(class_counts.failed / class_counts.passed)
    )
    best_objective = math.inf
    step = np.zeros(width + 1)
    for _ in range(MAX_NEWTON_STEPS):
        trial_coefs = best_coefs + step
        gram = compute_gram_matrix(
            augmented_df, width + 3, _make_newton_transform(trial_coefs)
        )
        objective = gram[-1, -1] + penalty_mask @ trial_coefs**2 / 2
        if objective > best_objective:
            step /= 2
            continue
        best_coefs = trial_coefs
        best_objective = objective
        gradient = gram[:-2, -2] + penalty_mask * best_coefs
        step = -np.linalg.solve(gram[:-2, :-2] + np.diag(penalty_mask), gradient)
        if -gradient @ step / 2 <= NEWTON_TOLERANCE * best_objective:
            return LogisticFit(
                best_coefs[:-1].tolist(), float(best_coefs[-1]), float(best_objective)
            )
    raise ArithmeticError(
        f"the logistic regression has not converged after {MAX_NEWTON_STEPS} passes"
    )


def _make_newton_transform(
    coefficients: np.ndarray,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that scales a block so its Gram matrix holds the Hessian, gradient and loss, in that order."""

    def transform_block(block: np.ndarray) -> np.ndarray:
        design, labels = block[:, :-2], block[:, -2]
        margins = design @ coefficients
        probabilities = np.exp(-np.logaddexp(0, -margins))
        scales = np.sqrt(np.maximum(probabilities * (1 - probabilities), 1e-30))
        losses = np.logaddexp(0, np.where(labels == 1, -margins, margins))
        return np.column_stack(
            [
                design * scales[:, None],
                (probabilities - labels) / scales,
                np.sqrt(losses),
            ]
        )

    return transform_block
