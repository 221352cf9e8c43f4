"""Mergeable quantile sketches stored as DataFrames of bin counts (Masson, Rim and Lee, "DDSketch", 2019).

Values are counted in logarithmic bins, so sketches are merged by summing counts. The result is deterministic and
order-independent: partitioning and task retries do not affect the quantiles. A sketch has 576 bins per order of
magnitude spanned by its values, regardless of the number of values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    lit,
    log,
    when,
)

# Maximum relative error of an estimated quantile.
RELATIVE_ERROR = 0.002
# Bin ``n`` covers the interval ``(BIN_GROWTH_FACTOR ** (n - 1), BIN_GROWTH_FACTOR ** n]``.
BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_quantile_sketch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one sketch of the ``value`` column per key, returning the key columns, ``bin`` and ``count``.

    Values must be finite and non-negative. Nulls are ignored, and zeros are counted exactly in the null bin.
    """
    bin_index = ceil(log("value") / math.log(BIN_GROWTH_FACTOR)).cast("int")
    return df.filter("value is not null").groupBy(*keys, bin_index.alias("bin")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches grouped by ``keys``. The result is identical to a sketch built from all their values."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return ``count`` and ``quantiles`` per key. Each quantile is the smallest value with CDF >= its probability."""
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(key_window.orderBy(asc_nulls_first("bin"))) / F.sum(
        "count"
    ).over(key_window)
    bin_value = coalesce(
        F.pow(BIN_GROWTH_FACTOR, "bin") * (1 - RELATIVE_ERROR), lit(0.0)
    )
    quantile_values = array(
        *[F.min(when(col("share") >= p, bin_value)) for p in probabilities]
    )
    cdf_df = sketches.withColumn("share", cdf)
    return cdf_df.groupBy(*keys).agg(
        F.sum("count").alias("count"), quantile_values.alias("quantiles")
    )
