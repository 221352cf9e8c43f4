"""Aggregation of per-partition arrays, such as histograms and gradients, computed from a materialized table."""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

Value = TypeVar("Value")

# Each row is a serialized block of units, already converted to the arrays that an iterative fit reads.
BLOCK_SCHEMA = "block binary"
# Maximum number of partial results sent to a single task or to the driver.
FAN_IN = 32


def serialize_block(block: Any) -> pa.RecordBatch:
    return pa.record_batch({"block": [pickle.dumps(block, pickle.HIGHEST_PROTOCOL)]})


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    return (
        pickle.loads(block.as_buffer()) for batch in batches for block in batch["block"]
    )


def summed(values: RDD, zero: Value) -> Value:
    """Sum all values in one stage, or with tree aggregation if there are more than ``FAN_IN`` partitions."""
    depth = max(1, math.ceil(math.log(max(1, values.getNumPartitions()), FAN_IN)))
    return values.treeAggregate(zero, operator.add, operator.add, depth)


def combine_partials(
    stored: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Value]],
    combine_fn: Callable[[Value, Value], Value] = operator.add,
) -> Value | None:
    """Apply ``map_fn`` to each partition and combine the values it yields. Return ``None`` if there are none.

    Uses tree aggregation if there are more than ``FAN_IN`` partitions.
    """

    def reduce_partition(
        read_fn: Callable, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        values = iter(read_fn(batches))
        for first in values:
            yield serialize_block(reduce(combine_fn, values, first))

    num_tasks, partials_df = stored.rdd.getNumPartitions(), stored.mapInArrow(
        partial(reduce_partition, map_fn), BLOCK_SCHEMA
    )
    while num_tasks > FAN_IN:
        num_tasks = math.ceil(num_tasks / FAN_IN)
        shuffled_df = partials_df.withColumn(
            "task", spark_partition_id() % num_tasks
        ).repartitionById(num_tasks, "task")
        partials_df = shuffled_df.mapInArrow(
            partial(reduce_partition, unpacked), BLOCK_SCHEMA
        )
    final_partials = [pickle.loads(block) for (block,) in partials_df.collect()]
    return reduce(combine_fn, final_partials) if final_partials else None
