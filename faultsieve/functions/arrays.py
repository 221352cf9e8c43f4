"""Expressions that convert wide rows with hundreds of columns into arrays.

Wide expressions are built as SQL strings: a string takes a single JVM call, whereas a ``Column`` per sensor
takes thousands. A *sparse row* is a struct of ascending ``indexes`` and their values ``xs``. Explicit zeros
are stored as regular entries; missing values are omitted.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    size,
    sqrt,
    struct,
    transform,
)

from faultsieve.layout import SENSOR_NAME_PATTERN

SPARSE_ROW_SCHEMA = "struct<indexes: array<int>, xs: array<double>>"

# A sparse row references each sensor twice in one generated method: once for indexes and once for values.
_SENSORS_PER_METHOD = 32


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal that the optimizer constant-folds once per query."""
    return from_json(lit(json.dumps(value)), data_type)


def name_at(names: Sequence[str], position: str | Column) -> Column:
    """Look up the name at a zero-based position."""
    return get(nested_literal(list(names), "array<string>"), position)


def pack(expressions: Sequence[str]) -> Column:
    """Combine the expressions into a single array, preserving nulls.

    Whole-stage codegen puts all expressions into one method. With many sensors, that method is too large to
    JIT-compile and runs up to ten times slower. Adding a lambda, even a trivial one, excludes the projection from
    whole-stage codegen, so its code is split into small methods instead.
    """
    sql = f"array({', '.join(expressions)})"
    if len(SENSOR_NAME_PATTERN.findall(sql)) > _SENSORS_PER_METHOD:
        sql = f"if(exists(array(0), unused -> true), {sql}, null)"
    return F.expr(sql)


def count_non_null(expressions: Sequence[str]) -> Column:
    """Count the non-null values among the expressions."""
    return size(array_remove(pack([f"{expr} is null" for expr in expressions]), True))


def drop_missing_values(expressions: Sequence[str]) -> Column:
    """Return an array of the values that are neither null nor NaN, preserving order.

    Nulls are replaced with a NaN sentinel and then removed, which supports codegen, unlike ``array_compact``.
    """
    nan_filled = pack([f"coalesce({expr}, double('nan'))" for expr in expressions])
    return array_remove(nan_filled, float("nan"))


def to_sparse_row(expressions: Sequence[str]) -> Column:
    """Build a zero-indexed sparse row of the non-missing values. The infinity comparison excludes both null and NaN."""
    positions = pack(
        [
            f"if({expr} <= double('inf'), {index}, -1)"
            for index, expr in enumerate(expressions)
        ]
    )
    return struct(
        array_remove(positions, -1).alias("indexes"),
        drop_missing_values(expressions).alias("xs"),
    )


def empty_if_null(row: Column) -> Column:
    return coalesce(row, nested_literal({"indexes": [], "xs": []}, SPARSE_ROW_SCHEMA))


def ones_like(row: Column) -> Column:
    """Return a sparse row with the same indexes and all values set to 1."""
    return row.withField("xs", array_repeat(lit(1.0), size(row["xs"])))


def drop_zero_entries(row: Column) -> Column:
    """Remove explicit zeros from a sparse row."""
    indexes = F.filter(row["indexes"], lambda _, i: row["xs"][i] != 0)
    return struct(
        indexes.alias("indexes"), F.filter(row["xs"], lambda x: x != 0).alias("xs")
    )


def concat_sparse_rows(rows: Sequence[tuple[Column, int]]) -> Column:
    """Concatenate sparse rows, given as ``(row, index offset)`` pairs."""
    indexes = [_offset_indexes(row["indexes"], offset) for row, offset in rows]
    return struct(
        concat(*indexes).alias("indexes"),
        concat(*[row["xs"] for row, _ in rows]).alias("xs"),
    )


def l1_norm(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + F.abs(x))


def l2_norm(values: Column) -> Column:
    return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))


def _offset_indexes(indexes: Column, offset: int) -> Column:
    return transform(indexes, lambda index: index + offset) if offset else indexes
