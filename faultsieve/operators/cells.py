"""Reshape data between wide, long, sparse and dense formats.

A cell is a non-null value in long format. Explicit zeros count as cells.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)

from faultsieve.functions.arrays import name_at, pack, count_non_null
from faultsieve.layout import SensorLayout, get_station_name
from faultsieve.operators.joins import join_units


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


def with_computed_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    Wrapping the expression in a generator stops the optimizer from inlining it into every filter on the column.
    """
    return df.select("*", explode(array(expr)).alias(col_name))


def explode_values(
    df: DataFrame, expressions: Sequence[str], keep: Sequence[str], position_col: str
) -> DataFrame:
    """Return one row per non-null expression, with its zero-based position and its value ``x``.

    Packing the values in a separate projection yields a narrow row that, unlike a wide one, qualifies for
    whole-stage code generation. This is about six times as fast as exploding the same array in one step.
    """
    packed_df = df.select(*keep, pack(expressions).alias("_values"))
    return packed_df.select(
        *keep, posexplode_outer("_values").alias(position_col, "x")
    ).filter(col("x").isNotNull())


def melt(wide_df: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """Unpivot a wide table to ``col_no`` (zero-based), ``column_name``, ``station`` and ``x`` without a shuffle."""
    columns = SensorLayout.of(wide_df).columns
    return explode_values(wide_df, columns, keep, "col_no").select(
        *keep,
        "col_no",
        name_at(columns, "col_no").alias("column_name"),
        name_at([get_station_name(column) for column in columns], "col_no").alias(
            "station"
        ),
        "x",
    )


def melt_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Unpivot and union several wide tables, numbering ``col_no`` consecutively across them.

    The first table defines the set of units and is not shuffled; the others are semi-joined to its ids.
    """
    base_df, *other_dfs = tables
    melted_dfs, offset = [], 0
    for table in [
        base_df,
        *(
            join_units(other_df, base_df.select("id"), "left_semi")
            for other_df in other_dfs
        ),
    ]:
        melted_dfs.append(melt(table).withColumn("col_no", col("col_no") + offset))
        offset += SensorLayout.of(table).width
    return union_tables(melted_dfs)


def build_dense_rows(tables: Sequence[DataFrame]) -> DataFrame:
    """Build a dense array ``xs`` per unit of the first table; ``filled_in`` counts the values imputed with 0."""
    joined_df = None
    value_arrays = []
    missing_counts = []
    for table_index, table in enumerate(tables):
        columns = SensorLayout.of(table).columns
        packed_df = table.select(
            "id",
            pack([f"coalesce({column}, 0d)" for column in columns]).alias(
                f"xs_{table_index}"
            ),
            count_non_null(columns).alias(f"stored_{table_index}"),
        )
        joined_df = (
            packed_df if joined_df is None else join_units(joined_df, packed_df, "left")
        )
        value_arrays.append(
            coalesce(f"xs_{table_index}", array_repeat(lit(0.0), len(columns)))
        )
        missing_counts.append(len(columns) - coalesce(f"stored_{table_index}", lit(0)))
    return joined_df.select(
        "id", concat(*value_arrays).alias("xs"), sum(missing_counts).alias("filled_in")
    )


def collect_sparse_rows(cells_df: DataFrame, output_col: str) -> DataFrame:
    """Aggregate cells (``id``, ``index``, ``x``) into one sparse row per id, dropping duplicates.

    Duplicates are removed before the shuffle, so the size of a group is bounded by the matrix width.
    """
    entries = sort_array(
        collect_set(struct(col("index").cast("int").alias("index"), "x"))
    )
    return (
        cells_df.groupBy("id")
        .agg(entries.alias("entries"))
        .select(
            "id",
            struct(
                col("entries.index").alias("indexes"), col("entries.x").alias("xs")
            ).alias(output_col),
        )
    )


def filter_stored_codes(categorical: DataFrame) -> DataFrame:
    """Return the entries of a categorical matrix that have a non-null code."""
    return categorical.filter(col("code").isNotNull())
