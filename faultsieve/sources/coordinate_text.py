"""Sparse matrix interchange in coordinate (COO) text format: one ``row column value`` line per entry, 1-indexed.

The directory contains ``entries`` (the text), ``rows`` (the row number to unit id mapping) and ``sizes.json``, which is
written last so that a partial export cannot be loaded.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, get, split

from faultsieve.sources.storage import HadoopFileSystem

_ENTRY_SCHEMA = {"row_no": "bigint", "col_no": "int", "x": "double"}


def write_matrix(
    entries: DataFrame, row_ids: DataFrame, num_columns: int, path: str
) -> None:
    """Write entries (``row_no``, ``col_no``, ``x``) and the ``id`` of every ``row_no``, including empty rows."""
    spark = entries.sparkSession
    entries.select(concat_ws(" ", "row_no", "col_no", "x")).write.text(
        f"{path}/entries"
    )
    row_ids.select("row_no", "id").write.parquet(f"{path}/rows")
    sizes = {
        "rows": row_ids.count(),
        "columns": num_columns,
        "entries": spark.read.text(f"{path}/entries").count(),
    }
    HadoopFileSystem(spark).write_text(f"{path}/sizes.json", json.dumps(sizes))


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Load ``row_no``, ``col_no``, ``id`` and ``x`` after validating the entries against the recorded sizes."""
    sizes = json.loads(HadoopFileSystem(spark).read_bytes(f"{path}/sizes.json"))
    fields = split("value", " ", 3)
    entries = spark.read.text(f"{path}/entries").select(
        *[
            get(fields, i).try_cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(_ENTRY_SCHEMA.items())
        ]
    )
    row_ids = spark.read.schema("row_no bigint, id bigint").parquet(f"{path}/rows")

    in_bounds = col("row_no").between(1, sizes["rows"]) & col("col_no").between(
        1, sizes["columns"]
    )
    num_total, num_valid = entries.agg(
        count("*"), count_if(in_bounds & col("x").isNotNull())
    ).first()
    if not num_total == num_valid == sizes["entries"]:
        raise ValueError(
            f"{path} records {sizes} but holds {num_total} entries, {num_valid} of them inside the matrix"
        )
    num_row_ids = row_ids.count()
    if num_row_ids != sizes["rows"]:
        raise ValueError(f"{path} records {sizes} but has ids for {num_row_ids} rows")
    return entries.join(row_ids, "row_no").select("row_no", "col_no", "id", "x")
