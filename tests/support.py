"""Helpers for reading and writing test tables and comparing results."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faultsieve.plans.features_sql import SPARSE_ROWS

TABLES = (
    *(
        f"{split}_{kind}"
        for split in ("train", "test")
        for kind in ("numeric", "date", "categorical")
    ),
    "sample_submission",
    "submission_files",
    "backtest_files",
    "csv_lines",
    "svm_lines",
)


def load(data_dir, name) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def save(table, data_dir, name):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(table, f"{data_dir}/{name}.parquet")


def copy_data_dir(source, target, **overrides) -> str:
    """Copy a data directory, replacing the tables given in `overrides`, and return the target path."""
    for name in TABLES:
        save(overrides[name] if name in overrides else load(source, name), target, name)
    return str(target)


def replace_column(table, name, values) -> pa.Table:
    field = table.schema.field(name)
    return table.set_column(
        table.schema.get_field_index(name), field, pa.array(values, field.type)
    )


def run_duckdb_query(data_dir, sql) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def rows(result) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as tuples, sorted by their non-float values."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    records = [
        tuple(map(_normalize_value, record))
        for record in zip(*(column.to_pylist() for column in table), strict=True)
    ]
    return sorted(
        records,
        key=lambda row: [
            (value is None, value) for value in row if not isinstance(value, float)
        ],
    )


def assert_rows_equal(actual, expected):
    """Assert that column names and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(x, rel=1e-9) if isinstance(x, float) else x
                for x in expected_row
            )


def run_checks_concurrently(check, *cases):
    """Run a check on several small cases concurrently, since a single case leaves most cores idle."""
    with ThreadPoolExecutor(len(cases)) as pool:
        futures = [pool.submit(check, case) for case in cases]
    for case, future in zip(cases, futures, strict=True):
        if error := future.exception():
            error.add_note(f"in the case {case}")
            raise error


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df, column) -> int:
    """Count the rows shuffled to collect `df`, in exchanges that output `column` or a `first` aggregate buffer."""

    def count_in_subtree(node):
        if (node_type := node.getClass().getSimpleName()) == "AdaptiveSparkPlanExec":
            return count_in_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_in_subtree(node.plan())
        is_matching_shuffle = node_type == "ShuffleExchangeExec" and re.search(
            rf"\b({column}|first)#", node.output().toString()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_matching_shuffle
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def compute_mcc(labels, predictions) -> float:
    """Compute the Matthews correlation coefficient as the Pearson correlation of two binary variables."""
    labels = np.asarray(labels, float)
    predictions = np.asarray(predictions, float)
    return (
        float(np.corrcoef(labels, predictions)[0, 1])
        if labels.size and labels.std() * predictions.std()
        else 0.0
    )


def load_dense_features(data_dir) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return the ids, labels and dense training matrix in ascending id order, without using Spark."""
    units = rows(run_duckdb_query(data_dir, SPARSE_ROWS))
    matrix = np.zeros((len(units), 1219))
    for row, (_, _, _, indices, values) in zip(matrix, units, strict=True):
        row[indices] = values
    return [unit[0] for unit in units], np.array([unit[1] for unit in units]), matrix


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, list) and value and isinstance(value[0], dict):
        return [tuple(fields.items()) for fields in value]
    return value
