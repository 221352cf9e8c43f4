"""Assemble the feature matrix from sparse feature blocks, with one row per unit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    format_string,
    inline,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from faultsieve.functions.arrays import (
    empty_if_null,
    drop_zero_entries,
    ones_like,
    concat_sparse_rows,
    to_sparse_row,
)
from faultsieve.functions.vectors import (
    to_vector,
    to_vector_struct,
    build_width_metadata,
)
from faultsieve.layout import SensorLayout
from faultsieve.operators.cells import collect_sparse_rows, filter_stored_codes
from faultsieve.operators.joins import join_units
from faultsieve.operators.stations import build_presence_exprs, build_time_spent_exprs
from faultsieve.settings import CATEGORY_COLUMNS
from faultsieve.sources.storage import make_unique_path

# Blocks in which an explicit zero is distinct from a missing value.
VALUE_BLOCKS = ("numeric", "categorical", "time")


@dataclass(frozen=True)
class FeatureSet:
    """A table with one row per unit and one sparse-row column per feature block.

    ``widths`` maps block names to their widths, in order. Indexes are zero-based within a block and offset only
    on concatenation, so blocks can be added or dropped independently. When labels are stored separately,
    ``label_table`` lets callers read them without joining the blocks.
    """

    table: DataFrame
    widths: dict[str, int]
    label_table: DataFrame | None = None

    @property
    def width(self) -> int:
        return sum(self.widths.values())

    @property
    def starts(self) -> dict[str, int]:
        return dict(
            zip(self.widths, accumulate(self.widths.values(), initial=0), strict=False)
        )

    @property
    def unit_columns(self) -> list[str]:
        """The non-feature columns, such as ``id`` and ``response``."""
        return [name for name in self.table.columns if name not in self.widths]

    @property
    def labels(self) -> DataFrame:
        return (self.table if self.label_table is None else self.label_table).select(
            "id", "response"
        )

    def only(self, blocks: Sequence[str]) -> FeatureSet:
        return FeatureSet(
            self.table.select(*self.unit_columns, *blocks),
            {name: self.widths[name] for name in blocks},
        )

    def beside(self, other: FeatureSet) -> FeatureSet:
        """Left join another feature set's blocks on id. Unmatched units get empty blocks."""
        joined_df = join_units(
            self.table, other.table.select("id", *other.widths), "left"
        )
        filled_df = joined_df.withColumns(
            {name: empty_if_null(col(name)) for name in other.widths}
        )
        return FeatureSet(filled_df, self.widths | other.widths)

    def with_stored_marks(self) -> FeatureSet:
        """Append an indicator block ``<name>_stored`` for each value block, set to 1 wherever a value is present.

        Spark's tree models treat missing features as 0. An indicator lets a single split separate missing values
        from all stored values, including explicit zeros.
        """
        source_blocks = {
            f"{name}_stored": name for name in VALUE_BLOCKS if name in self.widths
        }
        indicators = {
            indicator: ones_like(col(name)) for indicator, name in source_blocks.items()
        }
        widths = {
            indicator: self.widths[name] for indicator, name in source_blocks.items()
        }
        return FeatureSet(self.table.withColumns(indicators), self.widths | widths)

    def without_zeros(self) -> FeatureSet:
        """Drop explicit zeros from every block, so they are treated as missing."""
        return FeatureSet(
            self.table.withColumns(
                {name: drop_zero_entries(col(name)) for name in self.widths}
            ),
            self.widths,
        )

    def sparse_rows(self) -> DataFrame:
        """Return each unit's stored feature ``indexes``, in ascending order, and their values ``xs``."""
        row = concat_sparse_rows(
            [(col(name), offset) for name, offset in self.starts.items()]
        )
        return self.table.select(
            *self.unit_columns, row["indexes"].alias("indexes"), row["xs"].alias("xs")
        )

    def vectors(self) -> DataFrame:
        """Return each unit's ``features`` as a ``pyspark.ml`` vector."""
        vector = to_vector(col("indexes"), col("xs"), self.width)
        vector_with_metadata = vector.alias(
            "features", metadata=build_width_metadata(self.width)
        )
        return self.sparse_rows().select(*self.unit_columns, vector_with_metadata)

    def stored_vectors(self) -> DataFrame:
        """Materialize the vectors to Parquet, without a Python UDF, for jobs that read them more than once."""
        spark = self.table.sparkSession
        vector_struct = to_vector_struct(col("indexes"), col("xs"), self.width)
        path = make_unique_path(spark, "vectors")
        self.sparse_rows().select(
            *self.unit_columns, vector_struct.alias("features")
        ).write.parquet(path)
        vector_field = StructField(
            "features", VectorUDT(), metadata=build_width_metadata(self.width)
        )
        return spark.read.schema(
            StructType([*self.table.select(*self.unit_columns).schema, vector_field])
        ).parquet(path)

    def cells(self) -> DataFrame:
        """Return one row per unit and stored feature, with ``feature_no``, ``block`` and ``x``."""
        blocks = [
            struct(
                lit(name).alias("block"),
                lit(offset).alias("start"),
                col(name).alias("row"),
            )
            for name, offset in self.starts.items()
        ]
        return (
            self.table.select(*self.unit_columns, inline(array(*blocks)))
            .select(*self.unit_columns, "block", "start", "row.*")
            .select(
                *self.unit_columns,
                "block",
                "start",
                inline(arrays_zip("indexes", "xs")),
            )
            .select(
                *self.unit_columns,
                (col("start") + col("indexes")).alias("feature_no"),
                "block",
                col("xs").alias("x"),
            )
        )


def build_features(
    numeric: DataFrame,
    categorical: DataFrame,
    dates: DataFrame | None = None,
    units: DataFrame | None = None,
) -> FeatureSet:
    """Build the 'numeric', 'presence' and 'categorical' blocks, plus 'time' if ``dates`` is given.

    The result has one row per id in ``units``, or in ``numeric`` if ``units`` is omitted. Each table is reduced
    to sparse rows before a single shuffle by id.
    """
    features = reading_blocks(numeric)
    if units is not None:
        features = FeatureSet(units.select("id"), {}).beside(features)
    features = features.beside(category_block(categorical))
    return features if dates is None else features.beside(time_block(dates))


def reading_blocks(numeric: DataFrame) -> FeatureSet:
    """Build the 'numeric' block of readings and the 'presence' block of stations whose first reading is non-null.

    A label other than 0 or 1 fails the job.
    """
    layout = SensorLayout.of(numeric)
    label_cols = (
        [_check_range("response", 0, 1)] if "response" in numeric.columns else []
    )
    blocks_df = numeric.select(
        "id",
        *label_cols,
        to_sparse_row(layout.columns).alias("numeric"),
        to_sparse_row(build_presence_exprs(layout)).alias("presence"),
    )
    return FeatureSet(
        blocks_df, {"numeric": layout.width, "presence": len(layout.stations)}
    )


def category_block(categorical: DataFrame) -> FeatureSet:
    """Build the 'categorical' block from the codes, cast to double.

    An out-of-range ``col_no`` fails the job because it would index into another block.
    """
    width = CATEGORY_COLUMNS.get(categorical.sparkSession)
    cells_df = filter_stored_codes(categorical).select(
        "id",
        (_check_range("col_no", 1, width) - 1).alias("index"),
        col("code").cast("double").alias("x"),
    )
    return FeatureSet(
        collect_sparse_rows(cells_df, "categorical"), {"categorical": width}
    )


def time_block(dates: DataFrame) -> FeatureSet:
    """Build the 'time' block from the time spent at each station."""
    time_spent_exprs = build_time_spent_exprs(SensorLayout.of(dates))
    return FeatureSet(
        dates.select("id", to_sparse_row(time_spent_exprs).alias("time")),
        {"time": len(time_spent_exprs)},
    )


def build_single_feature(units: DataFrame, col_name: str) -> FeatureSet:
    """Build a block from a single column of a table with one row per unit."""
    return FeatureSet(
        units.select("id", to_sparse_row([col_name]).alias(col_name)), {col_name: 1}
    )


def build_raw_blocks(tables: Sequence[DataFrame]) -> FeatureSet:
    """Build one block of untransformed columns per wide table. The first table provides the units and labels."""
    features = None
    for table_index, table in enumerate(tables):
        layout = SensorLayout.of(table)
        name = f"file_{table_index}"
        unit_columns = [
            column for column in ("id", "response") if column in table.columns
        ]
        block = FeatureSet(
            table.select(*unit_columns, to_sparse_row(layout.columns).alias(name)),
            {name: layout.width},
        )
        features = block if features is None else features.beside(block)
    return features


def _check_range(col_name: str, min_value: int, max_value: int) -> Column:
    error_message = format_string(
        f"{col_name} of unit %s is %s, not {min_value} to {max_value}", "id", col_name
    )
    return (
        when(col(col_name).between(min_value, max_value), col(col_name))
        .otherwise(raise_error(error_message))
        .alias(col_name)
    )
