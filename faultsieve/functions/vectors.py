"""Conversions between sparse rows and ``pyspark.ml`` vectors."""

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, sequence, size, unwrap_udt, when

# Type tag for sparse vectors in the VectorUDT storage struct.
_SPARSE_VECTOR_TYPE = 0


def to_vector_struct(indexes: Column, values: Column, width: int) -> Column:
    """Build the storage struct of a sparse ML vector. Once written to Parquet, it can be read back as a vector."""
    return F.struct(
        lit(_SPARSE_VECTOR_TYPE).cast("tinyint").alias("type"),
        lit(width).alias("size"),
        indexes.alias("indices"),
        values.alias("values"),
    )


def to_vector(indexes: Column, values: Column, width: int) -> Column:
    """Build a sparse ML vector for rows that are passed to a model without being written to storage first.

    Spark has no built-in expression for this, so an identity Arrow UDF passes batches of the storage struct through
    unchanged to convert them to the vector type.
    """
    return arrow_udf(lambda batch: batch, VectorUDT())(
        to_vector_struct(indexes, values, width)
    )


def from_vector(vector: Column) -> tuple[Column, Column]:
    """Extract the indexes and values of a sparse or dense ML vector."""
    struct = unwrap_udt(vector)
    dense_indexes = sequence(lit(0), size(struct["values"]) - 1)
    return (
        when(struct["type"] == _SPARSE_VECTOR_TYPE, struct["indices"]).otherwise(
            dense_indexes
        ),
        struct["values"],
    )


def get_feature_arrays(df: DataFrame) -> tuple[Column, Column]:
    """Return indexes and values from the ``features`` vector if present, otherwise from ``indexes`` and ``xs``."""
    return (
        from_vector(col("features"))
        if "features" in df.columns
        else (col("indexes"), col("xs"))
    )


def failure_probability(probability: Column) -> Column:
    return vector_to_array(probability)[1]


def build_width_metadata(width: int) -> dict:
    """Build column metadata that lets estimators determine the vector size without reading a row."""
    return {"ml_attr": {"num_attrs": width}}


def get_vector_width(df: DataFrame) -> int:
    return df.schema["features"].metadata["ml_attr"]["num_attrs"]
