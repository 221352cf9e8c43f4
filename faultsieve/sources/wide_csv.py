"""Wide measurement CSV files: a header followed by one line per unit, with empty fields for missing values."""

from pyspark.sql import DataFrame, SparkSession

from faultsieve.layout import SensorLayout


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or a directory of part files, using the lowercased header as column names.

    Types are explicit, never inferred. A mismatched header or a non-numeric field fails the read;
    use ``operators.exports`` for exports known to contain malformed records.
    """
    header = [
        name.lower() for name in spark.read.option("header", True).csv(path).columns
    ]
    schema = SensorLayout.from_header(header).schema(labelled="response" in header)
    return (
        spark.read.schema(schema)
        .options(header=True, enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )


def write_wide_csv(wide_df: DataFrame, path: str) -> None:
    """Write CSV part files to a new directory. Numeric values round-trip without loss of precision."""
    wide_df.write.option("header", True).csv(path)
