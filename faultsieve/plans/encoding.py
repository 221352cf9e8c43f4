"""Jobs that fit, apply and extend the one-hot dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from faultsieve.operators import onehot
from faultsieve.operators.onehot import Dictionary
from faultsieve.sources.storage import resolve_output_dir, write_and_reload
from faultsieve.sources.tables import read_table
from faultsieve.sources.versions import VersionedTable


def onehot_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each training category with its slot and unit count. Load the result with ``Dictionary.of`` to encode."""
    slots = onehot.assign_slots(
        onehot.category_counts(read_table(spark, data_dir, "train_categorical"))
    )
    return write_and_reload(
        slots.select("col_no", "code", "slot", "units"),
        resolve_output_dir(spark, output, "dictionary"),
    )


def onehot_encode_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the dictionary on the training categories and return the nonzero entries of their one-hot encoding."""
    categorical = read_table(spark, data_dir, "train_categorical")
    dictionary = Dictionary.fit(categorical)
    return _with_width(dictionary.encode(categorical), dictionary)


def onehot_encode_new_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test units with the training dictionary. Unseen categories are counted and dropped."""
    dictionary = Dictionary.fit(read_table(spark, data_dir, "train_categorical"))
    return _with_width(
        dictionary.encode_rows(read_table(spark, data_dir, "test_categorical")),
        dictionary,
    )


def onehot_dictionary_extend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append unseen test categories to the stored dictionary, fitting it on the first run.

    Existing slots never change, so fitted models stay valid. No extra version is written if there is nothing to add.
    """
    schema = "col_no int, code bigint, slot bigint, is_new boolean"
    table = VersionedTable(
        spark, resolve_output_dir(spark, output, "dictionary"), schema
    )
    if not table.exists():
        fitted = onehot.assign_slots(
            onehot.categories(read_table(spark, data_dir, "train_categorical"))
        )
        table.replace(fitted.withColumn("is_new", lit(False)))

    existing = table.read()
    new_categories = Dictionary.of(existing).additions(
        read_table(spark, data_dir, "test_categorical")
    )
    if not new_categories.isEmpty():
        table.replace(
            existing.unionByName(new_categories.withColumn("is_new", lit(True)))
        )
    return table.read()


def _with_width(encoded: DataFrame, dictionary: Dictionary) -> DataFrame:
    return encoded.withColumn("width", lit(dictionary.width).cast("bigint"))
