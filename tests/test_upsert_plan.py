import re

from faultsieve.layout import SensorLayout
from faultsieve.operators import exports
from faultsieve.sources.tables import read_table
from tests.support import assert_rows_equal, get_physical_plan


def test_large_upsert_avoids_sort_and_broadcast(spark, setting, small_data):
    numeric_df = read_table(spark, small_data, "train_numeric")
    layout = SensorLayout.of(numeric_df)
    valid_df = exports.valid_lines(
        exports.validate_lines(read_table(spark, small_data, "csv_lines"), layout.width)
    )
    broadcast_merged_df = exports.upsert_lines(
        exports.with_provenance(numeric_df), valid_df, layout
    )
    setting("spark.faultsieve.broadcastRows", 1)
    merged_df = exports.upsert_lines(
        exports.with_provenance(numeric_df), valid_df, layout
    )
    assert not re.search(r"\bSort \[|Broadcast", get_physical_plan(merged_df))
    compared_columns = ["id", "origin", "line_id", "response", *layout.columns[:5]]
    assert_rows_equal(
        merged_df.select(compared_columns), broadcast_merged_df.select(compared_columns)
    )
