"""Size and sparsity profiling of the input matrices. All aggregations use map-side partial aggregation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    covar_pop,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    posexplode,
    posexplode_outer,
    size,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from faultsieve.functions.arrays import (
    name_at,
    to_sparse_row,
    count_non_null,
    drop_missing_values,
)
from faultsieve.layout import SensorLayout
from faultsieve.operators.cells import melt, union_tables, filter_stored_codes
from faultsieve.operators.joins import join_units
from faultsieve.sources.storage import numbers, create_local_dataframe

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8%.
SKETCH_BITS = 14
# At 128 or more sketches, a task falls back to sort-based aggregation, so wide tables are scanned in column batches.
SKETCHES_PER_TASK = 120


def build_column_catalog(
    spark: SparkSession, layouts: Mapping[str, SensorLayout]
) -> DataFrame:
    """Return one row per table kind and sensor column, with its line, station and the station's column range."""
    rows = []
    for kind, layout in layouts.items():
        positions = {name: col_no for col_no, name in enumerate(layout.columns)}
        for station in layout.stations:
            extent = (
                station.number,
                len(station.columns),
                positions[station.columns[0]],
                positions[station.columns[-1]],
            )
            rows += [
                (name, kind, station.line, station.name, positions[name], *extent)
                for name in station.columns
            ]
    return create_local_dataframe(
        spark,
        rows,
        "column_name string, kind string, line string, station string, col_no int, "
        "station_no int, station_columns int, first_col_no int, last_col_no int",
    )


def compute_wide_shape(wide_df: DataFrame) -> DataFrame:
    """Return a one-row summary: ``units``, ``width``, ``stored`` cells, stored ``zeros`` and ``density``."""
    layout = SensorLayout.of(wide_df)
    values = wide_df.select(drop_missing_values(layout.columns).alias("xs"))
    zero_count = size("xs") - size(array_remove("xs", 0.0))
    return _aggregate_shape(
        values.select(size("xs").alias("stored"), zero_count.alias("zeros")),
        layout.width,
    )


def compute_category_shape(categorical: DataFrame, width: int) -> DataFrame:
    """Return the ``compute_wide_shape`` summary for a categorical matrix. Duplicate entries are counted once."""
    return _aggregate_shape(_count_codes_per_unit(categorical), width)


def compute_column_fill_rates(wide_df: DataFrame) -> DataFrame:
    """Return each column's ``stored`` value count and ``fill_rate`` (fraction of units), including empty columns."""
    return _complete_column_counts(
        wide_df,
        melt(wide_df, keep=()).groupBy("col_no").agg(count("*").alias("stored")),
    )


def compute_column_correlations(wide_df: DataFrame) -> DataFrame:
    """Return the ``shared`` unit count and the Pearson correlation over those units for each co-occurring column pair.

    Pairs are generated from each row's stored values and aggregated map-side, so a task shuffles at most one row
    per column pair. The correlation is null if either column is constant across the shared units.
    """
    columns = SensorLayout.of(wide_df).columns
    sparse_rows = wide_df.select(to_sparse_row(columns).alias("row")).select("row.*")
    entries = sparse_rows.select(
        "*", posexplode_outer("indexes").alias("later", "b")
    ).filter("later > 0")
    pairs = entries.select(
        "b",
        "xs",
        "later",
        posexplode(F.slice("indexes", 1, col("later"))).alias("earlier", "a"),
    )
    x = get("xs", "earlier")
    y = get("xs", "later")
    raw_correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    is_defined = (
        (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)) & raw_correlation.isNotNull()
    )
    correlation = when(
        is_defined, greatest(lit(-1.0), least(lit(1.0), raw_correlation))
    )
    pair_stats = pairs.groupBy("a", "b").agg(
        count("*").alias("shared"), correlation.alias("correlation")
    )
    return pair_stats.select(
        *[name_at(columns, side).alias(f"column_{side}") for side in "ab"],
        "shared",
        "correlation",
    )


def profile_column_values(wide_df: DataFrame) -> DataFrame:
    """Return the ``compute_column_fill_rates`` metrics plus counts of ``zeros`` and exact ``distinct_values``."""
    frequencies = melt(wide_df, keep=()).groupBy("col_no", "x").count()
    counts = frequencies.groupBy("col_no").agg(
        F.sum("count").alias("stored"),
        F.sum(when(col("x") == 0, col("count"))).alias("zeros"),
        count("*").alias("distinct_values"),
    )
    return _complete_column_counts(wide_df, counts)


def compute_fill_drift(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compare each column's train and test fill rates. ``status`` indicates which datasets have values."""
    fill_rates = [
        compute_column_fill_rates(wide_df).toDF(
            "column_name", f"{split}_stored", f"{split}_fill"
        )
        for split, wide_df in (("train", train_df), ("test", test_df))
    ]
    in_train = col("train_stored") > 0
    in_test = col("test_stored") > 0
    status = (
        when(in_train & in_test, "both")
        .when(in_train, "train_only")
        .when(in_test, "test_only")
        .otherwise("empty")
    )
    return (
        fill_rates[0]
        .join(fill_rates[1], "column_name", "full")
        .select(
            "column_name",
            "train_stored",
            "test_stored",
            "train_fill",
            "test_fill",
            status.alias("status"),
        )
    )


def count_values_per_unit(
    numeric: DataFrame, dates: DataFrame, categorical: DataFrame
) -> DataFrame:
    """Count the ``readings``, ``times`` and ``codes`` of each labelled unit."""
    readings = numeric.select(
        "id",
        "response",
        count_non_null(SensorLayout.of(numeric).columns).alias("readings"),
    )
    times = dates.select(
        "id", count_non_null(SensorLayout.of(dates).columns).alias("times")
    )
    codes = _count_codes_per_unit(categorical).select(
        "id", col("stored").alias("codes")
    )
    return join_units(join_units(readings, times, "left"), codes, "left").fillna(
        0, ["times", "codes"]
    )


def union_all_cells(
    numeric: DataFrame, dates: DataFrame, categorical: DataFrame
) -> DataFrame:
    """Union all three matrices in long format: ``id``, ``block``, ``col_no`` (1-based) and ``x``."""
    codes = filter_stored_codes(categorical).select(
        "id",
        lit("categorical").alias("block"),
        "col_no",
        col("code").cast("double").alias("x"),
    )
    return union_tables(
        [_melt_block("numeric", numeric), _melt_block("date", dates), codes]
    )


def estimate_distinct_values(
    numeric: DataFrame, dates: DataFrame, categorical: DataFrame
) -> DataFrame:
    """Estimate the distinct count per block and column. Each task shuffles only one sketch per column."""
    hashed_dfs = []
    for block, wide_df in (("numeric", numeric), ("date", dates)):
        columns = SensorLayout.of(wide_df).columns
        for start in range(0, len(columns), SKETCHES_PER_TASK):
            cells = melt(
                wide_df.select(*columns[start : start + SKETCHES_PER_TASK]), keep=()
            )
            col_no = (col("col_no") + start + 1).alias("col_no")
            hashed_dfs.append(
                cells.select(
                    lit(block).alias("block"), col_no, xxhash64("x").alias("code")
                )
            )
    codes = filter_stored_codes(categorical).select(
        lit("categorical").alias("block"), "col_no", "code"
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("code", SKETCH_BITS))
    estimates = (
        union_tables([*hashed_dfs, codes])
        .groupBy("col_no", "block")
        .agg(estimate.alias("distinct_estimate"))
    )
    return estimates.select("block", "col_no", "distinct_estimate")


def compute_id_membership(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return every id with a membership flag per table, using a union and one shuffle instead of outer joins."""
    tagged = union_tables(
        table.select("id", lit(tag).alias("tag"))
        for tag, table in enumerate(tables.values())
    )
    return tagged.groupBy("id").agg(
        *[bool_or(col("tag") == tag).alias(flag) for tag, flag in enumerate(tables)]
    )


def compute_sparsity_histograms(units: DataFrame, width: int) -> DataFrame:
    """Compute three histograms in a single pass over sparse rows (``response`` and 1-based ``indexes``).

    Section 'label' counts units by class, 'unit' counts them by their number of entries, and 'column' counts all
    ``width`` columns by the number of units with a stored value. ``pct`` is a bin's percentage of its section.
    """
    # Count each entry under its index. Sentinel index 0 also counts each unit, by label and size.
    size_and_label = when(col("index") == 0, struct("size", "response"))
    entries = units.select(
        "response",
        size("indexes").alias("size"),
        explode(array_prepend("indexes", 0)).alias("index"),
    ).select("index", size_and_label.alias("unit"), lit(1).alias("units"))
    all_indexes = numbers(units.sparkSession, "index", 1, width + 1).withColumn(
        "units", lit(0)
    )
    counts = (
        entries.unionByName(all_indexes, allowMissingColumns=True)
        .groupBy("index", "unit")
        .agg(F.sum("units").alias("units"))
    )

    def make_bin(section: str, bin_col: str, n: Column) -> Column:
        return struct(
            lit(section).alias("section"),
            col(bin_col).cast("bigint").alias("bin"),
            n.alias("n"),
        )

    unit_bins = array(
        make_bin("label", "unit.response", col("units")),
        make_bin("unit", "unit.size", col("units")),
    )
    bins = when(col("index") == 0, unit_bins).otherwise(
        array(make_bin("column", "units", lit(1)))
    )
    histograms = (
        counts.select(inline(bins)).groupBy("section", "bin").agg(F.sum("n").alias("n"))
    )
    return histograms.withColumn(
        "pct", 100 * col("n") / F.sum("n").over(Window.partitionBy("section"))
    )


def _melt_block(block: str, wide_df: DataFrame) -> DataFrame:
    return melt(wide_df).select(
        "id", lit(block).alias("block"), (col("col_no") + 1).alias("col_no"), "x"
    )


def _count_codes_per_unit(categorical: DataFrame) -> DataFrame:
    """Count codes per unit using sets of column numbers, which are bounded by the matrix width and need one shuffle."""
    conditions = {"stored": col("code").isNotNull(), "zeros": col("code") == 0}
    return categorical.groupBy("id").agg(
        *[
            size(collect_set(when(cond, col("col_no")))).alias(name)
            for name, cond in conditions.items()
        ]
    )


def _aggregate_shape(unit_counts: DataFrame, width: int) -> DataFrame:
    totals = unit_counts.agg(
        count("*").alias("units"),
        lit(width).alias("width"),
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in ("stored", "zeros")],
    )
    return totals.withColumn("density", try_divide("stored", col("units") * width))


def _complete_column_counts(wide_df: DataFrame, counts: DataFrame) -> DataFrame:
    """Map ``col_no`` to column names, zero-fill the counts of empty columns, and add ``fill_rate``."""
    columns = SensorLayout.of(wide_df).columns
    all_counts = (
        numbers(wide_df.sparkSession, "col_no", 0, len(columns))
        .join(counts, "col_no", "left")
        .fillna(0)
    )
    return all_counts.select(
        name_at(columns, "col_no").alias("column_name"),
        *counts.drop("col_no").columns,
        try_divide("stored", lit(wide_df.count())).alias("fill_rate"),
    )
