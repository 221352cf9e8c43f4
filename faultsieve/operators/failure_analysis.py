"""Compare passed and failed units by station, route, sensor, category and time spent."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    size,
    stddev_pop,
    struct,
    try_divide,
)

from faultsieve.functions.arrays import name_at, drop_missing_values
from faultsieve.functions.metrics import CONFUSION_CELLS, round_score, mcc
from faultsieve.layout import SensorLayout
from faultsieve.operators.cells import explode_values, melt, filter_stored_codes
from faultsieve.operators.joins import join_units, join_lookup
from faultsieve.operators.ordering import with_running_totals
from faultsieve.operators.profile import union_all_cells
from faultsieve.operators.sampling import ClassCounts, failed, passed
from faultsieve.operators.stations import compute_routes, time_spent
from faultsieve.sources.storage import numbers

# Accuracy for percentile_approx: the relative rank error within a group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def summarize_classes(labels: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the unit count, percentage of units, timestamp count and time range for each label."""
    time_stats_df = dates.select(
        "id", drop_missing_values(SensorLayout.of(dates).columns).alias("times")
    ).select(
        "id",
        size("times").alias("stored"),
        array_min("times").alias("first"),
        array_max("times").alias("last"),
    )
    class_stats_df = (
        join_units(labels, time_stats_df, "left")
        .groupBy("response")
        .agg(
            count("*").alias("units"),
            count_if(col("stored") > 0).alias("dated_units"),
            coalesce(F.sum("stored"), lit(0)).alias("stored_times"),
            F.min("first").alias("first_time"),
            F.max("last").alias("last_time"),
        )
    )
    pct = (100 * col("units") / F.sum("units").over(Window.partitionBy())).alias("pct")
    return class_stats_df.select(
        "response",
        "units",
        pct,
        "dated_units",
        "stored_times",
        "first_time",
        "last_time",
    )


def compute_station_failure_rates(numeric: DataFrame) -> DataFrame:
    """Compute the failure count, failure rate and lift for each station.

    ``visited`` counts units with any reading at the station; ``present`` counts those with one in its first column.
    """
    layout = SensorLayout.of(numeric)
    presence_exprs = [
        f"if(coalesce({', '.join(station.columns)}) is null, null, {station.columns[0]} is not null)"
        for station in layout.stations
    ]
    counts_df = (
        explode_values(numeric, presence_exprs, ["response"], "station_no")
        .groupBy("station_no")
        .agg(
            count("*").alias("visited"),
            count_if("x").alias("present"),
            count_if(failed()).alias("failed"),
        )
    )
    stations_df = (
        numbers(numeric.sparkSession, "station_no", 0, len(layout.stations))
        .join(counts_df, "station_no", "left")
        .fillna(0)
        .select(
            name_at(layout.station_names, "station_no").alias("station"),
            "visited",
            "present",
            "failed",
        )
    )
    return _with_rate_and_lift(stations_df, "visited", ClassCounts.of(numeric))


def compute_route_failure_rates(numeric: DataFrame) -> DataFrame:
    """Compute the unit count, failure count and failure rate for each route (station presence pattern)."""
    routes_df = compute_routes(numeric, ["response"]).select(
        array_join("route", ">").alias("route"),
        size("route").alias("stations"),
        "response",
    )
    counts_df = routes_df.groupBy("route", "stations").agg(*_unit_and_failure_counts())
    return counts_df.withColumn("failure_rate", col("failed") / col("units"))


def compute_category_failure_rates(
    categorical: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute the failure rate and lift of the labelled units in each category.

    Entries are deduplicated first to avoid skew on the join key.
    """
    labelled_df = join_units(filter_stored_codes(categorical).distinct(), labels)
    counts_df = labelled_df.groupBy("col_no", "code").agg(*_unit_and_failure_counts())
    return _with_rate_and_lift(counts_df, "units", ClassCounts.of(labels))


def compute_sensor_stats(numeric: DataFrame) -> DataFrame:
    """Compute the count, fill rate, min, max, mean and standard deviation of readings per sensor column and label."""
    stats_df = (
        melt(numeric, keep=["response"])
        .groupBy("col_no", "response")
        .agg(
            count("*").alias("stored"),
            (count("*") / ClassCounts.of(numeric).of_own_class()).alias("fill_rate"),
            F.min("x").alias("low"),
            F.max("x").alias("high"),
            avg("x").alias("mean"),
            stddev_pop("x").alias("spread"),
        )
    )
    return _with_column_names(stats_df, numeric)


def find_best_thresholds(numeric: DataFrame) -> DataFrame:
    """Find each column's threshold and direction ('above' or 'below') that predict failure with the highest MCC.

    The search is exact and covers every distinct value: running totals over the sorted values give each
    threshold's confusion matrix. Ties are broken in favour of 'above', then the lowest threshold.
    """
    class_counts = ClassCounts.of(numeric)
    value_counts_df = (
        melt(numeric, keep=["response"])
        .groupBy("col_no", col("x").alias("threshold"))
        .agg(count_if(failed()).alias("n1"), count_if(passed()).alias("n0"))
    )
    totals_df = with_running_totals(
        value_counts_df, ["n1", "n0"], order_by=["threshold"], within=["col_no"]
    )

    def count_at_or_above(count_col: str) -> Column:
        return col(f"{count_col}_total") - col(f"{count_col}_so_far") + col(count_col)

    def build_rule(direction: str, tp: Column, fp: Column) -> Column:
        return struct(lit(direction).alias("direction"), tp.alias("tp"), fp.alias("fp"))

    above_rule = build_rule("above", count_at_or_above("n1"), count_at_or_above("n0"))
    below_rule = build_rule("below", col("n1_so_far"), col("n0_so_far"))
    rules_df = (
        totals_df.select("col_no", "threshold", inline(array(above_rule, below_rule)))
        .withColumns(
            {
                "tn": class_counts.passed - col("fp"),
                "fn": class_counts.failed - col("tp"),
            }
        )
        .withColumn("mcc", mcc())
    )
    best_rule = F.min(
        struct(
            (-round_score("mcc")).alias("loss"),
            "direction",
            "threshold",
            *CONFUSION_CELLS,
            "mcc",
        )
    )
    best_rules_df = (
        rules_df.groupBy("col_no")
        .agg(best_rule.alias("best"))
        .select("col_no", "best.*")
        .drop("loss")
    )
    return _with_column_names(best_rules_df, numeric)


def summarize_time_spent(dates: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the mean and max time spent per label across all units and stations, treating missing values as 0."""
    num_stations = len(SensorLayout.of(dates).stations)
    time_stats_df = (
        time_spent(dates, labels)
        .groupBy("response")
        .agg(
            count("*").alias("stored"),
            F.sum("time_spent").alias("total"),
            F.max("time_spent").alias("max_spent"),
        )
    )
    class_stats_df = (
        labels.groupBy("response")
        .agg(count("*").alias("units"))
        .join(time_stats_df, "response", "left")
        .fillna(0)
    )
    mean = col("total") / (col("units") * num_stations)
    return class_stats_df.select(
        "response", "units", "stored", mean.alias("mean_spent"), "max_spent"
    )


def estimate_time_spent_quantiles(
    dates: DataFrame, labels: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles of time spent per station and label, using mergeable, bounded-size sketches."""
    estimates = percentile_approx(
        "time_spent", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        time_spent(dates, labels)
        .groupBy("station", "response")
        .agg(count("*").alias("units"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def extract_failed_unit_cells(
    numeric: DataFrame, dates: DataFrame, categorical: DataFrame
) -> DataFrame:
    """Return all non-null values of the failed units, filtering the tables to those units before unpivoting."""
    failed_df = numeric.filter(failed())
    failed_ids_df = failed_df.select("id")
    num_failed = failed_ids_df.count()
    codes_df = join_lookup(
        filter_stored_codes(categorical), failed_ids_df, num_failed, ["id"], "left_semi"
    )
    return union_all_cells(
        failed_df,
        join_units(dates, failed_ids_df, "left_semi", right_rows=num_failed),
        codes_df.distinct(),
    )


def _unit_and_failure_counts() -> list[Column]:
    return [count("*").alias("units"), count_if(failed()).alias("failed")]


def _with_rate_and_lift(
    counts_df: DataFrame, unit_count_col: str, class_counts: ClassCounts
) -> DataFrame:
    base_rate = try_divide(lit(class_counts.failed), lit(class_counts.units))
    rates_df = counts_df.withColumn(
        "failure_rate", try_divide("failed", unit_count_col)
    )
    return rates_df.withColumn("lift", try_divide("failure_rate", base_rate))


def _with_column_names(stats_df: DataFrame, wide_df: DataFrame) -> DataFrame:
    name_expr = name_at(SensorLayout.of(wide_df).columns, "col_no")
    return stats_df.select(name_expr.alias("column_name"), "*").drop("col_no")
