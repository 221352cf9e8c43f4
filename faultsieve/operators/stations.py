"""Station visits per unit: presence, time spent and visit order.

All of a unit's measurements are in one row, so these operators need no shuffle and also support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    arrays_zip,
    col,
    get,
    inline,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
)

from faultsieve.functions.arrays import nested_literal, name_at, pack
from faultsieve.layout import SensorLayout, Station
from faultsieve.operators.cells import explode_values
from faultsieve.operators.joins import join_units

# 'first' checks only a station's first column, matching the model features; 'any' checks all of its columns.
PresenceRule = Literal["first", "any"]


def build_presence_exprs(
    layout: SensorLayout, rule: PresenceRule = "first"
) -> list[str]:
    """Build one SQL expression per station that is 1 if the unit visited it and null otherwise."""
    if rule not in ("first", "any"):
        raise ValueError(f"the presence rule is 'first' or 'any', not {rule!r}")
    presence_columns = [
        station.columns[:1] if rule == "first" else station.columns
        for station in layout.stations
    ]
    return [
        f"if(coalesce({', '.join(columns)}) is null, null, 1d)"
        for columns in presence_columns
    ]


def build_time_spent_exprs(layout: SensorLayout) -> list[str]:
    """Build one SQL expression per station for the duration defined by ``time_spent``; null if there are no times."""
    time_columns = [
        _get_time_columns(station, include_last=False) for station in layout.stations
    ]
    return [
        f"{_greatest_or_least_expr('greatest', columns)} - {_greatest_or_least_expr('least', columns)}"
        for columns in time_columns
    ]


def compute_station_presence(
    wide_df: DataFrame, rule: PresenceRule = "first", keep: Sequence[str] = ("id",)
) -> DataFrame:
    """Return one row per unit and visited station, with ``station`` and ``station_no``."""
    layout = SensorLayout.of(wide_df)
    presence_df = explode_values(
        wide_df, build_presence_exprs(layout, rule), keep, "station_no"
    )
    return presence_df.select(
        *keep,
        name_at(layout.station_names, "station_no").alias("station"),
        "station_no",
    )


def compute_routes(wide_df: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """Return each unit's ``route``: the names of the stations whose first column is non-null, in station order."""
    name_exprs = [
        f"if({station.columns[0]} is null, '', '{station.name}')"
        for station in SensorLayout.of(wide_df).stations
    ]
    return wide_df.select(*keep, array_remove(pack(name_exprs), "").alias("route"))


def extract_station_times(
    dates: DataFrame,
    labels: DataFrame | None = None,
    how: str = "inner",
    include_last: bool = True,
) -> DataFrame:
    """Return one row per unit and station with a time: ``station``, ``station_no`` and ``times`` (nulls included).

    If ``labels`` is given, ``response`` is joined before each unit is exploded into per-station rows.
    """
    stations = SensorLayout.of(dates).stations
    time_columns = [_get_time_columns(station, include_last) for station in stations]
    starts = accumulate(map(len, time_columns), initial=1)
    slices = nested_literal(
        [
            {
                "station": station.name,
                "station_no": station.number,
                "start": start,
                "length": len(columns),
            }
            for station, columns, start in zip(
                stations, time_columns, starts, strict=False
            )
        ],
        "array<struct<station: string, station_no: int, start: int, length: int>>",
    )
    times = pack([name for columns in time_columns for name in columns]).cast(
        "array<double>"
    )
    units = dates.select("id", times.alias("times"))
    if labels is not None:
        units = join_units(units, labels, how)
    return (
        units.select("*", inline(slices))
        .withColumn("times", F.slice("times", "start", "length"))
        .filter(array_max("times").isNotNull())
        .drop("start", "length")
    )


def time_spent(
    dates: DataFrame, labels: DataFrame | None = None, include_last: bool = False
) -> DataFrame:
    """Compute ``first_time`` and ``time_spent`` (latest time minus earliest) for each unit and station.

    By default each station's last column is excluded, as in the model features, so single-column stations yield no rows.
    If ``labels`` is given, only labelled units are kept.
    """
    first_time = array_min("times")
    last_time = array_max("times")
    station_times = extract_station_times(dates, labels, include_last=include_last)
    return station_times.withColumns(
        {"first_time": first_time, "time_spent": last_time - first_time}
    ).drop("times")


def build_visit_timeline(dates: DataFrame) -> DataFrame:
    """Return each unit's visits in arrival order, using all columns. ``waited`` is the gap since the previous visit."""
    layout = SensorLayout.of(dates)
    station_times = dates.select(
        "id",
        pack(
            [
                _greatest_or_least_expr("least", station.columns)
                for station in layout.stations
            ]
        ).alias("first_time"),
        sequence(lit(0), lit(len(layout.stations) - 1)).alias("station_no"),
        pack(
            [
                _greatest_or_least_expr("greatest", station.columns)
                for station in layout.stations
            ]
        ).alias("last_time"),
    )
    visited = F.filter(
        arrays_zip("first_time", "station_no", "last_time"),
        lambda visit: visit.first_time.isNotNull(),
    )
    sorted_visits = station_times.select("id", sort_array(visited).alias("stays"))
    visits = sorted_visits.select(
        "id", "stays", posexplode_outer("stays").alias("place", "stay")
    )
    visit = col("stay")
    previous_visit = get("stays", col("place") - 1)
    return visits.filter(visit.isNotNull()).select(
        "id",
        name_at(layout.station_names, visit.station_no).alias("station"),
        (col("place") + 1).alias("visit_no"),
        visit.first_time.alias("first_time"),
        visit.last_time.alias("last_time"),
        (visit.last_time - visit.first_time).alias("time_spent"),
        (visit.first_time - previous_visit.last_time).alias("waited"),
    )


def _get_time_columns(station: Station, include_last: bool) -> tuple[str, ...]:
    return station.columns if include_last else station.columns[:-1]


def _greatest_or_least_expr(function_name: str, columns: Sequence[str]) -> str:
    """Build a ``greatest`` or ``least`` expression for any number of columns; Spark's built-ins need at least two."""
    if len(columns) < 2:
        return columns[0] if columns else "double(null)"
    return f"{function_name}({', '.join(columns)})"
