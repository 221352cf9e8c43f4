"""Feature importance of stations, sensors and categorical columns in a tree model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, row_number

from faultsieve.functions.metrics import round_score
from faultsieve.layout import SensorLayout, get_station_name
from faultsieve.sources.storage import create_local_dataframe


def describe_features(
    numeric_layout: SensorLayout,
    categorical_stations: Mapping[int, str | None],
    time_layout: SensorLayout,
) -> list[tuple[str, str, str | None]]:
    """Return the block, name and station of every feature, in order.

    ``categorical_stations`` maps each ``col_no`` to its station.
    """
    return [
        *[
            ("numeric", column, get_station_name(column))
            for column in numeric_layout.columns
        ],
        *[
            ("presence", f"presence:{station}", station)
            for station in numeric_layout.station_names
        ],
        *[
            ("categorical", f"categorical:{col_no}", station)
            for col_no, station in categorical_stations.items()
        ],
        *[
            ("time", f"time:{station}", station)
            for station in time_layout.station_names
        ],
    ]


def rank_importance(
    features: Sequence[tuple[str, str, str | None]], gains_df: DataFrame
) -> DataFrame:
    """Rank blocks, stations and individual features within each ``level`` by their fraction of the total ``gain``.

    A station's gain covers its sensors, categorical columns, presence flag and dwell time. Unused entries are included;
    ``features_used`` counts how many of a row's ``features`` appear in any split. Ties are broken by name.
    """
    schema = "feature_no int, block string, feature string, station string"
    total_gain = gains_df.agg(F.sum("gain")).first()[0]
    features_df = create_local_dataframe(
        gains_df.sparkSession,
        [(i, *feature) for i, feature in enumerate(features)],
        schema,
    )
    shares_df = features_df.join(gains_df, "feature_no", "left").withColumn(
        "share", col("gain") / (total_gain or 1.0)
    )
    importance_df = (
        shares_df.unpivot("share", ["block", "station", "feature"], "level", "name")
        .filter("name is not null")
        .groupBy("level", "name")
        .agg(
            coalesce(F.sum("share"), lit(0.0)).alias("importance"),
            count("*").cast("int").alias("features"),
            count_if(col("share") > 0).cast("int").alias("features_used"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("level").orderBy(round_score("importance").desc(), "name")
    )
    return importance_df.select(
        "level", rank.alias("place"), "name", "importance", "features", "features_used"
    )
