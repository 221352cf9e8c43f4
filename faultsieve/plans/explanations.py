"""Jobs that attribute each alarm (predicted failure) to a station, to guide inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultsieve.operators import attribution, learners, sampling
from faultsieve.operators.boosting import Booster
from faultsieve.operators.importance import describe_features
from faultsieve.operators.sampling import SEED
from faultsieve.plans.features import build_scoring_features, load_training_features
from faultsieve.sources.tables import (
    read_category_stations,
    read_sensor_layout,
    read_table,
)


def explained_scores(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    cache_dir: str | None = None,
    **booster_params,
) -> DataFrame:
    """Fit boosted trees on undersampled data, score the submission units, and attribute each score to stations.

    Returns one row per unit; see ``attribution.explain_predictions`` for columns. ``booster_params`` go to ``Booster``.
    """
    features = load_training_features(spark, data_dir, cache_dir)
    sample = sampling.undersample(features.labels, seeds=[seed])
    train_rows = features.sparse_rows().filter(sample.kept())
    model = learners.fit(
        Booster(seed=seed, **booster_params), train_rows, sample.kept_counts.units
    )
    test_features = build_scoring_features(
        spark, data_dir, units=read_table(spark, data_dir, "sample_submission")
    )
    explained = attribution.explain_predictions(
        model, test_features.sparse_rows(), _get_feature_stations(spark, data_dir)
    )
    return explained.select(
        "id", "score", "prediction", "cause", "baseline", "contributions"
    )


def alarms_by_station(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    cache_dir: str | None = None,
    **booster_params,
) -> DataFrame:
    """Count the holdout alarms and true positives attributed to each station that the main model uses.

    See ``attribution.summarize_alarms_by_cause`` for columns. ``booster_params`` go to ``Booster``.
    """
    features = load_training_features(spark, data_dir, cache_dir)
    units = features.sparse_rows()
    split = sampling.build_training_split(features.labels, seeds=[seed])
    model = learners.fit(
        Booster(seed=seed, **booster_params),
        units.filter(split.kept()),
        split.samples.kept_counts.units,
    )
    explained = attribution.explain_predictions(
        model, units.filter(split.held_out), _get_feature_stations(spark, data_dir)
    )
    return attribution.summarize_alarms_by_cause(explained).withColumnRenamed(
        "player", "station"
    )


def _get_feature_stations(spark: SparkSession, data_dir: str) -> list[str]:
    """Return each feature's station, falling back to the column name for categoricals with no known station."""
    numeric_layout, date_layout = (
        read_sensor_layout(spark, data_dir, name)
        for name in ("train_numeric", "train_date")
    )
    feature_metadata = describe_features(
        numeric_layout, read_category_stations(spark, data_dir), date_layout
    )
    return [station or name for _, name, station in feature_metadata]
