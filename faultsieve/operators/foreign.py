"""Batch inference on wide tables with an externally trained, non-Spark model."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, coalesce, col, concat, lit
from pyspark.sql.types import DoubleType

from faultsieve.functions.arrays import pack, count_non_null
from faultsieve.functions.metrics import predicted
from faultsieve.layout import SensorLayout
from faultsieve.operators.joins import join_units
from faultsieve.operators.stations import build_presence_exprs
from faultsieve.operators.trees import sigmoid

BATCH_SIZE = 10_000


class DenseModel(NamedTuple):
    """A model whose ``predict`` maps a dense matrix of shape (units, features) to failure probabilities.

    Each feature is either a sensor column (0 if missing) or a station presence indicator (1 if the station's
    first column is non-null, otherwise 0).
    """

    features: Sequence[str]
    predict: Callable[[np.ndarray], np.ndarray]


# Deserializes a model from the contents of its file.
ModelLoader = Callable[[bytes], DenseModel]


def dump_logistic(weights: Mapping[str, float], intercept: float) -> str:
    """Serialize a logistic regression to JSON. An infinite intercept encodes a constant probability of 0 or 1."""
    return json.dumps({"intercept": intercept, "weights": dict(weights)}, indent=1)


def load_logistic(content: bytes) -> DenseModel:
    params = json.loads(content)
    weights = np.array(list(params["weights"].values()), float)
    intercept = params["intercept"]

    def predict(batch: np.ndarray) -> np.ndarray:
        # Sum row-wise for deterministic scores: a matrix product's rounding can depend on a row's position in the batch.
        margins = (batch * weights).sum(axis=1) + intercept
        return np.where(margins == -np.inf, 0.0, sigmoid(margins))

    return DenseModel(list(params["weights"]), predict)


def score_tables(
    tables: Sequence[DataFrame],
    content: bytes,
    load_model: ModelLoader = load_logistic,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return the total non-null count (``stored``), ``score`` and ``prediction`` for each unit of the first table.

    Tables are joined on id. Each feature is read by name from the first table that has it; a feature missing from
    all tables raises ``ValueError``. Each worker loads the model once and scores at most ``batch_size`` rows at a
    time, or one Arrow batch if that is smaller.
    """
    required_features = [name.lower() for name in load_model(content).features]
    if batch_size < 1 or not required_features:
        raise ValueError(
            "scoring needs a model with features, and batches of at least one row"
        )
    features_df, found_features = _build_dense_features(tables, required_features)
    if missing_features := [
        name for name in required_features if name not in found_features
    ]:
        raise ValueError(
            f"the model needs features that the tables lack: {missing_features}"
        )
    model_broadcast = features_df.sparkSession.sparkContext.broadcast(content)
    feature_indexes = [found_features.index(name) for name in required_features]

    def make_predict_fn() -> Callable[[np.ndarray], np.ndarray]:
        model = load_model(model_broadcast.value)
        return lambda batch: np.asarray(
            model.predict(batch.take(feature_indexes, axis=1)), float
        ).reshape(len(batch))

    score_udf = predict_batch_udf(
        make_predict_fn,
        return_type=DoubleType(),
        batch_size=batch_size,
        input_tensor_shapes=[[len(found_features)]],
    )
    return features_df.select(
        "id", "stored", score_udf("xs").alias("score")
    ).withColumn("prediction", predicted(col("score")))


def _build_dense_features(
    tables: Sequence[DataFrame], required_features: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return ``stored`` and ``xs`` for each unit, plus the names of the required features found, in ``xs`` order."""
    joined_df, found_features, value_arrays, non_null_counts = None, [], [], []
    for table_index, table in enumerate(tables):
        layout = SensorLayout.of(table)
        available_features = zip(
            [*layout.columns, *layout.station_names],
            [*layout.columns, *build_presence_exprs(layout)],
            strict=True,
        )
        feature_exprs = {
            name: f"coalesce({expr}, 0d)"
            for name, expr in available_features
            if name in required_features and name not in found_features
        }
        values = pack(list(feature_exprs.values())).cast("array<double>")
        non_null_count = count_non_null(layout.columns)
        dense_df = table.select(
            "id",
            values.alias(f"xs_{table_index}"),
            non_null_count.alias(f"stored_{table_index}"),
        )
        joined_df = (
            dense_df if joined_df is None else join_units(joined_df, dense_df, "left")
        )
        found_features += feature_exprs
        value_arrays.append(
            coalesce(f"xs_{table_index}", array_repeat(lit(0.0), len(feature_exprs)))
        )
        non_null_counts.append(coalesce(f"stored_{table_index}", lit(0)))
    return (
        joined_df.select(
            "id",
            sum(non_null_counts).alias("stored"),
            concat(*value_arrays).alias("xs"),
        ),
        found_features,
    )
