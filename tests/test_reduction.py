import numpy as np
import pyarrow.parquet as pq
import pytest
from faultsieve.operators.linear import compute_gram_matrix
from faultsieve.plans.features import load_training_features
from faultsieve.sources.storage import write_dense_parquet
from tests.support import load_dense_features, load, rows


def test_dense_parquet_round_trip_is_bit_exact(spark, tmp_path):
    values = np.append(
        np.random.default_rng(0).normal(size=1000), [-0.0, 5e-324, 1.7e308, -np.inf]
    )
    write_dense_parquet(
        spark.createDataFrame([(values.tolist(),)], "xs array<double>"),
        path := str(tmp_path / "dense"),
    )
    assert np.array(spark.read.parquet(path).first().xs).tobytes() == values.tobytes()


def test_gram_matrix_aggregates_across_partitions(spark, small_data):
    _, _, matrix = load_dense_features(small_data)
    sparse_df = load_training_features(spark, small_data).sparse_rows().repartition(3)
    np.testing.assert_allclose(
        compute_gram_matrix(sparse_df, 1219), matrix.T @ matrix, rtol=1e-9, atol=1e-9
    )
