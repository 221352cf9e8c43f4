"""Small test cases with hand-calculated expected results."""

import math

import pytest

from faultsieve.functions.metrics import mcc
from faultsieve.operators import cells, stations
from faultsieve.operators.features import build_features
from faultsieve.sources.storage import create_local_dataframe
from tests.support import rows


def test_time_spent_excludes_last_column_by_default(spark):
    dates_df = create_local_dataframe(
        spark,
        [
            (1, 1.0, 2.5, 9.0, 7.0),
            (2, None, None, 4.0, None),
            (3, 3.0, None, None, None),
        ],
        "id bigint, l0_s0_d1 double, l0_s0_d2 double, l0_s0_d3 double, l0_s1_d4 double",
    )

    def collect_time_spent(df, **options):
        return rows(
            stations.time_spent(df, **options).select("id", "station_no", "time_spent")
        )

    assert collect_time_spent(dates_df) == [(1, 0, 1.5), (3, 0, 0.0)]
    assert collect_time_spent(dates_df, include_last=True) == [
        (1, 0, 8.0),
        (1, 1, 0.0),
        (2, 0, 0.0),
        (3, 0, 0.0),
    ]
    assert collect_time_spent(dates_df.select("id", "l0_s1_d4")) == []


def test_explicit_zero_counts_as_present(spark):
    numeric_df = create_local_dataframe(
        spark,
        [(1, 0.0, None, None), (2, None, 1.0, None)],
        "id bigint, l0_s0_f0 double, l0_s0_f2 double, l0_s1_f4 double",
    )
    assert rows(stations.compute_station_presence(numeric_df)) == [(1, "l0_s0", 0)]
    assert rows(stations.compute_station_presence(numeric_df, rule="any")) == [
        (1, "l0_s0", 0),
        (2, "l0_s0", 0),
    ]
    assert rows(cells.build_dense_rows([numeric_df])) == [
        (1, [0.0, 0.0, 0.0], 2),
        (2, [0.0, 1.0, 0.0], 2),
    ]


def test_feature_blocks_are_contiguous_and_allow_missing_data(spark, setting):
    setting("spark.faultsieve.categoryColumns", 3)
    numeric_df = create_local_dataframe(
        spark, [(1, 0.0, 2.0)], "id bigint, l0_s0_f0 double, l0_s0_f1 double"
    )
    categorical_df = create_local_dataframe(
        spark, [(1, 3, 7), (1, 3, 7), (2, 1, 0)], "id bigint, col_no int, code bigint"
    )
    dates_df = create_local_dataframe(
        spark,
        [(2, 5.0, 1.0, 9.0)],
        "id bigint, l0_s0_d2 double, l0_s0_d3 double, l0_s0_d4 double",
    )
    features = build_features(
        numeric_df, categorical_df, dates_df, units=spark.range(1, 4)
    )

    assert features.starts == {"numeric": 0, "presence": 2, "categorical": 3, "time": 6}
    assert rows(features.sparse_rows()) == [
        (1, [0, 1, 2, 5], [0, 2, 1, 7]),
        (2, [3, 6], [0, 4]),
        (3, [], []),
    ]
    vectors = dict(features.only(["presence", "time"]).vectors().collect())
    assert {id_: list(vector.toArray()) for id_, vector in vectors.items()} == {
        1: [1, 0],
        2: [0, 4],
        3: [0, 0],
    }


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ((2, 1, 3, 0), 6 / math.sqrt(72)),
        ((0, 0, 5, 2), 0),
        ((10**15 + 1, 0, 10**17, 0), 1),
        ((0, 10**13, 0, 7), -1),
    ],
)
def test_matthews_correlation(spark, counts, expected):
    (actual,) = (
        create_local_dataframe(
            spark, [counts], "tp bigint, fp bigint, tn bigint, fn bigint"
        )
        .select(mcc())
        .first()
    )
    assert actual == pytest.approx(expected)
    assert -1 <= actual <= 1
