import numpy as np
import pyarrow as pa
import pytest

from faultsieve.llm import sketches
from tests.llm.corpus import bag

QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
SAMPLES_BY_DISTRIBUTION = {
    "wide": np.random.default_rng(0).lognormal(0, 3, 20_000).tolist(),
    "narrow": np.random.default_rng(1).uniform(1, 10, 20_000).tolist(),
    "mostly zero": [0.0] * 70 + [0.3] * 30,
    None: [7.0],
}


@pytest.fixture(scope="module")
def values(spark):
    rows = [
        {"kind": kind, "value": value}
        for kind, samples in SAMPLES_BY_DISTRIBUTION.items()
        for value in [*samples, None]
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_quantiles_are_within_relative_error_and_ignore_nulls(values):
    rows = sketches.quantiles(
        sketches.build_quantile_sketch(values, ["kind"]), ["kind"], QUANTILES
    ).collect()
    assert {kind: count for kind, count, _ in rows} == {
        kind: len(samples) for kind, samples in SAMPLES_BY_DISTRIBUTION.items()
    }
    for kind, _, quantiles in rows:
        exact = np.quantile(
            SAMPLES_BY_DISTRIBUTION[kind], QUANTILES, method="inverted_cdf"
        ).tolist()
        assert quantiles == pytest.approx(
            exact, rel=sketches.RELATIVE_ERROR + 1e-12, abs=0
        )


def test_merged_sketches_match_global_sketch_regardless_of_partitioning(values):
    merged_df = sketches.merge(
        sketches.build_quantile_sketch(values.repartition(7), ["kind"]), []
    )
    assert bag(merged_df) == bag(sketches.build_quantile_sketch(values.coalesce(1), []))


def test_sketch_size_depends_on_value_range_not_row_count(values):
    assert (
        sketches.build_quantile_sketch(values.filter("kind = 'narrow'"), []).count()
        == 576
    )
