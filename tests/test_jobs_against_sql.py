"""Check that row-wise jobs run without a shuffle."""

import pytest

from faultsieve.plans import (
    features,
    ingest,
)
from tests.support import get_physical_plan


def job_name(job):
    return job.__name__


@pytest.mark.parametrize(
    "job",
    [
        features.station_presence,
        features.time_spent_by_station,
        features.station_visit_timeline,
        ingest.csv_label_scan,
    ],
    ids=job_name,
)
def test_row_wise_jobs_do_not_shuffle(spark, small_data, job):
    assert "Exchange" not in get_physical_plan(job(spark, small_data))
