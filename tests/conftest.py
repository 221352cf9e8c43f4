import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import TABLES, load, save


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Recovery tests lose shuffle output far more often than a real cluster does.
        .config("spark.stage.maxConsecutiveAttempts", "100")
        # Use a large UTC offset to catch jobs that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def get_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_data():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory):
    """Handwritten edge-case tables, in a directory whose name requires escaping."""
    data_dir = tmp_path_factory.mktemp("data") / "odd rows"
    for name, table in odd_tables.build(
        {name: load(small_data, name).schema for name in TABLES}
    ).items():
        save(table, data_dir, name)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        save(load(small_data, name).schema.empty_table(), data_dir, name)
    return str(data_dir)
