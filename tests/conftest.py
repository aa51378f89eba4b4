"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import odd_data
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.dataset import BATCH_BYTES_SETTING


@pytest.fixture(scope="session")
def spark():
    # Use a zone with a half-hour offset and DST to catch any dependency on the session time zone.
    session = (
        SparkSession.builder.master("local[8]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_data.write_dataset(
        tmp_path_factory.mktemp("odd"), odd_data.tables(seed=1), parts=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_data.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def setting(spark):
    """Yield a function that sets a Spark config value for the duration of one test."""
    changed_keys = []

    def set_conf(key, value):
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, setting):
    """Parametrize a test over all datasets.

    Streams read one file per micro-batch, so the edge-case ("odd") dataset takes three batches.
    """
    setting(BATCH_BYTES_SETTING, "1")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"))
