from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("ordermill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="ordermill-warehouse-"))
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    conf_dir = session.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = tempfile.mkdtemp(prefix="ordermill-tests-")
    session.sparkContext.setCheckpointDir(conf_dir)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
