"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from itemflow.session import RECOMMENDED_SETTINGS
from tests import awkward
from tests.support import CLUSTER_SETTINGS, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config(
            "spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("spark-warehouse"))
        )
        # On tiny datasets, the optimizing JIT compiler and call-site tracking only add overhead.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(awkward.tables(), [])
    )


@pytest.fixture
def like_a_cluster(spark):
    """Force large-scale code paths on small data: no broadcast joins, tiny blocks and many slices."""
    with session_settings(spark, CLUSTER_SETTINGS):
        yield


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, spark):
    """Parametrize over sample data, skewed edge-case data (with cluster settings) and empty tables."""
    if request.param == "awkward":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["broadcast", "shuffle"])
def either_path(request, spark):
    if request.param == "shuffle":
        request.getfixturevalue("like_a_cluster")
