"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from strata.session import build_session
from strata.storage.scratch import scratch_databases
from strata.storage.table import Table
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the shared session in a time zone with DST, to catch results that depend on the zone."""
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("strata tests", "local[4]", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing, which would hide skew in small test partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")


@pytest.fixture(scope="session")
def sample_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return awkward.write_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["awkward", "sample"])
def dataset(request):
    """Provide the edge-case data with broadcast joins, and the sample data with shuffle joins."""
    if request.param == "sample":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/table")


@pytest.fixture
def prefix(spark):
    """Create an empty catalog database per layer and yield their shared name prefix."""
    with scratch_databases(
        spark, "bronze", "silver", "gold", "quarantine"
    ) as database_prefix:
        yield database_prefix
