"""Shared fixtures for the Spark session and the test datasets."""

import os

import pytest

from assaymill.session import (
    BROADCAST_BYTES,
    TASK_ROWS,
    build_session,
    session_settings,
)
from tests import made_up

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Tests run many small plans once each, so full JIT optimization would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("workspace")),
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large_table_strategies(spark):
    """Lower the thresholds so small tables take the large-table code paths: no broadcasts, many partitions."""
    settings = {
        BROADCAST_BYTES.name: -1,
        TASK_ROWS.name: 20,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 8,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def scales():
    """Return the directory holding the lab dataset at several scale factors. Skip if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def lab(scales):
    """Return the directory of the lab dataset at the smallest scale factor."""
    return f"{scales}/sf0.001"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write tables of edge-case values that still pass batch validation."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.tables(conflicts=False)
    )


@pytest.fixture(scope="session")
def conflicting(tmp_path_factory):
    """Odd cells, and on top of them repeated keys and broken rules in every input."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("conflicting"), made_up.tables(conflicts=True)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tables(request):
    """Return the dataset directory selected through indirect parametrization."""
    return request.getfixturevalue(request.param)
