from __future__ import annotations

import os

import pytest

from tabprep.limits import BROADCAST_BYTES, GROUP_ROWS, TASK_ROWS
from tabprep.session import build_session
from tests import odd_tables
from tests.support import settings

# These limits are low enough that a few dozen rows trigger the query plans intended for billions.
TINY_LIMITS = {
    TASK_ROWS.setting: "3",
    GROUP_ROWS.setting: "20",
    BROADCAST_BYTES.setting: "100",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks once to mimic cluster behaviour.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Return the folder containing the standard test tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Write small tables of edge-case rows and return their folder."""
    folder = tmp_path_factory.mktemp("odd")
    odd_tables.write_all_tables(folder)
    return str(folder)


@pytest.fixture(params=["tables", "odd"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def split_up(spark):
    """Force every operator to use its query plan for large inputs."""
    with settings(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=[{}, TINY_LIMITS], ids=["direct", "split_up"])
def either_plan(spark, request):
    with settings(spark, request.param):
        yield
