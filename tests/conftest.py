import os
from unittest.mock import patch

import pytest

from snapharbor.operators import keyed
from snapharbor.session import build_session
from snapharbor.sources.warehouse import Warehouse
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Skip the JVM's optimizing JIT compiler: its overhead outweighs the benefit for thousands of short jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # A fractional-hour offset from both UTC and Seoul exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def hot_keys_of_any_size():
    """Lower the hot-key threshold so small tables exercise the same skew join path as large ones."""
    with patch.object(keyed, "MIN_HOT_ROWS", 10):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return a directory of realistic input tables."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    """Return a directory of realistic input tables large enough to evaluate estimates and models."""
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of edge-case input tables with ties, nulls, boundary values and malformed text."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty input tables."""
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
