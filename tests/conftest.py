"""The session and the data folders. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
import sys

import pytest
from pyspark import cloudpickle

from tests.odd_tables import write_odd_tables, write_tables
from vecmill.operators.rules import CheckConstraint
from vecmill.plans.target import Target
from vecmill.session import build_session
from vecmill.sources.error_log import ErrorLog
from vecmill.sources.table import Table

pytest.register_assert_rewrite("tests.comparison")
cloudpickle.register_pickle_by_value(sys.modules["tests"])

# Short jobs don't benefit from the C2 JIT compiler. With it disabled, the default code cache is too small for Spark.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session that retries failed tasks once and uses a time zone with daylight saving time."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[4,2]",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{_FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _external_data_path(name):
    data_dir = os.environ.get("TEST_DATA_DIR") or pytest.fail(
        f"set TEST_DATA_DIR to the folder that holds {name}"
    )
    return os.path.join(data_dir, name)


@pytest.fixture(scope="session")
def small_data():
    return _external_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _external_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_odd_tables(tmp_path_factory.mktemp("odd tables"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


@pytest.fixture
def errors(spark, tmp_path):
    return ErrorLog(spark, str(tmp_path / "errors"), "job-2025-03-01-00-00-00")


@pytest.fixture
def target(table, errors):
    return Target(table, errors, [CheckConstraint("size_not_negative", "size >= 0")])
