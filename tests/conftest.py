"""Shared Spark session and data directory fixtures."""

import os
from collections.abc import Callable, Iterator

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from kerbwatch.scale.sizes import GROUP_LIMIT_SETTING
from kerbwatch.session import build_session
from kerbwatch.sources.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_tables

settings.register_profile("repeatable", database=None, deadline=None, derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session with one task retry. Results must not depend on its unusual time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*, 2]",
        {
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark) -> SparkSession:
    """Return a session with a skew threshold of ten rows per group and auto-broadcast disabled.

    This makes tiny inputs exercise the same code paths as multi-terabyte inputs.
    """
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, "10")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def any_spark(request) -> SparkSession:
    """Parametrize a test over both Spark sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_sample(samples) -> str:
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def medium_sample(samples) -> str:
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new data directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
