"""Shared Spark session and test data fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.samples import make_edge_case_tables, append_to_tables
from waybill.operators.timeline import HOT_KEY_THRESHOLD_CONF
from waybill.session import build_session
from waybill.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # This zone has a half-hour UTC offset and a DST transition in the week the test data covers.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Eight threads, and two attempts per task.
    session = build_session("local[8,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The folder that holds the tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(test_data) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return append_to_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return append_to_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(scope="session")
def workers(spark):
    """Yield a thread pool and a mapping from submitted test cases to their futures."""
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, workers):
    """Run a parametrized test's cases in threads, since one small query leaves most cores idle.

    The first case submits ``check`` for every selected case. Each then waits on its own future.
    """
    pool, futures = workers

    def run(check):
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                futures[case] = pool.submit(check, **case.callspec.params)
        futures[request.node].result()

    return run


@pytest.fixture
def output(tmp_path) -> str:
    """Return a temporary output path for a job."""
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def skewed_spark(spark):
    """Return a session with a low hot-key threshold, so small tables trigger skew handling too."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_THRESHOLD_CONF, "40")
    return session
