"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from barforge.plans.warehouse import Warehouse, create_scratch_warehouse
from barforge.runtime import CHECKPOINT_DIR_KEY, build_session
from tests.awkward import write_with_edge_case_rows


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--scale", default="sf0.001", help="the data set that every query is checked on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
            # Skipping checksum files halves the time spent on the many small writes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            CHECKPOINT_DIR_KEY: str(tmp_dir / "scratch"),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=2,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(
    data_root: str,
    pytestconfig: pytest.Config,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Return a directory of input tables at the selected scale factor, each with edge-case rows appended."""
    tmp_dir = str(tmp_path_factory.mktemp("tables"))
    write_with_edge_case_rows(
        f"{data_root}/{pytestconfig.getoption('--scale', 'sf0.001')}", tmp_dir
    )
    return tmp_dir


@pytest.fixture(scope="module")
def start_cases(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[Callable]:
    """Yield a callable that runs a function in a thread pool for each selected test case in the module.

    The function receives the case's ``name`` parameter, and the futures are returned keyed by that name.
    Query planning dominates runtime on small data, so running jobs concurrently is much faster.
    """
    cases = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(6)
    yield lambda func: {
        name: pool.submit(func, name)
        for name in (case.callspec.params["name"] for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse."""
    return create_scratch_warehouse(spark)
