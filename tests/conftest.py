"""Shared Spark session and dataset fixtures."""

import inspect
import os
from functools import partial
from pathlib import Path

import pytest

from tests import samples
from wattmill.plans.setup import initialize, create_scratch_copy
from wattmill.session import build_session, run_concurrently
from wattmill.sources.warehouse import Warehouse

TEST_DATASETS = ("awkward", "typical", "empty")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="sets of tables to run every comparison on, such as typical,sf0.1",
    )


def pytest_generate_tests(metafunc):
    """Run report tests on all three datasets. Write tests are slower, so they default to the edge-case dataset."""
    if "location" in metafunc.fixturenames:
        writes = metafunc.definition.get_closest_marker("writes")
        selected = metafunc.config.getoption("tables", None)
        default = (
            ["awkward", *writes.kwargs.get("also", [])] if writes else TEST_DATASETS
        )
        metafunc.parametrize(
            "location",
            [selected.split(",") if selected else default],
            indirect=True,
            ids="+".join,
        )


def pytest_pyfunc_call(pyfuncitem):
    """Run a test once per dataset location. The calls run concurrently because small jobs leave cores idle."""
    if "location" not in pyfuncitem.funcargs:
        return None
    kwargs = {
        name: pyfuncitem.funcargs[name]
        for name in inspect.signature(pyfuncitem.obj).parameters
    }
    calls = [
        partial(pyfuncitem.obj, **kwargs | {"location": dataset_dir})
        for dataset_dir in kwargs["location"]
    ]
    run_concurrently(pyfuncitem.funcargs["spark"], calls)
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone has a DST transition within the test data. Results must not depend on it."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # The tests run thousands of small jobs, which finish faster with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def typical() -> str:
    """Return the path to a dataset with two months of realistic files and facts."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small edge-case dataset and return its path."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write a dataset in which every table is empty and return its path."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def location(request) -> list[str]:
    """Resolve a test's dataset names to paths, using the fixtures above or directories under ``TEST_DATA_DIR``."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return [
        request.getfixturevalue(name) if name in TEST_DATASETS else str(data_dir / name)
        for name in request.param
    ]


@pytest.fixture(scope="session")
def initialized(spark, tmp_path_factory) -> str:
    """Return the path to a newly initialized warehouse that tests treat as read-only."""
    return initialize(
        Warehouse(spark, str(tmp_path_factory.mktemp("initialized")))
    ).location


@pytest.fixture
def warehouse(spark, initialized) -> Warehouse:
    """Create a fresh warehouse seeded with the standard areas and interties."""
    return create_scratch_copy(spark, initialized)
