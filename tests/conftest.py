import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from meterlens.session import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY, build_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared SparkSession. Uses an unusual time zone, since results must not depend on it."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("meterlens-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_sets(sample_data, awkward_data, empty_data) -> dict[str, str]:
    return {"sample": sample_data, "awkward": awkward_data, "empty": empty_data}


@pytest.fixture(scope="session")
def started_cases():
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def overlapped(request, started_cases):
    """Run a function concurrently for all of a test's parametrized cases; return this case's result.

    Cases spend most of their time waiting on small Spark jobs. Each still passes or fails
    independently.
    """
    pool, futures = started_cases

    def run_case(func):
        if request.node not in futures:
            cases = (
                case
                for case in request.session.items
                if case.function is request.function
            )
            futures.update(
                {case: pool.submit(func, **case.callspec.params) for case in cases}
            )
        return futures.pop(request.node).result()

    return run_case


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    thresholds = {
        BROADCAST_BYTES_KEY: "0",
        GROUP_ROWS_KEY: "12",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in thresholds.items():
        spark.conf.set(key, value)
    yield
    for key in thresholds:
        spark.conf.unset(key)
