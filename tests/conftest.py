import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from presslens.session import build_session
from tests import awkward_rows
from tests.support import PlanResult, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows.TABLES)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def module_results(request, spark) -> dict[tuple, Future]:
    """Run the plans for the module's tests that use ``result`` concurrently, as each spends most of its time waiting."""
    cases = dict.fromkeys(
        (item.callspec.params["plan"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    )
    with ThreadPoolExecutor(5) as pool:
        return {
            (plan, data): pool.submit(
                PlanResult.of, spark, plan, request.getfixturevalue(data)
            )
            for plan, data in cases
        }


@pytest.fixture
def result(module_results, plan, data) -> PlanResult:
    """Return the result of running ``plan`` on the dataset fixture named by ``data``; see ``support.runs``."""
    return module_results[plan, data].result()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
