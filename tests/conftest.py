from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature

import pytest
from pyspark.sql import SparkSession

from rackrank import session
from tests.awkward_data import write_edge_case_tables
from tests.support import get_sample_data_dir, with_settings, write_tables

TASK_ATTEMPTS = 2

# Low thresholds force tiny tables through the large-table code paths. The time zone is
# deliberately far from UTC.
LOW_THRESHOLD_SETTINGS = {
    session.HEAVY_GROUP_ROWS.key: 24,
    session.FACTOR_PARTNERS.key: 10,
    session.BROADCAST_IDS.key: 0,
    session.PHOTOS_PER_READ.key: 25,
    session.MODEL_BROADCAST_BYTES.key: 0,
    session.SEARCH_TILE_BYTES.key: 4096,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


def pytest_collection_modifyitems(items) -> None:
    """Order concurrent tests last so they run in the background while the serial tests execute."""
    items.sort(key=lambda item: item.get_closest_marker("side_by_side") is not None)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    """Wait for the result of a test already submitted to the thread pool instead of rerunning it."""
    future = pyfuncitem.funcargs["started_ahead"].get(pyfuncitem.nodeid)
    if future is None:
        return None
    future.result()
    return True


@pytest.fixture(scope="session", autouse=True)
def started_ahead(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Submit the selected tests marked ``side_by_side`` to a thread pool.

    Spark jobs on tiny tables are dominated by single-threaded query planning. Marked tests may
    use ``tmp_path`` and session-scoped fixtures, and must not modify shared state.
    """

    def resolve_argument(item, name: str):
        if name == "tmp_path":
            return tmp_path_factory.mktemp("ahead")
        params = item.callspec.params if hasattr(item, "callspec") else {}
        return params[name] if name in params else request.getfixturevalue(name)

    pool, futures = ThreadPoolExecutor(5), {}
    for item in request.session.items:
        if item.get_closest_marker("side_by_side"):
            arguments = [
                resolve_argument(item, name) for name in signature(item.obj).parameters
            ]
            futures[item.nodeid] = pool.submit(item.obj, *arguments)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        # Shuffle size tests read their stage metrics after many other jobs have run.
        "spark.ui.retainedJobs": "100000",
        "spark.ui.retainedStages": "200000",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
    }
    spark = session.build_session(f"local[*,{TASK_ATTEMPTS}]", conf)
    spark.sparkContext.setLogLevel("OFF")
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def crowded(spark) -> SparkSession:
    return with_settings(spark, LOW_THRESHOLD_SETTINGS)


@pytest.fixture(params=["spark", "crowded"])
def either_session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
