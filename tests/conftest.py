"""Shared fixtures for the Spark session, input datasets and cached end-to-end job results."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from dwellgrid.session import session_builder
from tests.building import save_layers
from tests.odd_layers import make_edge_case_layers

# Tests mostly execute code that runs once, so the optimising JIT compiler only adds overhead.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


class CachedJobRunner:
    """Runs each job once per dataset, concurrently because small jobs leave cores idle."""

    def __init__(
        self, spark: SparkSession, folders: dict[str, str], pool: ThreadPoolExecutor
    ):
        self._spark = spark
        self._folders = folders
        self._pool = pool
        self._runs: dict[tuple[Callable, str], Future] = {}

    def start(self, job: Callable, dataset: str) -> Future:
        """Submit a job on the 'supplied', 'odd' or 'empty' dataset, unless already submitted."""
        if (job, dataset) not in self._runs:
            self._runs[job, dataset] = self._pool.submit(self._run, job, dataset)
        return self._runs[job, dataset]

    def result(self, job: Callable, dataset: str) -> pa.Table:
        """Start the job if needed, wait for it and return its result."""
        return self.start(job, dataset).result()

    def _run(self, job: Callable, dataset: str) -> pa.Table:
        return job(self._spark, self._folders[dataset]).toArrow()


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Order end-to-end tests last, so their jobs run in the background during the other tests."""
    items.sort(key=lambda item: hasattr(item.module, "RUNS"))


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        session_builder("dwellgrid tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # This time zone has a DST transition within the test dates; results must not depend on it.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    return {
        "supplied": str(Path(os.environ["TEST_DATA_DIR"], "sf0.01")),
        "odd": save_layers(tmp_path_factory.mktemp("odd"), **make_edge_case_layers()),
        "empty": save_layers(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session", autouse=True)
def runs(request, spark, folders) -> Iterator[CachedJobRunner]:
    """Start the (job, dataset) pairs listed in each selected test module's ``RUNS`` attribute.

    Pairs listed under another name, such as ``JOB_CASES``, only start on first use.
    """
    pool = ThreadPoolExecutor(max_workers=5)
    runner = CachedJobRunner(spark, folders, pool)
    for module in dict.fromkeys(item.module for item in request.session.items):
        for job, dataset in getattr(module, "RUNS", []):
            runner.start(job, dataset)
    yield runner
    pool.shutdown(cancel_futures=True)
