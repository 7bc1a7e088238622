import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.comparison import run_sql
from wattline.plans.run import Run


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone that observes DST, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@dataclass
class Dataset:
    """A directory of input tables with a cache of query results."""

    spark: SparkSession
    path: str
    _results: dict = field(default_factory=dict)

    def result(self, query: Callable) -> pa.Table:
        if query not in self._results:
            self._results[query] = query(self.spark, self.path).toArrow()
        return self._results[query]

    def prepare(self, queries: Iterable[Callable]) -> None:
        """Warm the cache by running queries concurrently, as each leaves most cores idle.

        A failed query is not cached, so it fails again in the test that requests it.
        """
        with ThreadPoolExecutor(max_workers=4) as pool:
            for query in queries:
                pool.submit(self.result, query)

    def sql(self, statement: str, **queries: Callable) -> pa.Table:
        """Run SQL against the input tables and the results of `queries`, registered by name."""
        results = {name: self.result(query) for name, query in queries.items()}
        return run_sql(statement, self.path, **results)

    def value(self, statement: str, **queries: Callable):
        return self.sql(statement, **queries)[0][0].as_py()

    def assert_all(self, checks_sql: str, **queries: Callable) -> None:
        """Run SQL that returns one row of named boolean checks, and assert that all are true."""
        [row] = self.sql(checks_sql, **queries).to_pylist()
        assert [name for name, passed in row.items() if not passed] == []


@pytest.fixture(scope="session")
def sample(spark) -> Dataset:
    return Dataset(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> Dataset:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return Dataset(spark, str(data_dir))


@pytest.fixture(params=["odd", "sample"])
def dataset(request) -> Dataset:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module", autouse=True)
def prepared_results(request):
    """Precompute results for the module's selected tests parametrized by `dataset` and `query`."""
    tests = [test for test in request.session.items if test.module is request.module]
    cases = [test.callspec.params for test in tests if hasattr(test, "callspec")]
    for name in ("odd", "sample"):
        dataset_cases = [case for case in cases if case.get("dataset") == name]
        queries = [case["query"] for case in dataset_cases if "query" in case]
        if queries:
            request.getfixturevalue(name).prepare(queries)


@pytest.fixture
def run(spark, tmp_path) -> Run:
    return Run.start(spark, str(tmp_path / "workspace"), run_id="20250505T060000")


@pytest.fixture
def session_option(spark):
    """Override the shared session's config for one test, and restore it afterwards."""
    original_conf = {}

    def set_option(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_conf.items():
        spark.conf.set(name, value)
