import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from screenforge.session import build_session
from tests.awkward_data import write_edge_case_tables
from tests.support import write_tables
from tests.worked_example import WORKED_EXAMPLE


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests run thousands of tiny stages, too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def screens_dir() -> str:
    """Return the path to the shared test tables, which cover a few hundred samples and drugs."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), **WORKED_EXAMPLE)


@pytest.fixture
def data_dir(request, tables) -> str:
    return request.getfixturevalue(tables)


@pytest.fixture
def result(started_queries, query, tables) -> pa.Table:
    """Return the result of the query that the test selects with ``@parametrize_queries``."""
    return started_queries[query, tables].result()


@pytest.fixture(scope="module")
def started_queries(request, spark):
    """Run a module's selected queries concurrently, since one query on small tables leaves most cores idle."""
    tests = [test for test in request.session.items if test.module is request.module]
    cases = [test.callspec.params for test in tests if "result" in test.fixturenames]

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (query, tables): pool.submit(run_query, query, request.getfixturevalue(tables))
        for query, tables in dict.fromkeys(
            (case["query"], case["tables"]) for case in cases
        )
    }
    pool.shutdown(cancel_futures=True)
