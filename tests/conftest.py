import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.helpers import TABLE_SCHEMAS, write_table
from tillbook import Warehouse, build_session
from tillbook.sinks.journal import Journal


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # The next three settings reduce the fixed overhead of small jobs.
            "spark.buffer.pageSize": "1m",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.artifact.isolation.enabled": "false",
            # Local times must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


class _DataFolders(dict):
    """Resolve missing keys to sample datasets, so only tests that use them need TEST_DATA_DIR."""

    def __missing__(self, size: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            raise LookupError(f"set TEST_DATA_DIR to the folder that holds {size}")
        return str(Path(os.environ["TEST_DATA_DIR"], size))


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Map dataset names to input directories for the sample, edge-case and empty tables."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir, seed=1)
    for name in TABLE_SCHEMAS:
        write_table(empty_dir, name, [])
    return _DataFolders(awkward=str(edge_case_dir), empty=str(empty_dir))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse", now=datetime(2024, 3, 4, 4))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def failing_write():
    """Yield a function that makes the nth subsequent write to a table fail just before commit."""
    original_add = Journal.add
    writes_until_failure = Counter()

    def add_or_fail(journal, record, *, after):
        writes_until_failure[journal.path] -= 1
        if writes_until_failure[journal.path] == 0:
            raise OSError("stopped by the test")
        return original_add(journal, record, after=after)

    def inject_failure(warehouse: Warehouse, table: str, nth: int = 1) -> None:
        writes_until_failure[f"{warehouse.root}/{table}/versions"] = nth

    with patch.object(Journal, "add", add_or_fail):
        yield inject_failure


@pytest.fixture(scope="module")
def background():
    with ThreadPoolExecutor(6) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def overlapped(request, background):
    """Provide a function that returns ``job(**params)`` for the current parametrized test case.

    Small Spark jobs leave most cores idle, so the first case submits the jobs for all cases to run
    concurrently. Jobs therefore must not use function-scoped fixtures.
    """
    pool, futures = background

    def get_result(job):
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                futures[case] = pool.submit(job, **case.callspec.params)
        return futures[request.node].result()

    return get_result
