import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from math import inf
from pathlib import Path

import pytest

from ledgerloom.session import build_session
from ledgerloom.sources.filesystem import Location
from tests import awkward
from tests.support import Tables

MAX_CONCURRENT_CASES = 4

_started_cases = {}


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run all selected cases of a ``concurrent`` test in a thread pool and report each separately.

    All cases are submitted when pytest reaches the first, since a single small Spark job leaves
    most cores idle. These tests may use only session-scoped fixtures.
    """
    if not pyfuncitem.get_closest_marker("concurrent"):
        return None
    if pyfuncitem not in _started_cases:
        test_func = pyfuncitem.function
        shared_args = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_func).parameters
        }
        with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
            for case in pyfuncitem.session.items:
                if case.function is test_func:
                    _started_cases[case] = pool.submit(
                        test_func, **shared_args | case.callspec.params
                    )
    _started_cases.pop(pyfuncitem).result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a time zone far from UTC to catch time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.buffer.pageSize": "4m",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    return Tables(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_root):
    return Tables(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return Tables.write(tmp_path_factory.mktemp("odd"), **awkward.generate_tables())


@pytest.fixture(params=["sample", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def dying_machine():
    """Provide a context manager that simulates a crash right after N commits under a folder."""
    original_commit = Location.create_text
    countdowns = {}

    def commit_or_fail(location, text):
        path = location.qualified()
        remaining = next(
            (
                next(counter)
                for folder, counter in list(countdowns.items())
                if f"{folder}/" in path
            ),
            inf,
        )
        if remaining >= 1:
            original_commit(location, text)
        if remaining <= 1:
            raise OSError("The machine is gone.")

    @contextmanager
    def simulate_crash(folder, after_commits):
        countdowns[folder] = count(after_commits, -1)
        try:
            yield
        finally:
            del countdowns[folder]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "create_text", commit_or_fail)
        yield simulate_crash
