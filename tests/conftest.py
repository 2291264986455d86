"""Shared fixtures for the SparkSession and the landing table datasets."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import SMALL_TASK_CONF, write_tables
from tidemill.session import build_session, session_settings
from tidemill.storage.filesystem import Folder


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.buffer.pageSize": "1m",
            # A large, fractional-hour UTC offset with DST exposes any time zone dependence.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(make_edge_case_tables(), [])
    )


@pytest.fixture
def tiny_tasks(spark):
    with session_settings(spark, SMALL_TASK_CONF):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Provide the sample tables, then the edge-case tables with frequent keys treated as hot."""
    if request.param == "odd":
        request.getfixturevalue("tiny_tasks")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stop_before_record():
    """Return a context manager that injects a failure and asserts that it is raised.

    The failure occurs after the data write, just before a record with a matching path is written.
    """
    original_write_record = Folder.write_record

    @contextmanager
    def inject_failure(path_part: str = ""):
        def write_or_fail(folder: Folder, name: str, record: dict) -> None:
            if path_part in f"{folder.path}/{name}":
                raise RuntimeError("stopped on purpose")
            original_write_record(folder, name, record)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Folder, "write_record", write_or_fail)
            with pytest.raises(Exception, match="stopped on purpose"):
                yield

    return inject_failure
