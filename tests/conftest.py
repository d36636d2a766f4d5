import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.builders import write_tables
from tieout.session import build_session, session_settings


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--datasets",
        default="awkward",
        help="what to run every job on: awkward, awkward-<seed>, empty, or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("datasets").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    repo_root = str(Path(__file__).parent.parent)
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # On tables this small, the JVM's optimizing compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(session_settings(spark, overrides))


@pytest.fixture
def as_if_large(
    settings: Callable[[dict[str, str]], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Force the large-table code paths: many partitions, sliced windows, skew joins and saturated Bloom filters."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr("tieout.sources.tables.BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr("tieout.operators.joins.BUSY_KEY_SAMPLE", 1.0)
    monkeypatch.setattr("tieout.operators.joins.BUSY_KEY_ROWS", 3)
    monkeypatch.setattr("tieout.operators.joins.BLOOM_WORDS", 2)
    monkeypatch.setattr(
        "tieout.operators.running._overloads_a_task", lambda df, group: True
    )


@pytest.fixture
def awkward_as_if_large(request: pytest.FixtureRequest, data_dir: str) -> None:
    """Force the large-table code paths for the ``awkward`` datasets. The sample tables cover the small-table paths."""
    if Path(data_dir).name.startswith("awkward"):
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    dataset, _, seed = request.param.partition("-")
    if dataset == "awkward":
        return write_tables(
            tmp_path_factory.mktemp(dataset), **awkward.tables(int(seed or 0))
        )
    if dataset == "empty":
        return write_tables(tmp_path_factory.mktemp(dataset))
    return str(request.getfixturevalue("sample_root") / request.param)
