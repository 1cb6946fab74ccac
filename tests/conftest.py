import inspect
import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from fleetledger.session import build_session
from fleetledger.storage.tables import BatchLog
from tests.awkward import generate_edge_case_tables
from tests.building import write_sources

_SPARK_CONF = {
    "spark.driver.host": "127.0.0.1",
    "spark.driver.bindAddress": "127.0.0.1",
    "spark.driver.memory": "6g",
    # The tests run thousands of tiny stages, for which full JIT optimization costs more than it saves.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", _SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def executors_without_the_library():
    """Fail if pickled task code needs to import the library. Local workers can import it; cluster executors cannot."""
    original_reducer = cloudpickle.CloudPickler.reducer_override

    def require_pickle_by_value(pickler, value):
        reduced = original_reducer(pickler, value)
        if reduced is NotImplemented and (
            inspect.isclass(value) or inspect.isfunction(value)
        ):
            assert not value.__module__.startswith(
                "fleetledger"
            ), f"executors would need {value.__module__}"
        return reduced

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            cloudpickle.CloudPickler, "reducer_override", require_pickle_by_value
        )
        yield


@pytest.fixture(scope="session")
def session_with(spark) -> Callable[[dict], SparkSession]:
    """Return a factory that creates a separate session with the given config overrides."""

    def create_session(overrides: dict) -> SparkSession:
        session = spark.newSession()
        for name, value in overrides.items():
            session.conf.set(name, value)
        return session

    return create_session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample tables in the sizes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def stops():
    """Inject two failures per registered output folder: just before the second batch write and just after the third."""
    original_append = BatchLog.append
    pending_failures = set()

    def fail_if_scheduled(log: BatchLog, current_point: tuple) -> None:
        for folder, failure_point in list(pending_failures):
            if failure_point == current_point and log.path.startswith(folder):
                pending_failures.discard((folder, failure_point))
                raise InterruptedError("planned stop")

    def append_with_failures(log, batch_id, df):
        fail_if_scheduled(log, (batch_id, "before"))
        result = original_append(log, batch_id, df)
        fail_if_scheduled(log, (batch_id, "after"))
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchLog, "append", append_with_failures)
        yield lambda folder: pending_failures.update(
            {(folder, (1, "before")), (folder, (2, "after"))}
        )
