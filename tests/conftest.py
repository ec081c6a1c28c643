"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.runs import JobRuns
from tests.tables import add_rows
from wicketflow.runtime import session_builder

_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"
_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_UNLOGGED_EVENTS = (
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the directory containing sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # This fixture runs once per conftest that imports it. Rebuilding the session would point its
    # config at a new event log directory while Spark keeps writing to the original one.
    if active_session := SparkSession.getActiveSession():
        return active_session
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Log every executed query plan and exclude most other events.
        .config("spark.eventLog.enabled", "true")
        .config("spark.eventLog.dir", str(tmp_path_factory.mktemp("events")))
        .config("spark.eventLog.compress", "false")
        .config("spark.eventLog.excludedPatterns", ",".join(_UNLOGGED_EVENTS))
        .config("spark.sql.ui.explainMode", "simple")
        # Results must not depend on the session time zone, so test with an unusual one.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        # The remaining settings only speed up running many small jobs.
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_JIT_OPTIONS)
        .config(
            "spark.sql.streaming.checkpointFileManagerClass", _CHECKPOINT_FILE_MANAGER
        )
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def runs_by_tables(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[dict[str, JobRuns]]:
    """Yield job runs for the realistic league, edge-case and empty datasets.

    Jobs are submitted up front for every selected test that has a ``job`` parameter.
    """
    data_dirs = {
        "league": request.getfixturevalue("data_folder") / "sf0.01",
        "odd": tmp_path_factory.mktemp("odd"),
        "empty": tmp_path_factory.mktemp("empty"),
    }
    for table, rows in generate_edge_case_tables().items():
        add_rows(data_dirs["odd"], table, rows)
        add_rows(data_dirs["empty"], table, [])

    pool = ThreadPoolExecutor(max_workers=6)
    all_runs = {
        name: JobRuns(spark, data_dir, pool) for name, data_dir in data_dirs.items()
    }
    for test in request.session.items:
        parameters = test.callspec.params if hasattr(test, "callspec") else {}
        if {"runs", "job"} <= parameters.keys():
            all_runs[parameters["runs"]].start(parameters["job"])
    yield all_runs
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def early_start(request: pytest.FixtureRequest) -> None:
    """Start the jobs early so they run concurrently with tests that do not depend on them."""
    if "TEST_DATA_DIR" in os.environ and any(
        map(_needs_job_runs, request.session.items)
    ):
        request.getfixturevalue("runs_by_tables")


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=_needs_job_runs)


def _needs_job_runs(test: pytest.Item) -> bool:
    return "runs_by_tables" in test.fixturenames


@pytest.fixture(params=["league", "odd", "empty"])
def runs(request: pytest.FixtureRequest, runs_by_tables: dict[str, JobRuns]) -> JobRuns:
    return runs_by_tables[request.param]


@pytest.fixture
def league(runs_by_tables: dict[str, JobRuns]) -> JobRuns:
    return runs_by_tables["league"]
