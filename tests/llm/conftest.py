"""Shared fixtures for the corpus operator tests."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from wicketflow.llm import checkpoints
from wicketflow.runtime import materialize


@pytest.fixture(scope="package")
def session(spark: SparkSession) -> SparkSession:
    """Create a session with few shuffle partitions, since the operators run many small jobs."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "3")
    return new_session


@pytest.fixture(scope="package")
def tables(data_folder: Path) -> Path:
    return data_folder / "sf0.01"


@pytest.fixture
def without_python_tasks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail the test if any operator step runs Python on the executors."""

    def check_and_materialize(df: DataFrame) -> DataFrame:
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search("EvalPython|InArrow|InPandas|ExistingRDD", plan)
        return materialize(df)

    monkeypatch.setattr(checkpoints, "materialize", check_and_materialize)
