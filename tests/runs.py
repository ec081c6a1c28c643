"""Run jobs concurrently against a shared set of input tables."""

from collections.abc import Callable
from concurrent.futures import Executor, Future
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Row, SparkSession


class JobResult(NamedTuple):
    columns: list[tuple[str, str]]
    rows: list[Row]
    plan: str


class JobRuns:
    """Run each job once on the tables in ``folder`` and cache its result."""

    def __init__(self, spark: SparkSession, folder: Path, pool: Executor):
        self.folder = folder
        self._spark = spark
        self._pool = pool
        self._outcomes: dict[Callable, Future[JobResult]] = {}

    def start(self, job: Callable) -> Future[JobResult]:
        if job not in self._outcomes:
            self._outcomes[job] = self._pool.submit(self._run, job)
        return self._outcomes[job]

    def outcome(self, job: Callable) -> JobResult:
        return self.start(job).result()

    def rows(self, job: Callable) -> list[Row]:
        return self.outcome(job).rows

    def _run(self, job: Callable) -> JobResult:
        result_df = job(self._spark, str(self.folder))
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        return JobResult(result_df.dtypes, result_df.collect(), plan)
