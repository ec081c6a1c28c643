"""Test jobs against their SQL specifications and check query plans for unscalable operators."""

from operator import attrgetter
from pathlib import Path

import pytest

from tests.comparison import assert_meets_specification
from wicketflow.catalogue import JOBS
from wicketflow.specifications import specification

_NAME = attrgetter("__name__")
_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("job", list(filter(specification, JOBS.values())), ids=_NAME)
def test_job_output_matches_sql_specification(runs, job):
    outcome = runs.outcome(job)
    assert_meets_specification(outcome.columns, outcome.rows, job, runs.folder)


@pytest.mark.parametrize("job", list(JOBS.values()), ids=_NAME)
def test_job_plan_has_no_cross_joins_or_row_wise_python_udfs(runs, job):
    plan = runs.outcome(job).plan
    for operator in _UNSCALABLE_OPERATORS:
        assert operator not in plan


def test_intermediate_plans_have_no_unscalable_operators(spark, league):
    for job in JOBS.values():
        league.outcome(job)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)

    plan_count = 0
    for log_path in Path(spark.conf.get("spark.eventLog.dir")).rglob("events_*"):
        with log_path.open(errors="replace") as events:
            for event in filter(lambda line: "SQLExecutionStart" in line[:100], events):
                plan_count += 1
                assert not any(
                    operator in event for operator in _UNSCALABLE_OPERATORS
                ), event[:5000]
    assert plan_count > 2 * len(JOBS)
