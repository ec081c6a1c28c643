"""Count the input rows an action reads, using Spark stage metrics."""

import uuid
from collections.abc import Callable
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the input rows of all Spark jobs started by ``action()``, including streaming jobs."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty(120_000)
    jobs = map(sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForTag(tag))
    row_count = 0
    for stage_id in {
        stage_id for job in jobs if job.isDefined() for stage_id in job.get().stageIds()
    }:
        # In a busy session, skipped stages are quickly evicted from the status store.
        with suppress(Py4JJavaError):
            row_count += sc.statusStore().lastStageAttempt(stage_id).inputRecords()
    return row_count
