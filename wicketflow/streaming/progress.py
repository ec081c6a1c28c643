"""Per-trigger progress metrics for streaming jobs, used for capacity planning and alerting."""

import json
import logging
import threading
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    nullifzero,
)
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener, listener

from wicketflow.functions.rates import ratio
from wicketflow.functions.times import from_instant, micros_between
from wicketflow.operators.windows import WINDOW_ARRIVALS
from wicketflow.storage import FolderStore, FolderTable
from wicketflow.streaming.backlog import BEFORE_CUTOFF
from wicketflow.streaming.job import LiveJob, await_all

log = logging.getLogger(__name__)

PROGRESS_TABLE = "stream_progress"

_PROGRESS_FIELDS = """
    job string, runId string, batchId bigint, timestamp timestamp_ltz, numInputRows bigint,
    inputRowsPerSecond double, processedRowsPerSecond double, durationMs map<string, bigint>,
    eventTime struct<watermark: timestamp_ltz>, lateRows bigint,
    stateOperators array<struct<numRowsTotal: bigint, memoryUsedBytes: bigint>>
"""
_EPOCH = datetime.fromtimestamp(0, UTC)


def supervise(
    job: LiveJob,
    queries: Mapping[str, StreamingQuery] | Iterable[tuple[str, StreamingQuery]],
) -> None:
    """Wait for a job's named queries to terminate while recording their progress.

    Metrics are written to the ``stream_progress`` table in the job's checkpoint folder. Pass a
    generator that starts the queries to capture every trigger, however long startup takes.
    """
    progress_listener = ProgressListener(
        FolderStore(job.spark, job.checkpoint).table(PROGRESS_TABLE)
    )
    job.spark.streams.addListener(progress_listener)
    try:
        progress_listener.follow(dict(queries))
        await_all(
            progress_listener.queries.values(), every_minute=progress_listener.record
        )
    finally:
        progress_listener.hear_out()
        job.spark.streams.removeListener(progress_listener)
        progress_listener.record()


def trigger_history(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return all trigger metrics recorded by :func:`supervise` in a checkpoint folder.

    Spark reports no input rate for the first trigger of a run, which is the only non-empty trigger
    of a scheduled job. In that case, the rate is computed over the time elapsed since the previous
    run's last trigger.
    """
    triggers_df = FolderStore(spark, checkpoint).table(PROGRESS_TABLE).read()
    previous_df = triggers_df.groupBy(
        "job", (col("batch_id") + 1).alias("batch_id")
    ).agg(F.max("started_at").alias("previous_at"))
    fallback_rate = ratio(
        "input_rows", micros_between("previous_at", "started_at"), per=1e6
    )
    input_rate = coalesce(nullifzero("input_rows_per_second"), fallback_rate)
    joined_df = triggers_df.join(previous_df, ["job", "batch_id"], "left")
    return joined_df.withColumn("input_rows_per_second", input_rate).select(
        triggers_df.columns
    )


class ProgressListener(StreamingQueryListener):
    """Buffers per-trigger progress reports and appends those of tracked queries to a table."""

    def __init__(self, table: FolderTable):
        self.table = table
        self.queries: Mapping[str, StreamingQuery] = {}
        self._heard: dict[str, dict[int, dict]] = defaultdict(dict)
        self._last_recorded: dict[str, dict] = {}
        self._running: list[StreamingQuery] = []
        self._ended: set[str] = set()
        self._lock = threading.Condition()

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        """Ignore start events, since progress reports already identify their query."""

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        self._hear(event.progress)

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        with self._lock:
            self._ended.add(str(event.runId))
            self._lock.notify_all()

    def follow(self, queries: Mapping[str, StreamingQuery]) -> None:
        self.queries = queries
        self._running = [query for query in queries.values() if query.isActive]
        self._ask()

    def hear_out(self) -> None:
        """Wait for pending progress reports from terminated queries."""
        stopped_run_ids = {
            str(query.runId) for query in self._running if not query.isActive
        }
        with self._lock:
            if not self._lock.wait_for(
                lambda: stopped_run_ids <= self._ended, timeout=60
            ):
                log.warning("Spark has not delivered all progress reports.")

    def record(self) -> None:
        """Append metrics for the triggers completed since the last call."""
        self._ask()
        with self._lock:
            reports_by_run, self._heard = self._heard, defaultdict(dict)
        reports = []
        for query_name, query in self.queries.items():
            for batch_id, report in sorted(reports_by_run[str(query.runId)].items()):
                if batch_id > self._last_recorded.get(query_name, {}).get(
                    "batchId", -1
                ):
                    if late_count := self._late_rows(query_name, report):
                        log.warning(
                            "Batch %d of %s dropped %d late rows.",
                            batch_id,
                            query_name,
                            late_count,
                        )
                    reports.append(
                        report
                        | {
                            "job": query_name,
                            "lateRows": late_count,
                            "observedMetrics": None,
                        }
                    )
                    self._last_recorded[query_name] = report
        if reports or not self.table.exists():
            self.table.append(_progress_rows(self.table.spark, reports))

    def _ask(self) -> None:
        for query in self.queries.values():
            for progress in query.recentProgress:
                self._hear(progress)

    def _hear(self, progress: listener.StreamingQueryProgress) -> None:
        # Skip reports from idle queries, which carry the ID of a batch that has not run yet.
        if "addBatch" in progress.durationMs:
            report = json.loads(progress.json)
            with self._lock:
                self._heard[report["runId"]][report["batchId"]] = report

    def _late_rows(self, query_name: str, report: dict) -> int:
        """Count the late events dropped by a trigger, once per closed window they belong to.

        Spark counts dropped rows after partial aggregation, so windowed jobs report their own
        counts. Spark determines lateness using the previous trigger's watermark. Events before the
        backlog cutoff never reach the state store and count as late in every trigger but the first.
        """
        dropped_count = sum(
            op["numRowsDroppedByWatermark"] for op in report["stateOperators"]
        )
        observed_metrics = report.get("observedMetrics", {})
        if report["batchId"] > 0:
            dropped_count += sum(
                metrics.get(BEFORE_CUTOFF, 0) for metrics in observed_metrics.values()
            )
        arrivals = observed_metrics.get(WINDOW_ARRIVALS)
        if not dropped_count or not arrivals:
            return dropped_count
        watermark_us = (
            self._watermark_before(query_name, report) - _EPOCH
        ) // timedelta(microseconds=1)
        return sum(
            int(bucket["y"])
            for bucket in arrivals["per_end"]
            if bucket["x"] <= watermark_us
        )

    def _watermark_before(self, query_name: str, report: dict) -> datetime:
        if query_name not in self._last_recorded and self.table.exists():
            is_previous = (col("job") == query_name) & (
                col("batch_id") == report["batchId"] - 1
            )
            if previous_row := self.table.read().where(is_previous).first():
                return previous_row.watermark.replace(tzinfo=UTC)
        return datetime.fromisoformat(
            self._last_recorded.get(query_name, report)["eventTime"]["watermark"]
        )


def _progress_rows(spark: SparkSession, reports: list[dict]) -> DataFrame:
    """Flatten Spark progress reports into a DataFrame with one row per trigger."""

    def sum_state_metric(metric: str) -> Column:
        return aggregate(
            f"stateOperators.{metric}", lit(0).cast("long"), lambda acc, x: acc + x
        )

    parsed_reports = from_json(
        lit(json.dumps(reports)), f"array<struct<{_PROGRESS_FIELDS}>>"
    )
    return (
        spark.range(1, numPartitions=1)
        .select(inline(parsed_reports))
        .select(
            "job",
            col("runId").alias("run_id"),
            col("batchId").alias("batch_id"),
            from_instant("timestamp").alias("started_at"),
            col("numInputRows").alias("input_rows"),
            col("inputRowsPerSecond").alias("input_rows_per_second"),
            col("processedRowsPerSecond").alias("processed_rows_per_second"),
            col("durationMs.triggerExecution").alias("duration_ms"),
            sum_state_metric("numRowsTotal").alias("state_rows"),
            sum_state_metric("memoryUsedBytes").alias("state_bytes"),
            col("lateRows").alias("late_rows"),
            from_instant("eventTime.watermark").alias("watermark"),
        )
    )
