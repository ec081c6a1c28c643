"""Shared configuration and exactly-once batch writes for streaming jobs."""

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wicketflow.operators.windows import QUARTER_HOURS, Windowing
from wicketflow.runtime import counted_and_cached, use_rocksdb_state_store
from wicketflow.sources.feed import EARLIEST, LATEST, Feed, FileFeed, StartPosition
from wicketflow.storage import FolderStore, Location, Store, files, open_folder

log = logging.getLogger(__name__)

BatchWriter = Callable[[DataFrame, str], None]

_ALL_PARTITIONS = 2**31 - 1
_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class LiveJob:
    """Source, target and checkpoint settings of a streaming job.

    Each query checkpoints in its own subfolder of ``checkpoint``, named after its output table.
    ``start`` applies only if there is no checkpoint yet. ``trigger`` is the interval between
    batches; if None, the job processes all available data and stops.
    """

    source: Feed
    target: Store
    checkpoint: str
    start: str = LATEST
    trigger: str | None = "5 seconds"
    windowing: Windowing = QUARTER_HOURS

    @classmethod
    def catching_up(
        cls, spark: SparkSession, source: Location, target: Location | None = None
    ) -> "LiveJob":
        """Create a job that reads a folder from the start, checkpoints in its target, and stops."""
        store = open_folder(spark, target)
        feed = FileFeed(open_folder(spark, source).root)
        return cls(feed, store, store.path("checkpoints"), start=EARLIEST, trigger=None)

    @property
    def spark(self) -> SparkSession:
        return self.target.spark

    @property
    def folder(self) -> FolderStore:
        """The target as a folder store, for jobs that cannot write to a database."""
        return open_folder(self.spark, self.target)

    def stream(self, table: str) -> "TableStream":
        return TableStream(self, table)

    def finish(self, query: StreamingQuery, table: str) -> DataFrame:
        """Wait for a query to terminate, then read a target table. Raises if the query failed."""
        query.awaitTermination()
        return self.target.read(table)


@dataclass(frozen=True)
class TableStream:
    """The source and sink of the streaming query that maintains ``table``."""

    job: LiveJob
    table: str

    def messages(self, *kinds: str) -> DataFrame:
        """Stream the raw messages of the given kinds, or of all kinds if none is given."""
        return self.job.source.messages(self.job.spark, kinds, self.start)

    def events(self, kind: str) -> DataFrame:
        """Stream one kind of event, with the schema of its archive table."""
        return self.job.source.events(self.job.spark, kind, self.start)

    def upsert(self, updates: DataFrame) -> StreamingQuery:
        """Start a query that upserts each batch's updated rows into the table."""
        return self.for_each_batch(updates, self.job.target.table(self.table).upsert)

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> StreamingQuery:
        """Start appending to ``<table>.parquet`` using Spark's exactly-once file sink."""
        path = self.job.folder.path(f"{self.table}.parquet")
        # Readers of the sink's folder see only the files listed in its metadata log.
        entries = files.child_names(self.job.spark, path)
        if entries and "_spark_metadata" not in entries:
            raise FileExistsError(
                f"A stream would hide the rows that are already in {path}."
            )
        return self._writer(df).format("parquet").partitionBy(*partition_by).start(path)

    def for_each_batch(
        self, df: DataFrame, write: BatchWriter, mode: str = "update"
    ) -> StreamingQuery:
        """Start a query that calls ``write(batch, label)`` with the output of each batch.

        An error in ``write`` stops the query before the batch is committed. After a restart the
        batch is replayed with the same label, which tables use as an idempotency key.
        """
        query_id: Future[str] = Future()
        table = self.job.target.table(self.table)

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # Counting evaluates the whole batch, so its state is saved even if nothing is written.
            with counted_and_cached(batch) as count:
                if count or not table.exists():
                    coalesced = batch.coalesce(count // _ROWS_PER_TASK + 1)
                    write(coalesced, f"{query_id.result()}-{batch_id}")
                    log.info(
                        "Batch %d brought %d rows for %s.", batch_id, count, self.table
                    )

        # Spark cannot reliably cache a batch that carries ordering and partitioning metadata.
        # This coalesce clears both without merging any partitions.
        writer = self._writer(df.coalesce(_ALL_PARTITIONS))
        query = writer.outputMode(mode).foreachBatch(write_batch).start()
        query_id.set_result(query.id)
        return query

    @property
    def checkpoint(self) -> str:
        return f"{self.job.checkpoint}/{self.table}"

    @property
    def start(self) -> StartPosition:
        is_restart = files.exists(self.job.spark, self.checkpoint)
        return StartPosition(self.job.start, f"{self.checkpoint}.start", is_restart)

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        job = self.job
        use_rocksdb_state_store(job.spark)
        writer = df.writeStream.option("checkpointLocation", self.checkpoint)
        if job.trigger is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=job.trigger)


def await_all(
    queries: Iterable[StreamingQuery], every_minute: Callable[[], None] = lambda: None
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active, last_callback_time = list(queries), time.monotonic()
    try:
        while active:
            active = [
                query for query in active if not query.awaitTermination(timeout=1)
            ]
            if time.monotonic() - last_callback_time >= 60:
                every_minute()
                last_callback_time = time.monotonic()
    finally:
        for query in active:
            query.stop()
