"""Stateless processing of the files that already exist when a job first starts.

Those files form a single batch with no watermark yet. A stateful operator would store all of its
events, only to evict nearly all of them right afterwards. The *cutoff* is the watermark after this
batch. Events before it are *finalized*: any further duplicate or join match would be late data.
They are processed once by a stateless query, and only the remaining events enter the state store.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, extract, isnotnull, lit, make_interval

from wicketflow.functions.times import epoch_micros, from_epoch_micros
from wicketflow.operators.joins import union_all
from wicketflow.sources.feed import EARLIEST, FILE_PATH, MAX_NAMED_FILES, FileFeed
from wicketflow.storage import FolderTable, files
from wicketflow.streaming.job import BatchWriter, TableStream

# Name of the observed metric that counts each trigger's events before the cutoff.
BEFORE_CUTOFF = "before_horizon"


class BacklogCutoff(NamedTuple):
    """A cutoff in epoch microseconds, and the files known to contain only finalized events."""

    micros: int
    settled_files: Sequence[str] = ()


def process_backlog(
    stream: TableStream,
    inputs: Sequence[DataFrame],
    transform: Callable[..., DataFrame],
    write: BatchWriter,
) -> BacklogCutoff | None:
    """Write ``transform(*inputs)`` for the finalized events if not yet written, blocking until done.

    Returns the cutoff, or None if no event was finalized. The cutoff and the file list are stored
    in the stream's checkpoint, so a retry after a failed start reuses both.
    """
    job = stream.job
    backlog_dir = f"{stream.checkpoint}/backlog"
    cutoff_table = FolderTable(job.spark, f"{backlog_dir}/horizon")
    ranges_table = FolderTable(job.spark, f"{backlog_dir}/file_spans")

    def write_finalized(*batches: DataFrame, label: str) -> None:
        ranges_table.replace(_file_time_ranges(batches), label)
        if cutoff := _compute_cutoff(
            ranges_table.read(), len(inputs), job.windowing.lateness
        ):
            if not cutoff_table.exists():
                cutoff_table.replace(
                    job.spark.range(cutoff, cutoff + 1, numPartitions=1)
                )
            is_finalized = _is_before(cutoff_table.read().first()[0])
            write(
                transform(
                    *(batch.where(is_finalized).drop("file") for batch in batches)
                ),
                label,
            )

    has_backlog = isinstance(job.source, FileFeed) and job.start == EARLIEST
    has_offsets = files.exists(job.spark, f"{stream.checkpoint}/offsets")
    if not has_offsets and (has_backlog or files.exists(job.spark, backlog_dir)):
        _run_on_first_batches(
            [df.withColumn("file", col(FILE_PATH)) for df in inputs],
            backlog_dir,
            write_finalized,
        )
    if not cutoff_table.exists():
        return None
    micros = cutoff_table.read().first()[0]
    # The backlog files appear only in the job's first batch.
    if has_offsets or not ranges_table.exists():
        return BacklogCutoff(micros)
    finalized_files = (
        ranges_table.read().where(epoch_micros("newest") < micros).take(MAX_NAMED_FILES)
    )
    return BacklogCutoff(micros, [row.file for row in finalized_files])


def events_from_cutoff(
    stream: TableStream, kind: str, cutoff: BacklogCutoff | None
) -> DataFrame:
    """Return the events at or after the cutoff. Earlier ones are already processed or late."""
    events = stream.events(kind)
    if cutoff is None:
        return events
    events = events.where(~col(FILE_PATH).isin(list(cutoff.settled_files)))
    is_before = _is_before(cutoff.micros)
    return events.observe(kind, count_if(is_before).alias(BEFORE_CUTOFF)).where(
        ~is_before
    )


def _run_on_first_batches(
    inputs: Sequence[DataFrame], checkpoint: str, callback: Callable[..., None]
) -> None:
    """Call ``callback(*batches, label=...)`` with each input's first batch, blocking until done.

    Filters are not pushed down to a micro-batch's scans, so a batch of the unioned inputs would be
    scanned in full on every use of one input. Instead, each input runs as its own query, nested in
    the previous input's batch, so that none is committed unless ``callback`` succeeds.
    """
    current, *remaining = inputs
    query_id: Future[str] = Future()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            return
        if remaining:
            _run_on_first_batches(
                remaining, f"{checkpoint}/next_side", partial(callback, batch)
            )
        else:
            callback(batch, label=f"{query_id.result()}-{batch_id}")

    writer = current.writeStream.trigger(availableNow=True).foreachBatch(process_batch)
    query = writer.start(checkpointLocation=checkpoint)
    query_id.set_result(query.id)
    query.awaitTermination()


def _is_before(cutoff_micros: int) -> Column:
    return col("event_time") < from_epoch_micros(lit(cutoff_micros))


def _file_time_ranges(batches: Sequence[DataFrame]) -> DataFrame:
    """Return the ``oldest`` and ``newest`` event time per input (``side``) and ``file``."""
    return (
        union_all(batch.withColumn("side", lit(i)) for i, batch in enumerate(batches))
        .where(isnotnull("event_time"))
        .groupBy("side", "file")
        .agg(F.min("event_time").alias("oldest"), F.max("event_time").alias("newest"))
    )


def _compute_cutoff(
    file_ranges: DataFrame, num_inputs: int, lateness: str
) -> int | None:
    """Return the slowest input's watermark after the backlog, or None if no event precedes it."""
    # Watermarks have millisecond precision and treat a month as 31 days.
    delay = lit(lateness).cast("interval")
    months = extract(lit("year"), delay) * 12 + extract(lit("month"), delay)
    delay += make_interval(months=-months, days=months * 31)
    input_ranges = (
        file_ranges.groupBy("side")
        .agg(F.min("oldest").alias("oldest"), (F.max("newest") - delay).alias("closed"))
        .select(epoch_micros("oldest"), epoch_micros("closed"))
        .collect()
    )
    if len(input_ranges) < num_inputs:
        return None
    min_event_time, watermark = map(min, zip(*input_ranges))
    cutoff = watermark // 1000 * 1000
    return cutoff if cutoff > max(min_event_time, 0) else None
