"""Per-player event-time window aggregations, shared by batch and streaming jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    histogram_numeric,
    isnotnull,
    lit,
    pmod,
    struct,
    timestamp_millis,
    try_divide,
    unix_micros,
    when,
    window,
)

from wicketflow.functions import rates
from wicketflow.functions.times import (
    epoch_micros,
    from_epoch_micros,
    is_after_epoch,
    to_instant,
)
from wicketflow.schemas import BATTING, RATE_TYPE, WINDOW_BOUNDS, Discipline

WATERMARK_COLUMN = "event_clock"

# Observed metric reported on each trigger: a per-task histogram of event counts (y) by window end
# (x). A histogram merges bins only above its bin limit, and no JVM list can exceed this limit, so
# the counts are exact. Only populated bins use memory.
WINDOW_ARRIVALS = "window_arrivals"
_ALL_ENDS = 2**31 - 1


@dataclass(frozen=True)
class Windowing:
    """Configuration for epoch-aligned windows with an inclusive start and an exclusive end.

    Windows are tumbling unless ``slide`` is set, in which case ``length`` should be a multiple of
    it. In streaming, a window closes once an event ``lateness`` past its end has been seen.
    ``overs`` is the number of overs a bowler is assumed to bowl per window.
    """

    length: str = "15 minutes"
    slide: str | None = None
    lateness: str = "15 minutes"
    overs: float = rates.OVERS_PER_WINDOW


QUARTER_HOURS = Windowing()


def with_event_watermark(events: DataFrame, lateness: str) -> DataFrame:
    """Drop events with a null event time and add ``WATERMARK_COLUMN`` with a watermark on it.

    Spark's initial watermark is the epoch, so events from a device whose clock was never set would
    be late from the start. ``WATERMARK_COLUMN`` clamps their timestamps to just after the epoch.
    """
    clamped_time = greatest(to_instant("event_time"), timestamp_millis(lit(1)))
    timestamped = events.where(isnotnull("event_time"))
    return timestamped.withColumn(WATERMARK_COLUMN, clamped_time).withWatermark(
        WATERMARK_COLUMN, lateness
    )


def window_bounds() -> list[Column]:
    """Flatten the ``window`` struct into the ``window_start`` and ``window_end`` table columns."""
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def window_totals(
    events: DataFrame,
    discipline: Discipline,
    windowing: Windowing = QUARTER_HOURS,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Sum a discipline's two metrics by window and player, excluding null event times."""
    keys = [*extra_keys, discipline.name]
    metric_aliases = zip(discipline.event_figures, discipline.window_figures)
    sums = [F.sum(metric).alias(alias) for metric, alias in metric_aliases]
    if events.isStreaming:
        grouped = _assign_streaming_windows(events, windowing).groupBy(
            "window", "earlier_by", *keys
        )
        bounds = [
            from_epoch_micros(unix_micros(f"window.{bound}") - col("earlier_by")).alias(
                column
            )
            for bound, column in zip(("start", "end"), WINDOW_BOUNDS)
        ]
    else:
        grouped = events.groupBy(
            window("event_time", windowing.length, windowing.slide), *keys
        )
        bounds = window_bounds()
    return grouped.agg(*sums).select(*bounds, *keys, *discipline.window_figures)


def _assign_streaming_windows(events: DataFrame, windowing: Windowing) -> DataFrame:
    """Add a ``window`` column based on ``WATERMARK_COLUMN``, so the watermark can close it.

    For a pre-epoch event, ``earlier_by`` is the offset back to its actual window, in microseconds
    and always a multiple of the window length. It is 0 for all other events.
    """
    windowed = with_event_watermark(events, windowing.lateness).withColumn(
        "window", window(WATERMARK_COLUMN, windowing.length, windowing.slide)
    )
    end_histogram = histogram_numeric(unix_micros("window.end"), lit(_ALL_ENDS))
    windowed = windowed.observe(WINDOW_ARRIVALS, end_histogram.alias("per_end"))
    start = unix_micros("window.start")
    event_offset = epoch_micros("event_time") - start
    length = unix_micros("window.end") - start
    window_offset = pmod(event_offset, length) - event_offset
    return windowed.withColumn(
        "earlier_by", when(is_after_epoch("event_time"), 0).otherwise(window_offset)
    )


def exact_rate(discipline: Discipline, overs: float = rates.OVERS_PER_WINDOW) -> Column:
    """Return the strike or economy rate for :func:`window_totals` as a high-precision decimal."""
    if discipline is BATTING:
        return rates.exact_strike_rate("total_runs", "balls_faced")
    return try_divide("total_runs_conceded", lit(overs).cast("decimal(10,4)"))


def with_rate(
    totals: DataFrame, discipline: Discipline, overs: float = rates.OVERS_PER_WINDOW
) -> DataFrame:
    """Add the unrounded strike or economy rate to the output of :func:`window_totals`."""
    if discipline is BATTING:
        return totals.withColumn(
            "strike_rate", rates.strike_rate("total_runs", "balls_faced")
        )
    return totals.withColumn(
        "economy_rate", rates.ratio("total_runs_conceded", lit(overs))
    )


def with_stored_rate(
    totals: DataFrame, discipline: Discipline, overs: float = rates.OVERS_PER_WINDOW
) -> DataFrame:
    """Add the rate, rounded half away from zero to two decimal places, or null on overflow."""
    rate = exact_rate(discipline, overs).try_cast(RATE_TYPE)
    return totals.withColumn(discipline.window_rate, rate)


def regroup_batting_windows(stats: DataFrame, length: str = "30 minutes") -> DataFrame:
    """Roll up stored batting windows into longer windows, assigning each by its start time."""
    rate = rates.mean_rate(F.sum("strike_rate"), count("strike_rate"))
    return (
        stats.groupBy("player_name", window("window_start", length))
        .agg(
            F.sum("total_runs").alias("runs_in_window"),
            rate.alias("window_strike_rate"),
        )
        .select("player_name", *window_bounds(), "runs_in_window", "window_strike_rate")
    )


def latest_versions(
    stats: DataFrame, discipline: Discipline, **extra_aggs: Column
) -> DataFrame:
    """Deduplicate stored windows, keeping the latest row for each key intact.

    Rows are ranked by ``batch_id``, with ties broken by the highest window totals. Adds a
    ``versions`` count and any ``extra_aggs``, both computed over all versions of the key.
    """
    if "batch_id" not in stats.columns:
        stats = stats.withColumn("batch_id", lit(None).cast("long"))
    score_col, tiebreak_col = discipline.window_figures
    latest = F.max(struct("batch_id", tiebreak_col, score_col, discipline.window_rate))
    aggregates = {"newest": latest, "versions": count("*"), **extra_aggs}
    latest_cols = [
        f"newest.{column}"
        for column in (score_col, tiebreak_col, discipline.window_rate, "batch_id")
    ]
    return (
        stats.groupBy(discipline.window_key)
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .select(*discipline.window_key, *latest_cols, "versions", *extra_aggs)
    )
