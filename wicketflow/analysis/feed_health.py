"""Feed and streaming health metrics: throughput, latency, late events and schema drift."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    percentile_approx,
    some,
    struct,
    to_date,
    when,
)

from wicketflow.functions.rates import ratio, total
from wicketflow.functions.times import micros_between, truncate_to_month
from wicketflow.operators.joins import union_all
from wicketflow.operators.messages import explode_json_fields
from wicketflow.operators.ordered import max_preceding, with_running_aggregates
from wicketflow.operators.windows import QUARTER_HOURS
from wicketflow.schemas import BATTING, DISCIPLINES, Discipline
from wicketflow.sources.feed import read_messages
from wicketflow.storage import Location, read_table

LATENESS_LIMIT = timedelta(minutes=15)

_SECONDS_PER_HOUR = 3600


def feed_schema_drift(spark: SparkSession, source: Location) -> DataFrame:
    """Count messages per topic, top-level field and JSON type, with first and last arrival times.

    Parsing silently turns a renamed or retyped field into null; this report surfaces it as a new
    row.
    """
    fields_df = explode_json_fields(read_messages(spark, source))
    return fields_df.groupBy("topic", "field_name", "json_type").agg(
        count("*").alias("messages"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def feed_throughput(spark: SparkSession, source: Location) -> DataFrame:
    """Measure streaming input load as messages and bytes per topic and arrival hour.

    The peak is the one-second window with the most messages. Ties go to the earliest window.
    """
    per_second_df = (
        read_table(spark, source, "feed_messages")
        .groupBy("topic", F.window("received_at", "1 second")["start"].alias("second"))
        .agg(
            count("*").alias("messages"), total(octet_length("payload")).alias("bytes")
        )
    )
    hour_start = F.window("second", "1 hour")["start"].alias("hour_start")
    return per_second_df.groupBy("topic", hour_start).agg(
        F.sum("messages").alias("messages"),
        F.sum("bytes").alias("payload_bytes"),
        (F.sum("messages") / _SECONDS_PER_HOUR).alias("mean_per_second"),
        F.max("messages").alias("peak_per_second"),
        min_by("second", struct(-col("messages"), "second")).alias("peak_at"),
    )


def approx_feed_latency(spark: SparkSession, source: Location) -> DataFrame:
    """Compute mean, p50, p95 and maximum event latency per discipline and month.

    The percentiles are approximate, with a relative rank error of at most 1/10,000.
    """
    latencies_df = union_all(
        read_table(spark, source, discipline.events)
        .where(isnotnull("event_time"))
        .select(
            lit(discipline.label).alias("discipline"),
            truncate_to_month("received_at").alias("month_start"),
            (micros_between("event_time", "received_at") / 1000).alias("ms"),
        )
        for discipline in DISCIPLINES
    )
    quantiles = percentile_approx("ms", [0.5, 0.95], accuracy=10_000)
    return latencies_df.groupBy("discipline", "month_start").agg(
        count("*").alias("event_count"),
        avg("ms").alias("mean_ms"),
        quantiles[0].alias("p50_ms"),
        quantiles[1].alias("p95_ms"),
        F.max("ms").alias("max_ms"),
    )


def late_event_audit(
    spark: SparkSession, source: Location, lateness: timedelta = LATENESS_LIMIT
) -> DataFrame:
    """Count the batting events and runs that a streaming job would drop as late, per day.

    Assumes the worst case, where the watermark advances after every event.
    """
    events_df = read_table(spark, source, BATTING.events)
    with_max_time_df = with_running_aggregates(
        events_df, [], ["received_at", "event_id"], mark=max_preceding("event_time")
    )
    # F.window drops null timestamps, so fall back to the arrival time to count those events too.
    window = F.window(coalesce("event_time", "received_at"), QUARTER_HOURS.length)
    is_out_of_order = col("event_time") < col("mark")
    is_late = is_out_of_order & (col("window.end") <= col("mark") - lit(lateness))
    return (
        with_max_time_df.withColumn("window", window)
        .groupBy(to_date("received_at").alias("received_day"))
        .agg(
            count("*").alias("event_count"),
            count_if(isnull("event_time")).alias("untimed"),
            count_if(is_out_of_order).alias("out_of_order"),
            count_if(is_late).alias("late"),
            total(when(is_late, col("runs"))).alias("late_runs"),
        )
    )


def _reconcile_windows(
    events_df: DataFrame, discipline: Discipline, lateness: timedelta
) -> DataFrame:
    """Flag, per window and player, whether a streaming result exists and matches the batch result.

    Both results are aggregated in a single pass.
    """
    is_on_time = col("received_at") < col("window.end") + lit(lateness)
    score_agrees, effort_agrees = (
        F.sum(metric).eqNullSafe(F.sum(when(is_on_time, col(metric))))
        for metric in discipline.event_figures
    )
    return (
        events_df.withColumn("window", F.window("event_time", QUARTER_HOURS.length))
        .groupBy("window", discipline.name)
        .agg(
            some(is_on_time).alias("is_live"),
            (score_agrees & effort_agrees).alias("agrees"),
        )
        .select(
            lit(discipline.label).alias("discipline"), "window", "is_live", "agrees"
        )
    )


def stream_batch_reconcile(
    spark: SparkSession, source: Location, lateness: timedelta = LATENESS_LIMIT
) -> DataFrame:
    """Reconcile streaming and batch windows per month to measure the impact of late events.

    Assumes streaming sees only events that arrive before their window's end plus ``lateness``.
    ``completeness`` is the fraction of batch windows present in the streaming output, and
    ``accuracy`` is the fraction of those whose sums match the batch result.
    """
    windows_df = union_all(
        _reconcile_windows(
            read_table(spark, source, discipline.events), discipline, lateness
        )
        for discipline in DISCIPLINES
    )
    monthly_df = windows_df.groupBy(
        "discipline", truncate_to_month("window.start").alias("month_start")
    ).agg(
        count("*").alias("batch_windows"),
        count_if("is_live").alias("live_windows"),
        count_if(col("is_live") & col("agrees")).alias("equal_windows"),
    )
    return monthly_df.withColumns(
        {
            "completeness": ratio("live_windows", "batch_windows"),
            "accuracy": ratio("equal_windows", "live_windows"),
        }
    )
