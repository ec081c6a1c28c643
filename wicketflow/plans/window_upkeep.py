"""Window table maintenance: backfills, compaction and constraint checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wicketflow.functions.rates import total
from wicketflow.operators.constraints import key_violations
from wicketflow.operators.joins import null_safe_join, union_all, skew_safe_anti_join
from wicketflow.operators.messages import decode
from wicketflow.operators.windows import (
    latest_versions,
    window_totals,
    with_rate,
    with_stored_rate,
)
from wicketflow.runtime import materialize
from wicketflow.schemas import BATTING, BOWLING, DISCIPLINES, Discipline
from wicketflow.sources.feed import read_messages
from wicketflow.storage import Location, open_folder, open_store, read_table
from wicketflow.storage.windows import WindowWriter


def backfill_windows(
    spark: SparkSession,
    source: Location,
    target: Location | None,
    discipline: Discipline,
) -> DataFrame:
    """Recompute windows from the event archive and upsert them into the target window table.

    If the table does not exist, it is first copied from the source, with the sum columns widened
    to fit any recomputed window. The upsert is a single atomic write, so an interrupted run leaves
    no partial update. Rows that overflow a table with narrower types go to its rejects table.
    """
    store = open_folder(spark, target)
    table = store.table(discipline.stats)
    if not table.exists():
        widened_cols = {
            metric: col(metric).cast("long") for metric in discipline.window_figures
        }
        table.replace(
            read_table(spark, source, discipline.stats).withColumns(widened_cols)
        )
    stored = table.read()
    join_keys = discipline.window_key

    totals = window_totals(read_table(spark, source, discipline.events), discipline)
    stored_keys = (
        stored.select(join_keys).distinct().withColumn("origin", lit("updated"))
    )
    joined = null_safe_join(
        with_stored_rate(totals, discipline), stored_keys, join_keys, "left"
    )
    recomputed = materialize(joined.fillna({"origin": "inserted"}))
    WindowWriter(store, discipline).upsert(recomputed.drop("origin"))

    unchanged = skew_safe_anti_join(stored, recomputed, join_keys).drop("batch_id")
    return unchanged.withColumn("origin", lit("kept")).unionByName(recomputed)


def batting_windows_backfill(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Recompute the batting windows from the archive and overwrite stale stored versions.

    Returns the merged table, with ``origin`` set to ``kept``, ``updated`` or ``inserted``.
    """
    return backfill_windows(spark, source, target, BATTING)


def bowling_windows_backfill(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Recompute the bowling windows from the archive and overwrite stale stored versions.

    Returns the merged table, with ``origin`` set to ``kept``, ``updated`` or ``inserted``.
    """
    return backfill_windows(spark, source, target, BOWLING)


def compact_windows(
    spark: SparkSession,
    source: Location,
    target: Location | None,
    discipline: Discipline,
) -> DataFrame:
    """Write one row per key and return the deduplicated source rows with their ``versions`` count.

    Windows that other jobs have written to the target are preserved and take precedence.
    """
    latest = materialize(
        latest_versions(read_table(spark, source, discipline.stats), discipline)
    )
    table = open_store(spark, target).table(discipline.stats)
    compacted = latest.drop("versions")
    if table.exists():
        stored = table.read()
        if table.path != open_store(spark, source).table(discipline.stats).path:
            target_latest = latest_versions(stored, discipline)
            join_keys = discipline.window_key
            compacted = union_all(
                [
                    target_latest,
                    null_safe_join(
                        latest, target_latest.select(join_keys), join_keys, "left_anti"
                    ),
                ]
            )
        compacted = compacted.select(stored.columns)
    table.replace(compacted)
    return latest


def batting_stats_compaction(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Rewrite the batting window table, keeping only the latest version of each window.

    One stored row is kept intact per window and player; versions are never summed or combined.
    Returns these rows with each key's ``versions`` count.
    """
    return compact_windows(spark, source, target, BATTING)


def bowling_stats_compaction(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Rewrite the bowling window table, keeping only the latest version of each window.

    One stored row is kept intact per window and bowler; versions are never summed or combined.
    Returns these rows with each key's ``versions`` count.
    """
    return compact_windows(spark, source, target, BOWLING)


def _summarize_overcounts(stats: DataFrame, discipline: Discipline) -> DataFrame:
    score_col = discipline.window_figures[0]
    return (
        latest_versions(stats, discipline, stored_total=F.sum(score_col))
        .groupBy(col(discipline.name).alias("player_name"))
        .agg(
            (F.sum("versions") - count("*")).alias("outdated_rows"),
            total("stored_total").alias("stored_total"),
            total(score_col).alias("compacted_total"),
        )
        .where(col("outdated_rows") > 0)
        .select(lit(discipline.label).alias("discipline"), "*")
    )


def career_overcounts(spark: SparkSession, source: Location) -> DataFrame:
    """List careers inflated by stale window versions, with totals before and after compaction.

    Careers aggregate every stored row, so a window stored twice is double-counted.
    """
    return union_all(
        _summarize_overcounts(read_table(spark, source, discipline.stats), discipline)
        for discipline in DISCIPLINES
    )


def stats_key_violations(spark: SparkSession, source: Location) -> DataFrame:
    """Find stored windows that would violate a relational table's primary key constraints.

    Returns one row per key and violated rule: ``null_name``, ``long_name`` (over 100 characters)
    or ``repeated_key``.
    """
    return union_all(
        key_violations(read_table(spark, source, discipline.stats), discipline)
        .withColumnRenamed(discipline.name, "player_name")
        .select(lit(discipline.stats).alias("table_name"), "*")
        for discipline in DISCIPLINES
    )


def _store_valid_windows(
    spark: SparkSession,
    source: Location,
    target: Location | None,
    discipline: Discipline,
) -> DataFrame:
    events = decode(read_messages(spark, source), discipline.label)
    windows = materialize(with_rate(window_totals(events, discipline), discipline))
    store = open_store(spark, target)
    WindowWriter(store, discipline, relational_limits=True).upsert(windows)
    return store.read(discipline.rejects)


def batting_sink_rejects(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Upsert the feed's batting windows, rejecting those that violate the table's constraints.

    Returns the rejected windows, as written to ``batting_stats_rejects``.
    """
    return _store_valid_windows(spark, source, target, BATTING)


def bowling_sink_rejects(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Upsert the feed's bowling windows, rejecting those that violate the table's constraints.

    Returns the rejected windows, as written to ``bowling_stats_rejects``.
    """
    return _store_valid_windows(spark, source, target, BOWLING)
