"""Incremental career refresh that merges in only unprocessed windows.

The career table stores its own high-water mark, written atomically with its stats: the last
processed ``batch_id`` and, between the two steps of the first run, a cutoff date.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, isnull, lit, some, when

from wicketflow.functions.rates import total
from wicketflow.operators.careers import (
    merge_partial_careers,
    career_columns,
    to_partial_careers,
)
from wicketflow.operators.joins import union_all
from wicketflow.schemas import BATTING
from wicketflow.storage import FolderTable, Location, open_folder, read_table


def career_incremental_refresh(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    new_from: str = "2022-01-01",
) -> DataFrame:
    """Merge newly stored batting windows into the careers in ``incremental_batting_analysis``.

    The first run builds the table from the windows before ``new_from``, then merges in the rest.
    Later runs merge all windows stored since the previous run, regardless of date, so the job is
    idempotent. ``outcome`` records whether the latest load inserted, updated or left a career
    unchanged. Raises ``ValueError`` if processed windows have been replaced or removed, because
    their contribution to the aggregates cannot be reversed.
    """
    stats = read_table(spark, source, BATTING.stats)
    career_table = open_folder(spark, target).table("incremental_batting_analysis")
    is_first_run = not career_table.exists()
    if is_first_run:
        _merge_windows_into_careers(
            career_table, stats.where(_starts_before(new_from)), only_before=new_from
        )

    progress_aggs = total("innings_count"), F.max("last_batch"), F.max("only_before")
    expected_count, last_batch, only_before = (
        career_table.read().agg(*progress_aggs).first()
    )
    is_processed = isnull("batch_id") | (col("batch_id") <= last_batch).eqNullSafe(True)
    is_processed &= (
        lit(expected_count > 0) if only_before is None else _starts_before(only_before)
    )
    if not is_first_run:
        actual_count, new_count = stats.agg(
            count_if(is_processed), count_if(~is_processed)
        ).first()
        if actual_count != expected_count:
            raise ValueError(
                f"The careers cover {expected_count} windows, but their batches now hold {actual_count}."
                " Build the careers anew in another target."
            )
        if not new_count and only_before is None:
            return _read_published_careers(career_table)
    _merge_windows_into_careers(career_table, stats.where(~is_processed))
    return _read_published_careers(career_table)


def _starts_before(date: str) -> Column:
    return (col("window_start") < lit(date).cast("timestamp_ntz")).eqNullSafe(True)


def _merge_windows_into_careers(
    career_table: FolderTable, windows: DataFrame, only_before: str | None = None
) -> None:
    """Merge windows into the table, storing each mean rate's sum and count to keep it exact."""
    last_batch = col("batch_id").alias("last_batch")
    is_new = lit(True).alias("is_new")
    partial_careers = [to_partial_careers(windows, BATTING, last_batch, is_new)]
    if career_table.exists():
        partial_careers.append(career_table.read().withColumn("is_new", lit(False)))
    outcome = when(every("is_new"), "inserted").when(some("is_new"), "updated")
    merged = merge_partial_careers(
        union_all(partial_careers),
        BATTING,
        outcome.otherwise("unchanged").alias("outcome"),
        F.max("last_batch").alias("last_batch"),
    )
    career_table.replace(
        merged.withColumn("only_before", lit(only_before).cast("string"))
    )


def _read_published_careers(career_table: FolderTable) -> DataFrame:
    return career_table.read().select(*career_columns(BATTING), "outcome")
