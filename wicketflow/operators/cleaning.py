"""Validation and repair of events and cards."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, lit, when

_REQUIRED_BATTING_COLUMNS = ("player_name", "runs", "balls", "event_time")


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return reduce(and_, map(isnotnull, columns))


def repaired_runs() -> Column:
    """Clamp ``runs`` to a minimum of 0, since a delivery cannot score negative runs."""
    return greatest("runs", lit(0))


def repaired_balls() -> Column:
    """Clamp ``balls`` to a minimum of 1, since every event represents at least one delivery."""
    return greatest("balls", lit(1))


def validate_batting(events: DataFrame) -> DataFrame:
    """Add a ``verdict`` to every batting event and repair out-of-range counts.

    An event missing its name, runs, balls or time is marked ``dropped`` and keeps its values. Other
    events are marked ``repaired`` if a count was clamped, and ``kept`` otherwise.
    """
    is_complete = all_not_null(*_REQUIRED_BATTING_COLUMNS)
    is_in_range = (col("runs") == repaired_runs()) & (col("balls") == repaired_balls())
    return events.withColumns(
        {
            "runs": when(is_complete, repaired_runs()).otherwise(col("runs")),
            "balls": when(is_complete, repaired_balls()).otherwise(col("balls")),
            "verdict": when(~is_complete, "dropped")
            .when(is_in_range, "kept")
            .otherwise("repaired"),
        }
    )


def clean_batting(events: DataFrame) -> DataFrame:
    """Drop batting events with missing required fields and repair out-of-range counts."""
    complete_events = events.where(all_not_null(*_REQUIRED_BATTING_COLUMNS))
    return complete_events.withColumns(
        {"runs": repaired_runs(), "balls": repaired_balls()}
    )
