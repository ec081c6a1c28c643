"""Conversions between stored UTC timestamps (``timestamp_ntz``) and instants (``timestamp_ltz``).

Tables store UTC timestamps without a time zone, while watermarks require instants. A plain cast
between the two depends on the session time zone; these functions are independent of it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    timestamp_add,
    timestamp_seconds,
    to_date,
    trunc,
    unix_micros,
    unix_seconds,
)

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _epoch_offset_to_timestamp(interval: Column) -> Column:
    return timestamp_seconds(interval.cast("decimal(20,6)"))


def to_instant(timestamp_col: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to an instant."""
    return _epoch_offset_to_timestamp(col(timestamp_col) - expr(_EPOCH))


def is_after_epoch(timestamp_col: str) -> Column:
    """Return whether a UTC ``timestamp_ntz`` is strictly after the Unix epoch."""
    return col(timestamp_col) > expr(_EPOCH)


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch seconds, rounded down."""
    return unix_seconds(to_instant(timestamp_col))


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch microseconds."""
    return unix_micros(to_instant(timestamp_col))


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the microseconds elapsed between two UTC ``timestamp_ntz`` columns."""
    return unix_micros(_epoch_offset_to_timestamp(col(end_col) - col(start_col)))


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def from_instant(instant: Column | str) -> Column:
    """Convert an instant to a UTC ``timestamp_ntz``."""
    return from_epoch_micros(unix_micros(instant))


def truncate_to_month(timestamp_col: Column | str) -> Column:
    """Return the first day of a timestamp's month as a date."""
    return trunc(to_date(timestamp_col), "month")
