"""Helpers for writing small Parquet input tables without Spark."""

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wicketflow.schemas import TABLE_COLUMNS

NOON = datetime(2026, 4, 8, 12)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(5,1)": pa.decimal128(5, 1),
    "decimal(10,2)": pa.decimal128(10, 2),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_ID_COLUMNS = ("message_id", "event_id", "line_id", "request_id", "batch_id")
_ids = count(1)


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` minutes after noon on the test match day."""
    return NOON + timedelta(minutes=minutes)


def epoch_seconds(timestamp: datetime) -> int:
    return int(timestamp.replace(microsecond=0, tzinfo=UTC).timestamp())


def add_rows(folder: Path, table: str, rows: Iterable[dict]) -> None:
    """Append rows to an input table as a new Parquet file.

    Omitted IDs auto-increment, arrival timestamps default to noon and other columns to null.
    """
    columns = (column.split() for column in TABLE_COLUMNS[table].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    default_times = {"received_at": NOON, "requested_at": NOON}
    records = [
        {**dict.fromkeys(_ID_COLUMNS, next(_ids)), **default_times, **row}
        for row in rows
    ]
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores dot-prefixed files, so a running stream never reads a partially written file.
    file_name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def make_message(topic: str, minute: float | None = None, **fields: object) -> dict:
    """Build a ``feed_messages`` row with an event time ``minute`` minutes after noon, if given."""
    if minute is not None:
        fields["timestamp"] = epoch_seconds(at(minute))
    return {"topic": topic, "payload": json.dumps(fields).encode()}


def window(minute: float, **columns: object) -> dict:
    """Build a row for the 15-minute window starting ``minute`` minutes after noon."""
    return {"window_start": at(minute), "window_end": at(minute + 15), **columns}
