"""Parquet-backed tables stored in a folder.

Plain Parquet supports neither merges nor atomic overwrites, so each write goes to its own numbered
subfolder and is committed only once Spark adds the ``_SUCCESS`` marker. Readers merge the latest
snapshot with the deltas after it. Write cost therefore scales with the new data, not the table
size; partial writes are never visible; and no file is ever overwritten or deleted.

A table supports one writer at a time. Compaction may run concurrently with that writer.
"""

import re
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, rank, substring_index
from pyspark.sql.types import StructType

from wicketflow.operators.joins import null_safe_join
from wicketflow.schemas import TABLE_COLUMNS, TABLE_KEYS, column_names
from wicketflow.storage import files

_LABEL_PATTERN = r"[A-Za-z0-9_-]*"
_WRITE_FOLDER_PATTERN = re.compile(rf"write=(\d+)\.(\d+)\.({_LABEL_PATTERN})\.(\w+)")

# For each period N, every Nth write compacts the last N writes into one. This limits a read to a
# few dozen subfolders, even though a streaming job adds one every few seconds.
_FOLD_PERIODS = (16, 256, 4096)


class _Write(NamedTuple):
    """A subfolder covering the last ``span`` writes up to ``number``. A snapshot covers all."""

    number: int
    span: int
    label: str
    attempt: str

    @property
    def follows(self) -> int:
        return self.number - self.span

    @property
    def folder(self) -> str:
        return f"write={self.number:010d}.{self.span}.{self.label}.{self.attempt}"


def _cast_to_stored_schema(df: DataFrame, stored_schema: StructType) -> DataFrame:
    """Cast ``df`` to the stored schema, since Parquet files with mixed types cannot be read."""
    if set(df.columns) != set(stored_schema.names):
        raise ValueError(
            f"The table has the columns {stored_schema.names}, not {df.columns}."
        )
    return df.to(stored_schema)


class FolderTable:
    """A table that supports overwrite, plus upsert (with a key) or append (without one).

    A write may pass a ``label`` as an idempotency key. Repeating a write with the same label is a
    no-op as long as the original write's folder is retained.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._last_saved: dict[_Write, StructType] = {}

    def exists(self) -> bool:
        return self._newest_complete(self._writes()) is not None

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the result.

        ``key_filter`` must reference only key columns and is pushed down to every scan.
        """
        return self._merge(self._current(), key_filter)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Replace the contents of the table with ``df``."""
        self._add(df, label, is_whole=True)

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert ``df``, replacing all stored rows with the same key. Matching is null-safe."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by.")
        self._add(df, label, is_whole=False)

    def append(self, df: DataFrame, label: str = "") -> None:
        if self.key:
            raise ValueError(f"{self.path} has a key; upsert into it instead.")
        self._add(df, label, is_whole=False)

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows with the given keys. Rewrites the whole table if any row matches."""
        existing = self.read()
        delete_keys = keys.select(self.key)
        if not null_safe_join(existing, delete_keys, self.key, "left_semi").isEmpty():
            self.replace(null_safe_join(existing, delete_keys, self.key, "left_anti"))

    def compact(self) -> None:
        """Compact all deltas into a new snapshot, so that readers do not have to merge them."""
        self._fold(self._current())

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer need, for the storage owner to expire."""
        snapshot = self._current()[0]
        return [self._path(write) for write in self._writes() if write < snapshot]

    def _add(self, df: DataFrame, label: str, is_whole: bool) -> None:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        writes = self._writes()
        if label and self._newest_complete(
            write for write in writes if write.label == label
        ):
            return

        number = writes[-1].number + 1 if writes else 1
        if not is_whole and (latest := self._newest_complete(writes)):
            existing = self._merge([latest])
            # Write an upsert into an empty table as a snapshot, so that readers can skip the merge.
            is_whole = bool(self.key) and latest.follows == 0 and existing.isEmpty()
            self._save(
                _cast_to_stored_schema(df, existing.schema),
                number,
                number if is_whole else 1,
                label,
            )
            self._fold_if_due(number)
        elif not is_whole and files.exists(self.spark, f"{self.path}.parquet"):
            raise FileExistsError(
                f"A new table would hide the rows of {self.path}.parquet."
            )
        else:
            self._save(df, number, number, label)

    def _fold_if_due(self, number: int) -> None:
        if due_periods := [period for period in _FOLD_PERIODS if number % period == 0]:
            _, *deltas = self._current()
            self._fold(
                [write for write in deltas if write.number > number - max(due_periods)]
            )

    def _fold(self, writes: list[_Write]) -> None:
        """Compact consecutive writes into one, sorted so that key filters can skip most files."""
        if len(writes) > 1:
            merged, last = self._merge(writes), writes[-1]
            df = merged.sort(self.key) if self.key else merged
            self._save(df, last.number, last.number - writes[0].follows, last.label)

    def _save(self, df: DataFrame, number: int, span: int, label: str) -> None:
        write = _Write(number, span, label, uuid.uuid4().hex[:8])
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._path(write))
        self._last_saved = {write: df.schema}

    def _path(self, write: _Write) -> str:
        return f"{self.path}/{write.folder}"

    def _writes(self) -> list[_Write]:
        """List all writes, including uncommitted ones, oldest first."""
        matches = map(
            _WRITE_FOLDER_PATTERN.fullmatch, files.child_names(self.spark, self.path)
        )
        return sorted(_Write(int(m[1]), int(m[2]), m[3], m[4]) for m in matches if m)

    def _newest_complete(self, writes: Iterable[_Write]) -> _Write | None:
        for write in sorted(writes, reverse=True):
            if files.exists(self.spark, f"{self._path(write)}/_SUCCESS"):
                return write
        return None

    def _current(self) -> list[_Write]:
        """Return the latest snapshot and the fewest deltas covering later writes, oldest first."""
        writes = self._writes()
        snapshot = self._newest_complete(
            write for write in writes if write.follows == 0
        )
        if snapshot is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        deltas, candidates = [], [
            write for write in writes if write.follows >= snapshot.number
        ]
        while delta := self._newest_complete(candidates):
            deltas.append(delta)
            candidates = [
                write for write in candidates if write.number <= delta.follows
            ]
        return [snapshot, *reversed(deltas)]

    def _merge(
        self, writes: list[_Write], key_filter: Column | None = None
    ) -> DataFrame:
        """Merge consecutive writes. The first is the largest, so it is filtered but not ranked."""
        base, *deltas = writes
        predicate = lit(True) if key_filter is None else key_filter
        if not self.key or not deltas:
            return self._scan(writes).where(predicate).drop("write")
        updates = self._scan(deltas).where(predicate)
        existing = self._scan([base], updates.schema).where(predicate)
        unchanged = null_safe_join(
            existing, updates.select(self.key), self.key, "left_anti"
        )
        if len(deltas) > 1:
            number = substring_index("write", ".", 1).cast("long")
            recency_rank = rank().over(
                Window.partitionBy(*self.key).orderBy(number.desc())
            )
            updates = (
                updates.withColumn("_age", recency_rank).where("_age = 1").drop("_age")
            )
        return unchanged.unionByName(updates).drop("write")

    def _scan(
        self, writes: list[_Write], schema: StructType | None = None
    ) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        # Reuse a known schema, such as that of the last write, to avoid a schema inference job.
        if schema := schema or self._last_saved.get(writes[-1]):
            reader = reader.schema(schema)
        return reader.parquet(*map(self._path, writes))


class FolderStore:
    """A folder of named tables.

    ``<name>.parquet`` is a plain Parquet file or folder, such as an export or an append-only
    archive. ``<name>`` is a :class:`FolderTable`, which takes precedence if both exist.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, FolderTable] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> FolderTable:
        table = FolderTable(self.spark, self.path(name), TABLE_KEYS.get(name, ()))
        return self._tables.setdefault(name, table)

    def read(self, name: str) -> DataFrame:
        if self.table(name).exists():
            return self.table(name).read()
        path = self.path(f"{name}.parquet")
        if name not in TABLE_COLUMNS:
            return self.spark.read.parquet(path)
        return (
            self.spark.read.schema(TABLE_COLUMNS[name])
            .parquet(path)
            .select(column_names(name))
        )

    def follow(self, name: str) -> DataFrame:
        """Read an input table as a stream. Files present at startup form the first batch."""
        path = self.path(f"{name}.parquet")
        # The file source requires a directory or a glob, so wrap a single file's name in a glob.
        if files.is_file(self.spark, path):
            path = self.path(f"{{{name}.parquet}}")
        # Spark puts the partition column last. Declaring it there keeps the column order stable
        # if the first partition appears only after the stream has started.
        partition_column = (
            "topic string" if name == "feed_messages" else "received_day date"
        )
        columns = [
            column
            for column in TABLE_COLUMNS[name].split(", ")
            if column != partition_column
        ]
        df = self.spark.readStream.schema(
            ", ".join([*columns, partition_column])
        ).parquet(path)
        return df.select(column_names(name))
