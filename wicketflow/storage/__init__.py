"""Table storage backends: Parquet directories and relational databases.

Jobs take ``source`` and ``target`` locations, each a directory, a JDBC URL or a store object.
A job without a target writes to a new directory under ``spark.checkpoint.dir``.
"""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wicketflow.runtime import scratch_folder
from wicketflow.storage.database import DatabaseStore
from wicketflow.storage.folder import FolderStore, FolderTable

__all__ = [
    "DatabaseStore",
    "FolderStore",
    "FolderTable",
    "Location",
    "Store",
    "open_folder",
    "open_store",
    "read_table",
    "replace_table",
]

Store = FolderStore | DatabaseStore
Location = str | os.PathLike | Store


def open_store(
    spark: SparkSession,
    location: Location | None,
    jdbc_options: Mapping[str, str] | None = None,
) -> Store:
    if isinstance(location, Store):
        return location
    uri = scratch_folder(spark) if location is None else os.fspath(location)
    if uri.startswith("jdbc:"):
        return DatabaseStore(spark, uri, jdbc_options)
    return FolderStore(spark, uri)


def open_folder(spark: SparkSession, location: Location | None) -> FolderStore:
    """Like :func:`open_store`, but raise ``ValueError`` unless the store is file-backed."""
    store = open_store(spark, location)
    if not isinstance(store, FolderStore):
        raise ValueError("This job needs a folder, not a database.")
    return store


def read_table(spark: SparkSession, source: Location, name: str) -> DataFrame:
    return open_store(spark, source).read(name)


def replace_table(target: Location | None, name: str, df: DataFrame) -> DataFrame:
    """Overwrite the named table with ``df`` and read it back."""
    table = open_store(df.sparkSession, target).table(name)
    table.replace(df)
    return table.read()
