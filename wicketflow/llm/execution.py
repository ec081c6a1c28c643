"""Helpers for running Python functions on size-bounded batches and shards of a DataFrame."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import wicketflow
from wicketflow.llm.arrays import slice_batches_by_bytes
from wicketflow.runtime import scratch_folder
from wicketflow.storage.files import write_bytes

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def shard_count(spark: SparkSession, total: int, per_shard: int) -> int:
    """Return a shard count that caps the average size at ``per_shard`` and keeps all cores busy."""
    return max(
        -(-total // per_shard), min(spark.sparkContext.defaultParallelism, total), 1
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute wicketflow so this session's Python workers can import it without installation."""
    root = Path(wicketflow.__file__).parent
    with _ship_lock:
        # If the package is not a directory, it came from an archive the executors already have.
        if spark.sparkContext in _shipped_contexts or not root.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in root.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(root.parent)), module.read_bytes()
                )
        path = f"{scratch_folder(spark)}.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    batch_bytes: int = 2**20,
) -> DataFrame:
    """Apply ``func``, which returns named columns, to batches of about ``batch_bytes`` of text."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text", batch_bytes):
            yield pa.record_batch(func(batch))

    return map_partitions(df, process_batches, schema)


def map_shards(
    df: DataFrame, func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each ``shard`` group. The caller must keep shard sizes bounded."""
    ship_package(df.sparkSession)
    return df.groupBy("shard").applyInArrow(lambda shard: pa.table(func(shard)), schema)
