"""Spark session utilities for configuration, shared scratch storage and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only the state that changed in each micro-batch.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Prevent each of the many small state stores from preallocating megabytes of local disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def session_builder(app_name: str = "wicketflow") -> SparkSession.Builder:
    """Return a builder with the recommended config. Jobs also run on any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # These two settings let streaming and batch jobs share the codegen cache.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
    )


def _set_config_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied_keys = _set_config_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store for new streams, unless a provider is already configured.

    Spark's default provider keeps all state on the executor heap, which a large backlog can exhaust.
    """
    _set_config_defaults(spark, _ROCKSDB_STATE_CONFIG)


def parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions configured for the session."""
    num_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    return int(num_partitions)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder: on a cluster, executors could not see it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wicketflow-"))
    return sc.getCheckpointDir()


def new_folder(parent: str) -> str:
    """Return a unique path under ``parent``. Generated paths sort chronologically."""
    return f"{parent}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path for this application under the shared directory."""
    return new_folder(
        f"{shared_folder(spark)}/wicketflow-{spark.sparkContext.applicationId}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimiser
    accurate size statistics, so the result is broadcast only when it is small enough.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def counted_and_cached(rows: DataFrame) -> Iterator[int]:
    """Cache ``rows`` for the duration of the block and yield the row count."""
    was_cached = rows.storageLevel != StorageLevel.NONE
    try:
        yield (rows if was_cached else rows.persist()).count()
    finally:
        if not was_cached:
            rows.unpersist()


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run the independent Spark jobs ``func(item)`` concurrently and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
