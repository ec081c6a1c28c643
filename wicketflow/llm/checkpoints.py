"""Checkpointing of an operator's intermediate results, so that they survive executor loss."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from wicketflow.runtime import default_settings, materialize

_CHECKPOINT_WRITE_CONF = {
    # Upstream shuffle files are no longer needed once the checkpoint is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the Arrow batch size, since Python tasks buffer several copies of each batch off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def store(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, clean up its shuffle files, and read it back."""
    with default_settings(df.sparkSession, _CHECKPOINT_WRITE_CONF):
        return materialize(df)


def store_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` to distinguish duplicate rows, then checkpoint with :func:`store`."""
    return store(df.withColumn("row_id", monotonically_increasing_id()))
