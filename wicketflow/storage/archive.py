"""Exactly-once batch appends to plain Parquet tables, partitioned by ingestion date.

Spark's exactly-once file sink supports only one table per stream. Here each batch is written in
full to a staging directory named after its label, and its files are then moved into the table. A
replayed batch reuses that directory and moves only the remaining files.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from wicketflow.runtime import new_folder
from wicketflow.storage import FolderStore, files

_DAY_COLUMN = "received_day"


class Archive:
    """A store's append-only ``<name>.parquet`` table, readable by batch and streaming jobs."""

    def __init__(self, store: FolderStore, name: str, by_day: bool = True):
        self.spark, self.by_day = store.spark, by_day
        self.path = store.path(f"{name}.parquet")
        self.incoming = store.path(f"incoming/{name}")
        if files.exists(self.spark, f"{self.path}/_spark_metadata"):
            raise FileExistsError(
                f"Readers of {self.path} see only what its file sink has logged."
            )
        files.make_folder(self.spark, self.path)

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df`` exactly once per ``label``. Date partitions derive from ``received_at``."""
        staging_dir = self._written(label) or self._write(df, label)
        for partition in self._visible(staging_dir) if self.by_day else [""]:
            files.make_folder(self.spark, f"{self.path}/{partition}")
            for file in self._visible(f"{staging_dir}/{partition}"):
                files.move(
                    self.spark,
                    f"{staging_dir}/{partition}/{file}",
                    f"{self.path}/{partition}/{file}",
                )

    def _written(self, label: str) -> str | None:
        for attempt in self._visible(f"{self.incoming}/{label}"):
            if files.exists(self.spark, f"{self.incoming}/{label}/{attempt}/_SUCCESS"):
                return f"{self.incoming}/{label}/{attempt}"
        return None

    def _write(self, df: DataFrame, label: str) -> str:
        staging_dir = new_folder(f"{self.incoming}/{label}")
        if self.by_day:
            df = df.withColumn(_DAY_COLUMN, to_date("received_at")).hint(
                "rebalance", _DAY_COLUMN
            )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy([_DAY_COLUMN] if self.by_day else []).parquet(staging_dir)
        return staging_dir

    def _visible(self, folder: str) -> list[str]:
        names = files.child_names(self.spark, folder)
        return [name for name in names if not name.startswith(("_", "."))]
