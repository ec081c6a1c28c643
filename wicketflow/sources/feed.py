"""The message feed, backed by Kafka or an append-only Parquet table.

Both use the schema (message_id, topic, received_at, payload), where ``topic`` is the message kind:
batting, bowling, match_stats or match_details. To use custom topic names, pass the feed a mapping
from kind to topic name.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, shiftleft, when

from wicketflow.functions.times import from_instant
from wicketflow.operators.messages import to_archive_rows
from wicketflow.schemas import ARCHIVES, column_names
from wicketflow.storage import FolderStore, FolderTable, Location, files, read_table

EARLIEST = "earliest"
LATEST = "latest"

# Metadata column holding a row's source file. Filtering on it prunes files from the scan, but the
# paths are serialized with every task, so the number of paths per filter is capped.
FILE_PATH = "_metadata.file_path"
MAX_NAMED_FILES = 10_000

# A Kafka message ID packs the offset into the high bits and the partition into this many low bits.
_PARTITION_BITS = 16


@dataclass(frozen=True)
class StartPosition:
    """A stream's initial position and the directory that persists its first-run state."""

    position: str
    folder: str
    is_restart: bool = False

    def __post_init__(self):
        if self.position not in (EARLIEST, LATEST):
            raise ValueError(
                f"The start must be {EARLIEST} or {LATEST}, not {self.position!r}."
            )

    def remembers(self, spark: SparkSession, name: str) -> bool:
        return FolderTable(spark, f"{self.folder}/{name}").exists()

    def remembered(
        self, spark: SparkSession, name: str, compute_state: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the result of ``compute_state`` persisted on the stream's first run."""
        table = FolderTable(spark, f"{self.folder}/{name}")
        if not table.exists():
            table.replace(compute_state())
        return table.read()


def _topic_names(topics: Mapping[str, str], kinds: Sequence[str]) -> list[str]:
    return [topics.get(kind, kind) for kind in kinds]


def _renamed_topic(renames: Mapping[str, str]) -> Column:
    topic = col("topic")
    for old_name, new_name in renames.items():
        topic = when(col("topic") == old_name, new_name).otherwise(topic)
    return topic


def _with_kinds(messages_df: DataFrame, topics: Mapping[str, str]) -> DataFrame:
    return messages_df.withColumn(
        "topic", _renamed_topic({v: k for k, v in topics.items()})
    )


def _listed_files(source_df: DataFrame) -> DataFrame:
    """List the input files in a ``file`` column in ``FILE_PATH`` format, without scanning rows."""
    paths = lit([path.replace(":///", ":/", 1) for path in source_df.inputFiles()])
    single_row_df = source_df.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(explode(paths.cast("array<string>")).alias("file"))


def _exclude_files(source_df: DataFrame, skipped_df: DataFrame) -> DataFrame:
    """Filter out rows whose source file is listed in the ``file`` column of ``skipped_df``."""
    paths = [row.file for row in skipped_df.take(MAX_NAMED_FILES)]
    df = source_df.where(~col(FILE_PATH).isin(paths))
    if len(paths) < MAX_NAMED_FILES:
        return df
    return (
        df.withColumn("file", col(FILE_PATH))
        .join(skipped_df, "file", "left_anti")
        .drop("file")
    )


def read_messages(spark: SparkSession, source: Location) -> DataFrame:
    """Read the entire feed as a batch DataFrame."""
    return read_table(spark, source, "feed_messages")


@dataclass(frozen=True)
class KafkaFeed:
    """A Kafka-backed feed. ``options`` are passed to Spark's Kafka connector, which must be loaded."""

    servers: str
    topics: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(
        self, kinds: Sequence[str], start: StartPosition
    ) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(_topic_names(self.topics, kinds or list(ARCHIVES))),
            "startingOffsets": start.position,
            **self.options,
        }

    def messages(
        self, spark: SparkSession, kinds: Sequence[str], start: StartPosition
    ) -> DataFrame:
        """Stream messages of the given kinds, or of all kinds if ``kinds`` is empty."""
        reader = spark.readStream.format("kafka").options(
            **self.reader_options(kinds, start)
        )
        return self.from_records(reader.load())

    def events(self, spark: SparkSession, kind: str, start: StartPosition) -> DataFrame:
        """Stream events of one kind, using the schema of its archive table."""
        return to_archive_rows(self.messages(spark, [kind], start), kind)

    def from_records(self, records_df: DataFrame) -> DataFrame:
        """Convert Kafka records to messages. IDs are unique per topic and increase per partition."""
        messages_df = records_df.select(
            (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias(
                "message_id"
            ),
            "topic",
            from_instant("timestamp").alias("received_at"),
            col("value").alias("payload"),
        )
        return _with_kinds(messages_df, self.topics)

    def to_records(self, messages_df: DataFrame) -> DataFrame:
        """Convert messages to Kafka records, routing each to the topic for its kind."""
        topic = _renamed_topic(self.topics)
        return messages_df.select(topic.alias("topic"), col("payload").alias("value"))

    def publish(self, messages_df: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        self.to_records(messages_df).write.format("kafka").options(**options).save()


@dataclass(frozen=True)
class FileFeed:
    """A folder in which ``feed_messages.parquet`` and the archive tables gain files over time."""

    root: str
    topics: Mapping[str, str] = field(default_factory=dict)

    def messages(
        self, spark: SparkSession, kinds: Sequence[str], start: StartPosition
    ) -> DataFrame:
        """Stream messages of the given kinds, or of all kinds if ``kinds`` is empty."""
        messages_df = self._follow(spark, "feed_messages", start)
        if kinds:
            messages_df = messages_df.where(
                col("topic").isin(_topic_names(self.topics, kinds))
            )
        return _with_kinds(messages_df, self.topics)

    def events(self, spark: SparkSession, kind: str, start: StartPosition) -> DataFrame:
        """Stream events of one kind from its archive table."""
        return self._follow(spark, ARCHIVES[kind], start)

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages to the feed, partitioned by topic.

        An unpartitioned feed stays unpartitioned, because Spark ignores top-level files next to
        partition directories.
        """
        feed_path = f"{self.root}/feed_messages.parquet"
        names = files.child_names(messages_df.sparkSession, feed_path)
        is_unpartitioned = any(
            not name.startswith(("topic=", "_", ".")) for name in names
        )
        output_df = messages_df.withColumn("topic", _renamed_topic(self.topics))
        output_df.write.partitionBy([] if is_unpartitioned else ["topic"]).parquet(
            feed_path, "append"
        )

    def _follow(
        self, spark: SparkSession, table_name: str, start: StartPosition
    ) -> DataFrame:
        """Stream a table. Existing files form one micro-batch, so none of their rows are late.

        Starting from ``latest`` skips exactly those files, regardless of the timestamps and IDs in
        later files.
        """
        store = FolderStore(spark, self.root)
        stream_df = store.follow(table_name)
        if start.position == EARLIEST and not start.remembers(
            spark, f"{table_name}_skipped"
        ):
            return stream_df

        def list_files_to_skip() -> DataFrame:
            # On a restart, a missing skip list means that the original run skipped no files.
            return _listed_files(store.read(table_name)).where(
                lit(not start.is_restart)
            )

        skipped_df = start.remembered(
            spark, f"{table_name}_skipped", list_files_to_skip
        )
        return _exclude_files(stream_df, skipped_df).select(column_names(table_name))


Feed = KafkaFeed | FileFeed
