"""Read season-card CSV files as numbered lines for the card jobs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from wicketflow.operators.joins import union_all
from wicketflow.runtime import materialize

_FILE_KEY = ["card_kind", "file_name"]
_BLOCK_KEY = [*_FILE_KEY, "block_start"]


def read_card_lines(
    spark: SparkSession, batting_path: str, bowling_path: str
) -> DataFrame:
    """Read the batting and bowling files into the ``card_lines`` schema.

    Each path may be a file, directory or glob. A path that matches nothing fails before any job
    runs. Large files are split into blocks and read in parallel.
    """
    raw_lines_df = union_all(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block_start"),
            lit(kind).alias("card_kind"),
            col("value").alias("line_text"),
        )
        for kind, path in (("batting", batting_path), ("bowling", bowling_path))
    )
    # IDs are consecutive within a block. Materialize them so that every reader sees the same IDs.
    lines_df = materialize(
        raw_lines_df.withColumn("line_id", monotonically_increasing_id())
    )
    joined_df = lines_df.join(_id_offsets(lines_df), _BLOCK_KEY)
    line_no = (col("line_id") + col("offset")).alias("line_no")
    return joined_df.select("line_id", "file_name", "card_kind", line_no, "line_text")


def _id_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute the per-block ``offset`` that converts a line ID to its line number in the file."""
    blocks_df = lines_df.groupBy(_BLOCK_KEY).agg(
        count("*").alias("lines"), F.max("line_id").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(_FILE_KEY).orderBy("block_start")
    )
    return blocks_df.select(
        *_BLOCK_KEY, (cumulative_lines - col("last")).alias("offset")
    )
