"""Pipeline that transforms raw documents into packed training sequences.

Each stage processes the full output of the previous stage, which is written to Parquet before it
is read. Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from wicketflow.llm.checkpoints import store
from wicketflow.llm.columns import pack_row, unpack_row
from wicketflow.llm.line_dedup import drop_repeated_lines
from wicketflow.llm.mixing import mix_sources
from wicketflow.llm.near_duplicates import drop_near_duplicates
from wicketflow.llm.packing import pack_documents
from wicketflow.llm.quality_rules import drop_low_quality
from wicketflow.llm.queries import cyclic_weight, word_vocabulary
from wicketflow.storage import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines and drop documents with no remaining lines."""
    deduped_df = drop_repeated_lines(_pack_operator_input(docs))
    return _restore_document_columns(
        deduped_df.where(col("n_removed") < col("n_lines")), docs
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target word shares by dropping, trimming or repeating documents."""
    return _restore_document_columns(
        mix_sources(_pack_operator_input(docs), cyclic_weight).excerpts(), docs
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of packed 2,048-token sequences with token IDs and their checksum."""
    return pack_documents(docs, word_vocabulary()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _pack_operator_input(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, nesting the rest in a struct to avoid output name collisions."""
    passthrough_col = pack_row(docs.drop("text")).alias("rest")
    return docs.select("doc_id", "source", "text", passthrough_col)


def _restore_document_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the schema of ``docs``, using the result's text and recomputing its length."""
    restored_df = unpack_row(
        result_df.withColumnRenamed("rest", "row"), "text", n_chars=length("text")
    )
    return restored_df.to(docs.schema.toNullable())
