"""Jobs that run the corpus operators on a directory of tables with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wicketflow.llm.embedding_duplicates import find_duplicate_vectors
from wicketflow.llm.language_id import fit_language_profiles, identify_languages
from wicketflow.llm.language_model import score_with_context_tree
from wicketflow.llm.line_dedup import drop_repeated_lines
from wicketflow.llm.mixing import mix_sources
from wicketflow.llm.near_duplicates import find_near_duplicates
from wicketflow.llm.packing import pack_documents
from wicketflow.llm.quality_classifier import fit_quality_model, grade_quality
from wicketflow.llm.quality_rules import assess_quality
from wicketflow.llm.tokenization import Vocabulary
from wicketflow.llm.toxicity import fit_toxicity_model, score_toxicity
from wicketflow.storage import Location, read_table

_TOXICITY_THRESHOLD = 0.3


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to this fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def cyclic_weight(_source: Column, rank: Column) -> Column:
    """Assign weights 1, 2, 3, 1, 2, ... to sources in name order."""
    return rank % 3 + 1


def word_vocabulary(tokenizer_dir: str | os.PathLike | None = None) -> Vocabulary:
    """Return the word-level BPE vocabulary in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    return Vocabulary(path, end_id=1, by_word=True)


def source_mix(spark: SparkSession, source: Location) -> DataFrame:
    """Compute the number of words sampled from each document for a corpus-sized mix."""
    docs = read_table(spark, source, "documents")
    usage = mix_sources(docs.select("doc_id", "source", "text"), cyclic_weight).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_documents(spark: SparkSession, source: Location) -> DataFrame:
    """Group documents that share at least 85% of their three-word shingles."""
    docs = read_table(spark, source, "documents")
    return find_near_duplicates(docs, shingle_words=3, threshold=0.85)


def language_model_scores(spark: SparkSession, source: Location) -> DataFrame:
    """Score each text's likelihood under language models trained on 80% of the corpus."""
    return score_with_context_tree(
        read_table(spark, source, "documents"), held_out=in_fold(1, 5)
    )


def near_duplicate_embeddings(spark: SparkSession, source: Location) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95."""
    return find_duplicate_vectors(
        read_table(spark, source, "embeddings"), threshold=0.95
    )


def document_languages(spark: SparkSession, source: Location) -> DataFrame:
    """Predict each text's language using profiles trained on 80% of the corpus."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(0, 5)
    predictions = identify_languages(docs, fit_language_profiles(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, source: Location) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(read_table(spark, source, "documents"), word_vocabulary())
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def toxicity_scores(spark: SparkSession, source: Location) -> DataFrame:
    """Predict each text's toxicity probability using a model trained on 75% of the labels."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(2, 4)
    model = fit_toxicity_model(
        docs, read_table(spark, source, "labels").where(~held_out)
    )
    predicted = (col("score") >= _TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "worst_word"
    )


def quality_verdicts(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's text metrics, rule-based quality score and filter decision."""
    assessed_df = assess_quality(
        read_table(spark, source, "documents"), keep=["doc_id"]
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessed_df.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def deduplicated_lines(spark: SparkSession, source: Location) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return drop_repeated_lines(
        read_table(spark, source, "documents").select("doc_id", "text")
    )


def filter_by_predicted_grade(docs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Grade all documents with a model trained on ``ratings``; keep those likely above grade 0."""
    return grade_quality(docs, fit_quality_model(docs, ratings), min_grade=1)


def quality_grades(spark: SparkSession, source: Location) -> DataFrame:
    """Predict each text's expected grade from ``ratings``, and flag those likely above grade 0."""
    docs, ratings = (
        read_table(spark, source, name) for name in ("documents", "ratings")
    )
    return filter_by_predicted_grade(docs, ratings)


JOBS = (
    quality_verdicts,
    quality_grades,
    toxicity_scores,
    document_languages,
    language_model_scores,
    deduplicated_lines,
    near_duplicate_documents,
    near_duplicate_embeddings,
    source_mix,
    packed_sequences,
)
