"""Near-duplicate document detection with circulant MinHash (Li and Li, "C-MinHash", 2022).

Classic MinHash needs one permutation of the shingles per signature coordinate. C-MinHash needs only
two: the first is applied once, and the second is circularly shifted by one position per coordinate.
LSH banding generates candidate pairs, which are verified against their full shingle sets.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from wicketflow.llm.arrays import (
    GOLDEN_RATIO,
    as_binaries,
    as_bytes,
    distinct_values,
    flatten_words,
    hash_strings,
    mix64,
    concat_ranges,
    segment_offsets,
)
from wicketflow.llm.banding import Banding, find_shared_buckets
from wicketflow.llm.checkpoints import store
from wicketflow.llm.columns import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    has_word,
    pack_row,
    unpack_row,
    sanitise_text,
)
from wicketflow.llm.execution import map_texts
from wicketflow.llm.verification import Jaccard, find_near_duplicate_groups
from wicketflow.operators.joins import salted_join

_MAX_SIGNATURE_LENGTH = 256
_SHINGLES_PER_BATCH = 256
_BLOCK_BYTES = 2 * 2**20
_SKETCHES_SCHEMA = "doc_id long, node long, check long, n_shingles long, buckets binary"

# Odd multipliers that define the two permutations of the 32-bit integers.
_FIRST_PERMUTATION = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)
_SECOND_PERMUTATION = np.uint32(0x7FEB352D), np.uint32(0x846CA68B)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents are compared by their sets of shingles of ``shingle_words`` words, after ASCII
    lowercasing; a shorter text is a single shingle. Two documents match if their Jaccard similarity
    is at least ``threshold``. There are no false positives, and the false negative rate at the
    threshold is ``miss_rate``. ``component_id`` is the lowest id in the connected component, and
    the document with that id is flagged as ``kept``.

    Null texts and texts without words have no shingles and no matches. Duplicate rows get identical
    results. A null id is never kept, and is the component id only if the component has no other id.
    """
    sketches, texts = _group_texts(docs, shingle_words, threshold, miss_rate)
    matched = texts.dropna(subset="group")
    min_ids = matched.groupBy("group").agg(F.min("first_id").alias("first_id"))
    relabelled = salted_join(
        matched.drop("first_id"), min_ids, ["group"], "inner", spread_by=["node"]
    )
    components = texts.where(isnull("group")).unionByName(relabelled)
    component_id = coalesce("first_id", "doc_id")
    return salted_join(
        sketches, components, FINGERPRINT_COLUMNS, "left", spread_by=["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        coalesce(col("doc_id") == component_id, lit(False)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per connected component, even if ids are not unique.

    Retains the row with the lowest ``doc_id`` (nulls last). Texts without words are never dropped.
    """
    _, texts = _group_texts(docs, shingle_words, threshold, miss_rate)
    sort_key = struct(isnull("first_id"), "first_id", *FINGERPRINT_COLUMNS)
    singleton_key = when(isnull("group"), struct(*FINGERPRINT_COLUMNS))
    first_per_group = texts.groupBy("group", singleton_key).agg(
        F.min(sort_key).alias("first")
    )
    retained_keys = first_per_group.select(
        *fingerprint("first.first_id", "first.node", "first.check")
    )

    rows = docs.select(pack_row(docs), *_fingerprinted_text_columns())
    is_non_blank = has_word(col("text"))
    keyed_rows = rows.where(is_non_blank).select(
        "row", *fingerprint("doc_id", *FINGERPRINT_COLUMNS)
    )
    retained_rows = keyed_rows.dropDuplicates(FINGERPRINT_COLUMNS).join(
        retained_keys, FINGERPRINT_COLUMNS
    )
    return unpack_row(
        retained_rows.select("row").union(rows.where(~is_non_blank).select("row"))
    )


def _fingerprinted_text_columns() -> tuple[Column, ...]:
    return (
        col("doc_id").cast("long"),
        *fingerprint("text"),
        sanitise_text().alias("text"),
    )


def _group_texts(
    docs: DataFrame, shingle_words: int, threshold: float, miss_rate: float
) -> tuple[DataFrame, DataFrame]:
    """Return the document sketches, and each distinct text's ``first_id`` and nullable ``group``."""
    banding = Banding.tuned(threshold, miss_rate, _MAX_SIGNATURE_LENGTH)
    texts = docs.select(*_fingerprinted_text_columns())
    sketch_fn = partial(_compute_sketches, shingle_words=shingle_words, banding=banding)
    sketches = store(map_texts(texts, sketch_fn, _SKETCHES_SCHEMA))
    non_empty_sketches = sketches.where("n_shingles > 0")
    buckets = find_shared_buckets(
        non_empty_sketches.select("node", "buckets"),
        _decode_buckets,
        sketches.count() * banding.bands,
    )
    jaccard = Jaccard(
        partial(word_shingles, size=shingle_words), threshold, _BLOCK_BYTES
    )
    groups = find_near_duplicate_groups(texts, buckets, jaccard)
    distinct_texts = non_empty_sketches.groupBy(FINGERPRINT_COLUMNS).agg(
        F.min("doc_id").alias("first_id")
    )
    return sketches, store(distinct_texts.join(groups, FINGERPRINT_COLUMNS, "left"))


def circulant_signature(shingles: np.ndarray, signature_length: int) -> np.ndarray:
    """Compute the C-MinHash signature of 32-bit ``shingles``.

    Coordinate k is the minimum of ``second(first(shingle) - k)`` over all shingles.
    """
    permuted = _permute(shingles.astype(np.uint32), _FIRST_PERMUTATION)
    shifts = np.arange(1, signature_length + 1, dtype=np.uint32)
    signature = np.full(signature_length, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(permuted), _SHINGLES_PER_BATCH):
        shifted = permuted[start : start + _SHINGLES_PER_BATCH, None] - shifts
        np.minimum(
            signature, _permute(shifted, _SECOND_PERMUTATION).min(axis=0), out=signature
        )
    return signature


def _permute(values: np.ndarray, multipliers: Sequence[np.uint32]) -> np.ndarray:
    """Hash ``values`` in place. Each step is invertible, so this permutes the 32-bit integers."""
    values *= multipliers[0]
    values ^= values >> np.uint32(15)
    values *= multipliers[1]
    return values


def word_shingles(texts: pa.Array | list[str], size: int) -> list[np.ndarray]:
    """Return each text's 64-bit shingle hashes, zero-padding texts shorter than ``size`` words."""
    words, word_counts = flatten_words(pc.ascii_lower(texts))
    starts = segment_offsets(word_counts + size)
    padded = np.zeros((word_counts + size).sum(), np.uint64)
    padded[concat_ranges(starts, word_counts)] = hash_strings(words)
    hashes = np.zeros(len(padded) - size, np.uint64)
    for offset in range(size):
        hashes = hashes * GOLDEN_RATIO + padded[offset : offset + len(hashes)]
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    return np.split(
        mix64(hashes[concat_ranges(starts, shingle_counts)]),
        np.cumsum(shingle_counts)[:-1],
    )


def _compute_sketches(
    batch: pa.RecordBatch, shingle_words: int, banding: Banding
) -> dict:
    shingle_counts, signatures = [], []
    for hashes in word_shingles(batch["text"], shingle_words):
        distinct_hashes = distinct_values(hashes)
        shingle_counts.append(len(distinct_hashes))
        signatures.append(circulant_signature(distinct_hashes, banding.coordinates))
    buckets = banding.buckets(np.stack(signatures))
    return {name: batch[name] for name in ("doc_id", "node", "check")} | {
        "n_shingles": shingle_counts,
        "buckets": as_binaries(buckets.ravel(), np.full(len(batch), banding.bands)),
    }


def _decode_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        buckets = as_bytes(batch["buckets"])[0].view(np.int64)
        yield batch["node"].to_numpy(), buckets.reshape(len(batch), -1)
