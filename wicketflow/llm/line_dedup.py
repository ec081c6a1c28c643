"""Corpus-wide deduplication of exact and near-duplicate lines.

Each line gets a MinHash signature of its character shingles. LSH banding generates candidate pairs,
exact Jaccard similarity verifies them, and union-find groups them. One line per group is retained.

A line has about as many shingles as characters, so signatures use one permutation hashing, which
costs one hash per shingle instead of one per coordinate. Empty bins are densified as in
Shrivastava, "Optimal densification for fast and accurate minwise hashing" (2017).
"""

import sys
from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wicketflow.llm.arrays import (
    code_points,
    mix64,
    concat_ranges,
    slice_batches_by_bytes,
)
from wicketflow.llm.banding import Banding, find_shared_buckets
from wicketflow.llm.checkpoints import store, store_with_row_ids
from wicketflow.llm.columns import fingerprint, has_word, pack_row, unpack_row
from wicketflow.llm.verification import Jaccard, find_near_duplicate_groups
from wicketflow.runtime import default_settings

_MAX_SIGNATURE_LENGTH = 144
_BATCH_BYTES = 2**18
_BLOCK_BYTES = 2**19
_EMPTY_BIN = np.iinfo(np.uint32).max

# Most lines and hashes are unique, so Parquet would build dictionaries only to discard them.
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}

# Odd multipliers for hashing the characters of a shingle.
_STEP = np.uint32(0x9E3779B1)
_FINISH = np.uint32(0x85EBCA6B)


def drop_repeated_lines(
    docs: DataFrame,
    shingle_chars: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 7e-4,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` and ``n_removed`` columns.

    Lines are lowercased, trimmed and compared by their sets of shingles of ``shingle_chars``
    characters; a shorter line is a single shingle. Two lines match if their Jaccard similarity is
    at least ``threshold``. There are no false positives. The false negative rate is ``miss_rate``
    at the threshold, far lower for more similar pairs, and zero for exact duplicates.

    Each duplicate group retains its first line in the document with the lowest ``doc_id`` (nulls
    last), so only one copy of a duplicate row keeps its lines. Lines without words are neither
    counted nor removed. Null text stays null, and a document that loses all its lines is returned
    with empty text.
    """
    banding = Banding.tuned(threshold, miss_rate, _MAX_SIGNATURE_LENGTH)
    bucket_fn = partial(_line_buckets, shingle_chars=shingle_chars, banding=banding)
    jaccard = Jaccard(
        partial(character_shingles, size=shingle_chars), threshold, _BLOCK_BYTES
    )
    with default_settings(docs.sparkSession, _NO_DICTIONARY_ENCODING):
        split_docs = _split_into_lines(docs)
        lines = split_docs.select(explode("lines").alias("text")).where(
            has_word(col("text"))
        )
        lines = lines.select(*fingerprint("text"), "text")
        n_entries = (
            split_docs.agg(F.sum(F.size("prints"))).first()[0] or 0
        ) * banding.bands
        buckets = find_shared_buckets(
            lines.select("node", "text"), bucket_fn, n_entries
        )
        retained_lines = store(
            _find_retained_lines(
                split_docs, find_near_duplicate_groups(lines, buckets, jaccard)
            )
        )

    retained_line_nos = coalesce("staying", array().cast("array<int>"))
    removed_line_nos = array_except(col("prints.line_no"), retained_line_nos)
    output_line_nos = array_except(
        sequence(lit(0), F.size("lines") - 1), removed_line_nos
    )
    return unpack_row(
        split_docs.join(retained_lines, "row_id", "left"),
        text=array_join(
            transform(output_line_nos, lambda line_no: get("lines", line_no)), "\n"
        ),
        n_lines=zeroifnull(array_size("prints")).cast("long"),
        n_removed=zeroifnull(array_size(removed_line_nos)).cast("long"),
    )


def character_shingles(lines: list[str], size: int) -> Iterator[np.ndarray]:
    """Yield each line's 64-bit shingle hashes: dot products of code points with a random vector."""
    for line in lines:
        characters = np.frombuffer(
            _normalise_line(line, size).encode("utf-32-le"), "<u4"
        )
        yield np.correlate(characters.astype(np.uint64), _random_numbers(1, size))


def line_signatures(lines: list[str], size: int, bins: int) -> np.ndarray:
    """Compute each line's MinHash signature: the minimum shingle hash in each of ``bins`` bins."""
    characters, lengths = _normalise_code_points(lines, size)
    hashes = np.zeros(len(characters), np.uint32)
    for offset in range(size):
        hashes[: len(hashes) - offset] += characters[offset:]
        hashes *= _STEP
    hashes ^= hashes >> np.uint32(15)
    hashes *= _FINISH
    hashes >>= np.uint32(1)

    bin_indices = np.repeat(np.arange(len(lines)) * bins, lengths)
    bin_indices += (hashes >> np.uint32(15)) * np.uint32(bins) >> np.uint32(16)
    cross_line_indices = concat_ranges(
        np.cumsum(lengths) - (size - 1), np.full(len(lines), size - 1)
    )
    hashes[cross_line_indices] = _EMPTY_BIN
    signatures = np.full(len(lines) * bins, _EMPTY_BIN, np.uint32)
    np.minimum.at(signatures, bin_indices, hashes)
    return _densify(signatures.reshape(-1, bins))


def _normalise_line(line: str, size: int) -> str:
    return line.lower().strip().ljust(size, "\n")


def _normalise_code_points(
    lines: list[str], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Vectorised :func:`_normalise_line`, using a lookup table instead of the slow ``lower``."""
    # The table cannot handle U+0130 (lowercases to two characters) or U+03A3 (depends on position).
    prepared = (line.lower() if "İ" in line or "Σ" in line else line for line in lines)
    characters, lengths = code_points(
        [line.strip().ljust(size, "\n") for line in prepared]
    )
    return (
        _lowercase_table(int(characters.max(initial=0)).bit_length()).take(characters),
        lengths,
    )


@cache
def _lowercase_table(bits: int) -> np.ndarray:
    """Map each code point below ``2**bits`` to the first code point of its lowercase form."""
    points = range(min(2**bits, sys.maxunicode + 1))
    return np.fromiter((ord(chr(point).lower()[0]) for point in points), np.uint32)


@cache
def _random_numbers(first: int, count: int) -> np.ndarray:
    return mix64(np.arange(first, first + count, dtype=np.uint64))


@cache
def _probe_order(bins: int) -> np.ndarray:
    """Return each bin's probe sequence: a permutation of all bins that starts with itself."""
    probe_sequences = [{bin_index: None} for bin_index in range(bins)]
    for attempt in count():
        if all(len(probes) == bins for probes in probe_sequences):
            return np.array([list(probes) for probes in probe_sequences])
        candidates = _random_numbers(attempt * bins, bins) % np.uint64(bins)
        for probes, candidate in zip(probe_sequences, candidates.tolist()):
            probes.setdefault(candidate)


@cache
def _first_probe_table(bins: int) -> np.ndarray:
    """Build a lookup table of the rank of the first probe that hits a non-empty bin.

    The table is indexed by group of eight bins, that group's occupancy bitmask, and probing bin.
    """
    probe_ranks = np.full((-(-bins // 8) * 8, bins), bins, np.min_scalar_type(bins))
    probe_ranks[:bins] = np.argsort(_probe_order(bins)).T
    is_occupied = np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8, 1)
    return np.where(is_occupied, probe_ranks.reshape(-1, 1, 8, bins), bins).min(axis=2)


def _densify(signatures: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in a probe sequence shared by all lines."""
    n_lines, bins = signatures.shape
    occupancy_masks = np.packbits(signatures != _EMPTY_BIN, axis=1).T
    probe_ranks = (
        table.take(mask, axis=0)
        for table, mask in zip(_first_probe_table(bins), occupancy_masks)
    )
    source_bins = _probe_order(bins).take(
        reduce(np.minimum, probe_ranks) + np.arange(bins) * bins
    )
    source_bins += np.arange(n_lines)[:, None] * bins
    return signatures.take(source_bins)


def _line_buckets(
    batches: Iterator[pa.RecordBatch], shingle_chars: int, banding: Banding
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in slice_batches_by_bytes(batches, "text", _BATCH_BYTES):
        lines = batch["text"].to_numpy(zero_copy_only=False)
        signatures = line_signatures(lines, shingle_chars, banding.coordinates)
        yield batch["node"].to_numpy(), banding.buckets(signatures)


def _split_into_lines(docs: DataFrame) -> DataFrame:
    """Split text into ``lines`` and fingerprint the non-blank ones in a narrow ``prints`` column."""

    def fingerprint_line(line: Column, line_no: Column) -> Column:
        return when(
            has_word(line), struct(line_no.alias("line_no"), *fingerprint(line))
        )

    split_docs = docs.select(
        pack_row(docs).withField("text", lit("")).alias("row"),
        "doc_id",
        xxhash64("text").alias("content"),
        split(make_valid_utf8("text"), "\n").alias("lines"),
    )
    return store_with_row_ids(
        split_docs.withColumn(
            "prints", array_compact(transform("lines", fingerprint_line))
        )
    )


def _find_retained_lines(split_docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the line numbers to retain for each ``row_id``, in the ``staying`` column."""
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", "content", "row_id", "line_no"
    )
    occurrences = split_docs.select("doc_id", "content", "row_id", inline("prints"))
    first_occurrences = occurrences.groupBy("node", "check").agg(
        F.min(sort_key).alias("place")
    )
    first_occurrences = store(
        first_occurrences.join(groups, ["node", "check"], "left").select(
            "group", "place"
        )
    )
    first_per_group = (
        first_occurrences.dropna(subset="group")
        .groupBy("group")
        .agg(F.min("place").alias("place"))
    )
    retained = (
        first_occurrences.where(isnull("group"))
        .union(first_per_group)
        .select("place.row_id", "place.line_no")
    )
    return retained.groupBy("row_id").agg(collect_list("line_no").alias("staying"))
