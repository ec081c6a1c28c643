"""Locality-sensitive hashing (LSH): band MinHash signatures and find texts that share a bucket."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketflow.llm.arrays import (
    GOLDEN_RATIO,
    as_binaries,
    as_bytes,
    distinct_values,
    mix64,
    runs,
)
from wicketflow.llm.execution import map_partitions, map_shards, shard_count

# The low bits of a bucket key hold its band index. This limit lets a set of bands fit a 64-bit mask.
MAX_BANDS = 64

_ENTRY_DTYPE = np.dtype([("bucket", "<i8"), ("node", "<i8")])
_ENTRIES_PER_BATCH = 2**18
_ENTRIES_PER_SHARD = 2**19
_DUPLICATE_FILTER_SIZE = 2**19

# Maps a partition's record batches to node IDs and bucket keys, with one row of keys per node.
Bucketing = Callable[
    [Iterator[pa.RecordBatch]], Iterable[tuple[np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class Banding:
    """Splits a signature into ``bands`` bands of ``rows`` values, each hashed to a bucket."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, miss_rate: float, max_signature_length: int
    ) -> "Banding":
        """Return the most selective banding that meets the target false negative rate.

        A pair with similarity ``threshold`` is missed with probability at most ``miss_rate``.
        """
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        for rows in reversed(range(1, max_signature_length + 1)):
            match_prob = min(threshold**rows, 1 - 1e-12)
            min_bands = (
                math.log(miss_rate) / math.log1p(-match_prob)
                if match_prob
                else math.inf
            )
            if min_bands <= min(MAX_BANDS, max_signature_length // rows):
                return cls(math.ceil(min_bands), rows)
        raise ValueError("The threshold is too low for this miss rate.")

    @property
    def coordinates(self) -> int:
        return self.bands * self.rows

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one bucket key per band for each row of ``signatures``."""
        keys = np.zeros((len(signatures), self.bands), np.uint64)
        for minhashes in signatures.reshape(-1, self.rows, self.bands).swapaxes(0, 1):
            keys += minhashes
            keys *= GOLDEN_RATIO
        return mix64(keys).view(np.int64) * MAX_BANDS + np.arange(self.bands)


def find_shared_buckets(
    df: DataFrame, bucket_fn: Bucketing, estimated_entries: int
) -> DataFrame:
    """Return a ``node`` and ``bucket`` row for each member of a bucket with multiple nodes.

    Nearly all of the roughly ``estimated_entries`` (bucket, node) pairs are in singleton buckets.
    They are shuffled as packed arrays, which is much cheaper than one row each, and sorted per shard.

    Near-duplicates collide in most bands. Buckets known to have identical members would generate
    the same candidate pairs, so only one of them is returned.
    """
    shards = shard_count(df.sparkSession, estimated_entries, _ENTRIES_PER_SHARD)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, buckets in _rebatch_entries(bucket_fn(batches)):
            yield from _partition_entries(nodes, buckets, shards)

    packed_df = map_partitions(df, assign_shards, "shard long, entries binary")
    shared_df = map_shards(
        packed_df, _find_shared_entries, "bucket long, node long, company long"
    )
    return (
        shared_df.groupBy("company", "node")
        .agg(F.min("bucket").alias("bucket"))
        .drop("company")
    )


def _rebatch_entries(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    buffer, entry_count = [], 0
    for batch in batches:
        buffer.append(batch)
        entry_count += batch[1].size
        if entry_count >= _ENTRIES_PER_BATCH:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, entry_count = [], 0
    if entry_count:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _partition_entries(
    nodes: np.ndarray, buckets: np.ndarray, shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition entries into shards by bucket key, limiting the skew caused by hot buckets.

    Two entries are enough to detect a shared bucket, so at most two per batch go to its shard. If a
    bucket has more in this batch, all of them are also sent to one overflow shard chosen per batch,
    where they are detected as shared because they arrive together.
    """
    nodes, first_indices = np.unique(nodes, return_index=True)
    keys = buckets[first_indices].ravel()
    order = np.argsort(keys)
    entries = np.empty(len(keys), _ENTRY_DTYPE)
    entries["bucket"], entries["node"] = keys[order], nodes[order // buckets.shape[1]]
    overflow = np.flatnonzero(entries["bucket"][2:] == entries["bucket"][:-2]) + 2
    within_cap = np.ones(len(entries), bool)
    within_cap[overflow] = False

    capped_entries = entries.compress(within_cap)
    shard_ids = (capped_entries["bucket"] >> 32) * shards >> 32
    starts, counts = runs(shard_ids)
    yield pa.record_batch(
        {
            "shard": shard_ids[starts] % shards,
            "entries": as_binaries(capped_entries, counts),
        }
    )
    if len(
        hot_entries := entries[
            distinct_values(np.r_[overflow - 2, overflow - 1, overflow])
        ]
    ):
        overflow_shard = np.bitwise_xor.reduce(nodes) % shards
        yield pa.record_batch(
            {
                "shard": [overflow_shard],
                "entries": as_binaries(hot_entries, [len(hot_entries)]),
            }
        )


def _find_duplicate_candidates(buckets: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate bucket keys, plus a few false positives.

    This prefilter saves time because sorting values is faster than an argsort.
    """
    sorted_keys = np.sort(buckets)
    duplicate_filter = np.zeros(_DUPLICATE_FILTER_SIZE, bool)
    duplicate_filter[
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] // MAX_BANDS
        & _DUPLICATE_FILTER_SIZE - 1
    ] = True
    return np.flatnonzero(
        duplicate_filter[buckets // MAX_BANDS & _DUPLICATE_FILTER_SIZE - 1]
    )


def _find_shared_entries(shard: pa.Table) -> dict:
    """Return the entries of buckets that contain multiple distinct nodes.

    ``company`` is a deduplication key: buckets with the same value contain the same nodes.
    """
    data, blob_sizes = as_bytes(shard["entries"].combine_chunks())
    entries = data.view(_ENTRY_DTYPE)
    indices = _find_duplicate_candidates(entries["bucket"])
    indices = indices[np.argsort(entries["bucket"][indices], kind="stable")]
    buckets = entries["bucket"][indices]
    nodes = entries["node"][indices]
    starts, counts = runs(buckets)
    differs_from_first = nodes != np.repeat(nodes[starts], counts)
    is_shared = np.repeat(np.logical_or.reduceat(differs_from_first, starts), counts)

    # A bucket with two entries from the same packed blob may have been capped, so its full
    # membership is unknown. Use its bucket key as the deduplication key instead of a hash of its nodes.
    blob_ids = np.cumsum(blob_sizes).searchsorted(
        indices * _ENTRY_DTYPE.itemsize, side="right"
    )
    is_same_blob = np.diff(blob_ids, prepend=-1) == 0
    is_same_blob[starts] = False
    membership_hashes = np.add.reduceat(
        mix64(nodes.view(np.uint64) + GOLDEN_RATIO), starts
    ).view(np.int64)
    dedup_keys = np.where(
        np.logical_or.reduceat(is_same_blob, starts), buckets[starts], membership_hashes
    )
    entry_dedup_keys = np.repeat(dedup_keys, counts)
    return {
        "bucket": buckets[is_shared],
        "node": nodes[is_shared],
        "company": entry_dedup_keys[is_shared],
    }
