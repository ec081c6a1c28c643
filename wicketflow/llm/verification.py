"""Verify LSH candidates with exact Jaccard similarity and group the near-duplicates.

The result is identical to verifying every pair in every bucket, but most comparisons are skipped:

1. Each bucket's pivot is compared with the other members. This links almost all near-duplicates at
   linear cost. If a pivot has only a few members, they are compared pairwise immediately and skip
   the remaining steps.
2. Where many members remain, as when texts share a long passage, their shingles are counted. A text
   is pruned if too few of its shingles occur in other groups for it to reach the threshold.
3. Members of a bucket that are still in different groups are compared pairwise, in tiles.

Only the last step can be quadratic, and only in texts that narrowly miss the threshold with many
others.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    getbit,
    greatest,
    isnull,
    lit,
    max_by,
    octet_length,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
)

from wicketflow.llm.arrays import distinct_values, segment_ids
from wicketflow.llm.banding import MAX_BANDS
from wicketflow.llm.checkpoints import store
from wicketflow.llm.execution import map_texts
from wicketflow.llm.tiles import compare_in_tiles, deal_into_blocks
from wicketflow.llm.union_find import union_find
from wicketflow.operators.joins import salted_join

_MAX_TEXTS_PER_BLOCK = 1024
_MAX_BITMAP_WORDS = 2**20

# Comparing with a pivot first, or indexing a tile's shingles, only pays off above this many texts.
_SMALL_GROUP_SIZE = 32


@dataclass(frozen=True)
class Jaccard:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``shingles`` returns a 64-bit hash for every shingle of each text. ``block_bytes`` is the amount
    of text per block; the shingles of two blocks must fit comfortably in a task's memory.
    """

    shingles: Callable[[list[str]], Iterable[np.ndarray]]
    threshold: float
    block_bytes: int

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding cannot reject a pair exactly at it."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def links(
        self, first: list[tuple], second: list[tuple] | None
    ) -> Iterator[tuple[int, int]]:
        """Yield enough label pairs to connect a tile's similar texts that share a band."""
        numerator, denominator = self.ratio
        labels, bands, texts = zip(*first, *(second or ()))
        sets = _ShingleSets(list(self.shingles(list(texts))))
        overlap_counters = (
            _overlap_counters_by_merge(sets)
            if len(first) <= _SMALL_GROUP_SIZE
            else _overlap_counters_by_index(sets)
        )
        parents = {}
        for i, count_overlap in zip(range(len(first)), overlap_counters):
            for j in range(len(first) if second else i + 1, len(texts)):
                if not bands[i] & bands[j]:
                    continue
                root_a = _find_root(parents, labels[i])
                root_b = _find_root(parents, labels[j])
                if root_a == root_b or sets.clearly_differ(
                    i, j, numerator, denominator
                ):
                    continue
                overlap = count_overlap(j)
                if (
                    overlap * denominator
                    >= (len(sets[i]) + len(sets[j]) - overlap) * numerator
                ):
                    parents[max(root_a, root_b)] = min(root_a, root_b)
                    yield root_a, root_b


class _ShingleSets:
    """Lazily built sorted shingle sets for a tile, with bitmaps that often avoid building them."""

    def __init__(self, shingles: list[np.ndarray]):
        self.shingles = shingles
        self.sets = {}
        self.bitmaps = []
        index_bits = (4 * sum(map(len, shingles)) // len(shingles) + 1).bit_length()
        for hashes in shingles:
            bitmap = np.zeros(2**index_bits, bool)
            bitmap[hashes.view(np.int64) >> (64 - index_bits)] = True
            self.bitmaps.append(int.from_bytes(np.packbits(bitmap).tobytes()))

    def __len__(self) -> int:
        return len(self.shingles)

    def __getitem__(self, text: int) -> np.ndarray:
        if text not in self.sets:
            self.sets[text] = distinct_values(self.shingles[text])
        return self.sets[text]

    def clearly_differ(self, a: int, b: int, numerator: int, denominator: int) -> bool:
        """Return True only if the Jaccard similarity is provably below ``numerator / denominator``.

        Each bit set in only one bitmap implies a shingle that occurs in only one of the texts.
        """
        min_symmetric_diff = (self.bitmaps[a] ^ self.bitmaps[b]).bit_count()
        max_total_size = len(self.shingles[a]) + len(self.shingles[b])
        return (max_total_size - min_symmetric_diff) * denominator < (
            max_total_size + min_symmetric_diff
        ) * numerator


def _overlap_counters_by_merge(sets: _ShingleSets) -> Iterator[Callable[[int], int]]:
    """Yield, for each sorted set in turn, a function giving its intersection size with another."""

    def count_overlap(j: int) -> int:
        merged = np.concatenate((sets[i], sets[j]))
        merged.sort(kind="stable")
        return int(np.count_nonzero(merged[1:] == merged[:-1]))

    for i in range(len(sets)):
        yield count_overlap


def _overlap_counters_by_index(sets: _ShingleSets) -> Iterator[Callable[[int], int]]:
    """Like :func:`_overlap_counters_by_merge`, but more expensive per set and cheaper per pair."""
    vocabulary = distinct_values(np.concatenate(list(sets)), kind="stable")
    shingle_ids = [vocabulary.searchsorted(shingles) for shingles in sets]
    in_current_set = np.zeros(len(vocabulary), bool)
    for current_ids in shingle_ids:
        in_current_set[current_ids] = True
        yield lambda j: int(np.count_nonzero(in_current_set[shingle_ids[j]]))
        in_current_set[current_ids] = False


def _find_root(parents: dict[int, int], label: int) -> int:
    while label in parents:
        parents[label] = parents.get(parents[label], parents[label])
        label = parents[label]
    return label


def find_near_duplicate_groups(
    texts: DataFrame, buckets: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Return the ``group`` of each text that has a near-duplicate, keyed by ``node`` and ``check``.

    ``texts`` has those two columns and ``text``, and may contain duplicate rows.
    ``buckets`` is the result of :func:`wicketflow.llm.banding.find_shared_buckets`.
    """
    node_buckets = store(
        buckets.groupBy("node").agg(collect_set("bucket").alias("buckets"))
    )
    weight = greatest(
        octet_length("text"), lit(jaccard.block_bytes // _MAX_TEXTS_PER_BLOCK)
    )
    prefiltered = texts.select("node", "check", "text").where(
        _bitmap_prefilter(node_buckets)
    )
    deduplicated = prefiltered.dropDuplicates(["node"])
    candidates = store(
        deduplicated.join(node_buckets, "node").withColumn("weight", weight)
    )

    def verify_pairs(members: DataFrame) -> DataFrame:
        blocks = deal_into_blocks(members, jaccard.block_bytes)
        with_texts = blocks.join(candidates.select("node", "text"), "node")
        return compare_in_tiles(
            with_texts, ["label", "bands", "text"], jaccard.links, ("a", "b")
        )

    pivot_members = store(_init_member_labels(store(_group_by_pivot(candidates))))
    initial_groups = union_find(verify_pairs(pivot_members))
    unresolved = store(_unresolved_members(pivot_members, initial_groups))
    additional_edges = verify_pairs(
        _prune_large_groups(unresolved, candidates, jaccard)
    )
    groups = union_find(additional_edges.union(initial_groups))
    return candidates.select("node", "check").join(groups, "node")


def _bitmap_prefilter(nodes: DataFrame) -> Column:
    """Build a membership filter on ``node`` from a materialised table, using a bounded bitmap.

    False positives are possible, but false negatives are not. Most texts share no bucket, so this
    avoids shuffling them into a join that would drop them.
    """
    num_words = min(nodes.count() // 2 + 1, _MAX_BITMAP_WORDS)
    word_idx = pmod(shiftright("node", 6), num_words)
    bit_idx = pmod("node", 64).cast("int")
    bit_masks = nodes.select(
        word_idx, call_function("shiftleft", lit(1).cast("long"), bit_idx)
    )
    zero_words = nodes.sparkSession.range(num_words).withColumn("bits", lit(0))
    words = zero_words.union(bit_masks).groupBy("id").agg(bit_or("bits").alias("bits"))
    bitmap = words.agg(sort_array(collect_list(struct("id", "bits")))["bits"])
    return getbit(get(bitmap.scalar(), word_idx.cast("int")), bit_idx) == 1


def _group_by_pivot(candidates: DataFrame) -> DataFrame:
    """Merge buckets with the same pivot into one ``group``, with a ``bands`` bitmask per member.

    The pivot is the member with the most shared buckets, which tends to be the original text.
    """
    # A packed long, unlike a struct, can be aggregated without sorting. The node id breaks ties.
    degree = size("buckets").cast("long")
    rank = shiftleft(degree, 56).bitwiseOR(shiftrightunsigned("node", 8))
    ranked = candidates.withColumn("rank", rank)
    members = ranked.select(
        "node", "rank", "weight", explode("buckets").alias("bucket")
    )
    pivots = members.groupBy("bucket").agg(max_by("node", "rank").alias("group"))
    band_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod("bucket", MAX_BANDS)
    )
    return (
        salted_join(members, pivots, ["bucket"], "inner", spread_by=["node"])
        .groupBy("group", "node", "weight")
        .agg(bit_or(band_mask).alias("bands"))
    )


def _init_member_labels(members: DataFrame) -> DataFrame:
    """Set ``label`` to the node id, and flag pivots and members of small groups as ``is_open``."""
    large_groups = (
        members.groupBy("group").count().where(col("count") > _SMALL_GROUP_SIZE)
    )
    with_counts = salted_join(
        members, large_groups, ["group"], "left", spread_by=["node"]
    )
    is_open = isnull("count") | (col("node") == col("group"))
    return with_counts.withColumns({"label": col("node"), "is_open": is_open}).drop(
        "count"
    )


def _unresolved_members(pivot_members: DataFrame, known_groups: DataFrame) -> DataFrame:
    """Return the members compared only with their pivot, labelled by their known group.

    ``is_open`` is false for members that have the most frequent label in their pivot group.
    """
    unresolved = pivot_members.where("NOT is_open").select(
        "group", "node", "weight", "bands"
    )
    joined = unresolved.join(known_groups.toDF("node", "label"), "node", "left")
    labelled = store(joined.withColumn("label", coalesce("label", "node")))
    label_counts = labelled.groupBy("group", "label").count()
    top_labels = label_counts.groupBy("group").agg(
        F.max(struct("count", "label"))["label"].alias("common")
    )
    with_top_label = salted_join(
        labelled, top_labels, ["group"], "inner", spread_by=["node"]
    )
    return with_top_label.withColumn("is_open", col("label") != col("common")).drop(
        "common"
    )


def _prune_large_groups(
    unresolved: DataFrame, candidates: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Prune groups whose open members exceed one block, without losing any matching pair."""
    open_weights = (
        unresolved.where("is_open").groupBy("group").agg(F.sum("weight").alias("open"))
    )
    large_groups = store(open_weights.where(col("open") > jaccard.block_bytes))
    if large_groups.isEmpty():
        return unresolved
    flagged = salted_join(
        unresolved, large_groups, ["group"], "left", spread_by=["node"]
    )
    texts = (
        flagged.dropna(subset="open")
        .select("node", "label")
        .distinct()
        .join(candidates, "node")
    )
    unmatchable = _find_unmatchable_nodes(texts, jaccard).withColumn(
        "is_hopeless", lit(True)
    )
    retained = flagged.join(unmatchable, "node", "left").where(
        "open IS NULL OR is_hopeless IS NULL"
    )
    return store(retained.select(unresolved.columns))


def _find_unmatchable_nodes(texts: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Find nodes that share too few shingles with all other labels to reach the threshold."""

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        sets = list(map(distinct_values, jaccard.shingles(batch["text"].to_pylist())))
        row_indices = segment_ids(np.fromiter(map(len, sets), np.int64))
        key_columns = {
            name: batch[name].take(row_indices) for name in ("node", "label")
        }
        return key_columns | {"shingle": np.concatenate(sets).view(np.int64)}

    shingles = store(
        map_texts(texts, explode_shingles, "node long, label long, shingle long")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("is_shared")
    )
    numerator, denominator = jaccard.ratio
    below_threshold = count("is_shared") * denominator < count("*") * numerator
    return (
        salted_join(
            shingles,
            shingle_flags.where("is_shared"),
            ["shingle"],
            "left",
            spread_by=["node"],
        )
        .groupBy("node")
        .agg(below_threshold.alias("falls_short"))
        .where("falls_short")
        .select("node")
    )
