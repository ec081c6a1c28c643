"""Near-duplicate vector detection using sorted random-projection LSH (Charikar, 2002).

Each pass computes a key that records which side of 63 random hyperplanes a vector lies on. Sorting
by that key places vectors separated by a small angle close together. Each vector is compared with a
sliding window of successors, and the verified pairs from all passes form connected components.

The number of passes is chosen so that a linked pair is likely to share a key prefix (a bucket) in
at least one. If a bucket exceeds the window size, all of its vectors that are still in different
components are compared in tiles, so the miss rate does not grow with bucket size.

A window covers only part of a large group, so links within each component are then counted exactly.
By the triangle inequality, vectors within half the maximum allowed angle of their component's
centroid are all linked to each other. Only the remaining vectors need tiled comparison.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    forall,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wicketflow.llm.checkpoints import store
from wicketflow.llm.columns import fingerprint, let, quotient
from wicketflow.llm.execution import map_partitions, map_shards
from wicketflow.llm.tiles import compare_in_tiles, deal_into_blocks
from wicketflow.llm.union_find import min_component_labels, union_find
from wicketflow.operators.joins import salted_join, union_all
from wicketflow.operators.ordered import running_count, with_running_aggregates

_KEY_BITS = 63
_VECTORS_PER_SHARD = 2048
_BLOCK_VECTORS = 1024

_Rows = pa.RecordBatch | pa.Table


def find_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    window: int = 128,
    miss_rate: float = 1e-3,
    passes_per_batch: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return one row per vector with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors (``embedding``) are linked if their double-precision cosine similarity is at least
    ``threshold``. There are no false positives. A pair exactly at the threshold is missed with
    probability at most ``miss_rate``, regardless of how densely the vectors cluster. ``n_links``
    counts the other rows linked to a row. ``component_id`` is the minimum ID in the connected
    component, and the row with that ID is flagged as ``kept``.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Duplicate rows are linked and get identical
    results. A null ID is never kept, and is the component ID only if the component has no other.

    Each pass shuffles the vectors, so ``passes_per_batch`` trades disk space against the number of
    jobs.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    if not 0 < window <= _VECTORS_PER_SHARD:
        raise ValueError(
            f"The window must be between 1 and {_VECTORS_PER_SHARD} vectors."
        )
    vector = col("embedding")
    df = embeddings.select(
        col("vec_id").cast("long"),
        when(_is_valid_vector(vector), vector).alias("vector"),
    )
    df = df.select(
        "*", when(isnotnull("vector"), struct(*fingerprint("vector"))).alias("print")
    )
    vectors = _deduplicate_vectors(df)

    count = vectors.count()
    passes = range(passes_needed(count, threshold, window, miss_rate))
    pass_batches = [
        passes[i : i + passes_per_batch] for i in passes[::passes_per_batch]
    ]
    keys = {batch: _keys(vectors, batch, seed) for batch in pass_batches}
    links = union_all(
        store(_find_window_links(vectors, keys[batch], batch, threshold, window))
        for batch in pass_batches
    )
    buckets = _find_oversized_buckets(
        union_all(keys.values()), _prefix_bits(count, window), window
    )
    groups = _merge_groups_in_oversized_buckets(
        union_find(links), buckets, vectors, pass_batches, threshold
    )
    unit = _normalise(col("vector").cast("array<double>"))
    members = store(
        vectors.join(groups, "node").withColumn("unit", unit).drop("vector")
    )

    stats = vectors.join(
        _summarise_components(members, threshold), "node", "left"
    ).select(
        "print",
        coalesce("n_links", col("copies") - 1).alias("n_links"),
        coalesce("component_id", "first_id").alias("component_id"),
    )
    component = coalesce("component_id", "vec_id")
    return salted_join(
        df.drop("vector"), stats, ["print"], "left", spread_by=["vec_id"]
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        coalesce(col("vec_id") == component, lit(False)).alias("kept"),
    )


def passes_needed(
    num_vectors: int, threshold: float, window: int, miss_rate: float
) -> int:
    """Return the number of passes needed to stay within ``miss_rate``.

    A pair is compared, in a window or a tile, if its keys share a prefix in any pass.
    """
    collision_prob = (1 - math.acos(threshold) / math.pi) ** _prefix_bits(
        num_vectors, window
    )
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def _prefix_bits(num_vectors: int, window: int) -> int:
    """Return the prefix length at which uniformly filled buckets hold at most half a window."""
    return math.ceil(math.log2(max(num_vectors / window, 1))) + 1


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(vector, lambda x: isnotnull(x) & (F.abs(x) < math.inf))
    return all_finite & exists(vector, lambda x: x != 0)


def _dot(a: Column, b: Column) -> Column:
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _normalise(vector: Column) -> Column:
    """L2-normalise a vector, scaling by its largest magnitude first to keep squares in range."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(divisor, lambda d: transform(values, lambda x: try_divide(x, d)))

    max_abs = greatest(array_max(vector), -array_min(vector))
    return let(divide(vector, max_abs), lambda v: divide(v, sqrt(_dot(v, v))))


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return each distinct valid ``vector`` with a ``node`` ID and its row count (``copies``)."""
    by_fingerprint = df.dropna(subset="print").groupBy("print")
    distinct = by_fingerprint.agg(
        F.first("vector").alias("vector"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    return store(distinct.withColumn("node", monotonically_increasing_id()))


def _group_by_dimension(rows: _Rows) -> Iterator[tuple[_Rows, np.ndarray]]:
    """Yield the rows for each ``vector`` dimension, with their double-precision unit vectors.

    Vectors keep their input type until this point, which often halves the shuffle size per pass.
    """
    dims = pc.list_value_length(rows["vector"])
    for dim in dims.unique():
        group = rows.filter(pc.equal(dims, dim))
        yield group, _normalise_rows(
            pc.list_flatten(group["vector"]).to_numpy().reshape(len(group), -1)
        )


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    matrix = vectors.astype(float)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _keys(vectors: DataFrame, passes: range, seed: int) -> DataFrame:
    """Compute the projection ``key`` of each ``node`` for each of the given passes."""
    project = partial(_projection_keys, passes=passes, seed=seed)
    inputs = vectors.select("node", col("print.node").alias("tie"), "vector")
    return store(
        map_partitions(
            inputs, project, "pass long, length long, key long, tie long, node long"
        )
    )


def _find_window_links(
    vectors: DataFrame, keys: DataFrame, passes: range, threshold: float, window: int
) -> DataFrame:
    """Return links connecting the pairs verified by sliding-window comparison in these passes.

    Only the keys are sorted; the vectors are then joined in and sharded by rank.
    """
    ranked = with_running_aggregates(
        keys, ["pass"], ["length", "key", "tie"], rank=running_count()
    )
    ranks = ranked.groupBy("node").agg(
        collect_list(struct("pass", "rank")).alias("places")
    )

    # Replicate each shard's first vectors to the previous shard, whose last windows overlap them.
    rank = col("rank")
    shard_indices = sequence(
        quotient(rank - window, _VECTORS_PER_SHARD), quotient(rank, _VECTORS_PER_SHARD)
    )
    sharded = (
        vectors.join(ranks, "node")
        .select("node", "vector", inline("places"))
        .withColumn("part", explode(shard_indices))
        .select(
            (col("part") * passes.stop + col("pass")).alias("shard"),
            "rank",
            "node",
            "vector",
        )
    )
    compare = partial(_compare_windows, threshold=threshold, window=window)
    return map_shards(sharded, compare, "a long, b long").distinct()


def _projection_keys(
    batches: Iterator[pa.RecordBatch], passes: range, seed: int
) -> Iterator[pa.RecordBatch]:
    for rows, matrix in (
        group for batch in batches for group in _group_by_dimension(batch)
    ):
        count, dim = matrix.shape
        for pass_id in passes:
            planes = np.random.default_rng([seed, pass_id]).standard_normal(
                (dim, _KEY_BITS)
            )
            keys = (matrix @ planes > 0) @ (1 << np.arange(_KEY_BITS))
            columns = {
                "pass": np.full(count, pass_id),
                "length": np.full(count, dim),
                "key": keys,
            }
            yield pa.record_batch(columns | {"tie": rows["tie"], "node": rows["node"]})


def _compare_windows(shard: pa.Table, threshold: float, window: int) -> dict:
    """Compare vectors in sliding windows and link each to its component's root in this shard."""
    links = []
    for rows, matrix in _group_by_dimension(shard.sort_by("rank")):
        pairs = []
        for start in range(0, len(matrix), window):
            candidates = matrix[start : start + 2 * window]
            linked = candidates[:window] @ candidates.T >= threshold
            pairs.append(np.argwhere(np.tril(np.triu(linked, 1), window)) + start)
        nodes = rows["node"].to_numpy()
        roots = nodes[min_component_labels(*np.concatenate(pairs).T, len(nodes))]
        links.append(np.stack([nodes, roots])[:, nodes != roots])
    return dict(zip("ab", np.ascontiguousarray(np.concatenate(links, axis=1))))


def _find_oversized_buckets(
    keys: DataFrame, prefix_bits: int, window: int
) -> DataFrame:
    """Return the nodes in buckets larger than ``window``, one ``group`` per ``pass`` and prefix."""
    prefix = shiftright("key", _KEY_BITS - prefix_bits)
    bucketed = keys.select(
        "pass", "node", xxhash64("pass", "length", prefix).alias("group")
    )
    oversized = (
        bucketed.groupBy("group").count().where(col("count") > window).drop("count")
    )
    return salted_join(bucketed, oversized, ["group"], "inner", spread_by=["node"])


def _merge_groups_in_oversized_buckets(
    groups: DataFrame,
    buckets: DataFrame,
    vectors: DataFrame,
    pass_batches: list[range],
    threshold: float,
) -> DataFrame:
    """Merge the ``groups`` that are linked by any pair within an oversized bucket.

    Bucket members are labelled with their current group. Those with the most common label are
    already connected, so they need not be compared with each other.
    """
    grouped = buckets.join(groups.toDF("node", "label"), "node", "left")
    labelled = store(grouped.withColumn("label", coalesce("label", "node")))
    if labelled.isEmpty():
        return groups
    sizes = labelled.groupBy("group", "label").count()
    modes = sizes.groupBy("group").agg(
        F.max(struct("count", "label"))["label"].alias("common")
    )
    members = store(
        salted_join(labelled, modes, ["group"], "inner", spread_by=["node"])
        .withColumns({"is_open": col("label") != col("common"), "weight": lit(1)})
        .drop("common")
    )
    blocks = store(deal_into_blocks(members, _BLOCK_VECTORS))
    connect = partial(_connect_labels, threshold=threshold)

    def find_links(passes: range) -> DataFrame:
        candidates = blocks.where(col("pass").isin(*passes)).join(vectors, "node")
        return store(
            compare_in_tiles(candidates, ["label", "vector"], connect, ("a", "b"))
        )

    links = union_all(map(find_links, pass_batches))
    return groups if links.isEmpty() else union_find(links.union(groups))


def _connect_labels(
    first: list[tuple], second: list[tuple] | None, threshold: float
) -> Iterator[tuple[int, int]]:
    """Return a spanning set of label pairs that connects the linked vectors in a tile."""
    labels, vectors = map(np.array, zip(*first, *(second or ())))
    unique_labels, codes = np.unique(labels, return_inverse=True)
    matrix = _normalise_rows(vectors)
    offset = len(first) if second else 0
    a, b = np.nonzero(matrix[: len(first)] @ matrix[offset:].T >= threshold)
    roots = unique_labels[
        min_component_labels(codes[a], codes[offset + b], len(unique_labels))
    ]
    return zip(unique_labels[unique_labels != roots], roots[unique_labels != roots])


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute the unit-length centroid of each ``group``."""
    return (
        members.select("group", posexplode("unit").alias("axis", "value"))
        .groupBy("group", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("group")
        .agg(sort_array(collect_list(struct("axis", "value"))).alias("sums"))
        .select("group", _normalise(col("sums.value")).alias("centre"))
    )


def _summarise_components(members: DataFrame, threshold: float) -> DataFrame:
    """Compute the exact ``n_links`` and the ``component_id`` of each ``node`` in a ``group``."""
    is_core = (
        _dot(col("unit"), col("centre")) > math.cos(math.acos(threshold) / 2) + 1e-9
    )
    flagged = store(
        salted_join(
            members, _compute_centroids(members), ["group"], "inner", spread_by=["node"]
        )
        .withColumns({"is_open": ~is_core.eqNullSafe(True), "weight": lit(1)})
        .drop("centre", "print")
    )

    count_links = partial(_count_links, threshold=threshold)
    blocks = deal_into_blocks(flagged, _BLOCK_VECTORS)
    counts = compare_in_tiles(
        blocks, ["node", "copies", "unit"], count_links, ("node", "compared")
    )
    node_totals = counts.groupBy("node").agg(F.sum("compared").alias("compared"))
    groups = flagged.groupBy("group").agg(
        F.min("first_id").alias("component_id"),
        F.sum(when(~col("is_open"), col("copies"))).alias("core"),
    )
    known_links = when(col("is_open"), col("copies")).otherwise(col("core")) - 1
    return (
        salted_join(flagged, groups, ["group"], "inner", spread_by=["node"])
        .join(node_totals, "node", "left")
        .select(
            "node",
            (known_links + zeroifnull("compared")).alias("n_links"),
            "component_id",
        )
    )


def _count_links(
    first: list[tuple], second: list[tuple] | None, threshold: float
) -> Iterator[tuple[int, int]]:
    """Count each node's links to other nodes in a tile, weighted by those nodes' row counts."""
    nodes, copies, matrix = map(np.array, zip(*first))
    other_nodes, other_copies, other_matrix = map(np.array, zip(*(second or first)))
    linked = matrix @ other_matrix.T >= threshold
    if second is None:
        linked = np.triu(linked, 1)
    yield from zip(nodes, linked @ other_copies)
    yield from zip(other_nodes, copies @ linked)
