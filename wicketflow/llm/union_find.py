"""Distributed union-find over 64-bit node ids.

Each task runs a local union-find on a bounded chunk of edges and proposes, as each node's leader,
the member of its local component with the lowest seeded hash. Each node takes its lowest-hash
candidate, and edges that still connect different leaders go into the next iteration. A leader's
hash is no greater than that of any of the node's neighbours, so the graph shrinks geometrically
regardless of its shape. No task ever needs all edges of one node.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from wicketflow.llm.arrays import mix64
from wicketflow.llm.checkpoints import store
from wicketflow.llm.execution import map_partitions
from wicketflow.operators.joins import salted_join


def union_find(edges: DataFrame, links_per_task: int = 2**19) -> DataFrame:
    """Return the connected component (``group``) of each ``node`` that has an edge to another node.

    ``edges`` has columns ``a`` and ``b``. A group's id is the id of one of its nodes.
    """
    leader_mappings = []
    for seed in count():
        edges = store(edges.where(col("a") != col("b")))
        num_tasks = -(-edges.count() // links_per_task)
        if num_tasks == 0:
            break
        local_union_find = partial(
            _union_find_partition, seed=seed, links_per_task=links_per_task
        )
        # Edges of one component are mostly written together, and coalesce preserves that locality.
        candidates = store(
            map_partitions(
                edges.coalesce(num_tasks), local_union_find, "a long, b long, draw long"
            )
        )
        best_candidates = candidates.groupBy(col("a").alias("node")).agg(
            min_by("b", "draw").alias("group")
        )
        leader_mappings.append(store(best_candidates))
        edges = _links_between_leaders(candidates, leader_mappings[-1])

    groups = leader_mappings.pop() if leader_mappings else edges.toDF("node", "group")
    for leaders in reversed(leader_mappings):
        merged = groups.toDF("group", "merged")
        joined = salted_join(leaders, merged, ["group"], "left", spread_by=["node"])
        groups = store(
            joined.select("node", coalesce("merged", "group").alias("group"))
        )
    return groups


def min_component_labels(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Label nodes ``0 .. size - 1`` with the smallest node reachable via edges ``src``-``dst``."""
    parent = np.arange(size)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent


def _union_find_partition(
    batches: Iterator[pa.RecordBatch], seed: int, links_per_task: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_batches(batches, links_per_task):
        endpoints = np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
        hashes = mix64(endpoints.view(np.uint64) + np.uint64(seed)).view(np.int64)
        unique_hashes, first_idx, inverse_idx = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = min_component_labels(*np.split(inverse_idx, 2), len(unique_hashes))
        yield pa.record_batch(
            {
                "a": endpoints[first_idx],
                "b": endpoints[first_idx[roots]],
                "draw": unique_hashes[roots],
            }
        )


def _chunk_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while len(table) >= size:
            yield table[:size]
            table = table[size:]
        buffer = table.to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _links_between_leaders(candidates: DataFrame, leaders: DataFrame) -> DataFrame:
    a_leaders = leaders.toDF("a", "a_leader")
    b_leaders = leaders.toDF("b", "b_leader")
    joined = salted_join(candidates, b_leaders, ["b"], "inner", spread_by=["a"]).join(
        a_leaders, "a"
    )
    return joined.select(
        col("a_leader").alias("a"), col("b_leader").alias("b")
    ).distinct()
