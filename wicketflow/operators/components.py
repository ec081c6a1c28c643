"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Every iteration merges each node into one of its neighbours, so the graph shrinks geometrically and
the number of iterations is logarithmic in its size, regardless of its diameter.

The joins are salted because contraction creates high-degree nodes that skew the join keys.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from wicketflow.operators.joins import salted_join
from wicketflow.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in undirected ``edges`` (columns ``a`` and ``b``).

    Two nodes have the same ``component`` if and only if a path connects them. Self-loops are
    ignored.
    """
    edges = _normalize_links(edges)
    leader_mappings = []
    for seed in count():
        leader_mappings.append(materialize(_choose_leaders(edges, seed)))
        edges = _normalize_links(_contract(edges, leader_mappings[-1]))
        if edges.isEmpty():
            break

    # Propagating labels from the smallest graph to the largest keeps all but the last join small.
    components = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leader_mappings):
        leader_components = components.withColumnRenamed("node", "leader")
        joined = salted_join(
            leaders, leader_components, ["leader"], "left", spread_by=["node"]
        )
        component = coalesce("component", "leader").alias("component")
        components = materialize(joined.select("node", component))
    return components


def _normalize_links(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(edges.where(col("a") != col("b")).select(*endpoints).distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader from itself and its neighbours, by lowest seeded hash."""
    endpoints = [
        struct(xxhash64(lit(seed), c).alias("draw"), col(c).alias("id")) for c in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    a_leaders = leaders.toDF("a", "a_leader")
    b_leaders = leaders.toDF("b", "b_leader")
    edges = materialize(salted_join(edges, a_leaders, ["a"], "inner", spread_by=["b"]))
    edges = salted_join(edges, b_leaders, ["b"], "inner", spread_by=["a"])
    return edges.select(col("a_leader").alias("a"), col("b_leader").alias("b"))
