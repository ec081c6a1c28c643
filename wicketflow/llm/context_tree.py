"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision, conditioned on the preceding
bits, has its own tree over the preceding bytes. A node counts the zeros and ones seen in its
context and assigns them the Krichevsky-Trofimov (KT) probability ``Pe``. Its weighted probability
is ``Pw = (Pe + product of its children's Pw) / 2``, so the root is a mixture over all prunings.

A *gram* packs a byte and its context into one integer: the byte in the most significant position,
then the context bytes from nearest to farthest. Nodes at depth two or deeper depend only on grams
that share their two nearest context bytes, so they can be computed in separate tasks. The top two
levels (depths zero and one) have a fixed size.
"""

import math
from collections.abc import Iterator

import numpy as np

from wicketflow.llm.arrays import segment_ids, runs

SHARD_DEPTH = 2


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma by Stirling's series, shifting ``x`` by eight for 13-digit accuracy."""
    rising_factorial = math.prod(x + step for step in range(8))
    z = x + 8
    series = (
        np.polyval([1 / 1188, -1 / 1680, 1 / 1260, -1 / 360, 1 / 12], 1 / (z * z)) / z
    )
    return (
        (z - 0.5) * np.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - np.log(rising_factorial)
    )


class Level:
    """The nodes at one tree depth, sorted by key. A key packs the decision, then the context.

    ``log_children`` is the log of the product of the children's ``Pw``, or ``None`` for leaves.
    """

    def __init__(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        log_children: np.ndarray | None = None,
    ):
        self.keys = keys
        self.counts = counts
        self.log_children = log_children
        totals = counts.sum(axis=0)
        log_kt = (
            log_gamma(counts + 0.5).sum(axis=0)
            - log_gamma(totals + 1)
            - math.log(math.pi)
        )
        if log_children is None:
            self.log_weighted = log_kt
            self.own_share = np.ones(len(keys))
        else:
            log_sum = np.logaddexp(log_kt, log_children)
            self.log_weighted = log_sum - math.log(2)
            self.own_share = np.exp(log_kt - log_sum)
        self.estimates = (counts + 0.5) / (totals + 1)

    def parents(self) -> tuple["Level", np.ndarray]:
        """Return the parent level and the index of each node's parent within it."""
        starts, child_counts = runs(self.keys >> 8)
        counts = np.add.reduceat(self.counts, starts, axis=1)
        parent = Level(
            self.keys[starts] >> 8, counts, np.add.reduceat(self.log_weighted, starts)
        )
        return parent, segment_ids(child_counts)

    def predict(
        self,
        nodes: np.ndarray,
        bits: np.ndarray,
        child_probabilities: np.ndarray | float,
    ) -> np.ndarray:
        """Return next-bit probabilities, mixing each node's estimate with its child's prediction."""
        weight = self.own_share[nodes]
        return weight * self.estimates[bits, nodes] + (1 - weight) * child_probabilities


def compute_top_level_sums(
    grams: np.ndarray, counts: np.ndarray, depth: int
) -> dict[str, np.ndarray]:
    """Compute one shard's partial sums for the depth-one nodes."""
    levels = [level.parents()[0] for level, *_ in _iter_subtrees(grams, counts, depth)]
    zeros, ones = np.concatenate([level.counts for level in levels], axis=1)
    return {
        "key": np.concatenate([level.keys for level in levels]),
        "zeros": zeros,
        "ones": ones,
        "log_children": np.concatenate([level.log_children for level in levels]),
    }


def log_probabilities(
    grams: np.ndarray, counts: np.ndarray, depth: int, top_level: Level
) -> np.ndarray:
    """Return the natural log probability of each byte given its context, for one shard of grams.

    ``top_level`` holds the depth-one nodes, aggregated across all shards.
    """
    roots, root_indices = top_level.parents()
    total = np.zeros(len(grams))
    for level, nodes, bits, probabilities in _iter_subtrees(grams, counts, depth):
        nodes = np.searchsorted(top_level.keys, level.keys >> 8)[nodes]
        probabilities = top_level.predict(nodes, bits, probabilities)
        total += np.log(roots.predict(root_indices[nodes], bits, probabilities))
    return total


def _iter_subtrees(
    grams: np.ndarray, counts: np.ndarray, depth: int
) -> Iterator[tuple[Level, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per bit position, the depth-two level and each gram's node, bit and prediction."""
    symbols, contexts = np.divmod(grams, 256**depth)
    for shift in reversed(range(8)):
        decisions = (symbols + 256) >> (shift + 1)
        bits = (symbols >> shift) & 1
        keys, nodes = np.unique(decisions * 256**depth + contexts, return_inverse=True)
        bit_counts = np.bincount(bits * len(keys) + nodes, counts, 2 * len(keys))
        level = Level(keys, bit_counts.reshape(2, -1))
        probabilities = level.predict(nodes, bits, 0.0)
        for _ in range(depth - SHARD_DEPTH):
            level, parent_indices = level.parents()
            nodes = parent_indices[nodes]
            probabilities = level.predict(nodes, bits, probabilities)
        yield level, nodes, bits, probabilities
