"""Pairwise comparison within arbitrarily large groups, split into tiles of bounded size.

A group's *settled* members (``is_open`` is false) need no comparison with each other, so only pairs
with an *open* member are required. Each kind is hash-partitioned into its own blocks, and a tile
holds one or two blocks. Every required pair falls in exactly one tile, and candidate pairs are
never materialised as rows. A large group of near duplicates is almost entirely settled, so its
cost is linear in its size.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wicketflow.llm.execution import map_partitions
from wicketflow.operators.joins import salted_join
from wicketflow.runtime import parallelism

# Takes the members of two blocks, or of one block and None, and returns pairs of integers.
Comparison = Callable[[list[tuple], list[tuple] | None], Iterable[tuple[int, int]]]

_TILE_KEY = ["group", "first_block", "second_block"]
_ROWS_PER_BATCH = 1024


def deal_into_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign each member a ``block`` and the number of blocks to compare it with (``reach``).

    ``members`` must be a materialised table with ``group``, ``node``, ``weight`` and ``is_open``.
    Groups with nothing to compare are dropped.
    """
    is_open = col("is_open")
    weight = least("weight", lit(block_weight))
    open_blocks = col("open_blocks")
    settled_blocks = col("settled_blocks")
    open_weight = F.sum(when(is_open, weight))
    # Open members are replicated for each settled block, so small blocks are cheap when there are
    # few open members.
    settled_block_weight = least(
        greatest(open_weight, lit(block_weight / 8)), lit(block_weight)
    )
    group_sizes = members.groupBy("group").agg(
        ceil(open_weight / block_weight).alias("open_blocks"),
        ceil((F.sum(weight) - open_weight) / settled_block_weight).alias(
            "settled_blocks"
        ),
        count("*").alias("members"),
    )
    candidate_groups = group_sizes.where((open_blocks > 0) & (col("members") > 1))
    member_hash = xxhash64("group", "node")
    block = when(is_open, pmod(member_hash, open_blocks))
    return salted_join(
        members, candidate_groups, ["group"], "inner", spread_by=["node"]
    ).select(
        *members.columns,
        block.otherwise(open_blocks + pmod(member_hash, settled_blocks)).alias("block"),
        when(is_open, open_blocks + settled_blocks)
        .otherwise(open_blocks)
        .alias("reach"),
    )


def compare_in_tiles(
    blocks_df: DataFrame,
    columns: list[str],
    compare: Comparison,
    output_cols: tuple[str, str],
) -> DataFrame:
    """Run ``compare`` on the ``columns`` of each tile and return its pairs as ``output_cols``."""
    other_block = explode(sequence(lit(0).cast("long"), col("reach") - 1))
    tiled_df = blocks_df.withColumn("other", other_block).select(
        "group",
        least("block", "other").alias("first_block"),
        greatest("block", "other").alias("second_block"),
        "block",
        *columns,
    )
    # Tiles are compute-heavy for their size, so fix the partition count to prevent coalescing.
    num_partitions = parallelism(blocks_df.sparkSession)
    partitioned_df = tiled_df.repartition(
        num_partitions, *_TILE_KEY
    ).sortWithinPartitions(_TILE_KEY)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (pair for blocks in _iter_tiles(batches) for pair in compare(*blocks))
        while chunk := list(islice(pairs, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(values, pa.int64()) for values in zip(*chunk)],
                list(output_cols),
            )

    return map_partitions(
        partitioned_df,
        compare_partition,
        ", ".join(f"{name} long" for name in output_cols),
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, list | None]]:
    for (_, first, second), rows in groupby(
        _iter_rows(batches), key=lambda row: row[:3]
    ):
        blocks = {first: [], second: []}
        for row in rows:
            blocks[row[3]].append(row[4:])
        if blocks[first] and blocks[second]:
            yield blocks[first], None if first == second else blocks[second]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            columns = batch.slice(start, _ROWS_PER_BATCH).columns
            yield from zip(
                *(column.to_numpy(zero_copy_only=False).tolist() for column in columns)
            )
