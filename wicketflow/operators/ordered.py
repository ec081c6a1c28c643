"""Skew-aware running aggregates over ordered groups of any size.

A window function processes each group in a single task, which fails when one placeholder name
accounts for a third of the rows, or when the group is the whole table. This module detects large
groups by sampling and range-partitions them into slices. Each slice is windowed independently and
then combined with the aggregate of the preceding slices in its group. If there are no large groups,
the plan is a regular window. Sampling affects only load balancing; the results are exact.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    from_json,
    get,
    greatest,
    inline_outer,
    isnotnull,
    last,
    least,
    lit,
    min_by,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from wicketflow.operators.joins import null_safe_join
from wicketflow.operators.sampling import MAX_SAMPLE_ROWS, task_sample

# Rows to sample per shuffle task, and the minimum sampled rows for a group to be sliced.
_SAMPLES_PER_TASK = 8
_LARGE_GROUP_MIN_SAMPLES = 3

_WINDOW_BLOCK_SIZE = 4_096


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value`` within a group, in reverse order if ``backwards`` is set.

    ``fold`` is the window aggregate, ``summarise`` computes its final value for a whole slice (from
    the value and each row's sort key), and ``combine`` merges in any carry-over from other slices.
    """

    value: Column | str
    fold: Callable[[Column | str], Column]
    summarise: Callable[[Column | str, Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_own_row: bool = False
    backwards: bool = False


def running_sum(value: Column | str) -> RunningAggregate:
    """Sum up to and including the current row, treating nulls as 0."""
    return RunningAggregate(
        value,
        fold=F.sum,
        summarise=lambda values, _: F.sum(values),
        combine=lambda partial_sum, carry_over: zeroifnull(partial_sum)
        + zeroifnull(carry_over),
        includes_own_row=True,
    )


def sum_following(value: Column | str) -> RunningAggregate:
    """Sum the following rows, treating nulls as 0."""
    return replace(running_sum(value), includes_own_row=False, backwards=True)


def running_count() -> RunningAggregate:
    """Number the rows within each group, starting at 1."""
    return running_sum(lit(1))


def max_preceding(value: Column | str) -> RunningAggregate:
    """Take the maximum over the preceding rows."""
    return RunningAggregate(
        value, fold=F.max, summarise=lambda values, _: F.max(values), combine=greatest
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Take the minimum up to and including the current row."""
    return RunningAggregate(
        value,
        fold=F.min,
        summarise=lambda values, _: F.min(values),
        combine=least,
        includes_own_row=True,
    )


def first_following(value: Column | str) -> RunningAggregate:
    """Take the first non-null value after the current row."""
    return RunningAggregate(
        value,
        fold=lambda values: last(values, ignorenulls=True),
        summarise=lambda values, sort_key: min_by(
            values, when(isnotnull(values), sort_key)
        ),
        combine=coalesce,
        backwards=True,
    )


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, grouped by ``group_cols`` and sorted by ``order_by``.

    ``order_by`` takes expressions without a sort direction. They are sorted ascending with nulls
    first and should together be unique within a group. The input is read and shuffled once, but it
    is also sampled eagerly, so materialise it if it is expensive to compute.
    """
    sort_key = struct(_group_hash(group_cols).alias("group_hash"), *order_by)
    sort_key_type = df.select(sort_key).schema[0].dataType.toNullable()
    sort_key = sort_key.cast(sort_key_type)
    if split_points := _sample_split_points(df.select(sort_key.alias("position"))):
        window_input_df = _assign_slices(
            df, group_cols, sort_key, split_points, aggregates
        )
        partition_cols = [*group_cols, "_slice"]
    else:
        window_input_df, partition_cols = df, group_cols

    columns = []
    for name, agg in aggregates.items():
        window = _running_window(
            partition_cols, order_by, agg.backwards, agg.includes_own_row
        )
        carry_over = col(f"_carried_{name}") if split_points else lit(None)
        columns.append(
            agg.combine(agg.fold(agg.value).over(window), carry_over).alias(name)
        )
    return window_input_df.select(*df.columns, *columns)


def _running_window(
    partition_cols: Sequence[str],
    order_by: Sequence[Column | str],
    descending: bool,
    own_row: bool,
) -> WindowSpec:
    direction = desc if descending else asc
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, 0 if own_row else -1)


def _group_hash(group_cols: Sequence[str]) -> Column:
    """Hash the group key for slicing. A collision only makes groups share their split points."""
    return xxhash64(lit(0), *group_cols)


def _sample_split_points(sort_keys_df: DataFrame) -> list[Row]:
    """Return up to ``MAX_SAMPLE_ROWS`` sampled sort keys from large groups, in sorted order."""
    with task_sample(sort_keys_df, _SAMPLES_PER_TASK) as sample_df:
        sample_rows = (
            sample_df.orderBy("position")
            .limit(MAX_SAMPLE_ROWS)
            .select("position.group_hash", to_json("position").alias("position"))
            .collect()
        )
    group_counts = Counter(row.group_hash for row in sample_rows)
    return [
        row
        for row in sample_rows
        if group_counts[row.group_hash] >= _LARGE_GROUP_MIN_SAMPLES
    ]


def _assign_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_key: Column,
    split_points: list[Row],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Add ``_slice`` and its carry-over columns, all of which are null outside large groups."""
    is_large_group = _group_hash(group_cols).isin(
        {point.group_hash for point in split_points}
    )
    sliced_df = df.withColumns(
        {"_position": sort_key, "_slice": when(is_large_group, 0)}
    )
    for step in _binary_search_steps(
        split_points, sliced_df.schema["_position"].dataType
    ):
        sliced_df = sliced_df.withColumn("_slice", step)

    # Spark reuses a shuffle for the slice totals and the window only if both read the same rows
    # and columns. Packing each row into an array blocks predicate pushdown and column pruning.
    value_cols = [column for column in df.columns if column not in group_cols]
    packed_row = array(
        struct(*value_cols, isnotnull("_slice").alias("_is_sliced"))
    ).alias("_row")
    shuffled_df = sliced_df.select(*group_cols, "_slice", packed_row).repartition(
        *group_cols, "_slice"
    )
    unpacked_df = shuffled_df.select(*group_cols, "_slice", inline_outer("_row"))
    large_groups_df = unpacked_df.where("_is_sliced").withColumn("_position", sort_key)
    carry_over_df = _slice_carry_over(large_groups_df, group_cols, aggregates)
    return null_safe_join(
        unpacked_df, broadcast(carry_over_df), [*group_cols, "_slice"], "left"
    )


def _binary_search_steps(
    split_points: list[Row], sort_key_type: StructType
) -> Iterator[Column]:
    """Yield binary search steps that count the split points at or before each row.

    Each step appends one bit to ``_slice``. Its split points are held in a constant array,
    serialised as JSON to support any column type.
    """
    sort_key = col("_position")
    shifted_slice = col("_slice") * 2
    for bit in reversed(range(len(split_points).bit_length())):
        midpoints_json = ",".join(
            point.position for point in split_points[2**bit - 1 :: 2 ** (bit + 1)]
        )
        midpoint = get(
            from_json(lit(f"[{midpoints_json}]"), ArrayType(sort_key_type)), "_slice"
        )
        yield shifted_slice + when(midpoint <= sort_key, 1).otherwise(0)


def _slice_carry_over(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute each slice's carry-over from the other slices in its group.

    There are at most two slices per split point, which bounds the size of the window and result.
    """
    sort_key = col("_position")
    slice_totals = [
        agg.summarise(agg.value, sort_key).alias(name)
        for name, agg in aggregates.items()
    ]
    carry_over_cols = [
        agg.fold(name)
        .over(_running_window(group_cols, ["_slice"], agg.backwards, own_row=False))
        .alias(f"_carried_{name}")
        for name, agg in aggregates.items()
    ]
    return (
        sliced_df.groupBy(*group_cols, "_slice")
        .agg(*slice_totals)
        .select(*group_cols, "_slice", *carry_over_cols)
    )


def with_bounded_window_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    row_number_col: str,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    before: int,
    after: int = 0,
) -> DataFrame:
    """Add window columns that span at most ``before`` preceding and ``after`` following rows.

    ``row_number_col`` must number the rows of each group without gaps. Groups are split into
    fixed-size blocks, and rows near a block boundary are replicated to the adjacent block.
    """

    def get_block_id(offset: int) -> Column:
        return floor((col(row_number_col) + offset) / _WINDOW_BLOCK_SIZE)

    replicated_df = df.withColumn(
        "_block", explode(sequence(get_block_id(-after), get_block_id(before)))
    )
    window = Window.partitionBy(*group_cols, "_block").orderBy(row_number_col)
    return (
        replicated_df.withColumns(build_columns(window))
        .where(col("_block") == get_block_id(0))
        .drop("_block")
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so this is safe for large groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)
