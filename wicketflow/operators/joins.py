"""Null-safe and skew-aware joins, and a union helper."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wicketflow.operators.sampling import MAX_SAMPLE_ROWS, task_sample
from wicketflow.runtime import parallelism

_FILTER_RANGES = 64

# Rows to sample per shuffle task, and the minimum sampled rows for a key to count as hot.
_SAMPLES_PER_TASK = 16
_HOT_KEY_MIN_SAMPLES = 3

# Salt buckets are hash partitioned, so some collide. Several small buckets per task even the load.
_SALTS_PER_TASK = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left or anti join on shared column names using null-safe equality."""
    right_aliases = {column: f"_right_{column}" for column in on}
    conditions = [
        col(column).eqNullSafe(col(alias)) for column, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup_by_key(
    read: Callable[[Column], DataFrame], batch_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key occurs in ``batch_df``.

    ``read(condition)`` returns the stored rows that match a predicate. The batch's values of the
    first key column are covered by a bounded number of range predicates, which enables data
    skipping on a table sorted by key. ``batch_df`` is read several times and should be cached.
    """
    key_values = batch_df.select(key_cols[0]).dropna().distinct()
    keys_per_range = key_values.count() // _FILTER_RANGES + 1
    range_id = floor(monotonically_increasing_id() / keys_per_range).alias("turn")
    bucketed_keys = (
        key_values.sort(key_cols[0])
        .coalesce(_FILTER_RANGES)
        .select(key_cols[0], range_id)
    )
    ranges = (
        bucketed_keys.groupBy("turn")
        .agg(F.min(key_cols[0]), F.max(key_cols[0]))
        .collect()
    )
    range_filter = _any_of(
        [col(key_cols[0]).between(lower, upper) for _, lower, upper in ranges]
    )
    return read(range_filter).join(
        batch_df.select(*key_cols), list(key_cols), "left_semi"
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


class SaltedRows:
    """The large side of a join, with hot keys salted into buckets of at most one task's workload.

    ``spread_by`` names columns that distinguish rows with the same join key. Keys are sampled
    eagerly. If none is hot, a regular join is used.
    """

    def __init__(self, df: DataFrame, on: Sequence[str], spread_by: Sequence[str]):
        self.rows = df
        self.on = list(on)
        self.salts = None
        # Cast so that both sides hash the join key as the same type. A hash collision with a hot
        # key is harmless: the colliding key is salted too.
        key_hash = xxhash64(*[col(key).try_cast(df.schema[key].dataType) for key in on])
        if tasks_per_key := hot_keys(df, key_hash):
            salt_counts = {
                key: num_tasks * _SALTS_PER_TASK
                for key, num_tasks in tasks_per_key.items()
            }
            salt, self.salts = salt_columns(key_hash, salt_counts, spread_by)
            self.rows = df.withColumn("_salt", salt)
            self.on = [*on, "_salt"]

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join with ``other``, returning the same rows as an unsalted join."""
        if self.salts is None:
            return self.rows.join(other, self.on, how)
        return self.rows.join(other.withColumn("_salt", self.salts), self.on, how).drop(
            "_salt"
        )

    @contextmanager
    def cached(self) -> Iterator["SaltedRows"]:
        """Yield a partitioned, sorted and cached copy, so each join shuffles only the other side.

        Use materialised input, so that partitions lost with an executor can simply be reread.
        """
        num_partitions = parallelism(self.rows.sparkSession)
        cached_df = (
            self.rows.repartition(num_partitions, *self.on)
            .sortWithinPartitions(self.on)
            .persist()
        )
        cached_copy = copy(self)
        cached_copy.rows = cached_df.hint("merge")
        try:
            yield cached_copy
        finally:
            cached_df.unpersist()


def hot_keys(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each hot ``key_hash`` to the number of shuffle tasks it needs, estimated from a sample.

    A hot key has more rows than an average shuffle partition, so there are fewer hot keys than
    partitions regardless of table size.
    """
    with task_sample(df.select(key_hash), _SAMPLES_PER_TASK) as sample_df:
        key_counts = Counter(
            key for (key,) in sample_df.orderBy(1).limit(MAX_SAMPLE_ROWS).collect()
        )
    num_tasks = parallelism(df.sparkSession)
    sample_size = key_counts.total()
    tasks_per_key = {
        key: math.ceil(n * num_tasks / sample_size) for key, n in key_counts.items()
    }
    return {
        key: n
        for key, n in tasks_per_key.items()
        if n > 1 and key_counts[key] >= _HOT_KEY_MIN_SAMPLES
    }


def salt_columns(
    key_hash: Column, salt_counts: Mapping[int, int], spread_by: Sequence[str]
) -> tuple[Column, Column]:
    """Return a per-row salt for the skewed side, and all salts exploded for the other side."""
    keys, counts = (
        lit(list(values)).cast("array<bigint>")
        for values in (salt_counts, salt_counts.values())
    )
    hot_key_salt_count = map_from_arrays(keys, counts)[key_hash].cast("int")
    num_salts = when(key_hash.isin(list(salt_counts)), hot_key_salt_count).otherwise(1)
    return pmod(F.hash(*spread_by), num_salts), explode(sequence(lit(0), num_salts - 1))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Perform ``left.join(right, on, how)``, salting the hot keys of ``left`` to reduce skew.

    Adaptive query execution also splits skewed joins, but not when one side comes directly from an
    aggregation, as most lookup tables here do.
    """
    return SaltedRows(left, on, spread_by).join(right, how)


def skew_safe_anti_join(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key does not occur in ``right``, using null-safe equality.

    Salting cannot separate exact duplicates, so rows with hot keys are not shuffled. Instead, the
    few hot keys that occur in ``right`` are broadcast.
    """
    key_hash = xxhash64(*key_cols)
    right_keys = right.select(*key_cols)
    is_hot = key_hash.isin(list(hot_keys(left, key_hash)))
    broadcast_keys = broadcast(right_keys.where(is_hot).distinct())
    return union_all(
        null_safe_join(left.where(condition), excluded_keys, key_cols, "left_anti")
        for condition, excluded_keys in (
            (is_hot, broadcast_keys),
            (~is_hot, right_keys),
        )
    )
