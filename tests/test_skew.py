"""Test that skew-handling operators match their naive equivalents and spread work across tasks."""

import math
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    desc,
    first,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from tests.comparison import assert_same_rows
from tests.tables import at
from wicketflow.operators import ordered
from wicketflow.operators.components import connected_components
from wicketflow.operators.joins import salted_join, skew_safe_anti_join
from wicketflow.operators.matches import numbered_innings
from wicketflow.operators.neighbours import nearest_neighbours
from wicketflow.operators.sampling import task_sample


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def _largest_task_share(df: DataFrame) -> float:
    partition_ids = [
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def _create_skewed_df(spark, size: int = 12_000) -> DataFrame:
    return spark.range(size).selectExpr("id", "if(id % 2 = 0, 0, id % 501) AS key")


@pytest.mark.parametrize(
    "keys",
    [["hot", "hot", None, "a"], [str(number) for number in range(500)]],
    ids=["hot", "even"],
)
@pytest.mark.parametrize("group", [["key"], []], ids=["by_key", "overall"])
def test_running_aggregates_match_native_window_functions(spark, keys, group):
    rng = Random(0)
    times = [None, at(0), at(0.00001), at(0.00002), at(1), at(-(10**8))]
    weights = [None, -0.0, 0.5, float("inf"), 1e300]
    values = [None] * 12 + [-5, 1, 2**31 - 1]
    df = spark.createDataFrame(
        [(n, *map(rng.choice, (keys, times, weights, values))) for n in range(2000)],
        "id bigint, key string, time timestamp_ntz, weight double, value int",
    )
    order_cols = ["time", "weight", "id"]
    result_df = ordered.with_running_aggregates(
        df,
        group,
        order_cols,
        number=ordered.running_count(),
        so_far=ordered.running_sum("value"),
        to_come=ordered.sum_following("value"),
        least=ordered.running_min("value"),
        record=ordered.max_preceding("value"),
        next=ordered.first_following("value"),
    )

    window_spec = Window.partitionBy(*group).orderBy(order_cols)
    preceding = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    following = window_spec.rowsBetween(1, Window.unboundedFollowing)
    expected_df = df.select(
        "*",
        row_number().over(window_spec),
        zeroifnull(F.sum("value").over(window_spec)),
        zeroifnull(F.sum("value").over(following)),
        F.min("value").over(window_spec),
        F.max("value").over(preceding),
        first("value", ignorenulls=True).over(following),
    )
    assert_same_rows(result_df, expected_df)


def test_running_aggregates_spread_hot_key_across_partitions(cluster):
    numbered_df = ordered.with_running_aggregates(
        _create_skewed_df(cluster), ["key"], ["id"], n=ordered.running_count()
    )
    assert _largest_task_share(numbered_df) < 0.3


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: ordered.with_running_aggregates(
            df, ["match_id"], ["event_id"], n=ordered.running_count()
        ),
        lambda df: salted_join(
            df,
            df.sparkSession.range(9).toDF("match_id"),
            ["match_id"],
            "left",
            ["event_id"],
        ),
        numbered_innings,
    ],
    ids=["running", "salted_join", "numbered_innings"],
)
def test_skewed_input_is_sampled_once_and_read_once(spark, operator):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    snapshots_df = _create_skewed_df(spark).selectExpr(
        "id AS event_id",
        "key AS match_id",
        "id AS event_time",
        "id AS total_score",
        "id % 20 AS overs_completed",
    )
    assert (
        len(
            operator(snapshots_df.mapInArrow(count_rows, snapshots_df.schema)).collect()
        )
        == 12_000
    )
    assert rows_read.value == 2 * 12_000


def test_task_sample_is_deterministic(spark):
    def collect_sample():
        with task_sample(spark.range(100_000), 16) as sample_df:
            return sample_df.collect()

    first_sample = collect_sample()
    assert first_sample and collect_sample() == first_sample


def test_bounded_window_frames_span_block_boundaries(spark):
    def build_columns(window_spec):
        return {"around": F.sum("id").over(window_spec.rowsBetween(-4, 2))}

    df = spark.range(1, 9_000)
    result_df = ordered.with_bounded_window_columns(
        df, [], "id", build_columns, before=4, after=2
    )
    assert_same_rows(result_df, df.withColumns(build_columns(Window.orderBy("id"))))


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = ordered.top_n_per_group(
        _create_skewed_df(spark), ["key"], [desc("id")], 2, "place"
    )
    plan = top_df._jdf.queryExecution().executedPlan().toString()
    assert "row_number(), 2, Partial" in plan.partition("Exchange")[2]
    assert_same_rows(top_df.where("key = 0"), [(11_998, 0, 1), (11_996, 0, 2)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    right_df = spark.createDataFrame(
        [(7, "a"), (7, "b"), (4, "c"), (None, "d")], "key int, v string"
    )
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], how, ["id"]),
        left_df.join(right_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(cluster):
    left_df = _create_skewed_df(cluster)
    right_df = cluster.range(501).selectExpr("id AS key", "-id AS v")
    assert _largest_task_share(left_df.join(right_df, "key")) > 0.5
    assert (
        _largest_task_share(salted_join(left_df, right_df, ["key"], "inner", ["id"]))
        < 0.3
    )


def test_anti_join_handles_duplicate_rows_without_skew(cluster):
    df = (
        _create_skewed_df(cluster)
        .select(nullif("key", lit(0)).alias("key"))
        .repartition(8)
    )
    for excluded_keys, condition in (([7], "NOT key <=> 7"), ([7, None], "key <> 7")):
        excluded_df = cluster.createDataFrame(
            [[key] for key in excluded_keys], "key bigint"
        )
        unmatched_df = skew_safe_anti_join(df, excluded_df, ["key"])
        assert_same_rows(unmatched_df, df.where(condition))
        assert _largest_task_share(unmatched_df) < 0.3


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(120)]
    star = [(f"s{n}", "hub") for n in range(60)]
    edges_df = spark.createDataFrame(
        [*chain, *star, ("x", "y"), ("y", "x"), ("z", "z")], ["a", "b"]
    )
    components_df = (
        connected_components(edges_df).groupBy("component").agg(collect_list("node"))
    )

    expected = [
        sorted({node for edge in edges for node in edge})
        for edges in (chain, star, ["xy"])
    ]
    assert sorted(sorted(nodes) for _, nodes in components_df.collect()) == expected


def _make_skewed_points() -> list[tuple]:
    rng = Random(1)
    uniform = [(rng.random(), rng.random()) for _ in range(100)]
    clustered = [
        (0.5 + rng.gauss(0, 1e-7), 0.5 + rng.gauss(0, 1e-7)) for _ in range(60)
    ]
    return [*uniform, *clustered, *[(0.25, 0.25)] * 80, (0.0, 0.0), (1.0, 1.0)]


@pytest.mark.parametrize(
    "cloud", [_make_skewed_points(), [(0.0, 0.0), (1.0, 1.0)]], ids=["many", "few"]
)
def test_nearest_neighbours_match_brute_force(spark, cloud):
    expected = []
    for point_id, point in enumerate(cloud):
        neighbours = sorted(
            (math.dist(point, other), n)
            for n, other in enumerate(cloud)
            if n != point_id
        )
        expected += [
            (point_id, rank, n, distance)
            for rank, (distance, n) in enumerate(neighbours[:3], start=1)
        ]

    points_df = spark.createDataFrame(
        [(n, *point) for n, point in enumerate(cloud)], ["n", "x", "y"]
    )
    assert_same_rows(nearest_neighbours(points_df, "n", ["x", "y"], 3), expected)
