"""Approximate aggregates across all players, computed from fixed-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    count,
    explode,
    get,
    grouping_id,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    trunc,
    when,
    xxhash64,
    year,
)

from wicketflow.operators.joins import union_all
from wicketflow.schemas import BATTING, DISCIPLINES
from wicketflow.storage import Location, read_table

PERCENTILES = [10, 25, 50, 75, 90, 99]

# A theta sketch retains the 2**14 smallest hashes. It is exact up to that cardinality, has a
# standard error of 0.8% above it, and is unaffected by row order or duplicates.
_SKETCH_BITS = 14


def _build_theta_sketch(string_col: str) -> Column:
    """Build a theta sketch of the distinct non-null strings in a column.

    Values are hashed first because the sketch ignores empty strings.
    """
    return theta_sketch_agg(
        when(isnotnull(string_col), xxhash64(string_col)), _SKETCH_BITS
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    return theta_sketch_estimate(theta_union_agg(sketch_col, _SKETCH_BITS))


def approx_active_players(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate how many players and matches were active per day, month and year, and overall.

    Events are scanned once to build daily sketches, which are merged for the longer periods.
    """
    events_df = union_all(
        read_table(spark, source, discipline.events)
        .where(isnotnull("event_time"))
        .withColumnRenamed(discipline.name, "name")
        .select(to_date("event_time").alias("day"), "name", "match_id")
        for discipline in DISCIPLINES
    )
    daily_df = events_df.groupBy("day").agg(
        count("*").alias("events"),
        _build_theta_sketch("name").alias("names"),
        _build_theta_sketch("match_id").alias("match_ids"),
    )
    grains = ["day", "month", "year", "all"]
    rollup_df = (
        daily_df.withColumns(
            {"month": trunc("day", "month"), "year": trunc("day", "year")}
        )
        .rollup("year", "month", "day")
        .agg(
            get(lit(grains), bit_count(grouping_id())).alias("grain"),
            F.sum("events").alias("event_count"),
            _estimate_distinct_count("names").alias("players"),
            _estimate_distinct_count("match_ids").alias("matches"),
        )
    )
    period_start = coalesce("day", "month", "year").alias("period_start")
    return rollup_df.select("grain", period_start, "event_count", "players", "matches")


def approx_strike_rate_percentiles(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate per-season strike rate percentiles over all stored windows as a scouting benchmark.

    The quantile sketch has a relative rank error of at most 1/10,000.
    """
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    seasons_df = (
        read_table(spark, source, BATTING.stats)
        .where(isnotnull("strike_rate"))
        .groupBy(year("window_start").alias("season"))
        .agg(
            count("*").alias("window_count"),
            percentile_approx("strike_rate", quantiles, accuracy=10_000).alias("rates"),
        )
    )
    by_percentile = explode(map_from_arrays(lit(PERCENTILES), "rates"))
    exploded_df = seasons_df.select("*", by_percentile.alias("pct", "strike_rate"))
    return exploded_df.select("season", "pct", "window_count", "strike_rate")
