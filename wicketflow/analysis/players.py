"""Player rankings, head-to-head matchups and name variant detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    trim,
    zeroifnull,
)

from wicketflow.functions.names import normalised_name
from wicketflow.functions.rates import ratio, total
from wicketflow.operators.cleaning import all_not_null
from wicketflow.operators.joins import salted_join, union_all
from wicketflow.operators.matches import join_deliveries
from wicketflow.operators.ordered import with_running_aggregates, running_sum
from wicketflow.runtime import materialize
from wicketflow.schemas import DISCIPLINES
from wicketflow.storage import Location, read_table


def player_comparison(spark: SparkSession, source: Location) -> DataFrame:
    """Rank batters by career runs and bowlers by career wickets.

    Ties share a rank. ``relative_place`` is the percent rank, from 0 (best) to 1 (worst).
    """
    players_df = materialize(
        union_all(
            read_table(spark, source, discipline.stats)
            .groupBy(col(discipline.name).alias("player_name"))
            .agg(F.sum(discipline.window_figures[0]).alias("total"))
            .where(all_not_null("player_name", "total"))
            .select(lit(discipline.label).alias("discipline"), "*")
            for discipline in DISCIPLINES
        )
    )
    # Each count row sorts after the players with that total, so the running sum counts only
    # players with a strictly higher total.
    counts_df = players_df.groupBy("discipline", "total").agg(count("*").alias("tally"))
    order_by = [-col("total"), isnotnull("tally"), "player_name"]
    combined_df = union_all([players_df, counts_df])
    ranked_df = with_running_aggregates(
        combined_df, ["discipline"], order_by, ahead=running_sum("tally")
    )

    discipline_stats_df = players_df.groupBy("discipline").agg(
        count("*").alias("field_size"), avg("total").alias("mean_total")
    )
    return (
        ranked_df.where(isnull("tally"))
        .join(broadcast(discipline_stats_df), "discipline")
        .select(
            *players_df.columns,
            (col("ahead") + 1).alias("place"),
            zeroifnull(ratio("ahead", col("field_size") - 1)).alias("relative_place"),
            (col("total") - col("mean_total")).alias("above_mean"),
        )
    )


def batter_bowler_matchups(spark: SparkSession, source: Location) -> DataFrame:
    """Compute head-to-head statistics for each batter and bowler who have faced each other.

    Includes only deliveries present in both archives with non-null player names. Events are
    deduplicated, keeping the first occurrence.
    """
    deliveries_df = join_deliveries(
        *(read_table(spark, source, discipline.events) for discipline in DISCIPLINES)
    )
    matchup_keys = ("player_name", "bowler_name")
    return (
        deliveries_df.where(all_not_null(*matchup_keys))
        .groupBy(*matchup_keys)
        .agg(
            count_distinct("match_id").alias("matches"),
            count("*").alias("deliveries"),
            total("runs").alias("runs"),
            total("wickets").alias("wickets"),
        )
        .withColumn("runs_per_100", ratio("runs", "deliveries", per=100))
    )


def player_name_variants(spark: SparkSession, source: Location) -> DataFrame:
    """Find names that differ only in case, whitespace or Unicode form, splitting a player's stats.

    Each variant is listed with its group's ``preferred`` spelling, which is the most frequent one
    in the window and scorecard tables. The source tables are not modified.
    """
    names_df = union_all(
        read_table(spark, source, table).select(col(discipline.name).alias("spelling"))
        for discipline in DISCIPLINES
        for table in (discipline.stats, discipline.cards)
    )
    spellings_df = materialize(
        names_df.where(trim("spelling") != "")
        .groupBy("spelling")
        .agg(count("*").alias("row_count"))
        .withColumn("player", normalised_name("spelling"))
    )
    most_frequent = min_by("spelling", struct(-col("row_count"), "spelling"))
    variant_groups_df = (
        spellings_df.groupBy("player")
        .agg(count("*").alias("spellings"), most_frequent.alias("preferred"))
        .where(col("spellings") > 1)
    )
    variants_df = salted_join(
        spellings_df, variant_groups_df, ["player"], "inner", spread_by=["spelling"]
    )
    return variants_df.drop("player")
