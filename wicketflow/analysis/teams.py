"""Team, venue and umpire statistics, computed from the latest details record for each match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    min_by,
    struct,
    when,
    year,
)

from wicketflow.functions.rates import ratio
from wicketflow.operators.components import connected_components
from wicketflow.operators.joins import salted_join
from wicketflow.operators.matches import explode_by_team, latest_match_details, fixtures
from wicketflow.operators.ordered import with_running_aggregates, running_sum
from wicketflow.runtime import materialize
from wicketflow.storage import Location, read_table


def _read_fixtures(spark: SparkSession, source: Location, *columns: str) -> DataFrame:
    return fixtures(read_table(spark, source, "match_details"), *columns)


def team_season_records(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each team's win-loss record and longest winning streak per calendar year.

    Ties, abandoned matches and unconfirmed results count as ``undecided``. They end a winning
    streak but are excluded from ``win_share``.
    """
    fixtures_df = _read_fixtures(spark, source, "match_date").where(
        isnotnull("match_date")
    )
    results_df = explode_by_team(fixtures_df).select(
        "team", year("match_date").alias("season"), "match_date", "match_id", "won"
    )
    # Gaps and islands: consecutive wins share the same running count of non-wins.
    group_cols = ["team", "season"]
    non_win_count = running_sum(when(col("won"), 0).otherwise(1))
    streaks_df = (
        with_running_aggregates(
            materialize(results_df),
            group_cols,
            ["match_date", "match_id"],
            setbacks=non_win_count,
        )
        .groupBy(*group_cols, "setbacks")
        .agg(
            count("*").alias("played"),
            count_if("won").alias("won"),
            count_if(~col("won")).alias("lost"),
        )
    )
    played = F.sum("played")
    won = F.sum("won")
    lost = F.sum("lost")
    return streaks_df.groupBy(*group_cols).agg(
        played.alias("played"),
        won.alias("won"),
        lost.alias("lost"),
        (played - won - lost).alias("undecided"),
        ratio(won, won + lost).alias("win_share"),
        F.max("won").alias("longest_win_run"),
    )


def team_head_to_head(spark: SparkSession, source: Location) -> DataFrame:
    """Compute the head-to-head record and latest match date for each pair of opponents.

    ``team_a`` is the team whose name sorts first, regardless of the order in the match details.
    """
    matchups_df = _read_fixtures(spark, source, "match_date").withColumns(
        {"team_a": least("team1", "team2"), "team_b": greatest("team1", "team2")}
    )
    winner = col("winner")
    return matchups_df.groupBy("team_a", "team_b").agg(
        count("*").alias("matches"),
        count_if(winner == col("team_a")).alias("wins_a"),
        count_if(winner == col("team_b")).alias("wins_b"),
        count_if(winner.isNull()).alias("undecided"),
        F.max("match_date").alias("last_met"),
    )


def venue_toss_effect(spark: SparkSession, source: Location) -> DataFrame:
    """Compute the toss winner's win rate and the number of no-result matches per venue.

    The rate includes only decided matches where the toss winner is one of the two teams.
    """
    toss_winner = col("toss_winner")
    is_decided_with_valid_toss = isnotnull("winner") & toss_winner.isin(
        col("team1"), col("team2")
    )
    return (
        _read_fixtures(spark, source, "venue", "toss_winner")
        .groupBy("venue")
        .agg(
            count("*").alias("matches"),
            count_if(col("result_type") == "no result").alias("no_results"),
            count_if(is_decided_with_valid_toss).alias("toss_matches"),
            count_if(toss_winner == col("winner")).alias("toss_wins"),
        )
        .withColumn("toss_win_share", ratio("toss_wins", "toss_matches"))
    )


def umpire_workload(spark: SparkSession, source: Location) -> DataFrame:
    """Summarise each umpire's matches, venues, date range and most frequent partner for scheduling.

    Umpire names are deduplicated within each match.
    """
    details_df = read_table(spark, source, "match_details")
    assignments_df = (
        latest_match_details(details_df, "umpires", "venue", "match_date")
        .withColumn("panel", array_distinct(array_compact("umpires")))
        .withColumn("umpire", explode("panel"))
    )
    workloads_df = assignments_df.groupBy("umpire").agg(
        count("*").alias("matches"),
        count_distinct("venue").alias("venues"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    )
    # Derive partners from each match's small umpire array to avoid a self-join.
    other_umpires = array_remove("panel", col("umpire"))
    partners_df = (
        assignments_df.select("umpire", explode(other_umpires).alias("partner"))
        .groupBy("umpire", "partner")
        .agg(count("*").alias("shared"))
        .groupBy("umpire")
        .agg(
            min_by("partner", struct(-col("shared"), "partner")).alias("usual_partner"),
            F.max("shared").alias("partner_matches"),
        )
    )
    return workloads_df.join(partners_df, "umpire", "left").fillna(
        {"partner_matches": 0}
    )


def competition_groups(spark: SparkSession, source: Location) -> DataFrame:
    """Group teams into connected components, treating matches as edges.

    Ratings are comparable only within a group. Each group is named after the team that sorts first.
    """
    edges_df = materialize(
        _read_fixtures(spark, source)
        .groupBy(col("team1").alias("a"), col("team2").alias("b"))
        .agg(count("*").alias("matches"))
    )
    team1_counts_df = edges_df.groupBy(col("a").alias("node")).agg(
        F.sum("matches").alias("matches")
    )
    components_df = connected_components(edges_df)
    groups_df = (
        components_df.join(team1_counts_df, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("group_name"),
            count("*").alias("group_teams"),
            F.sum("matches").alias("group_matches"),
        )
    )
    team_groups_df = salted_join(
        components_df, groups_df, ["component"], "inner", spread_by=["node"]
    )
    return team_groups_df.withColumnRenamed("node", "team").drop("component")
