"""Per-match summary statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, min_by, struct, when

from wicketflow.functions.rates import total
from wicketflow.operators.matches import latest_match_details
from wicketflow.schemas import BATTING, BOWLING
from wicketflow.storage import Location, read_table


def _top_player_stats(name_col: str, *order_by: Column, **cols_by_alias: str) -> Column:
    """Return a stats struct for the first player by ``order_by``, then name. Skip null names."""
    stats_struct = struct(
        *[col(column).alias(alias) for alias, column in cols_by_alias.items()]
    )
    return min_by(stats_struct, when(isnotnull(name_col), struct(*order_by, name_col)))


def post_match_report(spark: SparkSession, source: Location) -> DataFrame:
    """Summarise each match that has archived ball events, with its top scorer and best bowler.

    Bowlers are ranked by most wickets, then fewest runs conceded. Events with a null name count
    only towards the totals. Teams and winner come from the latest match details, if any.
    """
    top_scorer = _top_player_stats(
        "player_name", -col("runs"), top_scorer="player_name", top_score="runs"
    )
    batting_df = (
        read_table(spark, source, BATTING.events)
        .where(isnotnull("match_id"))
        .groupBy("match_id", "player_name")
        .agg(total("runs").alias("runs"))
        .groupBy("match_id")
        .agg(F.sum("runs").alias("total_runs"), top_scorer.alias("batter"))
    )
    best_bowler = _top_player_stats(
        "bowler_name",
        -col("wickets"),
        col("conceded"),
        best_bowler="bowler_name",
        best_wickets="wickets",
        best_conceded="conceded",
    )
    bowling_df = (
        read_table(spark, source, BOWLING.events)
        .where(isnotnull("match_id"))
        .groupBy("match_id", "bowler_name")
        .agg(
            total("wickets").alias("wickets"), total("runs_conceded").alias("conceded")
        )
        .groupBy("match_id")
        .agg(F.sum("wickets").alias("total_wickets"), best_bowler.alias("bowler"))
    )
    detail_cols = ("team1", "team2", "match_winner")
    details_df = latest_match_details(
        read_table(spark, source, "match_details"), *detail_cols
    )
    return (
        batting_df.join(bowling_df, "match_id", "full")
        .join(details_df, "match_id", "left")
        .fillna(0, ["total_runs", "total_wickets"])
        .select(
            "match_id",
            *detail_cols,
            "total_runs",
            "total_wickets",
            "batter.*",
            "bowler.*"
        )
    )
