"""Player statistics from season scorecards. Unnamed rows are dropped; duplicates are kept."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, isnotnull, lag, lit, some, when

from wicketflow.functions import rates
from wicketflow.functions.names import is_named
from wicketflow.functions.rates import total
from wicketflow.operators.cleaning import all_not_null
from wicketflow.operators.joins import salted_join, union_all
from wicketflow.operators.matches import latest_match_details
from wicketflow.operators.ordered import top_n_per_group
from wicketflow.runtime import materialize
from wicketflow.schemas import BATTING, BOWLING, DISCIPLINES, Discipline
from wicketflow.storage import Location, read_table

RECENT_SEASONS = 5


def _read_named_cards(
    spark: SparkSession, source: Location, discipline: Discipline
) -> DataFrame:
    return read_table(spark, source, discipline.cards).where(is_named(discipline.name))


def _read_all_cards(spark: SparkSession, source: Location) -> DataFrame:
    """Union batting and bowling scorecards as (discipline, team, season, player_name, score)."""
    return union_all(
        _read_named_cards(spark, source, discipline).select(
            lit(discipline.label).alias("discipline"),
            "team",
            "season",
            col(discipline.name).alias("player_name"),
            col(discipline.score).alias("score"),
        )
        for discipline in DISCIPLINES
    )


def _batting_aggregates(innings_count: Column) -> list[Column]:
    runs, balls = total("runs"), total("balls_faced")
    return [
        innings_count.alias("innings"),
        runs.alias("runs"),
        balls.alias("balls_faced"),
        rates.card_strike_rate(runs, balls).alias("strike_rate"),
    ]


def _with_trend(seasons_df: DataFrame, discipline: Discipline) -> DataFrame:
    """Add the score's season-over-season change and rolling mean.

    Each window partition holds at most one row per year.
    """
    score_col = discipline.score
    player_window = Window.partitionBy(discipline.name).orderBy("season")
    return seasons_df.where(isnotnull("season")).withColumns(
        {
            f"{score_col}_change": col(score_col) - lag(score_col).over(player_window),
            f"recent_mean_{score_col}": avg(score_col).over(
                player_window.rowsBetween(1 - RECENT_SEASONS, 0)
            ),
        }
    )


def season_batting_trend(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each batter's season stats, with the change and five-season rolling mean of runs.

    Seasons in which a player has no scorecard are skipped rather than counted as zero runs.
    """
    cards_df = _read_named_cards(spark, source, BATTING)
    seasons_df = cards_df.groupBy("player_name", "season").agg(
        *_batting_aggregates(count("*"))
    )
    return _with_trend(seasons_df, BATTING)


def season_bowling_trend(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each bowler's season stats, with the change and five-season rolling mean of wickets.

    Seasons in which a bowler has no scorecard are skipped. The economy rate sums overs as plain
    decimals, for consistency with the imported career stats.
    """
    cards_df = _read_named_cards(spark, source, BOWLING)
    seasons_df = cards_df.groupBy("bowler_name", "season").agg(
        count("*").alias("spells"),
        total("wickets").alias("wickets"),
        total("conceded").alias("runs_conceded"),
        rates.card_economy_rate(total("conceded"), F.sum("overs")).alias(
            "economy_rate"
        ),
    )
    return _with_trend(seasons_df, BOWLING)


def bowling_effectiveness(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each bowler's wickets per spell, runs and balls per wicket, and economy rate.

    Overs are converted to balls first (3.4 is 22 balls), so ``true_economy`` differs from the
    economy rate in the imported career stats.
    """
    cards_df = _read_named_cards(spark, source, BOWLING)
    careers_df = cards_df.groupBy("bowler_name").agg(
        count("*").alias("spells"),
        total("wickets").alias("wickets"),
        total("conceded").alias("runs_conceded"),
        total(rates.overs_to_balls("overs")).alias("balls"),
    )
    return careers_df.withColumns(
        {
            "wickets_per_spell": rates.ratio("wickets", "spells"),
            "runs_per_wicket": rates.positive_ratio("runs_conceded", "wickets"),
            "balls_per_wicket": rates.positive_ratio("balls", "wickets"),
            "true_economy": rates.positive_ratio(
                "runs_conceded", "balls", rates.BALLS_PER_OVER
            ),
        }
    )


def season_leaders(spark: SparkSession, source: Location, size: int = 10) -> DataFrame:
    """Return each season's top ``size`` players by runs and by wickets, breaking ties by name."""
    group_cols = ["season", "discipline"]
    totals_df = (
        _read_all_cards(spark, source)
        .where(isnotnull("season"))
        .groupBy(*group_cols, "player_name")
        .agg(total("score").alias("total"), count("*").alias("cards"))
    )
    leaders_df = top_n_per_group(
        totals_df, group_cols, [desc("total"), "player_name"], size, "place"
    )
    return leaders_df.select(*group_cols, "place", "player_name", "total", "cards")


def team_selection(
    spark: SparkSession, source: Location, batters: int = 6, bowlers: int = 5
) -> DataFrame:
    """Select the top batters, then the top remaining bowlers, for each team and season.

    Batters are ranked by runs and bowlers by wickets, with ties broken by name. No player is
    selected twice, and slots stay unfilled if the scorecards list too few players.
    """
    group_cols = ["team", "season"]
    is_batting = col("discipline") == BATTING.label
    squads_df = materialize(
        _read_all_cards(spark, source)
        .where(all_not_null(*group_cols))
        .groupBy(*group_cols, "player_name")
        .agg(
            total(when(is_batting, col("score"))).alias("runs"),
            total(when(~is_batting, col("score"))).alias("wickets"),
            some(is_batting).alias("bats"),
            some(~is_batting).alias("bowls"),
        )
    )

    def select_top_players(
        candidates_df: DataFrame, metric: str, limit: int, role: str
    ) -> DataFrame:
        top_df = top_n_per_group(
            candidates_df, group_cols, [desc(metric), "player_name"], limit, "pick_no"
        )
        role_col = lit(role).alias("picked_as")
        return top_df.select(
            *group_cols, "player_name", role_col, "pick_no", "runs", "wickets"
        )

    top_batters_df = select_top_players(
        squads_df.where("bats"), "runs", batters, "batter"
    )
    remaining_bowlers_df = squads_df.where("bowls").join(
        top_batters_df, [*group_cols, "player_name"], "left_anti"
    )
    return top_batters_df.unionByName(
        select_top_players(remaining_bowlers_df, "wickets", bowlers, "bowler")
    )


def player_venue_splits(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each batter's stats per venue, alongside their overall strike rate.

    Scorecards for matches with an unknown venue are grouped under a null venue.
    """
    cards_df = _read_named_cards(spark, source, BATTING)
    venues_df = latest_match_details(
        read_table(spark, source, "match_details"), "venue"
    )
    per_match_df = cards_df.groupBy("player_name", "match_id").agg(
        *_batting_aggregates(count("*"))
    )
    with_venue_df = salted_join(
        per_match_df, venues_df, ["match_id"], "left", spread_by=["player_name"]
    )
    per_venue_df = materialize(
        with_venue_df.groupBy("player_name", "venue").agg(
            *_batting_aggregates(F.sum("innings"))
        )
    )
    overall_df = per_venue_df.groupBy("player_name").agg(
        rates.card_strike_rate(F.sum("runs"), F.sum("balls_faced")).alias(
            "overall_strike_rate"
        )
    )
    return salted_join(
        per_venue_df, overall_df, ["player_name"], "inner", spread_by=["venue"]
    )
