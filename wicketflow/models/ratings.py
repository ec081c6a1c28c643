"""Team and player ratings adjusted for opponent strength.

Both use fixed-point iteration over matchups, which are aggregated per pair, salted and cached once.
A player iteration then shuffles only one small row per player. A team iteration needs the strengths
of both sides, so it also shuffles one row per pair of teams that have played each other.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    greatest,
    isnotnull,
    least,
    lit,
)

from wicketflow.operators.cleaning import all_not_null
from wicketflow.operators.joins import SaltedRows, union_all
from wicketflow.operators.matches import explode_by_team, join_deliveries, fixtures
from wicketflow.runtime import materialize
from wicketflow.schemas import BATTING, BOWLING, DISCIPLINES
from wicketflow.storage import Location, read_table

# Materialise the state after this many iterations to limit the size of the query plan.
_ITERATIONS_PER_PLAN = 5


def _iterate(
    state: DataFrame, update: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            state = materialize(state)
        state = update(state)
    return materialize(state)


def team_strength_ratings(
    spark: SparkSession, source: Location, iterations: int = 20
) -> DataFrame:
    """Rate all teams from their results, adjusting for opponent strength.

    This is the Bradley-Terry model: a team of strength s beats one of strength t with probability
    s / (s + t). It is fitted by Hunter's minorise-maximise updates (2004). A prior of one win and
    one loss against a team of strength 1 keeps the ratings of unbeaten teams finite.
    """
    decided_matches = fixtures(read_table(spark, source, "match_details")).where(
        isnotnull("winner")
    )
    matchups = materialize(
        explode_by_team(decided_matches)
        .groupBy("team", "opponent")
        .agg(count("*").alias("played"), count_if("won").alias("won"))
    )
    record_aggs = [F.sum("played").alias("played"), F.sum("won").alias("won")]
    strength = first("strength")
    matchup_window = Window.partitionBy(
        least("team", "opponent"), greatest("team", "opponent")
    )
    denominator_term = col("played") / F.sum("strength").over(matchup_window)
    updated_strength = (F.sum("won") + 1) / (2 / (strength + 1) + F.sum("pressure"))

    with SaltedRows(matchups, ["team"], spread_by=["opponent"]).cached() as by_team:

        def update(ratings: DataFrame) -> DataFrame:
            with_strength = by_team.join(ratings.select("team", "strength"))
            with_terms = with_strength.withColumn("pressure", denominator_term)
            return with_terms.groupBy("team").agg(
                *record_aggs, updated_strength.alias("strength")
            )

        initial_ratings = matchups.groupBy("team").agg(
            *record_aggs, lit(1.0).alias("strength")
        )
        return _iterate(initial_ratings, update, iterations)


def opponent_adjusted_ratings(
    spark: SparkSession,
    source: Location,
    iterations: int = 10,
    prior_deliveries: int = 30,
) -> DataFrame:
    """Rate batters and bowlers in runs per 100 deliveries against an average opponent.

    Runs per delivery are modelled as the overall mean plus a batter effect and a bowler effect,
    fitted alternately. Every player gets a prior of ``prior_deliveries`` average deliveries, which
    shrinks ratings based on small samples towards the mean.
    """
    batter_col = BATTING.name
    bowler_col = BOWLING.name
    deliveries = join_deliveries(
        *(read_table(spark, source, discipline.events) for discipline in DISCIPLINES)
    )
    matchups = materialize(
        deliveries.where(all_not_null(batter_col, bowler_col, "runs"))
        .groupBy(batter_col, bowler_col)
        .agg(count("*").alias("deliveries"), F.sum("runs").alias("runs"))
    )
    mean = matchups.agg(F.sum("runs") / F.sum("deliveries")).first()[0] or 0.0
    residual_runs = F.sum(col("runs") - col("deliveries") * (mean + col("effect")))
    effect_aggs = [
        F.sum("deliveries").alias("deliveries"),
        (residual_runs / (F.sum("deliveries") + prior_deliveries)).alias("effect"),
    ]

    def refit(
        player_col: str, by_opponent: SaltedRows, opponent_effects: DataFrame
    ) -> DataFrame:
        return (
            by_opponent.join(opponent_effects.drop("deliveries"))
            .groupBy(player_col)
            .agg(*effect_aggs)
        )

    with (
        SaltedRows(
            matchups, [batter_col], spread_by=[bowler_col]
        ).cached() as by_batter,
        SaltedRows(
            matchups, [bowler_col], spread_by=[batter_col]
        ).cached() as by_bowler,
    ):

        def update(batter_effects: DataFrame) -> DataFrame:
            return refit(
                batter_col, by_bowler, refit(bowler_col, by_batter, batter_effects)
            )

        initial_effects = (
            matchups.withColumn("effect", lit(0.0))
            .groupBy(batter_col)
            .agg(*effect_aggs)
        )
        batter_effects = _iterate(initial_effects, update, iterations - 1)
        bowler_effects = materialize(refit(bowler_col, by_batter, batter_effects))

    return union_all(
        effects.select(
            lit(discipline.label).alias("discipline"),
            col(discipline.name).alias("player_name"),
            "deliveries",
            (100 * (mean + col("effect"))).alias("adjusted_rate"),
        )
        for discipline, effects in (
            (BATTING, batter_effects),
            (BOWLING, bowler_effects),
        )
    )
