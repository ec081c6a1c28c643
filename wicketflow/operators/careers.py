"""Career aggregates computed from stored windows or season cards.

Both sources populate the same table, with different semantics. For windows, an "innings" or "spell"
is one window, the best score is that of the best window, and the average rate is the unweighted
mean of the window rates. For cards, they are real innings, and the rate comes from career totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, nullif

from wicketflow.functions import rates
from wicketflow.schemas import BATTING, Discipline


def to_partial_careers(
    stats: DataFrame, discipline: Discipline, *extra_columns: Column
) -> DataFrame:
    """Convert each stored window to a partial aggregate for :func:`merge_partial_careers`."""
    score_col, effort_col = discipline.window_figures
    return stats.select(
        discipline.name,
        col(score_col).alias(discipline.career_total),
        col(effort_col).alias(discipline.career_effort),
        col(score_col).alias(discipline.career_best),
        col(discipline.window_rate).alias(discipline.career_least_rate),
        lit(1).alias(discipline.career_appearances),
        col(discipline.window_rate).alias("rate_sum"),
        isnotnull(discipline.window_rate).cast("int").alias("rate_count"),
        *extra_columns,
    )


def merge_partial_careers(
    partials: DataFrame, discipline: Discipline, *extra_aggs: Column
) -> DataFrame:
    """Merge partial career aggregates by name. The result can be merged again with more partials."""
    sum_columns = (
        discipline.career_total,
        discipline.career_effort,
        discipline.career_appearances,
        "rate_sum",
        "rate_count",
    )
    merged = partials.groupBy(discipline.name).agg(
        *[F.sum(column).alias(column) for column in sum_columns],
        F.max(discipline.career_best).alias(discipline.career_best),
        F.min(discipline.career_least_rate).alias(discipline.career_least_rate),
        *extra_aggs,
    )
    rate = rates.mean_rate(col("rate_sum"), col("rate_count"))
    return merged.withColumn(discipline.career_rate, rate)


def career_columns(discipline: Discipline) -> list[str]:
    return [
        discipline.name,
        discipline.career_total,
        discipline.career_rate,
        discipline.career_effort,
        discipline.career_best,
        discipline.career_least_rate,
        discipline.career_appearances,
    ]


def careers_from_windows(
    stats: DataFrame, discipline: Discipline, weigh_by_balls: bool = False
) -> DataFrame:
    """Aggregate stored windows into one career row per name, including null.

    Every stored row counts, including older versions. With ``weigh_by_balls``, the strike rate is
    computed from career totals, as for cards. Bowling windows have no ball count, so they always
    use the unweighted mean.
    """
    careers = merge_partial_careers(
        to_partial_careers(stats, discipline), discipline
    ).select(career_columns(discipline))
    if weigh_by_balls and discipline is BATTING:
        rate = rates.card_strike_rate(BATTING.career_total, BATTING.career_effort)
        return careers.withColumn(BATTING.career_rate, rate)
    return careers


def careers_from_cards(
    cards: DataFrame, discipline: Discipline, true_overs: bool = False
) -> DataFrame:
    """Aggregate cards into one career row per player, grouping unnamed cards under a null name.

    Cards have no minimum rate, so that column is omitted. Overs are summed as plain decimals unless
    ``true_overs`` is set, in which case 3.4 means three overs and four balls.
    """
    if discipline is BATTING:
        effort = rates.total("balls_faced")
        rate = rates.card_strike_rate(rates.total("runs"), effort)
    else:
        effort = rates.total("conceded")
        overs_bowled = F.sum(rates.overs_to_balls("overs")) / rates.BALLS_PER_OVER
        rate = rates.card_economy_rate(
            effort, overs_bowled if true_overs else F.sum("overs")
        )
    name = nullif(discipline.name, lit("")).alias(discipline.name)
    return cards.groupBy(name).agg(
        rates.total(discipline.score).alias(discipline.career_total),
        rate.alias(discipline.career_rate),
        effort.alias(discipline.career_effort),
        F.max(discipline.score).alias(discipline.career_best),
        count("*").alias(discipline.career_appearances),
    )
