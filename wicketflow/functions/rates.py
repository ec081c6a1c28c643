"""Column expressions for strike rates, economy rates and their underlying aggregates.

Zero denominators are intentionally handled differently across tables: streaming windows use null,
while season cards use 0. Each policy has its own function, and all are safe in ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when, zeroifnull

BALLS_PER_OVER = 6
OVERS_PER_INNINGS = 20

# Assumed number of overs per window, since bowling events do not include the overs bowled.
OVERS_PER_WINDOW = 2.5


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return zeroifnull(F.sum(column))


def mean_rate(rate_sum: Column, rate_count: Column) -> Column:
    """Compute the mean of two-decimal rates as a double.

    ``avg`` would limit a decimal mean to six places. Dividing integer hundredths instead gives the
    double nearest to the exact mean, regardless of row order.
    """
    return try_divide((rate_sum * 100).cast("double"), rate_count * 100)


def ratio(dividend: Column | str, divisor: Column | str, per: float = 1) -> Column:
    """Compute ``per * dividend / divisor`` as a double; null if the divisor is 0."""
    return try_divide(_to_column(dividend) * float(per), divisor)


def positive_ratio(
    dividend: Column | str, divisor: Column | str, per: float = 1
) -> Column:
    """Like :func:`ratio`, but null unless the divisor is positive."""
    return when(_to_column(divisor) > 0, ratio(dividend, divisor, per))


def strike_rate(runs: Column | str, balls: Column | str) -> Column:
    """Compute runs per 100 balls; null if no balls were faced."""
    return ratio(runs, balls, per=100)


def exact_strike_rate(runs: str, balls: str) -> Column:
    """Compute runs per 100 balls as a decimal, so rounding ties stay exact until written."""
    return try_divide(col(runs).cast("decimal(20,0)") * 100, balls)


def card_strike_rate(runs: Column | str, balls: Column | str) -> Column:
    """Compute runs per 100 balls for season cards; 0 unless the ball count is positive."""
    return zeroifnull(positive_ratio(runs, balls, per=100))


def economy_rate(runs: Column | str, balls: Column | str) -> Column:
    """Compute runs per over from the actual ball count; null if no balls were bowled."""
    return ratio(runs, balls, per=BALLS_PER_OVER)


def card_economy_rate(runs: Column | str, overs: Column | str) -> Column:
    """Compute runs per over for season cards, treating overs as plain decimals; 0 if no overs."""
    return zeroifnull(positive_ratio(runs, overs))


def overs_to_balls(overs: str) -> Column:
    """Convert overs notation to a ball count, where 3.4 means three overs and four balls."""
    completed_overs = col(overs).cast("long")
    return completed_overs * BALLS_PER_OVER + (
        (col(overs) - completed_overs) * 10
    ).cast("long")


def projected_total(score: str, overs: str) -> Column:
    """Project the innings total at the current run rate; null before the first over ends."""
    return when(col(overs) >= OVERS_PER_INNINGS, col(score)).otherwise(
        positive_ratio(score, overs, per=OVERS_PER_INNINGS)
    )
