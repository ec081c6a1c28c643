"""Build the numbered roster and resolve the roster numbers that scouts enter to select players."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    every,
    explode_outer,
    isnull,
    lit,
    some,
    split,
    transform,
    trim,
    when,
)

from wicketflow.functions.names import name_order
from wicketflow.operators.joins import salted_join, union_all
from wicketflow.operators.ordered import running_count, with_running_aggregates
from wicketflow.runtime import materialize

# Player roles, in roster sort order.
ROLES = ["batsman", "bowler", "all-rounder"]

_NUMBER_PATTERN = r" *+[+-]?[0-9]++ *+"
_SELECTION_PATTERN = rf"^{_NUMBER_PATTERN}(?:,{_NUMBER_PATTERN})*+\z"


def classify_roles(
    batting: DataFrame, bowling: DataFrame, *stat_cols: str
) -> DataFrame:
    """Return one row per name in either table, including null, with its ``role``.

    ``stat_cols`` are columns to pass through from either table, assuming it has one row per name.
    """
    batsman, bowler, all_rounder = ROLES
    batters = batting.withColumn("bats", lit(True))
    bowlers = bowling.withColumn("bats", lit(False))
    players = union_all(
        [batters, bowlers.withColumnRenamed("bowler_name", "player_name")]
    )
    role = (
        when(every("bats"), batsman).when(some("bats"), all_rounder).otherwise(bowler)
    )
    stat_aggs = [F.max(column).alias(column) for column in stat_cols]
    return players.groupBy("player_name").agg(role.alias("role"), *stat_aggs)


def numbered_roster(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Return all players with their role and a 1-based ``ordinal``, assigned by role, then name."""
    roles = materialize(classify_roles(batting, bowling))
    order_by = [array_position(lit(ROLES), col("role")), *name_order("player_name")]
    return with_running_aggregates(roles, [], order_by, ordinal=running_count()).select(
        "ordinal", *roles.columns
    )


def selected_ordinals(requests: DataFrame, roster_size: int) -> DataFrame:
    """Parse selections into one row per request and distinct ordinal, with status ``selected``.

    A request that selects no players gets one row with a null ordinal and a status of ``empty``,
    ``invalid`` (not a list of integers) or ``unknown`` (none of the numbers is on the roster).
    """
    is_valid = col("selection").rlike(_SELECTION_PATTERN)
    numbers = transform(split("selection", ","), lambda token: token.try_cast("long"))
    valid_ordinals = array_distinct(
        F.filter(numbers, lambda number: number.between(1, roster_size))
    )
    failure_reason = (
        when(is_valid, "unknown")
        .when(trim("selection") != "", "invalid")
        .otherwise("empty")
    )
    parsed_df = requests.select(
        "request_id",
        failure_reason.alias("failure"),
        when(is_valid, valid_ordinals).alias("ordinals"),
    )
    status = when(isnull("ordinal"), col("failure")).otherwise("selected")
    exploded_df = parsed_df.withColumn("ordinal", explode_outer("ordinals"))
    return exploded_df.select("request_id", "ordinal", status.alias("status"))


def selected_players(requests: DataFrame, roster: DataFrame) -> DataFrame:
    """Join :func:`selected_ordinals` to the roster to add each player's name and role."""
    ordinals = selected_ordinals(requests, roster.count())
    players = salted_join(
        ordinals, roster, ["ordinal"], "left", spread_by=["request_id"]
    )
    return players.select("request_id", "ordinal", "player_name", "role", "status")
