"""Derive matches, deliveries and innings from the archive tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
    when,
)

from wicketflow.operators.cleaning import all_not_null
from wicketflow.operators.joins import union_all
from wicketflow.operators.ordered import (
    first_following,
    running_min,
    with_running_aggregates,
    running_sum,
)
from wicketflow.runtime import materialize

_DECISIVE_RESULTS = ("normal", "super over")

EVENT_ORDER = ["event_time", "event_id"]


def latest_match_details(details: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the latest details record for each match."""
    return (
        details.where(isnotnull("match_id"))
        .groupBy("match_id")
        .agg(max_by(struct(*columns), "event_id").alias("latest"))
        .select("match_id", "latest.*")
    )


def decided_winner() -> Column:
    """Return ``match_winner`` if it is one of the teams and the result is decisive, else null."""
    winner = col("match_winner")
    is_participant = winner.isin(col("team1"), col("team2"))
    return when(col("result_type").isin(*_DECISIVE_RESULTS) & is_participant, winner)


def fixtures(details: DataFrame, *columns: str) -> DataFrame:
    """Return matches between two different teams. ``winner`` is null unless one of them won."""
    matches = latest_match_details(
        details, "team1", "team2", "match_winner", "result_type", *columns
    )
    return matches.where(col("team1") != col("team2")).withColumn(
        "winner", decided_winner()
    )


def explode_by_team(matches: DataFrame) -> DataFrame:
    """Explode :func:`fixtures` to one row per match and ``team``. ``won`` is null if undecided."""
    team_structs = [
        struct(col(team).alias("team"), col(opponent).alias("opponent"))
        for team, opponent in (("team1", "team2"), ("team2", "team1"))
    ]
    team_matches = matches.select("*", inline(array(*team_structs))).drop(
        "team1", "team2"
    )
    return team_matches.withColumn("won", col("winner") == col("team"))


def first_event_per_ball(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate re-sent events by match and time, keeping the first event's ``columns``."""
    return (
        events.where(all_not_null("match_id", "event_time"))
        .groupBy("match_id", "event_time")
        .agg(min_by(struct(*columns), "event_id").alias("first"))
        .select("match_id", "event_time", "first.*")
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, ignoring ID and arrival time. Drop those with no match or event time."""
    dedup_cols = events.drop("event_id", "received_at").columns
    valid_events = events.where(all_not_null("match_id", "event_time"))
    return valid_events.groupBy(dedup_cols).agg(F.min("event_id").alias("event_id"))


def join_deliveries(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Join batting and bowling events into one row per ball."""
    balls_faced = first_event_per_ball(batting, "player_name", "runs")
    balls_bowled = first_event_per_ball(bowling, "bowler_name", "wickets")
    return balls_faced.join(balls_bowled, ["match_id", "event_time"])


def with_next_snapshot(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the ``overs_completed`` of the match's first snapshot at or after each event, if any.

    This forward as-of join avoids a range join by unioning both inputs into one timeline per match
    and looking up the next snapshot for each event. Events with a null time sort last and get null.
    """
    valid_snapshots = snapshots.where(
        all_not_null("match_id", "event_time", "overs_completed")
    ).select(
        "match_id", "event_time", "event_id", col("overs_completed").alias("_overs")
    )
    is_snapshot = isnotnull("_overs")
    order_by = [isnull("event_time"), "event_time", is_snapshot, "event_id"]
    timeline = with_running_aggregates(
        union_all([events, valid_snapshots]),
        ["match_id"],
        order_by,
        overs_completed=first_following("_overs"),
    )
    return timeline.where(~is_snapshot).drop("_overs")


def numbered_innings(snapshots: DataFrame) -> DataFrame:
    """Assign an ``innings`` number within the match to each complete score snapshot.

    The feed has no innings number, so a boundary is inferred wherever the over count decreases.
    Also adds ``is_last`` (the last snapshot of an innings), the innings' ``final_total``, and the
    match's ``first_total`` and ``started_at``.
    """
    required_cols = ("match_id", "event_time", "total_score", "overs_completed")
    valid_df = snapshots.where(all_not_null(*required_cols)).select(
        "event_id", *required_cols
    )
    next_overs_df = with_running_aggregates(
        valid_df,
        ["match_id"],
        EVENT_ORDER,
        next_overs=first_following("overs_completed"),
    )
    is_innings_end = expr("next_overs IS NULL OR next_overs < overs_completed")
    flagged_df = materialize(
        next_overs_df.select(*valid_df.columns, is_innings_end.alias("is_last"))
    )

    is_last = col("is_last")
    score = col("total_score")
    running_df = with_running_aggregates(
        flagged_df,
        ["match_id"],
        EVENT_ORDER,
        closed=running_sum(is_last.cast("int")),
        started_at=running_min("event_time"),
        first_close=running_min(when(is_last, struct(*EVENT_ORDER, score))),
        next_total=first_following(when(is_last, score)),
    )
    final_total = when(is_last, score).otherwise(col("next_total"))
    return running_df.select(
        *flagged_df.columns,
        (col("closed") + (~is_last).cast("int")).alias("innings"),
        final_total.alias("final_total"),
        coalesce("first_close.total_score", final_total).alias("first_total"),
        "started_at",
    )
