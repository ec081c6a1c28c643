"""Generate plain-English match commentary from the archive tables using templates."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    elt,
    every,
    format_string,
    isnotnull,
    left,
    lit,
    max_by,
    overlay,
    pmod,
    struct,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from wicketflow.functions.names import is_named
from wicketflow.functions.rates import OVERS_PER_INNINGS, projected_total
from wicketflow.operators.cleaning import all_not_null
from wicketflow.operators.joins import hot_keys, union_all
from wicketflow.operators.matches import (
    EVENT_ORDER,
    latest_match_details,
    decided_winner,
    numbered_innings,
    deduplicate_events,
)
from wicketflow.operators.ordered import (
    running_count,
    with_running_aggregates,
    running_sum,
)
from wicketflow.runtime import materialize
from wicketflow.schemas import ARCHIVES
from wicketflow.storage import Location, read_table

# Commentary kinds, in the sort order used for lines with the same event time.
_COMMENTARY_KINDS = [
    "preview",
    "boundary",
    "milestone",
    "wicket",
    "score",
    "innings",
    "result",
]

# Commentary templates. %1$s is the batter, %2$s the bowler and %3$d the batter's score.
_FOUR_TEMPLATES = (
    "%1$s finds the boundary off %2$s and moves to %3$d.",
    "Four runs for %1$s off %2$s.",
    "%2$s is hit for four, which takes %1$s to %3$d.",
)
_SIX_TEMPLATES = (
    "Six! %1$s clears the rope off %2$s and is on %3$d.",
    "%1$s takes six from %2$s.",
)
_WICKET_TEMPLATES = (
    "Wicket! %2$s strikes with %1$s on %3$d.",
    "%2$s takes a wicket, bowling to %1$s.",
)

_BALL_JOIN_KEYS = ["match_id", "event_time"]
_COMMENTARY_COLUMNS = [
    "player_name",
    "bowler_name",
    "runs",
    "wickets",
    "score",
    "faced",
    "milestone",
]
_MILESTONE_STEP = 50
_OVERS_BETWEEN_SCORES = 5


def match_commentary(spark: SparkSession, source: Location) -> DataFrame:
    """Generate numbered commentary lines for each match.

    Each match has a preview, then boundaries, wickets, milestones, score updates and innings
    summaries in event-time order, then the result. Exact duplicate events are removed, and the
    commentary uses only facts recorded in the archives.
    """
    archive_dfs = [read_table(spark, source, table) for table in ARCHIVES.values()]
    batting, bowling, snapshots_df, details_df = archive_dfs
    matches_df = (
        union_all(df.select("match_id") for df in archive_dfs).dropna().distinct()
    )

    balls = _find_notable_balls(batting, bowling)
    scores_df = materialize(numbered_innings(snapshots_df))
    line_dfs = (
        _build_preview_and_result_lines(matches_df, details_df),
        _build_ball_lines(balls),
        _build_milestone_lines(balls),
        _build_score_lines(scores_df),
        _build_innings_lines(scores_df),
    )
    kind = col("kind")
    order_by = [
        kind == "result",
        "event_time",
        array_position(lit(_COMMENTARY_KINDS), kind),
        "commentary",
    ]
    lines_df = with_running_aggregates(
        materialize(union_all(line_dfs)),
        ["match_id"],
        order_by,
        line_no=running_count(),
    )
    return lines_df.select("match_id", "line_no", "event_time", "kind", "commentary")


def _explode_lines(df: DataFrame, **text_by_kind: Column) -> DataFrame:
    """Unpivot the text columns into one capitalised line per row and kind, dropping nulls."""
    wide_df = df.select(
        "match_id",
        "event_time",
        *[text.alias(kind) for kind, text in text_by_kind.items()]
    )
    lines_df = wide_df.unpivot(
        ["match_id", "event_time"], list(text_by_kind), "kind", "text"
    )
    capitalised_text = overlay("text", upper(left("text", lit(1))), 1, 1)
    return (
        lines_df.where(isnotnull("text"))
        .withColumn("commentary", capitalised_text)
        .drop("text")
    )


def _name_or_default(column: str, default: str) -> Column:
    return when(is_named(column), col(column)).otherwise(default)


def _build_preview_and_result_lines(
    matches_df: DataFrame, details_df: DataFrame
) -> DataFrame:
    detail_cols = (
        "team1",
        "team2",
        "venue",
        "match_date",
        "toss_winner",
        "match_winner",
        "result_type",
    )
    enriched_df = matches_df.join(
        latest_match_details(details_df, *detail_cols), "match_id", "left"
    )
    toss_winner = col("toss_winner")
    fixture_text = concat_ws(
        " ",
        _name_or_default("team1", "an unannounced side"),
        concat(lit("against "), _name_or_default("team2", "an unannounced side")),
        concat(lit("at "), "venue"),
        concat(lit("on "), date_format("match_date", "d MMMM y")),
    )
    toss_text = when(
        toss_winner.isin(col("team1"), col("team2")),
        format_string(". %s won the toss.", toss_winner),
    )
    winner = decided_winner()
    result_type = col("result_type")
    win_suffix = when(result_type == "super over", " win in a super over.").otherwise(
        " win."
    )
    result_text = (
        when(winner.isNotNull(), concat(winner, win_suffix))
        .when(result_type == "tie", "The match is tied.")
        .when(result_type == "no result", "The match ends without a result.")
        .otherwise("No result has been confirmed.")
    )
    untimed_df = enriched_df.withColumn("event_time", lit(None).cast("timestamp_ntz"))
    return _explode_lines(
        untimed_df,
        preview=concat(fixture_text, toss_text.otherwise(".")),
        result=result_text,
    )


def _find_notable_balls(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Return boundary, wicket and ``milestone`` balls with the batter's running ``score``.

    Batting and bowling events can be joined only on match ID and event time, to the second. The
    opponent's name is therefore set only if all opposing events in that second agree on it.

    Each match is processed in a single task, so its events are shuffled once and only notable
    balls are written. Only skewed matches, such as a placeholder ID, are split across tasks.
    """
    tagged_dfs = (
        df.withColumn("is_faced", lit(df is batting)) for df in (batting, bowling)
    )
    events_df = union_all(tagged_dfs).where(all_not_null(*_BALL_JOIN_KEYS))
    match_hash = xxhash64("match_id")
    skewed_hashes = list(hot_keys(events_df, match_hash))
    is_skewed = match_hash.isin(skewed_hashes)
    paired_dfs = [_pair_unskewed_match_balls(events_df.where(~is_skewed))]
    if skewed_hashes:
        paired_dfs.append(
            _pair_skewed_match_balls(batting.where(is_skewed), bowling.where(is_skewed))
        )
    return materialize(
        union_all(
            df.select(*_BALL_JOIN_KEYS, *_COMMENTARY_COLUMNS) for df in paired_dfs
        )
    )


def _pair_unskewed_match_balls(events_df: DataFrame) -> DataFrame:
    is_batting = col("is_faced")
    batter_window = Window.partitionBy("match_id", "is_faced", "player_name").orderBy(
        EVENT_ORDER
    )
    running_window = batter_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scored_df = deduplicate_events(events_df.repartition("match_id")).withColumns(
        {
            "score": zeroifnull(F.sum("runs").over(running_window)),
            "faced": count("*").over(running_window),
        }
    )

    def per_second(agg_expr: Column) -> Column:
        return agg_expr.over(Window.partitionBy(_BALL_JOIN_KEYS))

    def resolve_name(name: str, is_source_row: Column) -> Column:
        return when(is_source_row, col(name)).otherwise(
            _unanimous_name(name, is_source_row, per_second)
        )

    latest_score = per_second(max_by("score", when(is_batting, col("event_id"))))
    paired_df = scored_df.withColumns(
        {
            "milestone": _milestone(),
            "player_name": resolve_name("player_name", is_batting),
            "bowler_name": resolve_name("bowler_name", ~is_batting),
            "score": when(is_batting, col("score")).otherwise(latest_score),
        }
    )
    return paired_df.where(_is_notable_stroke() | (col("wickets") > 0))


def _pair_skewed_match_balls(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    deduped_batting_df, deduped_bowling_df = (
        materialize(deduplicate_events(df)) for df in (batting, bowling)
    )
    aggregates = {"score": running_sum("runs"), "faced": running_count()}
    scored_df = materialize(
        with_running_aggregates(
            deduped_batting_df, ["match_id", "player_name"], EVENT_ORDER, **aggregates
        )
    )

    def aggregate_name(name: str) -> Column:
        return _unanimous_name(name, lit(True), lambda agg_expr: agg_expr).alias(name)

    strokes_df = scored_df.withColumn("milestone", _milestone()).where(
        _is_notable_stroke()
    )
    bowlers_df = deduped_bowling_df.groupBy(_BALL_JOIN_KEYS).agg(
        aggregate_name("bowler_name")
    )
    batters_df = scored_df.groupBy(_BALL_JOIN_KEYS).agg(
        aggregate_name("player_name"), max_by("score", "event_id").alias("score")
    )
    wickets_df = deduped_bowling_df.where(col("wickets") > 0).join(
        batters_df, _BALL_JOIN_KEYS, "left"
    )
    return union_all([strokes_df.join(bowlers_df, _BALL_JOIN_KEYS, "left"), wickets_df])


def _milestone() -> Column:
    score = col("score")
    threshold = score - score % _MILESTONE_STEP
    return when(
        is_named("player_name") & (threshold > 0) & (score - col("runs") < threshold),
        threshold,
    )


def _is_notable_stroke() -> Column:
    return col("runs").isin(4, 6) | isnotnull("milestone")


def _unanimous_name(
    name: str, is_source_row: Column, per_second: Callable[[Column], Column]
) -> Column:
    """Return the name if all source rows have the same non-null value, otherwise null.

    ``per_second`` scopes an aggregate to the events with the same match and second.
    """
    min_name = per_second(F.min(name))
    max_name = per_second(F.max(name))
    return when(
        (min_name == max_name) & per_second(every(isnotnull(name) | ~is_source_row)),
        min_name,
    )


def _build_ball_lines(balls: DataFrame) -> DataFrame:
    batter = _name_or_default("player_name", "the batter")
    bowler = _name_or_default("bowler_name", "the bowler")

    def render_template(templates: tuple[str, ...]) -> Column:
        # Unnamed batters have no known score, so they use the second template, which omits it.
        hashed_index = pmod(F.hash("match_id", "event_time"), lit(len(templates))) + 1
        template_index = when(is_named("player_name"), hashed_index).otherwise(2)
        return elt(
            template_index,
            *[
                format_string(template, batter, bowler, "score")
                for template in templates
            ]
        )

    runs = col("runs")
    return _explode_lines(
        balls,
        boundary=when(runs == 4, render_template(_FOUR_TEMPLATES)).when(
            runs == 6, render_template(_SIX_TEMPLATES)
        ),
        wicket=when(col("wickets") > 0, render_template(_WICKET_TEMPLATES)),
    )


def _build_milestone_lines(balls: DataFrame) -> DataFrame:
    milestones_df = (
        balls.where(isnotnull("milestone"))
        .groupBy("match_id", "player_name", "milestone")
        .agg(F.min("event_time").alias("event_time"), F.min("faced").alias("faced"))
    )
    text = format_string(
        "That is %d for %s, from %d balls.", "milestone", "player_name", "faced"
    )
    return _explode_lines(milestones_df, milestone=text)


def _build_score_lines(scores_df: DataFrame) -> DataFrame:
    update_overs = list(
        range(_OVERS_BETWEEN_SCORES, OVERS_PER_INNINGS, _OVERS_BETWEEN_SCORES)
    )
    score_updates_df = (
        scores_df.where(col("overs_completed").isin(update_overs))
        .groupBy("match_id", "innings", "overs_completed")
        .agg(F.min(struct(*EVENT_ORDER, "total_score")).alias("first"))
        .select("match_id", "overs_completed", "first.*")
    )
    score_cols = ("total_score", "overs_completed")
    text = format_string(
        "The score is %d after %d overs, on course for %.0f.",
        *score_cols,
        projected_total(*score_cols)
    )
    return _explode_lines(score_updates_df, score=text)


def _build_innings_lines(scores_df: DataFrame) -> DataFrame:
    score = col("total_score").cast("long")
    target_text = format_string(
        "The innings closes on %d, so the target is %d.", score, score + 1
    )
    chase_text = format_string("The chase ends on %d.", score)
    default_text = format_string("Innings %d closes on %d.", "innings", score)
    innings = col("innings")
    text = (
        when(innings == 1, target_text)
        .when(innings == 2, chase_text)
        .otherwise(default_text)
    )
    return _explode_lines(scores_df.where("is_last"), innings=text)
