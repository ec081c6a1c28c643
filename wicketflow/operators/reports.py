"""Build scouting reports and their chart data from career tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    desc_nulls_first,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wicketflow.functions.names import name_order
from wicketflow.functions.rates import ratio
from wicketflow.operators.joins import salted_join, union_all
from wicketflow.operators.ordered import (
    running_count,
    with_running_aggregates,
    top_n_per_group,
)
from wicketflow.operators.roster import selected_ordinals
from wicketflow.runtime import materialize
from wicketflow.schemas import BATTING, BOWLING, Discipline

DEFAULT_REPORT_SIZE = 10

# CSV header for each report column.
REPORT_HEADINGS = {
    "batting": {
        "player_name": "Player",
        "total": "Career Runs",
        "rate": "Avg Strike Rate",
        "best": "Highest Score",
        "appearances": "Innings",
    },
    "bowling": {
        "player_name": "Bowler",
        "total": "Wickets",
        "rate": "Economy Rate",
        "best": "Best Figures",
        "appearances": "Spells",
        "effort": "Runs Conceded",
        "per_appearance": "Wicket Efficiency",
    },
}

# Bubble area per run of a batter's highest score, and per wicket of a bowler's best figures.
_BUBBLE_SIZE_PER_RUN = 3
_BUBBLE_SIZE_PER_WICKET = 30

# A report's size is bounded by the ordinals in its request, so this is a safe window partition key.
_REPORT_KEY = ("request_id", "report")


def report_entries(careers: DataFrame, discipline: Discipline) -> DataFrame:
    """Map career statistics to the shared report schema; ``report`` identifies the discipline."""
    return careers.select(
        lit(discipline.label).alias("report"),
        col(discipline.name).alias("player_name"),
        col(discipline.career_total).alias("total"),
        col(discipline.career_rate).alias("rate"),
        col(discipline.career_best).alias("best"),
        col(discipline.career_appearances).alias("appearances"),
        col(discipline.career_effort).alias("effort"),
        ratio(discipline.career_total, discipline.career_appearances).alias(
            "per_appearance"
        ),
    )


def report_csv_columns(discipline: Discipline) -> list[Column]:
    """Return the report columns for a discipline's CSV export, aliased to their headers."""
    headers = REPORT_HEADINGS[discipline.label]
    return [col(column).alias(header) for column, header in headers.items()]


def _report_order() -> list[Column]:
    """Sort by total descending, then by name. Null totals come first, as in PostgreSQL."""
    return [desc_nulls_first("total"), asc_nulls_last("player_name")]


def top_entries(entries: DataFrame, size: int = DEFAULT_REPORT_SIZE) -> DataFrame:
    """Return the default report: the top ``size`` entries, with their rank in ``place``."""
    return top_n_per_group(entries, ["report"], _report_order(), size, "place")


def requested_reports(
    requests: DataFrame,
    roster: DataFrame,
    batting: DataFrame,
    bowling: DataFrame,
    size: int = DEFAULT_REPORT_SIZE,
) -> DataFrame:
    """Build batting and bowling report entries for each request, with their rank in ``place``.

    A report lists all selected players with a career in that discipline and may be empty. Requests
    that select no players fall back to the default reports.
    """
    entries = union_all(
        [report_entries(batting, BATTING), report_entries(bowling, BOWLING)]
    )
    ordinals = selected_ordinals(requests, roster.count()).drop("status")

    numbered_entries = entries.join(
        roster.select("player_name", "ordinal"), "player_name"
    )
    selections = ordinals.where(isnotnull("ordinal"))
    rank = row_number().over(Window.partitionBy(*_REPORT_KEY).orderBy(_report_order()))
    selected_entries = salted_join(
        selections, numbered_entries, ["ordinal"], "inner", spread_by=["request_id"]
    )

    default_entries = (
        ordinals.where(isnull("ordinal"))
        .withColumn("report", explode(lit(list(REPORT_HEADINGS))))
        .join(broadcast(top_entries(entries, size)), "report")
    )
    return (
        selected_entries.withColumn("place", rank)
        .unionByName(default_entries)
        .drop("ordinal")
    )


def _bar_order(rate_col: str, name_col: str) -> list[Column]:
    """Return ascending sort keys for chart bars, rounded so floating-point error preserves ties."""
    return [isnull(rate_col), F.round(rate_col, 6), *name_order(name_col)]


def _min_max_scale(value: Column, min_value: Column, max_value: Column) -> Column:
    """Scale a value to [0, 1] for colour mapping, returning 0 if all values are equal."""
    return when(
        value.isNotNull(),
        zeroifnull(try_divide(value - min_value, max_value - min_value)),
    )


def _prepare_chart_data(
    careers: DataFrame, discipline: Discipline
) -> tuple[DataFrame, DataFrame]:
    """Return careers with a non-null name, and a copy with ``bar_position`` by ascending rate."""
    named_careers = materialize(careers.where(isnotnull(discipline.name)))
    order_by = _bar_order(discipline.career_rate, discipline.name)
    return named_careers, with_running_aggregates(
        named_careers, [], order_by, bar_position=running_count()
    )


def batting_chart(careers: DataFrame) -> DataFrame:
    """Compute bar order, bubble size and a colour value in [0, 1] for batting careers."""
    named_careers, ranked_careers = _prepare_chart_data(careers, BATTING)
    rate = col("avg_strike_rate")
    rate_bounds = named_careers.agg(
        struct(F.min(rate).alias("least"), F.max(rate).alias("greatest"))
    ).scalar()
    return ranked_careers.withColumn("scale", rate_bounds).select(
        "player_name",
        "career_runs",
        "avg_strike_rate",
        col("innings_count").alias("innings"),
        (col("highest_score").cast("long") * _BUBBLE_SIZE_PER_RUN).alias("bubble_size"),
        "bar_position",
        _min_max_scale(rate, col("scale.least"), col("scale.greatest")).alias(
            "scaled_strike_rate"
        ),
    )


def bowling_chart(careers: DataFrame) -> DataFrame:
    """Compute bar order, efficiency, bubble size and the mean-efficiency line for bowling careers."""
    named_careers, ranked_careers = _prepare_chart_data(careers, BOWLING)
    efficiency = ratio("career_wickets", "spells_bowled")
    reference_line = struct(
        avg(efficiency).alias("mean_efficiency"),
        F.max("avg_economy").alias("max_economy"),
    )
    return ranked_careers.withColumn(
        "line", named_careers.agg(reference_line).scalar()
    ).select(
        "bowler_name",
        col("career_wickets").alias("wickets"),
        col("avg_economy").alias("economy_rate"),
        efficiency.alias("wicket_efficiency"),
        (col("best_bowling_figures").cast("long") * _BUBBLE_SIZE_PER_WICKET).alias(
            "bubble_size"
        ),
        "bar_position",
        "line.*",
    )


def report_charts(entries: DataFrame) -> DataFrame:
    """Compute chart data for the output of :func:`requested_reports`, scaled per report.

    ``colour`` is based on strike rate for batters and on wickets for bowlers. Only bowling charts
    have an ``efficiency`` and a reference line at its mean.
    """
    report_window = Window.partitionBy(*_REPORT_KEY)
    is_batting = col("report") == BATTING.label
    colour_metric = when(is_batting, col("rate")).otherwise(col("total"))
    colour_bounds = F.min(colour_metric).over(report_window), F.max(colour_metric).over(
        report_window
    )
    bubble_scale = when(is_batting, _BUBBLE_SIZE_PER_RUN).otherwise(
        _BUBBLE_SIZE_PER_WICKET
    )
    efficiency = when(~is_batting, col("per_appearance"))
    bar_window = report_window.orderBy(_bar_order("rate", "player_name"))
    return entries.select(
        *_REPORT_KEY,
        "place",
        "player_name",
        row_number().over(bar_window).alias("bar_position"),
        (col("best").cast("long") * bubble_scale).alias("bubble_size"),
        _min_max_scale(colour_metric, *colour_bounds).alias("colour"),
        efficiency.alias("efficiency"),
        avg(efficiency).over(report_window).alias("mean_efficiency"),
    )
