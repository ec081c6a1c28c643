"""Parse the lines of season-card CSV files into typed records.

Spark's CSV reader matches columns by position, but column order varies between the leagues' files.
Each line is therefore joined to its file's header, and its cells are looked up by name.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    when,
)

from wicketflow.functions.cells import read_count, read_overs, split_cells
from wicketflow.operators.joins import salted_join
from wicketflow.schemas import Discipline


class _StatField(NamedTuple):
    card_kind: str
    heading: str
    read: Callable[[Column], Column]


# Card fields and their header names in the source files.
_NAME_HEADER = "name"
_STAT_FIELDS = {
    "runs": _StatField("batting", "runs", read_count),
    "balls_faced": _StatField("batting", "ballsFaced", read_count),
    "wickets": _StatField("bowling", "wickets", read_count),
    "conceded": _StatField("bowling", "conceded", read_count),
    "overs": _StatField("bowling", "overs", read_overs),
}

CARD_COLUMNS = ["line_id", "card_kind", "player_name", *_STAT_FIELDS, "status"]


def parse_cards(lines: DataFrame) -> DataFrame:
    """Add the player name, stats and ``status`` to each line, dropping empty lines and headers.

    The status is ``no_name`` if the name is missing, else ``bad_number`` if a cell could not be
    parsed, else ``ok``.
    """
    non_empty_lines = lines.where(col("line_text") != "")
    with_cells = (
        salted_join(
            non_empty_lines,
            _parse_headers(lines),
            ["file_name"],
            "left",
            spread_by=["line_id"],
        )
        .where(~col("line_text").eqNullSafe(col("header")))
        .withColumn("cells", split_cells("line_text"))
    )

    def get_cell(heading: str) -> Column:
        return nullif(get("cells", f"{heading}_at"), lit(""))

    raw_cards = with_cells.select(
        *lines.columns,
        get_cell(_NAME_HEADER).alias("player_name"),
        *[
            when(col("card_kind") == field.card_kind, get_cell(field.heading)).alias(
                column
            )
            for column, field in _STAT_FIELDS.items()
        ],
    )
    parsed_values = {
        column: field.read(col(column)) for column, field in _STAT_FIELDS.items()
    }
    parse_failures = [
        isnotnull(column) & value.isNull() for column, value in parsed_values.items()
    ]
    status = (
        when(isnull("player_name"), "no_name")
        .when(greatest(*parse_failures), "bad_number")
        .otherwise("ok")
    )
    return raw_cards.withColumns({**parsed_values, "status": status})


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header and the index of each known heading in it, or -1 if absent."""
    headers = (
        lines.where(col("line_no") == 1)
        .groupBy("file_name")
        .agg(min_by("line_text", "line_id").alias("header"))
        .withColumn("headings", split_cells("header"))
    )
    known_headings = [_NAME_HEADER, *(field.heading for field in _STAT_FIELDS.values())]
    indexes = [
        (array_position("headings", h) - 1).cast("int").alias(f"{h}_at")
        for h in known_headings
    ]
    return headers.select("file_name", "header", *indexes)


def select_discipline_cards(
    parsed_cards: DataFrame, discipline: Discipline
) -> DataFrame:
    """Filter :func:`parse_cards` output to one discipline, using its card table's name column."""
    discipline_cards = parsed_cards.where(col("card_kind") == discipline.label)
    return discipline_cards.withColumnRenamed("player_name", discipline.name)
