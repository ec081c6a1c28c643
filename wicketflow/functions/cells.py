"""Expressions for parsing CSV lines whose schema varies between files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_CELL_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_COUNT = r"^(-?[0-9]+)(?:\.0)?\z"
_OVERS = r"^(-?[0-9]{1,4}(?:\.[0-9])?)\z"


def split_cells(line_col: str) -> Column:
    """Split a CSV line into any number of cells, unquoting them but preserving whitespace."""
    raw_cells = regexp_extract_all(concat(line_col, lit(",")), lit(_CELL_AND_COMMA), 1)
    has_quotes = col(line_col).contains('"')
    return when(has_quotes, transform(raw_cells, _unquote)).otherwise(
        split(line_col, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)


def read_count(text: Column) -> Column:
    """Parse a 32-bit integer, accepting spreadsheet formatting like ``34.0``; null if invalid."""
    return regexp_extract(text, _COUNT, 1).try_cast("int")


def read_overs(text: Column) -> Column:
    """Parse overs with up to four integer digits and one decimal place; null if invalid."""
    return regexp_extract(text, _OVERS, 1).try_cast("decimal(5,1)")
