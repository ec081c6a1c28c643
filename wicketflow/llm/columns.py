"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    lit,
    ltrim,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"

FINGERPRINT_COLUMNS = ["node", "check"]


def sanitise_text(column: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def has_word(text: Column) -> Column:
    # ltrim stops at the first word, whereas a regex would decode the whole string.
    return ltrim(text, lit(" \t\n\v\f\r")) != ""


def fingerprint(*columns: Column | str) -> tuple[Column, Column]:
    """Return a 128-bit fingerprint: a graph ``node`` ID and a ``check`` hash against collisions."""
    return xxhash64(*columns).alias("node"), xxhash64(lit(1), *columns).alias("check")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise inline the expression into every lambda that references it and
    re-evaluate it for each array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def quotient(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient, which unlike ``floor(a / b)`` stays exact beyond 2**53."""
    return call_function("div", dividend, lit(divisor))


def pack_row(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Pack pass-through columns (all by default) into a ``row`` struct to avoid name collisions."""
    names = df.columns if columns is None else columns
    return struct(*(col(f"`{name.replace('`', '``')}`") for name in names)).alias("row")


def unpack_row(
    df: DataFrame, /, *result_cols: str, **result_exprs: Column
) -> DataFrame:
    """Expand the ``row`` struct and append result columns, replacing fields of the same name."""
    results = {name: col(name) for name in result_cols} | result_exprs
    row_cols = [
        (
            results.pop(name.lower()).alias(name.lower())
            if name.lower() in results
            else col("row").getField(name).alias(name)
        )
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *row_cols, *(column.alias(name) for name, column in results.items())
    )
