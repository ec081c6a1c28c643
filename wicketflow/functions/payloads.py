"""Strict JSON payload parsing. Malformed documents and fields yield null instead of raising."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    try_validate_utf8,
    when,
)

from wicketflow.functions.times import from_epoch_micros, from_instant

END_SENTINEL_FIELD = "_end"

# The sentinel value is random so that producers cannot forge it.
_END_SENTINEL_VALUE = secrets.token_hex(8)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = r"[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?"
_ISO_WITH_ZONE = rf"^{_DATE}{_TIME}(?:Z|[+-]\d{{2}}(?::?\d{{2}})?)\z"
_ISO_WITHOUT_ZONE = rf"^{_DATE}(?:{_TIME})?\z"
_OMITTED_SECONDS = r"(?<=[T ]\d{2}:\d{2})(?!:)"

# Regex replacements that convert ISO-8601 basic format and decimal commas to a form Spark parses.
_TO_EXTENDED_FORMAT = (
    (r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})", "$1-$2-$3T$4:$5:$6"),
    (r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})", "$1-$2-$3T$4:$5"),
    (",", "."),
)

# Inclusive bounds, in epoch seconds, of the years 1 to 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def payload_text(payload_col: str) -> Column:
    """Decode a binary payload to a string; null if it is not valid UTF-8."""
    return try_validate_utf8(col(payload_col).cast("string"))


def parse_values(text: Column, object_schema: str) -> Column:
    """Parse JSON as a struct or map, returned as the first element of an array.

    ``from_json`` stops after the first value and ignores trailing content. To detect such content,
    the text is wrapped in an array, followed by a sentinel object with the string field
    ``END_SENTINEL_FIELD``.
    """
    wrapped = concat(
        lit("["), text, lit(f',{{"{END_SENTINEL_FIELD}":"{_END_SENTINEL_VALUE}"}}]')
    )
    return from_json(wrapped, f"array<{object_schema}>", _STRICT_JSON)


def is_single_json_object(values: Column) -> Column:
    """Return whether :func:`parse_values` found one complete object followed by the sentinel."""
    ends_with_sentinel = (size(values) == 2) & get(values, 1)[
        END_SENTINEL_FIELD
    ].eqNullSafe(_END_SENTINEL_VALUE)
    return ends_with_sentinel & get(values, 0).isNotNull()


def parse_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp; null outside the years 1 to 9999."""
    return when(
        seconds.between(*_EPOCH_SECONDS_RANGE), from_epoch_micros(seconds * 1_000_000)
    )


def to_extended_format(text: Column) -> Column:
    """Convert an ISO-8601 string to extended format, with a point as the decimal separator."""
    for pattern, replacement in _TO_EXTENDED_FORMAT:
        text = regexp_replace(text, pattern, replacement)
    return text


def parse_iso_timestamp(text: Column) -> Column:
    """Parse :func:`to_extended_format` output to a UTC timestamp, assuming UTC if it has no zone."""
    # Spark only parses a zone offset when the seconds are present.
    instant = regexp_replace(text, _OMITTED_SECONDS, ":00").try_cast("timestamp_ltz")
    return when(text.rlike(_ISO_WITH_ZONE), from_instant(instant)).when(
        text.rlike(_ISO_WITHOUT_ZONE), text.try_cast("timestamp_ntz")
    )


def parse_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD string as a date; null if invalid."""
    return when(text.rlike(rf"^{_DATE}\z"), text.try_cast("date"))


def mark_strings(text: Column) -> Column:
    """Prefix every string in a JSON document, including field names, with ``s``.

    The prefix distinguishes ``"4"`` from ``4`` once the JSON is parsed as a map of strings.
    """
    return regexp_replace(text, _JSON_STRING, '"s$1"')


def json_type(marked_value: Column) -> Column:
    """Infer the JSON type of a value parsed as a string after :func:`mark_strings`."""
    return (
        when(marked_value.isNull(), "null")
        .when(marked_value.startswith("s"), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
