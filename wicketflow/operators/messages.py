"""Convert between raw feed messages and typed events, in both batch and streaming queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    explode_outer,
    get,
    get_json_object,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_keys,
    reverse,
    size,
    struct,
    substr,
    to_json,
    when,
)

from wicketflow.functions import payloads
from wicketflow.functions.times import epoch_seconds
from wicketflow.schemas import ARCHIVES, FIELD_COLUMNS, PAYLOAD_FIELDS, column_names

# Overrides for types that Spark's JSON reader parses too leniently.
_PARSE_TYPES = {"timestamp": "bigint", "date": "string"}


def decode(messages: DataFrame, *topics: str) -> DataFrame:
    """Decode messages from ``topics``, adding ``is_object`` and a typed column per declared field.

    A field is null if it is missing, malformed or not declared for the message's topic. Each
    payload is parsed once, regardless of the number of topics.
    """
    field_types = {
        field: dtype
        for topic in topics
        for field, dtype in PAYLOAD_FIELDS[topic].items()
    }
    columns = []
    for field in field_types:
        value = col(f"_fields.{field}")
        field_topics = [topic for topic in topics if field in PAYLOAD_FIELDS[topic]]
        if len(field_topics) < len(topics):
            value = when(col("topic").isin(field_topics), value)
        columns.append(value.alias(FIELD_COLUMNS.get(field, field)))
    parsed_df = _parse(messages.where(col("topic").isin(*topics)), field_types)
    return parsed_df.select(*messages.columns, "is_object", *columns)


def _parse(messages: DataFrame, field_types: dict[str, str]) -> DataFrame:
    """Parse JSON object payloads into a typed ``_fields`` struct and add an ``is_object`` flag."""
    text = payloads.payload_text("payload")
    values = col("_values")
    ddl_fields = [
        f"{field} {_PARSE_TYPES.get(dtype, dtype)}"
        for field, dtype in field_types.items()
    ]
    object_schema = (
        f"struct<{', '.join([*ddl_fields, payloads.END_SENTINEL_FIELD + ' string'])}>"
    )
    record = get(values, 0)
    is_object = payloads.is_single_json_object(values)

    def extract_timestamp_text(field: str) -> Column:
        # Only the few payloads without epoch seconds are parsed a second time.
        timestamp_text = payloads.to_extended_format(
            get_json_object(text, f"$.{field}")
        )
        return when(
            is_object & payloads.parse_epoch_seconds(record[field]).isNull(),
            timestamp_text,
        )

    def parse_field(field: str) -> Column:
        if field_types[field] == "date":
            return payloads.parse_date(record[field])
        if field_types[field] == "timestamp":
            iso_timestamp = payloads.parse_iso_timestamp(col(f"_{field}_text"))
            return coalesce(payloads.parse_epoch_seconds(record[field]), iso_timestamp)
        return record[field]

    # Parsing a timestamp references its text four times. A separate column extracts the text once
    # and keeps the generated code small enough for the JVM to compile.
    timestamp_fields = [
        field for field, dtype in field_types.items() if dtype == "timestamp"
    ]
    timestamp_text_cols = {
        f"_{field}_text": extract_timestamp_text(field) for field in timestamp_fields
    }

    # Predicate pushdown copies a projection's expressions into the filter, which would reparse the
    # payload for every filtered field. The explode acts as a pushdown barrier.
    fields = struct(*[parse_field(field).alias(field) for field in field_types])
    fields_array = when(is_object, array(fields))
    return (
        messages.withColumn("_values", payloads.parse_values(text, object_schema))
        .withColumns(timestamp_text_cols)
        .select(*messages.columns, explode_outer(fields_array).alias("_fields"))
        .withColumn("is_object", isnotnull("_fields"))
    )


def explode_json_fields(messages: DataFrame) -> DataFrame:
    """Explode each complete JSON object into one row per top-level field.

    Adds ``field_name`` and ``json_type``. For duplicate keys, the last value is kept.
    """
    marked_json = payloads.mark_strings(payloads.payload_text("payload"))
    values = col("_values")
    reversed_entries = reverse(map_entries(get(values, 0)))
    keys = map_keys(get(values, 0))
    unique_entries = when(
        size(array_distinct(keys)) == size(keys), reversed_entries
    ).otherwise(
        F.filter(
            reversed_entries,
            lambda entry, i: array_position(reversed_entries.key, entry.key) == i + 1,
        )
    )
    return (
        messages.withColumn(
            "_values", payloads.parse_values(marked_json, "map<string,string>")
        )
        .select(
            *messages.columns,
            inline(when(payloads.is_single_json_object(values), unique_entries)),
        )
        .select(
            *messages.columns,
            substr("key", lit(2)).alias("field_name"),
            payloads.json_type(col("value")).alias("json_type"),
        )
    )


def coalesce_balls_field(decoded_df: DataFrame) -> DataFrame:
    """Fill null ``balls`` from ``balls_faced``, an alternative field name used by some scorers."""
    return decoded_df.withColumn("balls", coalesce("balls", "balls_faced")).drop(
        "balls_faced"
    )


def to_archive_rows(messages: DataFrame, topic: str) -> DataFrame:
    """Convert a topic's parseable messages to the schema of its archive table."""
    return _to_archive_schema(decode(messages, topic).where("is_object"), topic)


def _to_archive_schema(decoded_df: DataFrame, topic: str) -> DataFrame:
    if topic == "batting":
        decoded_df = coalesce_balls_field(decoded_df)
    return decoded_df.withColumnRenamed("message_id", "event_id").select(
        column_names(ARCHIVES[topic])
    )


def decode_all(messages: DataFrame) -> DataFrame:
    """Decode the fields of all topics. Rejected messages keep their payload and get a ``reason``."""
    field_types = {
        field: dtype
        for fields in PAYLOAD_FIELDS.values()
        for field, dtype in fields.items()
    }
    is_known_topic = col("topic").isin(*ARCHIVES).eqNullSafe(True)
    reason = when(~is_known_topic, "unknown_topic").when(
        ~col("is_object"), "not_an_object"
    )
    return _parse(messages, field_types).select(
        *messages.drop("payload").columns,
        when(reason.isNotNull(), col("payload")).alias("payload"),
        reason.alias("reason"),
        *(
            col(f"_fields.{field}").alias(FIELD_COLUMNS.get(field, field))
            for field in field_types
        ),
    )


def split_by_archive(decoded_df: DataFrame) -> dict[str, DataFrame]:
    """Route the output of :func:`decode_all` to the archive tables and ``rejected_messages``."""
    rejected_df = decoded_df.dropna(subset="reason").select(
        column_names("rejected_messages")
    )
    valid_df = decoded_df.where(isnull("reason"))
    return {"rejected_messages": rejected_df} | {
        table: _to_archive_schema(valid_df.where(col("topic") == topic), topic)
        for topic, table in ARCHIVES.items()
    }


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the batting and bowling messages that fail validation, with the ``reason``."""
    decoded_df = coalesce_balls_field(decode(messages, "batting", "bowling"))
    has_batting_counts = isnotnull("runs") & isnotnull("balls")
    has_bowling_counts = isnotnull("wickets") & isnotnull("runs_conceded")
    reason = (
        when(~col("is_object"), "not_an_object")
        .when(isnull("event_time"), "no_time")
        .when(coalesce("player_name", "bowler_name").isNull(), "no_name")
        .when(~(has_batting_counts | has_bowling_counts), "bad_count")
    )
    return _select_rejected(decoded_df, messages.columns, reason)


def _select_rejected(
    messages: DataFrame, columns: list[str], reason: Column
) -> DataFrame:
    return messages.select(*columns, reason.alias("reason")).where(isnotnull("reason"))


def encode(events: DataFrame, topic: str) -> DataFrame:
    """Serialise a topic's archive rows as feed messages. Inverse of :func:`to_archive_rows`."""
    values = []
    for field, dtype in PAYLOAD_FIELDS[topic].items():
        column = FIELD_COLUMNS.get(field, field)
        if column in events.columns:
            values.append(_json_value(column, dtype).alias(field))
    payload = to_json(struct(*values), {"ignoreNullFields": "false"})
    return events.select(
        col("event_id").alias("message_id"),
        lit(topic).alias("topic"),
        "received_at",
        payload.cast("binary").alias("payload"),
    )


def _json_value(column: str, dtype: str) -> Column:
    if dtype == "timestamp":
        return epoch_seconds(column)
    if dtype == "double":
        # JSON cannot represent infinity or NaN. Spark orders NaN above infinity, so both become null.
        return when(F.abs(column) < float("inf"), col(column))
    return col(column)
