"""Feed message encoding and decoding tests. Payloads are synthetic, many deliberately malformed."""

import json
import math
import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.tables import NOON, add_rows, epoch_seconds, make_message
from wicketflow.operators.messages import (
    decode,
    decode_all,
    find_invalid_messages,
    explode_json_fields,
)
from wicketflow.plans.feed import encode_event_messages
from wicketflow.schemas import ARCHIVES, TABLE_COLUMNS
from wicketflow.sources.feed import FileFeed, KafkaFeed, StartPosition, read_messages


def _create_messages_df(spark, topic: str, payloads: list):
    encoded = [text.encode() if isinstance(text, str) else text for text in payloads]
    rows = [
        (message_id, topic, NOON, payload) for message_id, payload in enumerate(encoded)
    ]
    return spark.createDataFrame(rows, TABLE_COLUMNS["feed_messages"])


def _assert_parsed_as(spark, topic: str, field: str, column: str, cases: dict) -> None:
    """Assert each JSON literal in ``cases`` parses as expected without affecting other fields."""
    payloads = [f'{{"x": [1], "{field}": {text}, "match_id": "m"}}' for text in cases]
    rows = (
        decode(_create_messages_df(spark, topic, payloads), topic)
        .orderBy("message_id")
        .collect()
    )
    assert dict(zip(cases, (row[column] for row in rows))) == cases
    assert {row.match_id for row in rows} == {"m"}


def test_counts_are_32_bit_json_integers(spark):
    invalid = [
        '"4"',
        '""',
        "1.5",
        "4.0",
        "1e2",
        "true",
        "null",
        "[4]",
        '{"a": 4}',
        str(2**31),
    ]
    cases = {"4": 4, "-2147483648": -(2**31), "9" * 30: None, **dict.fromkeys(invalid)}
    _assert_parsed_as(spark, "batting", "runs", "runs", cases)


def test_timestamps_are_epoch_seconds_or_iso_8601_strings(spark):
    timestamp = datetime(2023, 11, 14, 22, 13, 20)
    cases = {
        "1700000000": timestamp,
        "-1": datetime(1969, 12, 31, 23, 59, 59),
        '"2023-11-14T22:13:20Z"': timestamp,
        '"2023-11-14T22:13:20"': timestamp,
        '"2023-11-15T03:43:20+05:30"': timestamp,
        '"2023-11-14T21:13:20-0100"': timestamp,
        '"2023-11-14T22:13Z"': timestamp.replace(second=0),
        '"2023-11-14T22:13:20.25Z"': timestamp.replace(microsecond=250_000),
        '"2023-11-14T22:13:20,25Z"': timestamp.replace(microsecond=250_000),
        '"20231114T221320Z"': timestamp,
        '"20231115T0343+0530"': timestamp.replace(second=0),
        **dict.fromkeys(
            ["1700000000.5", '"1700000000"', '"now"', '"2023"', "true", "9" * 18]
        ),
        **dict.fromkeys(
            ['"2023-02-30T00:00:00Z"', '"2023-11-14T22:13:20 CET"', '{"seconds": 1}']
        ),
    }
    _assert_parsed_as(spark, "batting", "timestamp", "event_time", cases)


def test_string_fields_preserve_strings_and_stringify_other_json_values(spark):
    cases = {'" Zo\\u00eb "': " Zoë ", '""': "", "7": "7", "true": "true", "null": None}
    _assert_parsed_as(spark, "bowling", "bowler_name", "bowler_name", cases)


def test_run_rate_accepts_any_json_number(spark):
    cases = {
        "7": 7.0,
        "7.25": 7.25,
        "1e1": 10.0,
        '"7.25"': None,
        '"NaN"': None,
        "true": None,
    }
    _assert_parsed_as(spark, "match_stats", "run_rate", "run_rate", cases)


def test_match_details_date_and_umpires_are_parsed(spark):
    dates = {
        '"2026-04-08"': date(2026, 4, 8),
        '"2026-4-8"': None,
        '"2026-02-30"': None,
        "7": None,
    }
    _assert_parsed_as(spark, "match_details", "date", "match_date", dates)
    umpires = {'["B", null, "B"]': ["B", None, "B"], "[]": [], '"B"': None, "{}": None}
    _assert_parsed_as(spark, "match_details", "umpires", "umpires", umpires)


def test_payload_must_be_single_well_formed_json_object(spark):
    valid = '{"runs": 1}'
    malformed = [
        valid + ',{"_end":""}] junk',
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            f"[{valid}]",
            b'{"runs": 1, "x": "\xff"}',
        ),
        *(
            valid[:-1],
            f"{valid} x",
            valid * 2,
            f"{valid},{valid}",
            f"{valid}]",
            f"{valid},",
        ),
        *(
            "{'runs': 1}",
            '{"runs": 1,}',
            '{"runs": 1, "x": NaN}',
            '{"runs": 1, "x": [',
            "{a: 1}",
        ),
    ]
    decoded_df = decode(
        _create_messages_df(spark, "batting", [f"\n {valid} ", "{}", *malformed]),
        "batting",
    )
    rows = decoded_df.orderBy("message_id").select("is_object", "runs").collect()
    assert rows == [(True, 1), (True, None), *[(False, None)] * len(malformed)]


def test_payload_is_parsed_once_when_filtering_on_multiple_fields(spark):
    decoded_df = decode(_create_messages_df(spark, "batting", ["{}"]), "batting")
    filtered_df = decoded_df.where("runs > 0 AND balls > 0 AND player_name IS NOT NULL")
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )


def test_timestamp_is_extracted_once_and_codegen_fits_jit_limit(
    spark, tmp_path, capsys
):
    add_rows(tmp_path, "feed_messages", [make_message("batting", 0)])
    decoded_df = decode_all(read_messages(spark, tmp_path))
    plan = decoded_df._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("from_json"), plan.count("get_json_object")) == (1, 1)

    decoded_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile methods with more than 8000 bytes of bytecode.
    assert max(map(int, method_sizes)) <= 8000


def test_edge_case_and_duplicate_messages_keep_event_time_or_get_rejection_reason(
    spark,
):
    iso_payload = b'{"timestamp": "20260408T1300+01"}'
    cases = [
        ("batting", iso_payload, NOON, None),
        ("batting", iso_payload, NOON, None),
        ("bowling", make_message("bowling", 0)["payload"], NOON, None),
        ("match_stats", b'{"timestamp": ""}', None, None),
        ("match_stats", b'{"timestamp": null}', None, None),
        ("match_details", b"{}", None, None),
        ("batting", iso_payload + b" x", None, "not_an_object"),
        ("batting", b"", None, "not_an_object"),
        ("batting", None, None, "not_an_object"),
        (None, b"{}", None, "unknown_topic"),
    ]
    rows = [(1, topic, NOON, payload) for topic, payload, *_ in cases]
    decoded_df = decode_all(spark.createDataFrame(rows, TABLE_COLUMNS["feed_messages"]))
    assert decoded_df.select("event_time", "reason").collect() == [
        row[2:] for row in cases
    ]


def test_invalid_message_gets_first_matching_rejection_reason(spark):
    payloads = [
        "[]",
        '{"runs": "x"}',
        '{"timestamp": 1, "bowler_name": "A"}',
        '{"timestamp": 1, "player_name": "A", "runs": 1, "wickets": 0, "runs_conceded": 1}',
        '{"timestamp": 1, "player_name": "", "runs": -1, "balls_faced": 0}',
    ]
    invalid_df = find_invalid_messages(
        _create_messages_df(spark, "batting", payloads)
    ).select("message_id", "reason")
    assert_same_rows(
        invalid_df, enumerate(["not_an_object", "no_time", "no_name", "bad_count"])
    )


def test_exploded_fields_report_json_type_and_keep_last_duplicate_key(spark):
    payload = r'{"a": "4", "b": 4.5, "c": "{", "d": {"e": 1}, "f": [], "g": 1, "g": null, "": true}'
    fields_df = explode_json_fields(
        _create_messages_df(spark, "any", [payload, payload[:-1]])
    )
    json_types = ["string", "number", "string", "object", "array", "null", "boolean"]
    assert_same_rows(
        fields_df.select("field_name", "json_type"), zip([*"abcdfg", ""], json_types)
    )


def _as_payload(row: dict) -> dict:
    fields = {
        name: value
        for name, value in row.items()
        if name not in ("event_id", "received_at")
    }
    if "event_time" in fields:
        event_time = fields.pop("event_time")
        fields["timestamp"] = event_time and epoch_seconds(event_time)
    else:
        match_date = fields.pop("match_date")
        fields["date"] = match_date and match_date.isoformat()
    if not math.isfinite(fields.get("run_rate") or 0):
        fields["run_rate"] = None
    return fields


def test_encoded_messages_round_trip_to_archived_rows(runs):
    expected = {
        (topic, row["event_id"]): _as_payload(row)
        for topic, table in ARCHIVES.items()
        for row in pq.read_table(runs.folder / f"{table}.parquet").to_pylist()
    }
    rows = runs.rows(encode_event_messages)
    assert len(rows) == len(expected)
    assert {
        (row.topic, row.event_id): json.loads(row.payload) for row in rows
    } == expected


@pytest.mark.parametrize("loose_files", [0, 1])
def test_publish_preserves_existing_feed_messages(spark, tmp_path, loose_files):
    for _ in range(loose_files):
        add_rows(tmp_path, "feed_messages", [make_message("bowling")])
    for topic in ("batting", "bowling"):
        FileFeed(str(tmp_path)).publish(_create_messages_df(spark, topic, ["{}"]))

    assert read_messages(spark, tmp_path).count() == loose_files + 2
    assert (
        tmp_path / "feed_messages.parquet" / "topic=batting"
    ).exists() != loose_files


def test_kafka_subscribes_to_topics_for_requested_message_types():
    feed = KafkaFeed(
        "broker.invalid:9092", {"batting": "bat"}, {"maxOffsetsPerTrigger": "10"}
    )
    assert feed.reader_options(
        ["batting", "bowling"], StartPosition("latest", "unused")
    ) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "bat,bowling",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "10",
    }


def test_kafka_records_round_trip_through_messages(spark):
    feed = KafkaFeed("broker.invalid:9092", {"batting": "bat"})
    records_df = spark.createDataFrame(
        [("bat", 1, 7, b"a"), ("bat", 2, 7, b"b"), ("bowling", 1, 8, b"c")],
        "topic string, partition int, offset bigint, value binary",
    ).selectExpr("*", f"timestamp_seconds({epoch_seconds(NOON)}) AS timestamp")
    messages_df = feed.from_records(records_df)

    rows = messages_df.orderBy("message_id").collect()
    assert len({row.message_id for row in rows}) == 3
    assert [row.topic for row in rows] == ["batting", "batting", "bowling"]
    assert {row.received_at for row in rows} == {NOON}
    assert_same_rows(feed.to_records(messages_df), records_df.select("topic", "value"))


def test_unknown_start_position_is_rejected():
    with pytest.raises(ValueError, match="earliest or latest"):
        StartPosition("soon", "unused")
