"""Generate small input tables covering every data quality issue the jobs must handle.

All names and messages are synthetic, and any corruption is deliberate. Values are sampled from
short lists so that ties and duplicates are common. The name, match and team columns are skewed,
each with a hot key that accounts for a third of the rows.
"""

import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.tables import epoch_seconds
from wicketflow.schemas import FIELD_COLUMNS, column_names


def _with_hot_key(hot_key: object, other_keys: Sequence) -> list:
    return [hot_key] * (len(other_keys) // 2) + list(other_keys)


_SPELLINGS = ["Ada Veld", "ada veld", " Ada  Veld ", "Zoë Marr", "Zoë Marr"]
# These two sort differently by code point than by UTF-16 code unit.
_HIGH_CODE_POINT_CHARS = [
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{CRICKET BAT AND BALL}",
]
_EDGE_CASE_NAMES = [*_HIGH_CODE_POINT_CHARS, 'O"Dell, Kit', "N" * 101, "", " ", None]
_BATTERS = _with_hot_key("Guest Player", [*_SPELLINGS, *_EDGE_CASE_NAMES, "Only Bats"])
_BOWLERS = _with_hot_key("Guest Player", [*_SPELLINGS, *_EDGE_CASE_NAMES, "Only Bowls"])
_MATCHES = _with_hot_key("match_unset", [*(f"m{i}" for i in range(9)), "M1", "", None])
_TEAMS = _with_hot_key(
    "Hosts", ["Ants", "ants", "Bees", "Crows", *_HIGH_CODE_POINT_CHARS, "", None]
)
_VENUES = ["Oval", "Oval", "oval", "Green", "", None]
_UMPIRE_PANELS = [
    ["U", "V"],
    ["V", "U"],
    ["U", "W", "X"],
    ["W", "W"],
    ["Y", None],
    ["", "V"],
    [],
    None,
]
_RESULTS = [
    "normal",
    "normal",
    "normal",
    "super over",
    "tie",
    "no result",
    "Normal",
    None,
]

_RUNS = [0, 0, 1, 1, 2, 3, 4, 4, 6, 6, 45, -3, -40, None] * 6 + [2**31 - 1, -(2**31)]
_BALLS = [1, 1, 1, 1, 1, 1, 0, 2, -1, None]
_WICKETS = [0, 0, 0, 1, 1, -1, None]
_OVERS = [*map(Decimal, ("4.0", "3.4", "3.7", "0.0", "-1.2", "9999.9")), None]
_RATES = [
    *map(Decimal, ("0.00", "66.67", "100.00", "133.33", "-50.00", "99999999.99")),
    None,
]
_SEASONS = [2014, 2015, 2016, 2018, 2019, 2020, 2021, None]

_MALFORMED_FIELDS = ["4", "", 1.5, True, 2**31, [1], {"a": 1}, None]
_MALFORMED_CELLS = [
    "34.0",
    "-",
    "absent",
    "12*",
    "1.5",
    "",
    '""',
    " 7",
    "3000000000",
    '"8"',
]
_SELECTIONS = [
    *(
        "1, 3,5",
        "2,2,+2,002",
        "1,2,3,4,5,6,7,8,9,10,11,12,13,14,15",
        "99",
        "0,-1",
        f"4,{10**30}",
    ),
    *(
        "",
        "  ",
        None,
        "a,b",
        "1,",
        "1;2",
        "1-3",
        "1 2",
        "\N{ARABIC-INDIC DIGIT ONE}",
        "1\n",
        "\t1",
    ),
]

_MATCH_DAYS = (datetime(2024, 6, 30, 23, 20), datetime(2025, 6, 30, 23, 20))
_NEAR_EPOCH_TIMESTAMPS = (
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 44, 59, 500_000),
)
_FEED_START = datetime(2026, 4, 8, 14)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    tables = {
        "batting_events": _events(
            rng, 900, player_name=_BATTERS, runs=_RUNS, balls=_BALLS
        ),
        "bowling_events": _events(
            rng, 700, bowler_name=_BOWLERS, wickets=_WICKETS, runs_conceded=_RUNS
        ),
        "match_stats": _events(
            rng,
            250,
            total_score=[*range(0, 200, 20), -5, None],
            run_rate=[0.0, 7.25, 8.0, float("inf"), float("nan"), None],
            overs_completed=[-1, 0, 1, 5, 6, 7, 15, 16, 20, 50, None],
        ),
        "match_details": _generate_announcements(rng),
        "batting_cards": _generate_cards(
            rng, player_name=_BATTERS, runs=_RUNS, balls_faced=_BALLS
        ),
        "bowling_cards": _generate_cards(
            rng, bowler_name=_BOWLERS, wickets=_WICKETS, conceded=_RUNS, overs=_OVERS
        ),
        "batting_stats": _generate_windows(
            rng,
            player_name=_BATTERS,
            total_runs=_RUNS,
            balls_faced=_BALLS,
            strike_rate=_RATES,
        ),
        "bowling_stats": _generate_windows(
            rng,
            bowler_name=_BOWLERS,
            total_wickets=_WICKETS,
            total_runs_conceded=_RUNS,
            economy_rate=_RATES,
        ),
        "card_lines": _generate_card_lines(rng),
        "report_requests": [{"selection": selection} for selection in _SELECTIONS],
    }
    null_stats = dict.fromkeys(("total_runs", "balls_faced", "strike_rate"))
    tables["batting_stats"].append(
        {**tables["batting_stats"][0], **null_stats, "player_name": "X"}
    )
    tables["feed_messages"] = _generate_messages(rng, tables)

    for table, rows in tables.items():
        id_column = column_names(table)[0]
        if id_column not in rows[0]:
            for row, row_id in zip(
                rows, rng.sample(range(-len(rows), len(rows)), len(rows))
            ):
                row[id_column] = row_id
    return tables


def _generate_rows(rng: Random, count: int, **choices: Sequence) -> list[dict]:
    """Generate ``count`` random rows and append a duplicate of every tenth row."""
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]
    return rows + [dict(row) for row in rows[::10]]


def _events(rng: Random, count: int, **choices: Sequence) -> list[dict]:
    offsets = [timedelta(minutes=5 * step) for step in range(16)] + [
        timedelta(microseconds=1)
    ]
    rows = _generate_rows(rng, count, match_id=_MATCHES, event_time=offsets, **choices)
    for row in rows:
        event_time = (
            _MATCH_DAYS[_MATCHES.index(row["match_id"]) % 2] + row["event_time"]
        )
        row["received_at"] = event_time + timedelta(
            minutes=rng.choice([0, 0, 0.01, 15, 30, 2000, -3])
        )
        row["event_time"] = rng.choice(
            [event_time] * 30 + [None, None, *_NEAR_EPOCH_TIMESTAMPS]
        )
        row["event_type"] = rng.choice(["ball", "ball", "ball", None])
    return rows


def _generate_announcements(rng: Random) -> list[dict]:
    rows = _generate_rows(
        rng,
        200,
        match_id=[*_MATCHES, *(f"cup{i}" for i in range(120))],
        match_date=[date(2024, 12, 31), date(2025, 1, 1), date(2025, 5, 5), None],
        venue=_VENUES,
        team1=_TEAMS,
        team2=_TEAMS,
        result_type=_RESULTS,
        umpires=_UMPIRE_PANELS,
    )
    rows.append({**rows[0], "match_id": "abroad", "team1": "Far", "team2": "Farther"})
    for row in rows:
        for winner_column in ("toss_winner", "match_winner"):
            row[winner_column] = rng.choice(
                [row["team1"], row["team2"]] * 3 + ["Neither", None]
            )
    return rows


def _generate_cards(rng: Random, **choices: Sequence) -> list[dict]:
    return _generate_rows(
        rng, 600, match_id=_MATCHES, season=_SEASONS, team=_TEAMS, **choices
    )


def _generate_windows(rng: Random, **choices: Sequence) -> list[dict]:
    days = (datetime(2021, 12, 31, 23, 15), datetime(2024, 6, 30, 23, 15))
    starts = [day + timedelta(minutes=15 * step) for day in days for step in range(5)]
    rows = _generate_rows(rng, 200, window_start=starts, batch_id=[1, 2, 3], **choices)
    for row in rows:
        row["window_end"] = row["window_start"] + timedelta(
            minutes=rng.choice([15, 15, 15, 5])
        )
    return rows


def _generate_card_lines(rng: Random) -> list[dict]:
    file_specs = [
        ("batting", 1, "name,runs,ballsFaced", 150),
        ("batting", 1, '"ballsFaced","remarks","name","runs"', 40),
        ("batting", 1, "Name,runs", 10),
        ("batting", 2, "name,runs,ballsFaced", 10),
        ("bowling", 1, "overs,conceded,team,wickets,name", 80),
        ("bowling", 1, "name,wickets,runs", 20),
    ]

    def generate_cell(column: str) -> str:
        if "name" in column:
            return '"{}"'.format(
                (rng.choice([*_BATTERS, "New"]) or "").replace('"', '""')
            )
        return rng.choice(["0", "3", "12", "-2", "3.4"] * 6 + _MALFORMED_CELLS)

    rows = []
    for index, (kind, first_line_no, header, count) in enumerate(file_specs):
        lines = [header]
        for _ in range(count):
            line = ",".join(map(generate_cell, header.split(",")))
            lines.append(
                rng.choice(
                    [line] * 12 + ["", header, generate_cell("name"), f"{line},x,y"]
                )
            )
        rows += [
            {
                "file_name": f"{index}.csv",
                "card_kind": kind,
                "line_no": line_no,
                "line_text": line,
            }
            for line_no, line in enumerate(lines, first_line_no)
        ]
    return rows


def _generate_messages(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    rows_by_topic = {
        "batting": tables["batting_events"][:500],
        "bowling": tables["bowling_events"][:400],
        "match_stats": [{**row, "run_rate": 7.25} for row in tables["match_stats"]],
        "match_details": tables["match_details"],
        "Batting": tables["batting_events"][:5],
    }
    messages = []
    for topic, rows in rows_by_topic.items():
        for row in rows:
            event_time = _FEED_START + timedelta(minutes=rng.randrange(0, 120, 5))
            delay = timedelta(minutes=rng.choice([0, 0, 0, 0.001, 20, 50, 2000]))
            payload = _corrupt_payload(
                rng, _generate_payload_fields(rng, row, event_time)
            )
            messages.append(
                {"topic": topic, "received_at": event_time + delay, "payload": payload}
            )
    return messages


def _generate_payload_fields(rng: Random, row: dict, event_time: datetime) -> dict:
    excluded_columns = ("received_at", *FIELD_COLUMNS.values())
    fields = {
        name: value for name, value in row.items() if name not in excluded_columns
    }
    if "match_date" in row:
        fields["date"] = rng.choice(
            ["2026-04-08"] * 5 + ["2026-02-30", "2026-4-8", "2026", 7]
        )
    else:
        seconds = epoch_seconds(event_time)
        ist_time = event_time + timedelta(hours=5, minutes=30)
        valid_timestamps = [
            event_time.isoformat(),
            f"{event_time.isoformat()}.25Z",
            f"{ist_time.isoformat()}+05:30",
            0,
            -1,
        ]
        invalid_timestamps = [seconds + 0.5, str(seconds), "yesterday", seconds * 1000]
        fields["timestamp"] = rng.choice(
            [seconds] * 25 + valid_timestamps + invalid_timestamps
        )
    if "balls" in fields and rng.random() < 0.2:
        fields["balls_faced"] = fields.pop("balls")
    if rng.random() < 0.2:
        fields[rng.choice(list(fields))] = rng.choice(_MALFORMED_FIELDS)
    if rng.random() < 0.1:
        field_name = rng.choice(list(fields))
        fields[field_name.upper()] = fields.pop(field_name)
    return dict(rng.sample(list(fields.items()), len(fields)))


def _corrupt_payload(rng: Random, fields: dict) -> bytes | None:
    payload = json.dumps(
        fields, ensure_ascii=rng.random() < 0.5, separators=(",", ":")
    ).encode()
    well_formed = [payload] * 60 + [b" \n" + payload + b"\n", b"{}"]
    malformed = [
        None,
        b"",
        payload[:-1],
        payload + b"x",
        payload + payload,
        b"[" + payload + b"]",
        b"null",
        b"\xff",
    ]
    return rng.choice(well_formed + malformed)
