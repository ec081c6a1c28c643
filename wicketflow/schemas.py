"""Schema definitions for messages and tables."""

from dataclasses import dataclass

# JSON payload fields by message kind. Some scorers send balls_faced instead of balls.
PAYLOAD_FIELDS = {
    "batting": {
        "player_name": "string",
        "runs": "int",
        "balls": "int",
        "balls_faced": "int",
        "match_id": "string",
        "timestamp": "timestamp",
        "event_type": "string",
    },
    "bowling": {
        "bowler_name": "string",
        "wickets": "int",
        "runs_conceded": "int",
        "match_id": "string",
        "timestamp": "timestamp",
        "event_type": "string",
    },
    "match_stats": {
        "match_id": "string",
        "total_score": "int",
        "run_rate": "double",
        "overs_completed": "int",
        "timestamp": "timestamp",
        "event_type": "string",
    },
    "match_details": {
        "match_id": "string",
        "date": "date",
        "venue": "string",
        "team1": "string",
        "team2": "string",
        "toss_winner": "string",
        "match_winner": "string",
        "result_type": "string",
        "umpires": "array<string>",
    },
}

# Maps payload field names to table column names where they differ.
FIELD_COLUMNS = {"timestamp": "event_time", "date": "match_date"}

# Maps each message kind to its archive table.
ARCHIVES = {
    "batting": "batting_events",
    "bowling": "bowling_events",
    "match_stats": "match_stats",
    "match_details": "match_details",
}

TABLE_COLUMNS = {
    "feed_messages": "message_id bigint, topic string, received_at timestamp_ntz, payload binary",
    "rejected_messages": (
        "message_id bigint, topic string, received_at timestamp_ntz, payload binary, reason string"
    ),
    "batting_events": (
        "event_id bigint, player_name string, runs int, balls int, match_id string, "
        "event_time timestamp_ntz, event_type string, received_at timestamp_ntz"
    ),
    "bowling_events": (
        "event_id bigint, bowler_name string, wickets int, runs_conceded int, match_id string, "
        "event_time timestamp_ntz, event_type string, received_at timestamp_ntz"
    ),
    "match_stats": (
        "event_id bigint, match_id string, total_score int, run_rate double, overs_completed int, "
        "event_time timestamp_ntz, event_type string, received_at timestamp_ntz"
    ),
    "match_details": (
        "event_id bigint, match_id string, match_date date, venue string, team1 string, "
        "team2 string, toss_winner string, match_winner string, result_type string, "
        "umpires array<string>, received_at timestamp_ntz"
    ),
    "batting_cards": (
        "match_id string, season int, team string, player_name string, runs int, "
        "balls_faced int, remarks string"
    ),
    "bowling_cards": (
        "match_id string, season int, team string, bowler_name string, wickets int, "
        "conceded int, overs decimal(5,1), remarks string"
    ),
    "card_lines": (
        "line_id bigint, file_name string, card_kind string, line_no int, line_text string"
    ),
    "batting_stats": (
        "window_start timestamp_ntz, window_end timestamp_ntz, player_name string, "
        "total_runs int, balls_faced int, strike_rate decimal(10,2), batch_id bigint"
    ),
    "bowling_stats": (
        "window_start timestamp_ntz, window_end timestamp_ntz, bowler_name string, "
        "total_wickets int, total_runs_conceded int, economy_rate decimal(10,2), batch_id bigint"
    ),
    "report_requests": "request_id bigint, requested_at timestamp_ntz, selection string",
}

WINDOW_BOUNDS = ("window_start", "window_end")

# Upsert key columns by table. Tables not listed here are never upserted.
TABLE_KEYS = {
    "batting_stats": (*WINDOW_BOUNDS, "player_name"),
    "bowling_stats": (*WINDOW_BOUNDS, "bowler_name"),
    "batting_stats_rejects": (*WINDOW_BOUNDS, "player_name"),
    "bowling_stats_rejects": (*WINDOW_BOUNDS, "bowler_name"),
    "sliding_batting_stats": (*WINDOW_BOUNDS, "player_name"),
    "sliding_bowling_stats": (*WINDOW_BOUNDS, "bowler_name"),
    "match_batting_stats": (*WINDOW_BOUNDS, "match_id", "player_name"),
    "match_bowling_stats": (*WINDOW_BOUNDS, "match_id", "bowler_name"),
    "batch_batting_analysis": ("player_name",),
    "batch_bowling_analysis": ("bowler_name",),
    "incremental_batting_analysis": ("player_name",),
    "career_totals": ("player_name",),
    "live_scorecard": ("match_id", "player_name"),
    "bowling_spells": ("match_id", "bowler_name", "first_ball"),
    "milestone_alerts": ("match_id", "player_name", "milestone"),
    "match_state": ("match_id",),
    "scoreboard": ("match_id",),
}

# Column limits of the relational window tables.
MAX_NAME_LENGTH = 100
RATE_TYPE = "decimal(10,2)"


def column_names(table_name: str) -> list[str]:
    """Return the column names of an input table in schema order."""
    return [column.split()[0] for column in TABLE_COLUMNS[table_name].split(", ")]


@dataclass(frozen=True)
class Discipline:
    """Table and column names that parameterise the logic shared by batting and bowling."""

    label: str
    name: str
    event_figures: tuple[str, str]
    window_figures: tuple[str, str]
    window_rate: str
    career_total: str
    career_rate: str
    career_effort: str
    career_best: str
    career_least_rate: str
    career_appearances: str

    @property
    def events(self) -> str:
        return ARCHIVES[self.label]

    @property
    def stats(self) -> str:
        return f"{self.label}_stats"

    @property
    def rejects(self) -> str:
        return f"{self.label}_stats_rejects"

    @property
    def cards(self) -> str:
        return f"{self.label}_cards"

    @property
    def careers(self) -> str:
        return f"batch_{self.label}_analysis"

    @property
    def score(self) -> str:
        """The metric column used to rank players, as named in the event and card tables."""
        return self.event_figures[0]

    @property
    def window_key(self) -> list[str]:
        return [*WINDOW_BOUNDS, self.name]


BATTING = Discipline(
    label="batting",
    name="player_name",
    event_figures=("runs", "balls"),
    window_figures=("total_runs", "balls_faced"),
    window_rate="strike_rate",
    career_total="career_runs",
    career_rate="avg_strike_rate",
    career_effort="total_balls_faced",
    career_best="highest_score",
    career_least_rate="lowest_strike_rate",
    career_appearances="innings_count",
)

BOWLING = Discipline(
    label="bowling",
    name="bowler_name",
    event_figures=("wickets", "runs_conceded"),
    window_figures=("total_wickets", "total_runs_conceded"),
    window_rate="economy_rate",
    career_total="career_wickets",
    career_rate="avg_economy",
    career_effort="total_runs_conceded",
    career_best="best_bowling_figures",
    career_least_rate="best_economy",
    career_appearances="spells_bowled",
)

DISCIPLINES = (BATTING, BOWLING)
