"""Tests for batch job outputs and idempotency. All rows are synthetic."""

import csv
import logging
import re
import shutil
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.comparison import assert_meets_specification, assert_same_rows
from tests.odd_tables import generate_edge_case_tables
from tests.tables import add_rows, at, make_message, window
from wicketflow.catalogue import JOBS
from wicketflow.plans import (
    card_import,
    career_refresh,
    careers,
    feed,
    scouting,
    window_upkeep,
)
from wicketflow.runtime import run_concurrently
from wicketflow.sources.cards import read_card_lines
from wicketflow.storage import read_table

_IDEMPOTENT_JOBS = [
    "batch_analysis_run",
    "card_import_run",
    "import_batting_cards",
    "import_bowling_cards",
    "career_incremental_refresh",
    "feed_to_scout_report",
    "shared_window_tables_run",
]


@pytest.fixture(scope="module")
def second_runs(spark, tmp_path_factory):
    source = tmp_path_factory.mktemp("source")
    targets = tmp_path_factory.mktemp("targets")
    for table, rows in generate_edge_case_tables(seed=2).items():
        add_rows(source, table, rows)

    def run_twice(name: str):
        JOBS[name](spark, source, targets / name)
        return JOBS[name](spark, source, targets / name)

    return source, dict(
        zip(_IDEMPOTENT_JOBS, run_concurrently(spark, run_twice, _IDEMPOTENT_JOBS))
    )


@pytest.mark.parametrize("name", _IDEMPOTENT_JOBS)
def test_rerun_into_same_target_is_idempotent(second_runs, name):
    source, results = second_runs
    result = results[name]
    if name == "card_import_run":
        first_run = JOBS[name](result.sparkSession, source)
        assert_same_rows(
            result.drop("updated", "inserted"), first_run.drop("updated", "inserted")
        )
        assert {row.inserted for row in result.collect()} == {0}
    else:
        assert_meets_specification(result.dtypes, result, JOBS[name], source)


def _read_report(target: Path, discipline: str) -> list[list[str]]:
    [csv_path] = target.glob(f"reports/*/{discipline}_statistics/*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.reader(csv_file))


def test_default_batting_report_writes_top_ten_to_single_sorted_csv(spark, tmp_path):
    scores = {
        "Unrated": None,
        ' O"Dell, Kit ': 90,
        **{f"P{n:02}": 5 for n in range(12)},
    }
    rate = Decimal("50.00")
    rows = [
        window(0, player_name=n, total_runs=r, strike_rate=rate)
        for n, r in scores.items()
    ]
    add_rows(tmp_path, "batting_stats", rows)
    scouting.batting_report_top10(spark, tmp_path, tmp_path)

    header, unrated, top_scorer, *tied = _read_report(tmp_path, "batting")
    assert header == [
        "Player",
        "Career Runs",
        "Avg Strike Rate",
        "Highest Score",
        "Innings",
    ]
    assert unrated == ["Unrated", "", "50.0", "", "1"]
    assert top_scorer == [' O"Dell, Kit ', "90", "50.0", "90", "1"]
    assert [row[0] for row in tied] == [f"P{n:02}" for n in range(8)]


def test_default_bowling_report_includes_wicket_efficiency(spark, tmp_path):
    stats = {
        "bowler_name": "B",
        "total_runs_conceded": 10,
        "economy_rate": Decimal("4.00"),
    }
    spells = [window(0, total_wickets=1, **stats), window(15, total_wickets=2, **stats)]
    add_rows(tmp_path, "bowling_stats", spells)
    scouting.bowling_report_top10(spark, tmp_path, tmp_path)

    header, row = _read_report(tmp_path, "bowling")
    assert dict(zip(header, row)) == {
        "Bowler": "B",
        "Wickets": "3",
        "Economy Rate": "4.0",
        "Best Figures": "2",
        "Spells": "2",
        "Runs Conceded": "20",
        "Wicket Efficiency": "1.5",
    }


def test_no_report_is_written_without_players(spark, tmp_path):
    add_rows(tmp_path, "batting_stats", [])
    assert scouting.batting_report_top10(spark, tmp_path, tmp_path).isEmpty()
    assert not (tmp_path / "reports").exists()


def test_requested_reports_include_request_id_and_have_no_row_limit(spark, tmp_path):
    batters = [window(0, player_name=f"P{n:02}", total_runs=n) for n in range(1, 13)]
    select_all = ",".join(map(str, range(1, 13)))
    requests = [
        {"request_id": 1, "selection": select_all},
        {"request_id": 2, "selection": "2, 99"},
    ]
    add_rows(tmp_path, "batting_stats", batters)
    add_rows(tmp_path, "bowling_stats", [window(0, bowler_name="B", total_wickets=1)])
    add_rows(tmp_path, "report_requests", requests)
    scouting.scout_report_run(spark, tmp_path, tmp_path)

    first_request_rows = [["1", f"P{n:02}"] for n in range(12, 0, -1)]
    expected = [["Request", "Player"], *first_request_rows, ["2", "P02"]]
    assert [row[:2] for row in _read_report(tmp_path, "batting")] == expected
    assert not list(tmp_path.glob("reports/*/bowling_statistics"))


def test_card_import_maps_columns_by_header_and_flags_invalid_lines(
    spark, tmp_path, caplog
):
    file_contents = {
        "bat-1.csv": 'name,runs,ballsFaced\n"Veld, Ada",34.0,17\n\n,5,5\nBo,12*,3\n',
        "bat-2.csv": '﻿ballsFaced,name,runs\r\n3,"Veld, Ada",6\r\nballsFaced,name,runs\r\n',
        "bowl.csv": "overs,name,wickets,conceded\n3.4,Bo,2,17\n3.4,Bo,1,17\n",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode())
    target = tmp_path / "target"
    with caplog.at_level(logging.INFO, "wicketflow"):
        paths = f"{tmp_path}/bat-*.csv", f"{tmp_path}/bowl.csv"
        summary_df = card_import.import_card_files(spark, *paths, target)

    assert_same_rows(
        summary_df, [("batting", 4, 1, 0, 2, 2, 40), ("bowling", 2, 0, 0, 1, 1, 3)]
    )
    assert "Dropped 1 batting cards" in caplog.text
    expected_batting = [
        ("Veld, Ada", 40, 200.0, 20, 34, None, 2),
        ("Bo", 0, 0.0, 3, None, None, 1),
    ]
    assert_same_rows(
        read_table(spark, target, "batch_batting_analysis"), expected_batting
    )
    expected_bowling = [("Bo", 3, 5.0, 34, 2, None, 2)]
    assert_same_rows(
        read_table(spark, target, "batch_bowling_analysis"), expected_bowling
    )
    flagged_df = read_table(spark, target, "flagged_card_lines").drop(
        "line_id", "file_name"
    )
    assert_same_rows(
        flagged_df, [(4, "no_name", ",5,5"), (5, "bad_number", "Bo,12*,3")]
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for kind in ("batting", "bowling"):
        (tmp_path / kind).write_text(
            "".join(f"{number}\n" for number in range(1, 1001))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines_df = read_card_lines(session, f"{tmp_path}/batting", f"{tmp_path}/bowling")

    expected = [
        (kind, n, str(n)) for kind in ("batting", "bowling") for n in range(1, 1001)
    ]
    assert_same_rows(lines_df.select("card_kind", "line_no", "line_text"), expected)


def test_card_import_writes_nothing_when_source_is_missing(spark, tmp_path):
    (tmp_path / "bat.csv").write_text("name,runs,ballsFaced\nA,1,1\n")
    target = tmp_path / "target"
    with pytest.raises(AnalysisException, match="bowl.csv"):
        card_import.import_card_files(
            spark, f"{tmp_path}/bat.csv", f"{tmp_path}/bowl.csv", target
        )
    with pytest.raises(AnalysisException, match="card_lines"):
        card_import.card_import_run(spark, tmp_path, target)
    assert not target.exists()


def test_backfill_upserts_windows_and_is_idempotent(spark, tmp_path):
    stale = window(0, player_name="A", total_runs=1)
    unaffected = window(15, player_name="A")
    add_rows(tmp_path, "batting_stats", [stale, stale, unaffected])
    events = [
        {"player_name": name, "runs": 4, "event_time": at(1)}
        for name in ("A", "A", None)
    ]
    add_rows(tmp_path, "batting_events", events)

    for new_row_origin in ("inserted", "updated"):
        merged_df = window_upkeep.batting_windows_backfill(spark, tmp_path, tmp_path)
        expected = [("A", 8, "updated"), (None, 4, new_row_origin), ("A", None, "kept")]
        assert_same_rows(
            merged_df.select("player_name", "total_runs", "origin"), expected
        )
        stored_df = read_table(spark, tmp_path, "batting_stats")
        assert_same_rows(stored_df.drop("batch_id"), merged_df.drop("origin"))


def test_in_place_compaction_can_be_rerun(spark, tmp_path):
    versions = [window(0, player_name="A", total_runs=runs) for runs in (9, 2)]
    add_rows(tmp_path, "batting_stats", versions)
    for version_count in (2, 1):
        latest_df = window_upkeep.batting_stats_compaction(spark, tmp_path, tmp_path)
        assert_same_rows(
            latest_df.select("total_runs", "versions"), [(2, version_count)]
        )


def test_valid_windows_are_stored_with_table_schema(spark, tmp_path):
    scores = {
        "Sound": [(2, 3)],
        "N" * 101: [(1, 1)],
        "Sum": [(2**30, 1)] * 2,
        "Rate": [(10**6, 1)],
    }
    messages = [
        make_message("batting", 0, player_name=name, runs=runs, balls=balls)
        for name, events in scores.items()
        for runs, balls in events
    ]
    add_rows(tmp_path, "feed_messages", messages)
    rejected_df = window_upkeep.batting_sink_rejects(spark, tmp_path, tmp_path)

    violations = [
        ("N" * 101, "long_name"),
        ("Sum", "integer_range"),
        ("Rate", "rate_range"),
    ]
    assert_same_rows(rejected_df.select("player_name", "violation"), violations)
    stored_df = read_table(spark, tmp_path, "batting_stats")
    assert [dtype for _, dtype in stored_df.dtypes[3:]] == [
        "int",
        "int",
        "decimal(10,2)",
        "bigint",
    ]
    assert_same_rows(stored_df, [(at(0), at(15), "Sound", 2, 3, Decimal("66.67"), 1)])


def test_quarantined_and_dropped_rows_are_stored_unchanged(spark, tmp_path):
    add_rows(tmp_path, "feed_messages", [{"topic": "bowling", "payload": b"\xff{"}])
    event = {"player_name": "A", "runs": -3, "balls": 0}
    add_rows(tmp_path, "batting_events", [event, {**event, "event_time": at(0)}])
    feed.feed_quarantine(spark, tmp_path, tmp_path)
    feed.clean_batting_events(spark, tmp_path, tmp_path)

    assert read_table(spark, tmp_path, "feed_quarantine").first().payload == b"\xff{"
    expected = {"clean_batting_events": (0, 1), "dropped_batting_events": (-3, 0)}
    for table, counts in expected.items():
        assert_same_rows(
            read_table(spark, tmp_path, table).select("runs", "balls"), [counts]
        )


def test_incremental_refresh_merges_each_day_once(spark, tmp_path):
    def refresh_from(day: int):
        new_from = at(day * 24 * 60).date().isoformat()
        return career_refresh.career_incremental_refresh(
            spark, tmp_path, tmp_path, new_from
        )

    for day, rate in enumerate(["100.00", "0.00", "0.01"]):
        row = window(
            day * 24 * 60, player_name="A", total_runs=2, strike_rate=Decimal(rate)
        )
        add_rows(tmp_path, "batting_stats", [row])
        if day:
            refresh_from(day)

    stats_df = refresh_from(1).select("career_runs", "avg_strike_rate", "innings_count")
    assert_same_rows(stats_df, [(6, 100.01 / 3, 3)])


def test_refresh_matches_full_recompute_with_overlaps_unpadded_dates_and_late_data(
    spark, tmp_path
):
    def add_windows(*days: int) -> None:
        rows = [window(day * 24 * 60, player_name="A", total_runs=day) for day in days]
        add_rows(tmp_path, "batting_stats", rows)

    def assert_refresh_matches_full_recompute(new_from: str) -> None:
        refreshed_df = career_refresh.career_incremental_refresh(
            spark, tmp_path, target, new_from
        )
        assert_same_rows(
            refreshed_df.drop("outcome"), careers.career_batting(spark, tmp_path)
        )

    target = tmp_path / "target"
    add_windows(1, 30, 60)
    for new_from in ("2026-05-01", "2026-06-01", "2026-5-1"):
        assert_refresh_matches_full_recompute(new_from)

    # Copy only the latest directory to simulate a table whose older directories have expired.
    latest_dir = max((target / "incremental_batting_analysis").iterdir())
    target = tmp_path / "expired"
    shutil.copytree(latest_dir, target / latest_dir.parent.name / latest_dir.name)
    add_windows(2, 61)
    assert_refresh_matches_full_recompute("2026-05-01")


def test_incremental_refresh_fails_when_processed_windows_change(spark, tmp_path):
    add_rows(
        tmp_path,
        "batting_stats",
        [window(0, player_name="A", total_runs=n) for n in (1, 2)],
    )
    career_refresh.career_incremental_refresh(spark, tmp_path, tmp_path)
    window_upkeep.batting_stats_compaction(spark, tmp_path, tmp_path)
    with pytest.raises(ValueError, match="cover 2 windows"):
        career_refresh.career_incremental_refresh(spark, tmp_path, tmp_path)


def test_batch_analysis_logs_duration_and_scout_report_preserves_imported_cards(
    spark, tmp_path, caplog
):
    add_rows(tmp_path, "batting_stats", [window(0, player_name="A", total_runs=1)])
    add_rows(tmp_path, "batting_cards", [{"player_name": "Carded", "runs": 9}])
    for table in ("bowling_stats", "report_requests"):
        add_rows(tmp_path, table, [])
    with caplog.at_level(logging.INFO, "wicketflow"):
        careers.batch_analysis_run(spark, tmp_path, tmp_path)
    assert re.search(r"The batch analysis took \d+\.\d\d seconds", caplog.text)

    card_import.import_batting_cards(spark, tmp_path, tmp_path)
    scouting.scout_report_run(spark, tmp_path, tmp_path)
    stored_df = read_table(spark, tmp_path, "batch_batting_analysis")
    assert_same_rows(
        stored_df.select("player_name", "career_runs"), [("A", 1), ("Carded", 9)]
    )


def test_career_views_support_predicate_pushdown_and_column_pruning(spark, tmp_path):
    add_rows(
        tmp_path,
        "batting_stats",
        [window(0, player_name=n, total_runs=7) for n in "AB"],
    )
    add_rows(tmp_path, "bowling_stats", [])
    session = spark.newSession()
    careers.register_career_views(session, tmp_path)

    result = session.sql(
        "SELECT career_runs FROM batch_batting_analysis WHERE player_name = 'A'"
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert (
        "EqualTo(player_name,A)" in plan
        and "struct<player_name:string,total_runs:int>" in plan
    )
    assert result.collect() == [(7,)]
