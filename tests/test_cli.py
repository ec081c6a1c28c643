"""CLI tests, from live feed to scouting report. All rows and credentials are synthetic."""

from argparse import Namespace

import pytest

from tests.comparison import assert_same_rows
from tests.tables import add_rows, at, window
from wicketflow.catalogue import JOBS, LIVE_QUERIES
from wicketflow.cli import build_parser, main
from wicketflow.cli.options import open_store_from_options
from wicketflow.storage import read_table


@pytest.fixture
def wicketflow(spark, tmp_path, monkeypatch):
    """Return a CLI runner with an isolated Spark session. ``~`` expands to ``tmp_path``."""
    session = spark.newSession()
    monkeypatch.setattr(type(spark), "getActiveSession", lambda: session)
    return lambda command: main(command.replace("~", str(tmp_path)).split())


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    entries = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[:1] == " "
    ]
    assert [name for name, *_ in entries] == [*JOBS, *LIVE_QUERIES]
    assert all(words[-1].endswith(".") for words in entries)


def test_live_jobs_default_to_latest_offset_and_five_second_trigger(tmp_path):
    args_file = tmp_path / "settings"
    args_file.write_text("--feed=f\n--target=t\n--checkpoint=c\n--window=1 hour\n")
    options = build_parser().parse_args(["live", "batting_windows", f"@{args_file}"])
    assert (options.start, options.trigger) == ("latest", "5 seconds")
    assert (options.window, options.lateness) == ("1 hour", "15 minutes")


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("scoreboard", "--archive"),
        ("batting_windows guarded_batting_windows", "same table"),
        ("batting_windows --topic fielding=f", "kinds of message"),
        ("batting_windows --topic batting", "NAME=VALUE"),
    ],
)
def test_invalid_options_are_rejected(wicketflow, capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        wicketflow(
            f"live {arguments} --feed ~/feed --target ~/tables --checkpoint ~/progress"
        )
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_credentials_are_read_from_environment(wicketflow, monkeypatch):
    monkeypatch.setenv("WICKETFLOW_DB_USER", "made-up-user")
    monkeypatch.setenv("WICKETFLOW_DB_PASSWORD", "made-up-password")
    options = Namespace(jdbc_option=[("numPartitions", "32")])
    settings = open_store_from_options(
        "jdbc:postgresql://database.invalid/cricket", options
    ).options
    assert (settings["user"], settings["password"]) == (
        "made-up-user",
        "made-up-password",
    )
    assert (settings["numPartitions"], settings["batchsize"]) == ("32", "1000")


def test_run_command_accepts_job_options_and_saves_result(spark, wicketflow, tmp_path):
    cards = [
        {"season": 2020, "player_name": name, "runs": runs}
        for runs, name in enumerate("ABC")
    ]
    add_rows(tmp_path, "batting_cards", cards)
    add_rows(tmp_path, "bowling_cards", [])
    wicketflow("run season_leaders --source ~ --size 2 --save-in ~/results")
    leaders_df = read_table(spark, tmp_path / "results", "season_leaders_result")
    assert_same_rows(leaders_df.select("place", "player_name"), [(1, "C"), (2, "B")])


def test_flags_enable_weighted_strike_rate_and_true_overs_economy(
    spark, wicketflow, tmp_path
):
    windows = [
        window(0, player_name="A", total_runs=6, balls_faced=balls) for balls in (1, 3)
    ]
    add_rows(tmp_path, "batting_stats", windows)
    (tmp_path / "bat.csv").write_text("name,runs,ballsFaced\n")
    (tmp_path / "bowl.csv").write_text("name,wickets,conceded,overs\nBo,1,11,3.4\n")
    wicketflow("run career_batting --source ~ --target ~ --weigh-by-balls")
    wicketflow(
        "import-cards --batting ~/bat.csv --bowling ~/bowl.csv --target ~ --true-overs"
    )

    assert (
        read_table(spark, tmp_path, "batch_batting_analysis").first().avg_strike_rate
        == 300
    )
    assert (
        read_table(spark, tmp_path, "batch_bowling_analysis").first().avg_economy == 3
    )


def _run_end_to_end(wicketflow, base_dir, store: str) -> list[str]:
    """Run every pipeline stage against ``store`` and return the batting report's data rows."""
    batting = [
        {"player_name": "Ada", "runs": 4, "balls": 1, "event_time": at(m)}
        for m in (1, 7)
    ]
    bowling = [
        {"bowler_name": "Bo", "wickets": 1, "runs_conceded": 5, "event_time": at(1)}
    ]
    archives = {"batting_events": batting, "bowling_events": bowling}
    for table in ("batting_events", "bowling_events", "match_stats", "match_details"):
        add_rows(base_dir / "archive", table, archives.get(table, []))
    (base_dir / "bat.csv").write_text("name,runs,ballsFaced\nBo,30,20\nCy,1,1\n")
    (base_dir / "bowl.csv").write_text("name,wickets,conceded,overs\n")

    feed_args = "--feed ~/feed --topic batting=bat"
    wicketflow(f"replay --source ~/archive {feed_args}")
    wicketflow(
        f"live guarded_batting_windows bowling_windows {feed_args} --target {store}"
        " --checkpoint ~/progress --start earliest --once"
    )
    wicketflow(f"run batch_analysis_run --source {store} --target {store}")
    wicketflow(
        f"import-cards --batting ~/bat.csv --bowling ~/bowl.csv --target {store}"
    )
    wicketflow(f"report --source {store} --folder ~/reports --select 1,3")
    [report_path] = base_dir.glob("reports/*/batting_statistics/*.csv")
    return report_path.read_text().splitlines()[1:]


_EXPECTED_REPORT = ["1,Bo,30,150.0,30,1", "1,Ada,8,400.0,8,1"]


def test_pipeline_runs_end_to_end_with_file_store(wicketflow, tmp_path, capsys):
    assert _run_end_to_end(wicketflow, tmp_path, "~/tables") == _EXPECTED_REPORT
    wicketflow("report --source ~/tables --folder ~/leaders")
    [charts_path] = tmp_path.glob("leaders/*/charts/*.csv")
    assert "1,batting,3,Cy,1,3,0.0,," in charts_path.read_text().splitlines()
    capsys.readouterr()
    wicketflow("compact batch_batting_analysis --target ~/tables")
    assert len(capsys.readouterr().out.splitlines()) == 2
    wicketflow("progress --checkpoint ~/progress")
    assert "guarded_batting_windows" in capsys.readouterr().out
    wicketflow("roster --source ~/tables")
    assert "|3|Bo|all-rounder|" in capsys.readouterr().out.replace(" ", "")
