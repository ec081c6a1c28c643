"""Test streaming and batch jobs that write to the same window tables, using synthetic events."""

from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows
from tests.tables import add_rows, at, make_message, window
from wicketflow.catalogue import JOBS
from wicketflow.runtime import run_concurrently
from wicketflow.schemas import BATTING, BOWLING, DISCIPLINES, Discipline
from wicketflow.storage import read_table

_WRITERS = [
    "{}_windows_backfill",
    "stream_{}_windows",
    "{}_stats_compaction",
    "{}_sink_rejects",
]
_CASES = [
    (discipline, first) for discipline in DISCIPLINES for first in range(len(_WRITERS))
]
_HUGE = 2_000_000_000


def _run_all_writers(spark, folder, discipline: Discipline, start_index: int):
    source = folder / "source"
    target = folder / "target"
    (score_col, effort_col), name_col = discipline.event_figures, discipline.name

    def make_event(minute: int, player: str, value: int) -> dict:
        return make_message(
            discipline.label,
            minute,
            **{name_col: player, score_col: value, effort_col: 1},
        )

    base_row = {name_col: "A", discipline.window_rate: Decimal("1.00")}
    versions = [
        window(-60, **base_row, **{discipline.window_figures[0]: n}) for n in (50, 1)
    ]
    add_rows(source, discipline.stats, versions)
    add_rows(
        source,
        discipline.events,
        [{name_col: "A", score_col: 2, effort_col: 1, "event_time": at(-30)}],
    )
    add_rows(
        source,
        "feed_messages",
        [make_event(0, "A", 4), *[make_event(0, "Scorer Test", _HUGE)] * 2],
    )
    for writer in _WRITERS[start_index:] + _WRITERS[:start_index]:
        JOBS[writer.format(discipline.label)](spark, source, target)

    add_rows(source, "feed_messages", [make_event(1, "A", 8)])
    JOBS[_WRITERS[1].format(discipline.label)](spark, source, target)
    JOBS[_WRITERS[2].format(discipline.label)](spark, target, target)
    careers_df = JOBS[f"career_{discipline.label}"](spark, target, target)
    totals_df = careers_df.select(
        name_col, discipline.career_total, discipline.career_appearances
    )
    return (
        totals_df.collect(),
        read_table(spark, target, discipline.rejects).select(name_col).collect(),
    )


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    folders = {case: tmp_path_factory.mktemp("shared") for case in _CASES}
    outputs = run_concurrently(
        spark, lambda case: _run_all_writers(spark, folders[case], *case), _CASES
    )
    return dict(zip(_CASES, outputs))


@pytest.mark.parametrize(
    "case", _CASES, ids=lambda case: _WRITERS[case[1]].format(case[0].label)
)
def test_career_totals_are_correct_whichever_writer_runs_first(outcomes, case):
    careers, rejected_rows = outcomes[case]
    # A streaming job creates columns wide enough for any value. A backfill widens the sum columns
    # but not the rate column.
    if case in ((BATTING, 1), (BOWLING, 1), (BOWLING, 0)):
        assert_same_rows(careers, [("A", 15, 3), ("Scorer Test", 2 * _HUGE, 1)])
    else:
        assert_same_rows(careers, [("A", 15, 3)])
        assert_same_rows(rejected_rows, [["Scorer Test"]])
