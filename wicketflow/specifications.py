"""Reference SQL implementations of the jobs, in the DuckDB dialect.

A job's query is stored as ``sql/<job>.sql`` in the job's package. It ignores scalability to give a
concise, exact specification of the output, and the tests validate the job against it. Queries may
reference the shared relations in ``operators/sql`` by file name.
"""

import re
from collections.abc import Callable
from importlib.resources import files

# Shared relations in dependency order: each may reference those before it.
_SHARED_RELATIONS = (
    "feed_objects",
    "feed_events",
    "parsed_cards",
    "archive_batting_windows",
    "batting_careers",
    "bowling_careers",
    "numbered_roster",
    "selected_players",
    "requested_reports",
    "current_matches",
    "fixtures",
    "team_results",
    "paired_balls",
    "over_ends",
)


def build_standalone_sql(query: str) -> str:
    """Return the query with the shared relations it depends on prepended as CTEs."""
    ctes = []
    for name in reversed(_SHARED_RELATIONS):
        if re.search(rf"\b(FROM|JOIN) {name}\b", "\n".join([*ctes, query])):
            sql_file = files("wicketflow.operators").joinpath("sql", f"{name}.sql")
            ctes.insert(0, f"{name} AS (\n{sql_file.read_text('utf-8')})")
    if not ctes:
        return query
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})"


def specification(job: Callable) -> str | None:
    """Return a job's reference query over the input tables, or None if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package).joinpath("sql", f"{job.__name__}.sql")
    return (
        build_standalone_sql(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )
