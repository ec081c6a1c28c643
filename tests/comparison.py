"""Helpers for comparing a job's output with its reference SQL query on the same tables."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wicketflow.specifications import specification, build_standalone_sql

# Maps DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def run_sql(query: str, data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Run a query in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = (
            table_path if table_path.is_file() else table_path / "**" / "*.parquet"
        )
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection.execute(query)


def fetch(query: str, data_dir: Path) -> list[tuple]:
    """Return all rows of a query, which may reference the relations shared by the job queries."""
    return run_sql(build_standalone_sql(query), data_dir).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(None if isinstance(value, float) else [value]) for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _same_value(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, data.collect() if isinstance(data, DataFrame) else data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_meets_specification(
    dtypes: list[tuple[str, str]], rows: Iterable, job: Callable, data_dir: Path
) -> None:
    """Assert that the rows and schema (``DataFrame.dtypes``) match the job's reference query."""
    expected = run_sql(specification(job), data_dir)
    duckdb_types = [
        (name, str(dtype).lower()) for name, dtype, *_ in expected.description
    ]
    assert dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_types
    ]
    assert_same_rows(rows, expected.fetchall())
