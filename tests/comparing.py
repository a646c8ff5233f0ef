"""Helpers for running reference SQL in DuckDB and comparing results regardless of row order."""

import contextlib
import io
import math
from pathlib import Path

import duckdb

from tests.awkward import SCHEMAS


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        file_glob = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_glob)).create_view(table)
    return connection.execute(query)


def explain_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_matches_sql(df, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"


def _sort_key(row) -> list[str]:
    """Build a sort key with exact values first, so floating-point error rarely affects order."""
    return list(
        map(
            _format_sort_value,
            sorted(row, key=lambda value: isinstance(value, float | list)),
        )
    )


def _format_sort_value(value) -> str:
    if isinstance(value, list):
        return " ".join(map(_format_sort_value, value))
    return f"{value + 0.1234567:.5g}" if isinstance(value, float) else repr(value)


def _is_close(a, b) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
