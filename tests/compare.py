"""Helpers for comparing query results with each other and with their SQL specs."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame

from docklens.specs import render_sql_spec

TABLES = [
    "station_snapshots",
    "station_state",
    "station_readings",
    "station_messages",
    "feed_pages",
    "cycle_runs",
]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a capture."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table)
        return conn.sql(sql).to_arrow_table()


def to_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in to_dicts(result)]


def values(df: DataFrame, column: Column | str) -> list:
    """Collect a column's values in row order."""
    return [value for (value,) in rows(df.select(column))]


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def data_files(directory: str | Path) -> set[Path]:
    """List the Parquet files under a directory recursively. Rewritten files have new names."""
    return set(Path(directory).rglob("*.parquet"))


def spy_on_row_counts(monkeypatch, module, name: str) -> list[int]:
    """Patch a function and return a list that records the input row count of each call."""
    row_counts = []
    original_func = getattr(module, name)

    def spy(df: DataFrame, *args):
        row_counts.append(df.count())
        return original_func(df, *args)

    monkeypatch.setattr(module, name, spy)
    return row_counts


def _sort_key(row: Sequence) -> list:
    rounded = [round(value, 5) if isinstance(value, float) else value for value in row]
    return [(value is not None, value) for value in rounded]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    ordered: bool = False,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, including duplicates. The tolerance applies only to floats."""
    actual, expected = (
        rows(result) if isinstance(result, DataFrame) else list(result)
        for result in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for left, right in zip(actual, expected, strict=False):
        rows_match = all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
        assert rows_match, f"found {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_spec(name: str, result_df: DataFrame, data_dir: str) -> int:
    """Assert that a result matches its SQL spec's columns, types and rows. Return the row count."""
    sql = render_sql_spec(name)
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    is_ordered = any(line.startswith("ORDER BY") for line in sql.splitlines()[-2:])
    assert_rows_equal(rows(actual), rows(expected), ordered=is_ordered)
    return actual.num_rows
