"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from hopwright.sources.tables import SCHEMAS, table_path


def collect_by_key(df: DataFrame, *keys: str) -> dict[Any, Any]:
    """Collect rows into a dict by unique key (`id` by default).

    Single-column keys and values are scalars rather than tuples.
    """
    keys = keys or ("id",)
    value_columns = [name for name in df.columns if name not in keys]

    def get_fields(row: Any, names: Sequence[str]) -> Any:
        return row[names[0]] if len(names) == 1 else tuple(row[name] for name in names)

    rows = df.collect()
    result = {get_fields(row, keys): get_fields(row, value_columns) for row in rows}
    assert len(result) == len(rows), f"{keys} is not unique"
    return result


def assert_rows_equal(
    df: DataFrame, expected: Iterable[Sequence[Any]], noise: float = 0.0
) -> None:
    """Assert that `df` contains exactly the `expected` rows, in any order.

    Floats must match within a relative tolerance of 1e-9 or the absolute tolerance `noise`.
    """
    actual_rows = _sort_rows(df.collect())
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = (
            _values_match(a, b, noise)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, noise: float = 0.0
) -> None:
    """Assert that `df` has the same columns and rows as `sql` run on the tables in `data_dir`."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows, noise)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple[Any, ...]]]:
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _sort_rows(rows: Iterable[Sequence[Any]]) -> list[tuple[Any, ...]]:
    def sort_key(row: Sequence[Any]) -> tuple[Any, ...]:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual: Any, expected: Any, noise: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=noise)
    return actual == expected
