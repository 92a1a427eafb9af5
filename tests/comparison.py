"""Helpers for comparing Spark results with DuckDB results or hand-computed rows."""

import inspect
import math
from collections.abc import Iterable, Sequence
from importlib import import_module
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from cartlens.queries.tables_sql import BASE_CTES
from cartlens.sources.schemas import TABLE_NAMES

_TOPICS = [
    "jobs",
    "tables",
    "quality",
    "customers",
    "revenue",
    "delivery",
    "statistics",
    "models",
]

# Query name -> (query, SQL), for queries with same-named SQL in the matching `_sql` module.
QUERIES_WITH_SQL = {
    name: (query, sql)
    for topic in _TOPICS
    for name, query in inspect.getmembers(
        import_module(f"cartlens.queries.{topic}"), callable
    )
    if (
        sql := getattr(
            import_module(f"cartlens.queries.{topic}_sql"), name.upper(), None
        )
    )
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_NAMES:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection


def query_duckdb(data_dir: str, select_sql: str) -> pd.DataFrame:
    """Run a SELECT in DuckDB over the raw tables and the CTEs in `BASE_CTES`, such as `fact`."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(BASE_CTES + select_sql).df()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return [tuple(row) for row in df.collect()]


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        rows_match = len(got) == len(wanted) and all(map(_values_match, got, wanted))
        assert rows_match, f"\n{tuple(got)}\ninstead of\n{tuple(wanted)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns and rows match DuckDB's result for `sql` over `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows(df, expected.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _row_sort_key(row: Sequence) -> tuple:
    """Return a sort key with non-numeric values first, so rounding errors cannot reorder rows."""
    numbers = [round(v, 6) if isinstance(v, (int, float)) else -math.inf for v in row]
    return ["" if isinstance(v, (int, float)) else repr(v) for v in row], numbers
