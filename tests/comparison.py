"""Compare Spark results against equivalent DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from kerbline.sources.inputs import INPUT_COLUMNS, input_path

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in INPUT_COLUMNS:
        path = Path(input_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return conn


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Run the query in DuckDB and return its rows as sorted tuples, nulls first."""
    with connect(data_dir) as conn:
        return sort_rows(conn.sql(query).fetchall())


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    return sort_rows(df.collect())


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and comparing doubles to nine digits."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    with connect(data_dir) as conn:
        expected = conn.sql(query)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{df.dtypes} != {expected_types}"
        assert_same_rows(df.collect(), expected.fetchall())


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
