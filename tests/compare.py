"""Helpers for comparing Spark results with DuckDB or plain Python reference implementations."""

import math
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from reelworks.sources.schemas import COLUMNS

# Maps DuckDB type names to Spark type names where they differ.
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each export table that has files."""
    connection = duckdb.connect()
    for table in COLUMNS:
        path = Path(export_dir, f"{table}.parquet")
        files = [
            str(file) for file in (path.glob("*.parquet") if path.is_dir() else [path])
        ]
        if files:
            connection.sql(f"CREATE VIEW {table} AS FROM read_parquet({files})")
    return connection


def query(export_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against an export and return the rows as dicts."""
    with connect(export_dir) as connection:
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(records: Iterable[Iterable]) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first so rounding error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is not None, value)
            for value in row
            if not isinstance(value, float | list)
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, records), key=sort_key)


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, export_dir: str, sql: str) -> None:
    """Assert that the DataFrame's schema and rows match a DuckDB query against an export."""
    with connect(export_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(name, name)
            for name in (str(data_type).lower() for data_type in expected.types)
        ]
        assert df.dtypes == list(
            zip(expected.columns, types)
        ), f"got {df.dtypes}, expected {types}"
        assert_same_rows(df.collect(), expected.fetchall())


def assert_result(df: DataFrame, schema: str, *expected: tuple) -> None:
    """Assert that the DataFrame has the expected schema and rows."""
    assert ", ".join(map(" ".join, df.dtypes)) == schema, f"got {df.dtypes}"
    assert_same_rows(df.collect(), expected)


def assert_distributable(df: DataFrame) -> None:
    """Assert that the physical plan has no Cartesian products, nested loop joins or Python UDFs."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    ), plan


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15)
    return a == b
