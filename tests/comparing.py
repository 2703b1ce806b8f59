"""Compare results with expected rows and with the SQL definitions."""

import os
from collections import Counter
from collections.abc import Iterable
from functools import cache

import duckdb
from pyspark.sql import DataFrame

from shoptrail.queries.sql import load_query_definitions, load_shared_views
from tests.builders import TABLES

DEFINITIONS = load_query_definitions()

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_rows_equal(result: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = to_multiset(result)
    expected_rows = to_multiset(expected)
    assert {
        "extra": actual_rows - expected_rows,
        "missing": expected_rows - actual_rows,
    } == {"extra": {}, "missing": {}}


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the ``data_dir`` tables and the shared views."""
    connection = duckdb.connect()
    for table in TABLES:
        path = f"{data_dir}/{table.name}.parquet"
        connection.read_parquet(f"{path}/*" if os.path.isdir(path) else path).to_view(
            table.name
        )
    for name, sql in load_shared_views().items():
        connection.execute(f"CREATE VIEW {name} AS {sql}")
    return connection


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    return database(data_dir).cursor().sql(sql).fetchall()


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the query's SQL definition."""
    expected = database(data_dir).cursor().sql(DEFINITIONS[query_name])
    types = [
        _SPARK_TYPES.get(str(sql_type), str(sql_type).lower())
        for sql_type in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types, strict=True))
    assert_rows_equal(result, expected.fetchall())
