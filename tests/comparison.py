"""Comparing results with their statement in SQL."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from hazeline import marts
from hazeline.functions.clock import as_naive_utc
from hazeline.queries import summaries
from hazeline.sources.tables import SCHEMAS

MART_SQL = {
    marts.STATION_SUMMARY: summaries.STATION_SUMMARY_SQL,
    marts.TRAFFIC_SUMMARY: summaries.TRAFFIC_SUMMARY_SQL,
    marts.WEATHER_SUMMARY: summaries.WEATHER_SUMMARY_SQL,
    marts.UV_SUMMARY: summaries.UV_SUMMARY_SQL,
    marts.TIMESERIES: summaries.HOURLY_TIMESERIES_SQL,
    marts.PREDICTIONS: summaries.RULE_FORECAST_SQL,
}
DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "float": "FLOAT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process database with a view of each table in the folder."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        if path.exists():
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{source}'")
    return connection


def collect_rows(frame: DataFrame) -> list[tuple]:
    """The rows as tuples, with times in UTC whatever the zone of the session or the machine."""
    columns = (column.to_pylist() for column in frame.toArrow().columns)
    return [
        tuple(as_naive_utc(v) if isinstance(v, datetime) else v for v in row)
        for row in zip(*columns)
    ]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """The same rows in any order, repeats included. Doubles may differ by the order of their summation."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def assert_matches_sql(frame: DataFrame, sql: str, folder: str) -> None:
    """The frame has the columns, types and rows that the SQL gives over the folder's tables."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        columns = list(zip(expected.columns, map(str, expected.types)))
        assert [(name, DUCKDB_TYPES[kind]) for name, kind in frame.dtypes] == columns, (
            frame.dtypes,
            columns,
        )
        assert_same_rows(collect_rows(frame), expected.fetchall())


def _sort_key(row: Sequence) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return (
        exact,
        [round(value, 7) for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return got == wanted
