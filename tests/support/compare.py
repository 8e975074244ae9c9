"""Helpers for comparing DataFrames with DuckDB results and expected rows."""

import datetime as dt
import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ordermesh.sources.inputs import DATASETS


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the folder's datasets registered as views."""
    connection = duckdb.connect()
    for name in DATASETS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def fetch_sql_rows(folder: str, query: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(query).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(tuple(row.values()) for row in selected_df.toArrow().to_pylist())


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected)
    mismatch = next(
        (
            pair
            for pair in zip(actual_rows, expected_rows, strict=False)
            if not _is_close(*pair)
        ),
        None,
    )
    assert mismatch is None, f"found {mismatch[0]}, expected {mismatch[1]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    with connect(folder) as connection:
        expected = connection.sql(query)
        dtypes = [
            (field.name, field.dataType.simpleString())
            for field in _spark_schema(expected)
        ]
        assert df.dtypes == dtypes, f"{df.dtypes} != {dtypes}"
        assert_same_rows(df, expected.fetchall())


def _spark_schema(relation: duckdb.DuckDBPyRelation) -> StructType:
    return from_arrow_schema(relation.limit(0).arrow().schema)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(_normalize_value, rows), key=_sort_key)


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    return value


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, tuple):
        return (1, *map(_sort_key, value))
    return (1, round(value, 6) if isinstance(value, float) else value)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return found == wanted
