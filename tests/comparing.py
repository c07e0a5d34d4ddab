"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

import math
from datetime import date, datetime
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reeltally.equivalent_sql import with_shared_views
from reeltally.sources.tables import SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def query_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (3, [_sort_key(item) for item in value])
    if isinstance(value, (date, datetime, str)):
        return (2, str(value))
    if value is None or math.isnan(value):
        return (0, value is None)
    return (1, round(value, 6))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def assert_rows(result: DataFrame | pa.Table, expected) -> None:
    """Assert that the result contains exactly the expected rows, comparing doubles with a 1e-9 tolerance."""
    actual = rows_of(result)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{data_type.value_type}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    got, want = (
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert got == want, f"got columns {got}, expected {want}"
    assert_rows(actual, rows_of(expected))


def query_result_arrays(result: DataFrame, sql: str, data_dir: str) -> SimpleNamespace:
    """Run a DuckDB query with the Spark result registered as ``result``, and return its columns as NumPy arrays."""
    with connect_duckdb(data_dir) as connection:
        connection.register("result", result.toArrow())
        table = connection.sql(with_shared_views(sql)).to_arrow_table()
    return SimpleNamespace(
        **{name: table[name].to_numpy() for name in table.column_names}
    )
