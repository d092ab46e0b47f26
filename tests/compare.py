"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from saleyard.plans import sql
from saleyard.sources.schemas import TABLE_SCHEMAS
from saleyard.sources.tables import table_path


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a data directory."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named reference query in DuckDB and return its result."""
    return run_sql(data_dir, sql.build_statement(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order. Floats use a 1e-9 relative tolerance."""
    actual, expected = (_as_arrow(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if _values_differ(actual_row, expected_row, name)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sorted_rows(table: pa.Table) -> list[dict]:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    other_cols = [name for name in table.column_names if name not in float_cols]

    def sort_key(row: dict) -> tuple:
        rounded = [f"{row[name] or 0:.6g}" for name in float_cols]
        return repr([_strip_timezone(row[name]) for name in other_cols]), rounded

    return sorted(table.to_pylist(), key=sort_key)


def _values_differ(actual_row: dict, expected_row: dict, column: str) -> bool:
    left = _strip_timezone(actual_row[column])
    right = _strip_timezone(expected_row[column])
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return not (both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11))
    return left != right or type(left) is not type(right)


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value
