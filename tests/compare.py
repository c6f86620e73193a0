"""Helpers to compare Spark results with each other or DuckDB, and to inspect plans and files."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.sources.dataset import SCHEMAS
from strata.storage.table import Table


def run_duckdb_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the tables in a dataset folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted in ascending order with nulls first."""
    collected = [tuple(row) for row in df.collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values, sorted in ascending order with nulls first."""
    return [value for (value,) in rows(df.select(column))]


def plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def read_by_path(table: Table) -> DataFrame:
    """Read a table as plain Parquet from its path, as an external tool would."""
    return table.spark.read.parquet(table.path).select(*table.read().columns)


def list_data_folders(table: Table) -> list[str]:
    """List the parent folder of each Parquet file in a table, plus folders with no Parquet files."""
    root = Path(table.path.removeprefix("file:"))
    data_folders = [file.parent for file in root.rglob("*.parquet")]
    empty_folders = [
        path
        for path in root.rglob("*")
        if path.is_dir() and not any(path.rglob("*.parquet"))
    ]
    return sorted(
        str(folder.relative_to(root)) for folder in data_folders + empty_folders
    )


def _sort_key(row: tuple) -> list[str]:
    """Sort by non-float values first, so floating-point error cannot reorder matching rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values + [
        f"{value + 0:.6e}" for value in row if isinstance(value, float)
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    """Assert equal column names, order and types, and equal rows (with duplicates) in any order."""
    _assert_tables_equal(actual.toArrow(), expected.toArrow())


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    _assert_tables_equal(df.toArrow(), run_duckdb_sql(sql, folder))
