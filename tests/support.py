"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


class ShuffleMetrics(NamedTuple):
    """A step's total shuffle bytes and rows, maximum rows received by a task, and input rows."""

    n_bytes: int
    n_rows: int
    largest_task: int
    rows_read: int


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write each table to Parquet using the schema of the sample table with the same name."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{sample_dir('sf0.001')}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_duckdb_query(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the query's columns and rows, ignoring row order."""
    columns, expected = run_duckdb_query(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    left, right = (
        sorted(map(_normalize_value, side), key=_sort_key) for side in (rows, expected)
    )
    for one, other in zip(left, right):
        assert _values_match(one, other), f"{one} != {other}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def values(df: DataFrame, column_name: str) -> list:
    """Collect a column into a list, preserving row order."""
    return [row[column_name] for row in df.collect()]


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = value.values()
    elif not isinstance(value, list | tuple):
        return value
    return tuple(map(_normalize_value, value))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return type(one) is type(other) and one == other
