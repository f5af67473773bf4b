"""Compare results as multisets of rows."""

import csv
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from runlens.plain_sql import plain_sql


def collect_records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_parquet_records(folder, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def read_csv_rows(path) -> list[list[str]]:
    """Return one header row followed by the records of all CSV files in a folder, in file name order."""
    csv.field_size_limit(2**31 - 1)
    parts = []
    for file in sorted(Path(path).glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as stream:
            parts.append(list(csv.reader(stream)))
    return parts[0][:1] + [row for part in parts for row in part[1:]]


def run_reference_sql(job, folder) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(folder).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(plain_sql(job)).to_arrow_table().to_pylist()


def assert_same_rows(df, expected) -> None:
    """Assert that ``df`` has the expected rows, ignoring row order.

    ``expected`` holds tuples in column order, or dicts whose keys must match the columns.
    """
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        assert df.columns == list(expected[0])
    actual_rows = _sort_rows(collect_records(df))
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual_rows) == len(expected_rows)


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9, abs=1e-12) if type(value) is float else value


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        non_floats = [value for value in row if type(value) is not float]
        return repr(
            [
                value.isoformat() if isinstance(value, datetime) else value
                for value in non_floats
            ]
        )

    return sorted(
        (tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows),
        key=sort_key,
    )
