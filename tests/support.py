"""Shared test helpers for reading and writing tables and for order-independent row comparison."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

Rows = list[dict[str, Any]]


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def to_rows(table: DataFrame | pa.Table | Iterable[Mapping[str, Any]]) -> Rows:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return (
        table.to_pylist()
        if isinstance(table, pa.Table)
        else [dict(row) for row in table]
    )


def read_rows(data_dir: str | Path, table_name: str) -> Rows:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def append_rows(
    data_dir: Path, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> None:
    """Append one Parquet file to an input table using that table's schema. Missing columns are written as null."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pq.read_table(
        Path(get_data_dir("sf0.001")) / f"{table_name}.parquet"
    ).schema
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )


def symlink_tables(link_dir: Path, data_dir: str, *table_names: str) -> None:
    """Create symlinks in `link_dir` to the named tables in `data_dir`."""
    for name in table_names:
        (link_dir / f"{name}.parquet").symlink_to(Path(data_dir) / f"{name}.parquet")


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def same(actual: Any, expected: Any) -> bool:
    """Compare values recursively, with a tolerance for floats because rounding depends on summation order."""
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            same(actual[key], expected[key]) for key in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(same, actual, expected))
    if isinstance(actual, float) and isinstance(expected, int | float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(actual: Any, expected: Any) -> None:
    actual, expected = to_rows(actual), to_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = sorted(
        {
            name
            for row in actual + expected
            for name, value in row.items()
            if isinstance(value, float)
        }
    )

    def sort_key(row: dict[str, Any]) -> tuple[str, list[str]]:
        exact_values = [
            value for name, value in sorted(row.items()) if name not in float_columns
        ]
        return str(list(map(str, exact_values))), [
            "" if row[name] is None else f"{row[name] + 0.0:.10e}"
            for name in float_columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        mismatches = {
            name: (actual_row.get(name), value)
            for name, value in expected_row.items()
            if not same(actual_row.get(name), value)
        }
        assert (
            not mismatches and actual_row.keys() == expected_row.keys()
        ), f"(actual, expected): {mismatches} in {actual_row}"


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
