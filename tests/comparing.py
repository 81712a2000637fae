"""Helpers for order-insensitive row comparison and for querying a data directory with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "bronze_claim",
    "bronze_contract",
    "bronze_nse_id",
    "digest_responses",
    "silver_transaction",
    "claim_lines",
    "contract_lines",
    "daily_claim_lines",
    "contract_terms",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, normalizing timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        value for value in row if not isinstance(value, float) and value is not None
    ]
    rounded_floats = [f"{value:.9e}" for value in row if isinstance(value, float)]
    return [value is None for value in row], exact_values, rounded_floats


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    if isinstance(expected, DataFrame | pa.Table):
        assert actual.columns == list(expected.schema.names)
        expected = collect_tuples(expected)
    actual_rows = sorted(collect_tuples(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(expected_rows)
