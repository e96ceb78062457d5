"""Helpers for comparing Spark results with plain Python values and DuckDB results."""

import math
import os
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def get_sample_archive_path(name: str) -> str:
    """Return the directory of the named sample archive."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as naive UTC and nested values as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (map(_normalize_value, column.to_pylist()) for column in table.columns)
    return sorted(zip(*columns, strict=True), key=_nulls_first_key)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables of an archive."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB query, with a tolerance for floats."""
    expected = run_sql(sql, data_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows = rows(result)
    expected_rows = rows(expected)
    actual_counts = Counter(map(_mask_floats, actual_rows))
    expected_counts = Counter(map(_mask_floats, expected_rows))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (unexpected[:3], missing[:3]) == ([], [])

    def extract_floats(records: list[tuple]) -> list[Any]:
        sorted_rows = sorted(
            records, key=lambda row: _nulls_first_key(_mask_floats(row))
        )
        return [
            value for row in sorted_rows for value in row if isinstance(value, float)
        ]

    for a, b in zip(
        extract_floats(actual_rows), extract_floats(expected_rows), strict=True
    ):
        assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def _mask_floats(row: tuple) -> tuple:
    return tuple(0.0 if isinstance(value, float) else value for value in row)


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def _nulls_first_key(value: Any) -> tuple:
    if value is None:
        return ()
    return (
        (tuple(map(_nulls_first_key, value)),) if isinstance(value, tuple) else (value,)
    )
