"""Helpers for comparing Spark results with reference SQL queries and plain Python rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of ``df`` as sorted tuples, nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(collect_dicts(df), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert rows are equal as multisets, allowing rounding error only in float columns."""
    assert len(actual) == len(expected)
    rows = actual + expected
    float_columns = {
        name for row in rows for name, value in row.items() if isinstance(value, float)
    }

    def sort_key(row: dict) -> tuple:
        exact_values = [_text(row[name]) for name in sorted(row.keys() - float_columns)]
        return exact_values, [row[name] or 0.0 for name in sorted(float_columns)]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        within_tolerance = {
            name: expected_row[name]
            for name in float_columns
            if None not in (actual_row[name], expected_row[name])
            and math.isclose(actual_row[name], expected_row[name], rel_tol=1e-9)
        }
        assert actual_row | within_tolerance == expected_row


def _text(value) -> str:
    if isinstance(value, dict):
        return _text([value[name] for name in sorted(value)])
    if isinstance(value, list):
        return f"[{','.join(map(_text, value))}]"
    return str(value)
