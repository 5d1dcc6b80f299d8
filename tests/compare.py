"""Helpers for comparing Spark results with DuckDB queries, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps converted to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query, within floating-point tolerance."""
    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert _column_types(actual) == _column_types(expected)
    for row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=False
    ):
        assert all(
            map(_values_equal, row, expected_row)
        ), f"got {row!r:.600}, expected {expected_row!r:.600}"
    assert actual.num_rows == expected.num_rows
