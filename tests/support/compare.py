"""Helpers for comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortcast.schemas import TABLE_SCHEMAS


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables present in ``tables_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by the non-double columns and then by the double columns."""
    return list(
        zip(*(column.to_pylist() for column in _to_sorted_table(result).columns))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, with a 1e-9 tolerance for doubles. NaN never matches."""
    actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if not actual_col.equals(expected_col):
            for row_index, pair in enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist())
            ):
                assert _values_match(
                    *pair
                ), f"{name} in {actual.slice(row_index, 1).to_pylist()}"


def _to_sorted_table(result: DataFrame | pa.Table) -> pa.Table:
    """Return a sorted Arrow table, rounding double sort keys so floating-point noise does not affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    exact_cols = [column for column in table.columns if column.type != pa.float64()]
    rounded_cols = [
        pc.round(column, 6) for column in table.columns if column.type == pa.float64()
    ]
    sort_keys = pa.table(
        {str(index): column for index, column in enumerate(exact_cols + rounded_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
