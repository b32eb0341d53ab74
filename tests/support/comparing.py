"""Compare results ignoring row order, with a floating-point tolerance for differences in summation order."""

import math
from collections import namedtuple
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.schemas import INPUT_TABLES
from tickloom.sources.tables import table_path

Rows = DataFrame | pa.Table | Iterable[tuple]


def collect_sorted_rows(result: Rows) -> list[tuple]:
    """Return sorted rows. DataFrame and Arrow rows become named tuples, with timestamps as Unix microseconds."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        columns = (
            column.cast("int64") if pa.types.is_timestamp(column.type) else column
            for column in result.columns
        )
        result = map(
            namedtuple("Row", result.column_names, rename=True),
            *(column.to_pylist() for column in columns),
        )
    return sorted(result, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (type(value).__name__, value)
        for value in row
        if not isinstance(value, float | None)
    ]
    return exact_values, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def assert_rows_equal(actual: Rows, expected: Rows) -> None:
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected)
        if len(a) != len(e) or not all(map(_values_equal, a, e))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected)} rows differ; first (actual, expected): {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert expected.num_rows, "two empty results prove nothing"
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)
