"""Compute expected results with DuckDB or brute force, and compare DataFrames against them."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from questlens.plans.specs import with_shared_subqueries
from questlens.sources.datasets import DATASETS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DATASETS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(str(path)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def select(statement: str, data_dir: str) -> pa.Table:
    """Run a statement that may reference the shared subqueries."""
    return run_sql(with_shared_subqueries(statement), data_dir)


def load_valid_events(data_dir: str) -> pd.DataFrame:
    """Load the valid historical events with their `event_date` and purchase `amount`."""
    return select("SELECT * FROM valid", data_dir).to_pandas()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Drop time zones and NOT NULL constraints, then sort by all columns, floating-point last."""
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, dtypes)))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    if actual.equals(expected):
        return
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row}\n!=\n{expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that `result` matches the output of `statement` on the tables in `data_dir`."""
    assert_same_table(result.toArrow(), run_sql(statement, data_dir))


def subsequences(symbols, max_length: int) -> set[str]:
    """Enumerate every subsequence of up to `max_length` symbols by brute force."""
    result = {""}
    for symbol in symbols:
        result |= {prefix + symbol for prefix in result if len(prefix) < max_length}
    return result
