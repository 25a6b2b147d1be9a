"""Helpers shared by the tests."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

# Rounded results may differ by one unit in the last decimal place when the exact value is a rounding tie.
ROUNDING_STEPS = {
    "total_amount": 0.01,
    "avg_amount": 0.01,
    "total_suspicious_amount": 0.01,
    "settlement_amount": 0.01,
    "avg_txn_value": 0.01,
    "avg_deviation": 0.0001,
}

CARD_SCHEMA = """
    TransactionID bigint, isFraud int, TransactionDT bigint, TransactionAmt double, ProductCD string,
    card1 bigint, addr1 int, addr2 int
"""
CARD_OVERRIDES = {"product_code": "ProductCD"}

# Disable broadcasting and split every group of more than three rows.
FORCE_SHUFFLE_CONF = {
    "spark.txnsieve.broadcastBytes": -1,
    "spark.txnsieve.sliceRows": 3,
}


def make_card_rows(count: int, start: int = 0, first_second: int = 0) -> list[tuple]:
    """Generate valid synthetic transactions matching ``CARD_SCHEMA``, about ten minutes apart."""
    return [
        (
            n,
            int(n % 17 == 0),
            first_second + n * 613,
            5 + n * 37 % 900 * 1.0,
            "WHR"[n % 3],
            4000 + n % 7,
            n % 4,
            n % 3,
        )
        for n in range(start, start + count)
    ]


def list_parquet_files(folder: str | Path) -> set[str]:
    """Return the relative paths of all Parquet files under a folder."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


class Stop(Exception):
    """Raised to simulate the process being killed."""


def stop(*_args, **_kwargs):
    """Raise ``Stop``. Patch a function with this to crash a job at that call."""
    raise Stop


def get_data_folder(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rows align even when their floats differ slightly."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def to_sorted_tuples(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return a table's rows as tuples in a canonical order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_sort_key)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance * 1.000001 + 1e-9
        )
    return actual == expected


def assert_rows_equal(
    actual: DataFrame,
    expected: DataFrame | pa.Table | Iterable,
    tolerances: Mapping[str, float] | None = None,
):
    """Assert that two tables have the same rows in any order, with optional per-column float tolerances."""
    column_tolerances = [(tolerances or {}).get(name, 0.0) for name in actual.columns]
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row, column_tolerances)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    actual: DataFrame,
    sql: str,
    folder: str,
    tolerances: Mapping[str, float] | None = None,
):
    """Assert that a DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(sql, folder)
    assert [(field.name, field.type) for field in actual.limit(0).toArrow().schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_rows_equal(actual, expected, tolerances)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, including scan metadata."""
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
