"""Helpers for writing small crawl tables, querying them with DuckDB, and comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from listing_ledger.sources.crawl import SCHEMAS

_DUCKDB_TYPES = {
    "timestamp_ntz": "timestamp",
    "array<array<string>>": "string[][]",
    "array<string>": "string[]",
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every crawl table as Parquet and return the directory path. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        for spark_type, duckdb_type in _DUCKDB_TYPES.items():
            schema = schema.replace(spark_type, duckdb_type)
        conn = duckdb.connect()
        empty_table = (
            conn.execute(f"CREATE TABLE {name} ({schema})").table(name).to_arrow_table()
        )
        arrow_table = empty_table.from_pylist(
            [dict(zip(empty_table.column_names, row)) for row in tables.get(name, [])],
            empty_table.schema,
        )
        conn.from_arrow(arrow_table).write_parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return conn


def query(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).execute(sql).fetchall()


def evaluate(
    spark: SparkSession, function, inputs: Iterable, schema: str = "value string"
) -> list:
    """Apply a column function to each input. Inputs must be tuples if the schema has multiple columns."""
    df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in inputs], schema
    )
    result_col: Column = function(*map(col, df.columns))
    return [row[0] for row in df.select(result_col).collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floating-point error."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_row_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result, which must not be empty."""
    expected = connect(data_dir).execute(sql)
    expected_dtypes = [
        (name, str(data_type).lower()) for name, data_type, *_ in expected.description
    ]
    expected_dtypes = [
        (name, _SPARK_TYPES.get(data_type, data_type))
        for name, data_type in expected_dtypes
    ]
    assert (
        actual.dtypes == expected_dtypes
    ), f"found {actual.dtypes}, expected {expected_dtypes}"
    expected_rows = expected.fetchall()
    assert expected_rows, "the comparison would be empty"
    assert_same_rows(actual, expected_rows)


def _row_sort_key(row: tuple) -> tuple:
    return [repr(value) for value in row if not isinstance(value, float)], [
        v for v in row if isinstance(v, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
