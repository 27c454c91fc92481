"""Helpers for comparing Spark results with reference results."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pandas as pd
from pyspark.sql import SparkSession

from metricloom.plans.statements import load_query_sql, expand_sql_fragments
from metricloom.sources.schemas import TABLE_SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def run_reference_sql(data_dir: str, sql: str) -> pd.DataFrame:
    """Expand any shared fragments in ``sql`` and run it against the raw tables in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_sql_fragments(sql)).df()


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-8
) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_reference_sql(
    spark: SparkSession, query: Callable, *data_dirs: str
) -> None:
    """Assert that a query's schema and rows match its reference SQL, checking the data directories concurrently."""

    def compare(data_dir: str) -> None:
        actual_df = query(spark, data_dir)
        with connect_duckdb(data_dir) as connection:
            reference = connection.sql(load_query_sql(query))
            expected_dtypes = [
                (name, _DUCKDB_TO_SPARK_TYPES[str(dtype)])
                for name, dtype in zip(reference.columns, reference.types)
            ]
            assert (
                actual_df.dtypes == expected_dtypes
            ), f"found {actual_df.dtypes}, expected {expected_dtypes}"
            assert_same_rows(actual_df.collect(), reference.fetchall())

    with ThreadPoolExecutor(len(data_dirs)) as pool:
        futures = {data_dir: pool.submit(compare, data_dir) for data_dir in data_dirs}
    for data_dir, future in futures.items():
        if error := future.exception():
            error.add_note(f"with the tables in {data_dir}")
            raise error


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | None)
    ]
    return (
        exact_values,
        [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected
