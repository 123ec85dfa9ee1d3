"""Helpers for comparing Spark query results with their reference SQL."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from auditlake.definitions import get_sql_definition


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = f"{path}/**/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_glob).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and comparing floats to nine digits."""
    columns = [(field.name, field.type) for field in expected.schema]
    assert [(field.name, field.type) for field in actual.schema] == columns
    assert actual.num_rows == expected.num_rows

    floats_last = sorted(columns, key=lambda column: pa.types.is_floating(column[1]))
    sort_keys = [(name, "ascending") for name, _ in floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, dtype in floats_last:
        if pa.types.is_floating(dtype):
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs first in {actual_row}, expected {expected_row}"
            )


def assert_matches_reference_sql(
    spark: SparkSession, query: Callable, data_dir: str
) -> None:
    """Assert that the query returns the same rows as its reference SQL on the register in ``data_dir``."""
    assert_same_rows(
        query(spark, data_dir).toArrow(), run_sql(get_sql_definition(query), data_dir)
    )
