"""Assertions that compare Spark results with DuckDB queries by schema and rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from hearthgrid.sources.tables import SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _order(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert dict(actual.dtypes) == dict(expected.dtypes)
    assert_same_rows(actual.collect(), expected.select(*actual.columns).collect())


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert actual.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(actual.collect(), expected.fetchall())
