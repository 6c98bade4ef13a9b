"""Helpers for comparing a DataFrame with the result of a reference SQL query."""

import math

import duckdb

from tickloom.sources.datasets import SCHEMAS

_DUCKDB_TYPES = {"string": "varchar", "int": "integer"}


def connect_duckdb(data_dir):
    """Open a DuckDB connection with one view per table in the data folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches the query's schema (names, types and order) and rows."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, str(dtype).lower()) for name, dtype, *_ in expected.description
        ]
        assert [
            (name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in df.dtypes
        ] == expected_dtypes
        assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-14)
    return got == wanted


def _row_sort_key(row):
    return [
        (value is None, float(f"{value:.9e}") if isinstance(value, float) else value)
        for value in row
    ]
