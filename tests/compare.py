"""Helpers for comparing Spark results with DuckDB query results and with each other."""

import math
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb

from shelfpulse.operators.skew import MAX_GROUP_ROWS_SETTING

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def run_sql(query, data_dir):
    """Run a DuckDB query and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(query)
        dtypes = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype)))
            for name, dtype in zip(result.columns, result.types)
        ]
        return dtypes, result.fetchall()


def collect_rows(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def to_pandas(df):
    return df.toArrow().to_pandas()


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(left, right, rel, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, rel, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=rel, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, rel=1e-8, tolerance=1e-8):
    """Assert that the rows match in any order, comparing floats within the given tolerances."""
    pairs = zip(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key))
    differences = [
        (row, expected_row)
        for row, expected_row in pairs
        if not _values_match(row, expected_row, rel, tolerance)
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {differences[:2]}"
    assert (
        not differences
    ), f"{len(differences)} of {len(actual)} rows differ: {differences[:3]}"


def assert_matches_sql(df, query, data_dir):
    """Assert that `df` is non-empty and matches the query's schema and rows. Return the collected rows."""
    (expected_dtypes, expected), actual = run_sql(query, data_dir), collect_rows(df)
    assert df.dtypes == expected_dtypes
    assert expected
    assert_same_rows(actual, expected)
    return actual


def get_physical_plan(df, mode="simple"):
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def group_limit(spark, max_rows):
    """Temporarily treat groups with more than `max_rows` rows as oversized."""
    spark.conf.set(MAX_GROUP_ROWS_SETTING, str(max_rows))
    try:
        yield
    finally:
        spark.conf.unset(MAX_GROUP_ROWS_SETTING)
