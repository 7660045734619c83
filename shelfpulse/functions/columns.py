"""Helpers for using SQL expression strings with the DataFrame API."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for use in `agg` and `select`."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def column_list(names: Iterable[str]) -> str:
    """Return a comma-separated list of backtick-quoted column names."""
    return ", ".join(f"`{name}`" for name in names)


def text_literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_string_array(values: Iterable[str]) -> str:
    """Build a SQL `ARRAY<STRING>` literal. `values` may be empty."""
    return f"CAST(array({', '.join(map(text_literal, values))}) AS ARRAY<STRING>)"


def sql_number_array(values: Iterable[float]) -> str:
    """Build a SQL array literal from numeric values."""
    return f"array({', '.join(map(str, values))})"
