"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id, struct

from shelfpulse.operators.skew import salted_join
from shelfpulse.session import checkpoint

MAX_LOOKUP_ROWS_SETTING = "spark.shelfpulse.maxLookupRows"
DEFAULT_MAX_LOOKUP_ROWS = 500_000


def wrap_rows(rows: DataFrame, /, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `working_columns` alongside it, so their names cannot collide."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def wrap_with_row_id(rows: DataFrame, /, **working_columns: Column) -> DataFrame:
    """Apply `wrap_rows` and add a unique `row_id`. The result is checkpointed so ids stay stable across retries."""
    return checkpoint(
        wrap_rows(rows, row_id=monotonically_increasing_id(), **working_columns)
    )


def unwrap_rows(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the `row` struct and add `extra_columns`, which replace columns of the same name or are appended."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(columns | {name.lower(): col(name) for name in extra_columns}).values()
    )


def max_lookup_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table with a few fixed-width columns."""
    return int(spark.conf.get(MAX_LOOKUP_ROWS_SETTING, str(DEFAULT_MAX_LOOKUP_ROWS)))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow, fixed-width lookup table, broadcasting it if within the row limit and salting hot keys otherwise."""
    lookup = checkpoint(lookup)
    if lookup.count() <= max_lookup_rows(rows.sparkSession):
        return rows.join(broadcast(lookup), on, how)
    return salted_join(rows, [lookup], [on], how)
