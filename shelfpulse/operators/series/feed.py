"""Parse and validate text feeds of metric values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import with_columns
from shelfpulse.functions.text import parse_number, parse_timestamp

# Accept lines with a valid point key and a valid or missing value. All others are quarantined.
IS_ACCEPTED = "status IN ('ok', 'missing_value')"


def parse_feed_lines(feed: DataFrame) -> DataFrame:
    """Parse `ds` and `y`, and set `status` to the first validation failure or 'ok'. Malformed lines never raise."""
    status_expr = """CASE
        WHEN series_id IS NULL THEN 'no_series'
        WHEN ds IS NULL THEN 'bad_time'
        WHEN y_text IS NULL OR trim(y_text) IN ('', 'NaN') THEN 'missing_value'
        WHEN y IS NULL THEN 'bad_value'
        ELSE 'ok' END"""
    return with_columns(
        with_columns(feed, ds=parse_timestamp("ds_text"), y=parse_number("y_text")),
        status=status_expr,
    )


def with_merge_outcome(merged: DataFrame, previous_points: DataFrame) -> DataFrame:
    """Add `outcome`: whether a merge inserted the point, updated its value or left it unchanged."""
    joined = merged.join(
        previous_points.selectExpr("series_id", "ds", "y AS y_before"),
        ["series_id", "ds"],
        "left",
    )
    outcome_expr = "CASE WHEN y_before IS NULL THEN 'inserted' WHEN y != y_before THEN 'updated' ELSE 'unchanged' END"
    return with_columns(joined, outcome=outcome_expr).drop("y_before")
