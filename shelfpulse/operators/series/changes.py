"""Detect inserts, updates and deletes in the stored point history caused by new or removed loads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import aliased_exprs, with_columns
from shelfpulse.operators.series.points import SERIES_KEYS, latest_finite_load_expr

POINT_KEYS = [*SERIES_KEYS, "ds"]
LOAD_COLUMNS = ["y", "loaded_at", "origin"]
COUNT_COLUMNS = ["n_read", "n_inserted", "n_updated", "n_removed"]


def deduplicate_loads(loads: DataFrame, *uncounted_loads: DataFrame) -> DataFrame:
    """Return each point's latest finite load and total row count `n_read`. `y` is null if no load is finite.

    The result can be passed back in as `loads`. Rows in `uncounted_loads` take part in deduplication without
    adding to `n_read`, and may contain only the point keys.
    """
    combined = loads if "n_read" in loads.columns else with_columns(loads, n_read="1L")
    for df in uncounted_loads:
        combined = combined.unionByName(
            with_columns(df, n_read="0L"), allowMissingColumns=True
        )
    latest_load_exprs = {
        column: f"{latest_finite_load_expr('y', 'origin')}.{column}"
        for column in LOAD_COLUMNS
    }
    return combined.groupBy(*POINT_KEYS).agg(
        *aliased_exprs(**latest_load_exprs, n_read="sum(n_read)")
    )


def compare_with_stored(
    incoming: DataFrame, stored: DataFrame, stale_condition: str | None = None
) -> DataFrame:
    """Flag the `deduplicate_loads` rows that supersede the stored point (`wins`), and add its value as `y_before`.

    A stored point matching `stale_condition` is replaced by any incoming row that differs, even one with a null
    value. `falls` marks replacement by a null or lower-precedence load, where a previously superseded load may apply.
    """
    existing = stored.selectExpr(
        *POINT_KEYS,
        "struct(loaded_at, y) AS stored",
        "origin AS stored_origin",
        f"{stale_condition or 'false'} AS void",
    )
    supersedes_stored = (
        "y IS NOT NULL AND (stored IS NULL OR struct(loaded_at, y) > stored)"
    )
    differs_from_stored = (
        "NOT (struct(loaded_at, y) <=> stored AND origin <=> stored_origin)"
    )
    return incoming.join(existing, POINT_KEYS, "left").selectExpr(
        *incoming.columns,
        f"IF(void, {differs_from_stored}, {supersedes_stored}) AS wins",
        "IF(void, y IS NULL OR struct(loaded_at, y) < stored, false) AS falls",
        "stored.y AS y_before",
    )


def count_changes(changes: DataFrame) -> DataFrame:
    """Count the rows read and the points inserted, updated and removed per series."""
    agg_exprs = aliased_exprs(
        n_read="sum(n_read)",
        n_inserted="count_if(wins AND y_before IS NULL)",
        n_updated="count_if(wins AND y != y_before)",
        n_removed="count_if(wins AND y IS NULL)",
    )
    return changes.groupBy(*SERIES_KEYS).agg(*agg_exprs)


def revisions(changes: DataFrame) -> DataFrame:
    """Return the updated or removed points with their old value `y_before` and new `y` (null if removed)."""
    return changes.where("wins AND y_before IS NOT NULL AND NOT y <=> y_before").select(
        *POINT_KEYS, "y_before", "y"
    )


def with_series_stats(
    counts: DataFrame, previous_series: DataFrame, history: DataFrame
) -> DataFrame:
    """Add each series' size and latest point to `count_changes` output, zero-filling any missing `previous_series`."""
    series_stats = history.groupBy(*SERIES_KEYS).agg(
        *aliased_exprs(n_points="count(*)", ds="max(ds)", y="max_by(y, ds)")
    )
    all_series = counts.join(
        previous_series.select(*SERIES_KEYS), list(SERIES_KEYS), "full"
    )
    return all_series.join(series_stats, list(SERIES_KEYS), "left").fillna(
        0, [*COUNT_COLUMNS, "n_points"]
    )
