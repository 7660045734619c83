"""Deduplicate loaded rows and apply corrections to get one value per series and timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import aliased_exprs, with_columns
from shelfpulse.functions.numeric import finite_or_null
from shelfpulse.functions.times import days_between, seconds_between
from shelfpulse.operators.groups import GroupedRows, Groups, group_by_size
from shelfpulse.operators.series.settings import CYCLE_DAY

SERIES_KEYS = ("series_id",)

# Well below the general row limit, because a task sorts its points several times and packs them for NumPy.
POINTS_PER_TASK = 250_000
_COPIES_PER_TASK = 750_000


def points_per_task(copies: float = 1) -> int:
    """Return the maximum number of points per task when each point is replicated `copies` times."""
    return min(POINTS_PER_TASK, ceil(_COPIES_PER_TASK / max(copies, 1)))


def latest_finite_load_expr(value_col: str, *extra_cols: str) -> str:
    """Build an aggregate for the latest load with a finite value, taking the largest on ties. Missing values are ignored."""
    return f"max(IF({finite_or_null(value_col)} IS NULL, NULL, struct(loaded_at, {', '.join((value_col, *extra_cols))})))"


def last_loaded(loads: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the latest finite load for each point. Batches can be deduplicated separately, then together, in any order."""
    latest_load = latest_finite_load_expr("y")
    points = loads.groupBy(*keys, "ds").agg(
        *aliased_exprs(y=f"{latest_load}.y", loaded_at=f"{latest_load}.loaded_at")
    )
    return points.where("y IS NOT NULL")


def get_current_points(
    loads: DataFrame,
    plans: DataFrame | None = None,
    marks: DataFrame | None = None,
    keys: Sequence[str] = SERIES_KEYS,
    copies: int = 1,
) -> GroupedRows:
    """Return the deduplicated `(ds, y)` points of each series, grouped for operators that take `(rows, groups)`.

    `plans` adds `yhat`, deduplicated like `y` and null where missing. `marks` adds `masked`, true at
    exactly the timestamps listed as known anomalies. Both are unioned with the points to share a single shuffle.
    Tasks are sized for the number of `copies` the caller will make of each point.
    """
    df = loads.selectExpr(*keys, "ds", "y", "loaded_at")
    aggregates = {"y": f"{latest_finite_load_expr('y')}.y"}
    if plans is not None:
        df = df.unionByName(
            plans.selectExpr(*keys, "ds", "yhat", "loaded_at"), allowMissingColumns=True
        )
        aggregates["yhat"] = f"{latest_finite_load_expr('yhat')}.yhat"
    if marks is not None:
        df = df.unionByName(
            marks.selectExpr(*keys, "ds", "true AS masked"), allowMissingColumns=True
        )
        aggregates["masked"] = "bool_or(masked) IS TRUE"

    def deduplicate(part: DataFrame, series: Groups) -> DataFrame:
        return (
            series.by("ds")
            .aggregate(part, **aggregates, loaded_at="max(loaded_at)")
            .where("y IS NOT NULL")
        )

    # A series may exceed the size limit only because of duplicate loads.
    grouped = group_by_size(
        df, *keys, shrink=deduplicate, task_rows=points_per_task(copies)
    )
    return grouped.map(deduplicate).map(lambda part, _: part.drop("loaded_at"))


def with_mask(points: DataFrame) -> DataFrame:
    """Add a `masked` column set to false, unless one already exists."""
    return (
        points if "masked" in points.columns else with_columns(points, masked="false")
    )


def nullify_masked_values(points: DataFrame) -> DataFrame:
    """Set `y` to null for known anomalies, keeping their rows."""
    return with_columns(points, y="IF(masked, NULL, y)")


def without_newest(points: DataFrame, series: Groups) -> DataFrame:
    """Drop the latest point of each series."""
    return (
        series.with_totals(points, last_ds="max(ds)")
        .where("ds < last_ds")
        .drop("last_ds")
    )


def with_differences(points: DataFrame, series: Groups) -> DataFrame:
    """Add `pos` and the first difference `diff`, which is null for the first point. Time gaps are ignored."""
    return with_columns(
        series.with_previous(series.with_position(points), "diff", "y"), diff="y - diff"
    )


def with_steps(points: DataFrame, series: Groups) -> DataFrame:
    """Add `pos` and `step`, the absolute difference from the previous point."""
    return with_columns(with_differences(points, series), step="abs(diff)").drop("diff")


def newest_and_pace(points: DataFrame, series: Groups) -> DataFrame:
    """Return each series' latest point and `is_hourly`, true if over half of its intervals are exactly one hour."""
    df = series.with_previous(series.with_position(points), "previous_ds", "ds")
    is_hourly = "2 * count_if(ds - previous_ds = INTERVAL 1 HOUR) > count(previous_ds)"
    return series.aggregate(df, ds="max(ds)", y="max_by(y, ds)", is_hourly=is_hourly)


def describe(
    points: DataFrame, series: Groups, cycle_day: int = CYCLE_DAY
) -> DataFrame:
    """Summarise the time range, sampling intervals and mean absolute value of each series."""
    df = series.with_previous(series.with_position(points), "previous_ds", "ds")
    df = series.with_totals(df, newest="max(ds)")
    gap_seconds = seconds_between("previous_ds", "ds")
    return series.aggregate(
        df,
        n="count(*)",
        first_ds="min(ds)",
        last_ds="max(ds)",
        span_days=days_between("min(ds)", "max(ds)"),
        step_seconds=f"max(IF(ds = newest, {gap_seconds}, NULL))",
        max_gap_seconds=f"max({gap_seconds})",
        rows_per_cycle=f"count_if({days_between('ds', 'newest')} < {cycle_day})",
        mean_abs_y="avg(abs(y))",
    )
