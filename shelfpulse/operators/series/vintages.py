"""Point-in-time views of a series: its values as of earlier dates, before later loads added or corrected points."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import with_columns
from shelfpulse.operators.groups import GroupedRows, Groups, group_by_size
from shelfpulse.operators.series.points import (
    SERIES_KEYS,
    points_per_task,
    latest_finite_load_expr,
)


def build_point_vintages(loads: DataFrame, copies: float = 1) -> GroupedRows:
    """Build the history of each point's end-of-day `y` values, valid from `known_from` to `known_until`.

    `known_until` is exclusive, and null for the current value. Tasks are sized for the average number of `copies`
    that `get_points_as_of` will make of each loaded row.
    """

    def deduplicate_daily(df: DataFrame, series: Groups) -> DataFrame:
        daily = series.by("ds", "known_from").aggregate(
            df, y=f"{latest_finite_load_expr('y')}.y", loaded_at="max(loaded_at)"
        )
        return daily.where("y IS NOT NULL")

    def with_end_date(df: DataFrame, series: Groups) -> DataFrame:
        end_date_expr = f"lead(known_from) {series.by('ds').over('known_from')}"
        return with_columns(df.drop("loaded_at"), known_until=end_date_expr)

    dated_loads = loads.selectExpr(
        *SERIES_KEYS, "ds", "y", "loaded_at", "to_date(loaded_at) AS known_from"
    )
    return (
        group_by_size(
            dated_loads,
            *SERIES_KEYS,
            shrink=deduplicate_daily,
            task_rows=points_per_task(copies),
        )
        .map(deduplicate_daily)
        .map(with_end_date)
    )


def get_points_as_of(
    vintages: GroupedRows, runs: DataFrame, max_runs: int
) -> GroupedRows:
    """Return a group for each series and `run_dt` in `runs`, with the `build_point_vintages` rows valid on that date.

    Rows are replicated within the tasks that hold the series, so the copies are neither shuffled nor materialised.
    A series must have at most one run per date, and at most `max_runs` in total.
    """
    run_dates = (
        runs.groupBy(*SERIES_KEYS)
        .agg({"run_dt": "collect_list"})
        .toDF(*SERIES_KEYS, "_dates")
    )
    valid_on_run_date = (
        "known_from <= run_dt AND (known_until IS NULL OR run_dt < known_until)"
    )
    snapshots = vintages.attach(run_dates).map(
        lambda df, _: with_columns(df, run_dt="explode(_dates)").where(
            valid_on_run_date
        )
    )
    return snapshots.map(
        lambda df, _: df.drop("_dates", "known_from", "known_until")
    ).by("run_dt", max_runs)
