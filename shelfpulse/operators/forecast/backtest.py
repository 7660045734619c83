"""Train/holdout splits per series, and scoring by a weighted average of holdout error and overall error."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import with_columns
from shelfpulse.functions.numeric import flag, percentage_error
from shelfpulse.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, micros_between
from shelfpulse.operators.groups import Groups
from shelfpulse.operators.series.points import with_mask

PLAN_COLUMNS = ("span_days", "cutoff", "weight", "n_train", "n_test", "usable")

# (min days, max days, training hours) for histories where training on half would not cover a full day, week or year.
FIXED_TRAINING_HOURS = ((0, 2, 25), (10, 13, 8 * 24), (369, 699, 367 * 24))

# All other histories hold out 1/2.2 of their span and use a fixed weight for the holdout error.
_HOLDOUT_SPAN = "span * 10 div 22"
_HOLDOUT_WEIGHT = "1 - 1 / 1.9D"

# Percentage error requires an unmasked, non-zero actual value.
IS_SCORED = "NOT masked AND y != 0"


def with_backtest_plan(points: DataFrame, series: Groups) -> DataFrame:
    """Add each series' `PLAN_COLUMNS` to its points. The split columns are null if there is no room for a holdout."""
    df = series.with_totals(with_mask(points), first_ds="min(ds)", last_ds="max(ds)")
    df = with_columns(df, span=micros_between("first_ds", "last_ds"))
    days = f"span div {MICROS_PER_DAY}"
    fixed_cases = " ".join(
        f"WHEN {days} BETWEEN {min_days} AND {max_days} THEN span - {hours * MICROS_PER_HOUR}"
        for min_days, max_days, hours in FIXED_TRAINING_HOURS
    )
    horizon = f"CASE {fixed_cases} ELSE {_HOLDOUT_SPAN} END"
    df = with_columns(
        df,
        span_days=days,
        cutoff=f"IF({horizon} > 0, timestampadd(MICROSECOND, -({horizon}), last_ds), NULL)",
        weight=f"IF({horizon} > 0, coalesce(try_divide(CASE {fixed_cases} END, span), {_HOLDOUT_WEIGHT}), NULL)",
    ).drop("first_ds", "last_ds", "span")
    df = series.with_totals(
        df,
        n_train=f"sum(int(ds <= cutoff) * {flag('NOT masked')})",
        n_test=f"sum(int(ds > cutoff) * {flag(IS_SCORED)})",
    )
    return with_columns(df, usable="(n_train >= 2 AND n_test >= 1) IS TRUE")


def backtest_plan(points: DataFrame, series: Groups) -> DataFrame:
    """Return one row per series with its `PLAN_COLUMNS`."""
    return (
        with_backtest_plan(points, series)
        .selectExpr(*series.keys, *PLAN_COLUMNS)
        .distinct()
    )


def _rolling_window_size(count: str) -> str:
    """Return SQL for the window size used to average holdout errors: 10% of the holdout points, and at least 1."""
    return f"greatest({count} div 10, 1)"


def with_error_weights(points: DataFrame, series: Groups) -> DataFrame:
    """Add each point's weight in the overall error and in the holdout error. Requires the backtest plan columns.

    The holdout error is the average of the rolling means over all full windows, so a point's weight is proportional
    to the number of windows that contain it. As weighted sums, both errors can be aggregated across tasks.
    """
    is_holdout = f"{IS_SCORED} AND ds > cutoff"
    df = series.with_running_sum(points, "_place", flag(is_holdout), ["ds"])
    df = series.with_totals(
        df, _held_out="max(_place)", _scored=f"count_if({IS_SCORED})"
    )
    window_size = _rolling_window_size("_held_out")
    n_windows = f"(_held_out - {window_size} + 1)"
    windows_per_point = (
        f"least(_place, _held_out - _place + 1, {window_size}, {n_windows})"
    )
    return with_columns(
        df,
        train_weight=f"IF({IS_SCORED}, 1 / _scored, NULL)",
        holdout_weight=f"IF({is_holdout}, {windows_per_point} / {window_size} / {n_windows}, NULL)",
    ).drop("_place", "_held_out", "_scored")


def with_score(errors_df: DataFrame) -> DataFrame:
    """Add `score`, the average of `holdout_mape` and `train_mape` weighted by the plan's `weight`; lower is better."""
    return with_columns(
        errors_df, score="weight * holdout_mape + (1 - weight) * train_mape"
    )


def score_forecasts(points: DataFrame, series: Groups) -> DataFrame:
    """Score a supplied `yhat` with the metric used for tuning, skipping points where it is null."""
    eval_df = with_backtest_plan(points, series).where(
        f"yhat IS NOT NULL AND {IS_SCORED}"
    )
    errors_df = series.aggregate(
        with_error_weights(eval_df, series),
        train_mape=f"avg({percentage_error()})",
        holdout_mape=f"sum(holdout_weight * {percentage_error()})",
        weight="max(weight)",
    )
    return with_score(errors_df)


def errors_by_horizon(points: DataFrame, series: Groups) -> DataFrame:
    """Compute the rolling MAPE of a supplied `yhat` by forecast horizon, in days since the cutoff."""
    holdout_df = with_backtest_plan(points, series).where(
        f"yhat IS NOT NULL AND {IS_SCORED} AND ds > cutoff"
    )
    holdout_df = holdout_df.selectExpr(
        *series.keys,
        "ds",
        f"{micros_between('cutoff', 'ds')} / {MICROS_PER_DAY} AS horizon_days",
        f"{percentage_error()} AS error",
    )
    holdout_df = series.with_totals(series.with_position(holdout_df), pairs="count(*)")
    rolling_df = series.with_trailing_mean(
        with_columns(holdout_df, width=_rolling_window_size("pairs")),
        "mape",
        "error",
        "width",
    )
    return rolling_df.where("mape IS NOT NULL").selectExpr(
        *series.keys, "ds", "horizon_days", "width", "mape"
    )
