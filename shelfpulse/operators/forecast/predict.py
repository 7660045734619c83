"""Evaluate stored models and compute the forecast horizon needed to cover the latest data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import with_columns
from shelfpulse.functions.numeric import percentage_error
from shelfpulse.functions.times import (
    MICROS_PER_DAY,
    epoch_micros,
    step_time,
    steps_until,
)
from shelfpulse.operators.forecast.holidays import with_holiday_offsets
from shelfpulse.operators.groups import Groups

COEFFICIENTS = ("y_scale", "k", "m", "changepoints", "seasonal_terms", "holiday_terms")
COMPONENTS = ("trend", "seasonal", "holiday", "yhat")

IN_TRAINING_RANGE = "ds BETWEEN train_start AND train_end"


def with_forecast(
    rows: DataFrame,
    series: Groups,
    models: DataFrame,
    calendar: DataFrame | None,
    *extra_cols: str,
) -> DataFrame:
    """Add `yhat` and its three components at every `ds`, plus the model's training period and any `extra_cols`.

    `trend_gain` is the change in `yhat` per unit of trend. Rows of series without a model are dropped.
    Everything is evaluated in the JVM.
    """
    # Once per model, drop zero-valued terms and combine each sine/cosine pair into one phase-shifted sine.
    sinusoid = f"""struct(
        hypot(w.sin_beta, w.cos_beta) AS height, atan2(w.cos_beta, w.sin_beta) AS phase,
        2 * pi() * w.harmonic / w.period_days / {MICROS_PER_DAY} AS speed)"""
    terms = {
        "_bends": "filter(changepoints, bend -> bend.delta != 0)",
        "_waves": f"filter(transform(seasonal_terms, w -> {sinusoid}), w -> w.height != 0)",
        "_holidays": "holiday_terms",
        "_line": "struct(y_scale, k, m)",
        "_multiplies": "seasonality_mode = 'multiplicative'",
        "_start": epoch_micros("train_start"),
        "_end": epoch_micros("train_end"),
    }
    model_cols = ("train_start", "train_end", *extra_cols)
    passthrough_cols = (*rows.columns, *model_cols)
    rows = with_columns(
        with_holiday_offsets(rows, calendar), _micros=epoch_micros("ds")
    )
    rows = series.attach(
        rows,
        with_columns(models, **terms).selectExpr(*series.keys, *model_cols, *terms),
    )
    rows = with_columns(
        rows, _time="(_micros - _start) / (_end - _start)", _micros="double(_micros)"
    )
    rows = with_columns(
        rows,
        trend="""_line.y_scale * aggregate(
            _bends, _line.k * _time + _line.m, (sum, bend) -> sum + bend.delta * greatest(_time - bend.s, 0D))""",
        _seasonal="aggregate(_waves, 0D, (sum, w) -> sum + w.height * sin(w.speed * _micros + w.phase))",
        _holiday="""IF(size(offsets) = 0, 0D, aggregate(
            _holidays, 0D, (sum, term) -> sum + IF(array_contains(offsets, term.day_offset), term.beta, 0D)))""",
    )
    scale = "IF(_multiplies, trend, _line.y_scale)"
    gain = "IF(_multiplies, 1 + _seasonal + _holiday, 1) AS trend_gain"
    rows = rows.selectExpr(
        *passthrough_cols,
        "trend",
        f"_seasonal * {scale} AS seasonal",
        f"_holiday * {scale} AS holiday",
        gain,
    )
    return with_columns(rows, yhat="trend + seasonal + holiday")


def with_catch_up_plan(rows: DataFrame, predict_freq_num: int | str = 1) -> DataFrame:
    """Add `gap`, `status`, `periods` and `forecast_end` to rows with `last_ds`, `train_end` and `freq`.

    The gap is the number of steps the data extends past the requested forecast horizon. If it is negative,
    the data is too stale to evaluate. Steps are counted on the calendar, so missing data and months
    of unequal length do not shorten the forecast.
    """
    plan = with_columns(
        rows, gap=f"{steps_until('train_end', 'freq', 'last_ds')} - {predict_freq_num}"
    )
    plan = with_columns(
        plan,
        status="CASE WHEN gap < 0 THEN 'stale_data' WHEN gap = 0 THEN 'current' ELSE 'catch_up' END",
        periods=f"IF(gap < 0, NULL, {predict_freq_num} * (gap + 1))",
    )
    return with_columns(plan, forecast_end=step_time("train_end", "freq", "periods"))


def future_frame(points: DataFrame, series: Groups, plan: DataFrame) -> DataFrame:
    """Build the timestamps to forecast for a plan: the training points as `step` 0, then `periods` future steps."""
    horizons = plan.where("periods IS NOT NULL").selectExpr(
        *series.keys, "freq", "train_start", "train_end", "periods"
    )
    rows = series.with_totals(series.attach(points, horizons), newest="max(ds)")
    steps = f"concat(IF({IN_TRAINING_RANGE}, array(0), array()), IF(ds = newest, sequence(1, int(periods)), array()))"
    timestamp = f"IF(step = 0, ds, {step_time('train_end', 'freq', 'step')})"
    return with_columns(rows, step=f"explode({steps})").selectExpr(
        *series.keys, f"{timestamp} AS ds", "step"
    )


def with_pairing(
    points: DataFrame, series: Groups, models: DataFrame, calendar: DataFrame | None
) -> DataFrame:
    """Add `yhat` and `is_pair`, which flags points in the model's training period or exactly on a forecast step."""
    steps = steps_until("train_end", "freq", "ds")
    is_forecast_step = f"{steps} > 0 AND ds = {step_time('train_end', 'freq', steps)}"
    rows = with_forecast(points, series, models, calendar, "freq")
    return rows.selectExpr(
        *points.columns,
        "yhat",
        f"{IN_TRAINING_RANGE} OR ({is_forecast_step}) AS is_pair",
    )


def forecast_pairs(
    points: DataFrame, series: Groups, models: DataFrame, calendar: DataFrame | None
) -> DataFrame:
    """Return `(ds, y, yhat)` for the points a long enough `future_frame` would contain, without building one."""
    return (
        with_pairing(points, series, models, calendar)
        .where("is_pair")
        .selectExpr(*series.keys, "ds", "y", "yhat")
    )


def drift(
    points: DataFrame, series: Groups, models: DataFrame, calendar: DataFrame | None
) -> DataFrame:
    """Compare each model's error during and after its training period, excluding zeros and known anomalies."""
    predictions = with_forecast(
        points.where("y != 0 AND NOT masked"), series, models, calendar
    )
    errors = series.aggregate(
        predictions,
        n_train=f"count_if({IN_TRAINING_RANGE})",
        train_mape=f"avg(IF({IN_TRAINING_RANGE}, {percentage_error()}, NULL))",
        n_new="count_if(ds > train_end)",
        new_mape=f"avg(IF(ds > train_end, {percentage_error()}, NULL))",
        new_bias="avg(IF(ds > train_end, y - yhat, NULL))",
    )
    return with_columns(errors, drift_ratio="try_divide(new_mape, train_mape)")
