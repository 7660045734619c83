"""Inexpensive checks for cycles and cycle changes that determine whether a series should be forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import with_columns
from shelfpulse.functions.numeric import flag, round_half_even
from shelfpulse.operators.groups import Groups
from shelfpulse.operators.series import sensitivity
from shelfpulse.operators.series.peaks import (
    NUM_PEAKS,
    compute_expanding_peaks,
    strongest_peaks,
)
from shelfpulse.operators.series.settings import CYCLE_DAY, SEN_LEVEL, SMOOTH_N

CYCLE_COLUMNS = ("cycle", "cycle_max", "cycle_max_power")
CYCLE_RULE_COLUMNS = ("rule_no_cycle", "rule_anomaly_cycle", "before_power")
CYCLE_CHECK_COLUMNS = (
    "ds",
    "y",
    *CYCLE_COLUMNS,
    *CYCLE_RULE_COLUMNS,
    "diff_cycle",
    "sen_threshold",
    "sen_anomaly",
)

_ROUTE_EXPR = """CASE
    WHEN rule_no_cycle IS NULL THEN 'insufficient_data'
    WHEN rule_no_cycle = 1 THEN 'no_cycle'
    WHEN rule_anomaly_cycle = 1 AND sen_anomaly = 1 THEN 'trend_anomaly'
    ELSE 'forecast' END"""


def _spans_history(cycle_col: str) -> str:
    """Build a predicate for a cycle about as long as the full history, which indicates drift rather than seasonality."""
    return f"{round_half_even(f'{cycle_col} / n')} = 1"


def _longest_cycle_expr(peaks_col: str) -> str:
    """Build an expression for the `cycle` and `power` of the longest-period peak, breaking ties by highest power."""
    candidate = "struct(IF(place = 0, rint(peak.period), peak.period) + 1 AS cycle, peak.power AS power)"
    return f"array_max(transform({peaks_col}, (peak, place) -> {candidate}))"


def _with_cycles(df: DataFrame, known: str = "true") -> DataFrame:
    """Add `CYCLE_COLUMNS` and `rule_no_cycle` from `peaks` and `n`; they are null without a full set of peaks.

    Cycle length includes both endpoints, so weekly seasonality in daily data has cycle 8.
    """
    df = with_columns(
        df, peaks=f"IF(size(peaks) = {NUM_PEAKS} AND {known}, peaks, NULL)"
    )
    df = with_columns(
        df,
        cycle=f"{round_half_even('peaks[0].period')} + 1",
        longest=_longest_cycle_expr("peaks"),
    )
    return with_columns(
        df,
        cycle_max=round_half_even("longest.cycle"),
        cycle_max_power="longest.power",
        rule_no_cycle=f"int({_spans_history('cycle')})",
    ).drop("peaks", "longest")


def _with_route(df: DataFrame) -> DataFrame:
    """Add the cycle columns and `route` to sensitivity results that have `peaks` and `earlier_peaks`.

    The latest point is a trend anomaly if it increases the power of a drift spanning the full history
    and also fails the sensitivity rule.
    """
    df = _with_cycles(df, known=f"size(earlier_peaks) = {NUM_PEAKS}")
    df = with_columns(
        df,
        before_power=f"IF(cycle IS NULL, NULL, {_longest_cycle_expr('earlier_peaks')}.power)",
    )
    drift_increased = f"rule_no_cycle = 0 AND {_spans_history('cycle_max')} AND cycle_max_power > before_power"
    return with_columns(
        with_columns(df, rule_anomaly_cycle=f"int({drift_increased})"),
        route=_ROUTE_EXPR,
    )


def cycle_profile(
    points: DataFrame, series: Groups, smooth_n: int | str = SMOOTH_N, **aggregates: str
) -> DataFrame:
    """Return each series' length `n`, plus its cycles and `rule_no_cycle` (null if the series is too short or flat).

    `aggregates` are additional expressions to compute for each series.
    """
    return _with_cycles(strongest_peaks(points, series, smooth_n, **aggregates))


def screen(
    points: DataFrame,
    series: Groups,
    cycle_day: int | str = CYCLE_DAY,
    sen_level: int | str = SEN_LEVEL,
    smooth_n: int | str = SMOOTH_N,
) -> DataFrame:
    """Return `CYCLE_CHECK_COLUMNS` and `route` for each series. Settings may be numbers or column names."""
    df, aggregates = sensitivity.prepare_latest_measures(
        points, series, cycle_day, sen_level
    )
    series_stats = strongest_peaks(
        df, series, smooth_n, ("peaks", "earlier_peaks"), **aggregates
    )
    return _with_route(sensitivity.with_sensitivity_flag(series_stats)).selectExpr(
        *series.keys, *CYCLE_CHECK_COLUMNS, "route"
    )


def replay_routes(points: DataFrame, series: Groups) -> DataFrame:
    """Replay screening at every point and return each series' intervals of consecutive points with the same route."""
    df = with_columns(sensitivity.judge_all(points, series), n="pos + 1")
    # Avoid a join: Spark would estimate the peaks at one row per series and broadcast them, but there is one per point.
    df = series.gather(
        df.unionByName(
            compute_expanding_peaks(points, series), allowMissingColumns=True
        )
    )
    merge_exprs = {
        name: f"any_value({name}, true)"
        for name in ("pos", "ds", "sen_anomaly", "peaks")
    }
    df = series.by("n").aggregate(df, **merge_exprs)
    df = _with_route(series.with_previous(df, "earlier_peaks", "peaks"))
    df = series.with_previous(
        df.selectExpr(*series.keys, "pos", "ds", "route"), "before_route", "route"
    )
    df = series.with_running_sum(df, "spell", flag("route != before_route"), ["ds"])
    intervals = series.by("spell", "route").aggregate(
        df, start_ds="min(ds)", end_ds="max(ds)", n_points="count(*)"
    )
    return intervals.selectExpr(*series.keys, "start_ds", "end_ds", "route", "n_points")
