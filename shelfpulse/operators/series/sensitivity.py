"""The sensitivity rule: flag points that differ from one cycle earlier by more than a percentile-based threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import with_columns
from shelfpulse.functions.numeric import EDGE_TOLERANCE, flag
from shelfpulse.functions.times import days_between
from shelfpulse.operators.groups import Groups
from shelfpulse.operators.series.points import with_differences, with_steps
from shelfpulse.operators.series.running_percentile import with_running_percentile
from shelfpulse.operators.series.settings import CYCLE_DAY, SEN_LEVEL

SENSITIVITY_COLUMNS = ("ds", "y", "diff_cycle", "sen_threshold", "sen_anomaly")


def with_sensitivity_flag(df: DataFrame) -> DataFrame:
    """Add `sen_anomaly` to rows with `diff_cycle` and `sen_threshold`; it is 0 if either is null."""
    return with_columns(
        df, sen_anomaly=flag(f"abs(diff_cycle) > sen_threshold * {EDGE_TOLERANCE}")
    )


def prepare_latest_measures(
    points: DataFrame, series: Groups, cycle_day: int | str, sen_level: int | str
) -> tuple[DataFrame, dict[str, str]]:
    """Return the prepared points and the aggregates that `with_sensitivity_flag` needs for each series' latest point.

    The threshold is the `sen_level` percentile of the absolute first differences. Either setting may be a number
    or a column name.
    """
    df = series.with_totals(points, newest="max(ds)")
    df, threshold_expr = series.percentile(with_steps(df, series), "step", sen_level)
    previous_cycle_value = (
        f"max_by(y, IF({days_between('ds', 'newest')} >= {cycle_day}, ds, NULL))"
    )
    return df, {
        "ds": "max(ds)",
        "y": "max_by(y, ds)",
        "cycle_day": f"max({cycle_day})",
        "sen_level": f"max({sen_level})",
        "diff_cycle": f"max_by(y, ds) - {previous_cycle_value}",
        "sen_threshold": threshold_expr,
    }


def judge_newest(
    points: DataFrame,
    series: Groups,
    cycle_day: int | str = CYCLE_DAY,
    sen_level: int | str = SEN_LEVEL,
) -> DataFrame:
    """Return one row per series with its length `n`, the settings used and its latest point's `SENSITIVITY_COLUMNS`."""
    df, aggregates = prepare_latest_measures(points, series, cycle_day, sen_level)
    return with_sensitivity_flag(series.aggregate(df, n="count(*)", **aggregates))


def judge_all(
    points: DataFrame,
    series: Groups,
    cycle_day: int = CYCLE_DAY,
    sen_level: int = SEN_LEVEL,
    hindsight: bool = False,
) -> DataFrame:
    """Return `SENSITIVITY_COLUMNS` and `pos` for every point, using only the history up to and including that point.

    With `hindsight`, the threshold is computed over the entire series instead.
    """
    df = series.with_as_of(with_steps(points, series), "cycle_ago", "y", cycle_day)
    if hindsight:
        df = series.with_percentile(df, "sen_threshold", "step", sen_level)
    else:
        df = with_running_percentile(df, series, "sen_threshold", "step", sen_level)
    return with_sensitivity_flag(
        with_columns(df, diff_cycle="y - cycle_ago")
    ).selectExpr(*series.keys, *SENSITIVITY_COLUMNS, "pos")


def jumps(
    points: DataFrame, series: Groups, sen_level: int | str = SEN_LEVEL
) -> DataFrame:
    """Return the points whose signed `diff` from the previous point exceeds the sensitivity threshold in magnitude.

    `reversed` is true if the next point jumps in the opposite direction, and null for the latest point.
    """
    df = series.with_previous(with_differences(points, series), "before_ds", "ds")
    df = series.with_totals(
        series.with_percentile(df, "sen_threshold", "abs(diff)", sen_level),
        newest="max(ds)",
    )
    jumps_df = df.where(f"abs(diff) > sen_threshold * {EDGE_TOLERANCE}")
    # Also emit each jump's diff at the previous position, to avoid a window over the entire series.
    jump_struct = "struct(ds, before_ds, y, diff, sen_threshold, IF(ds = newest, NULL, false) AS reversed)"
    stacked = jumps_df.selectExpr(
        *series.keys,
        f"stack(2, pos, {jump_struct}, NULL, pos - 1, NULL, diff) AS (pos, jump, next)",
    )
    jumps_with_next = (
        series.by("pos")
        .aggregate(stacked, jump="max(jump)", next="max(next)")
        .where("jump IS NOT NULL")
    )
    flattened = jumps_with_next.select(*series.keys, "jump.*", "next")
    return with_columns(
        flattened, reversed="coalesce(sign(next) != sign(diff), reversed)"
    ).drop("next")
