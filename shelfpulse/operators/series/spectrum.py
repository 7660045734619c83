"""Spectral analysis of smoothed, detrended series.

The time axis is the position of a point in its series, so periods are measured in points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import with_columns
from shelfpulse.operators.groups import Groups
from shelfpulse.operators.series.fourier import compute_power_spectrum
from shelfpulse.operators.series.settings import SMOOTH_N

# Magnitudes below this fraction of the maximum possible magnitude are treated as rounding noise and set to 0.
NOISE_FLOOR = 1e-9


def smooth(points: DataFrame, series: Groups, width: int | str = SMOOTH_N) -> DataFrame:
    """Add `pos` and `sma`, the moving average of the last `width` points, which is null until the window is full."""
    return series.with_trailing_mean(series.with_position(points), "sma", "y", width)


def detrend(smoothed: DataFrame, series: Groups) -> DataFrame:
    """Filter to rows with a non-null `sma` and add its least-squares `slope` and the `detrended` value.

    Also adds the series' point count `n`, the signal `length`, and `level`, the maximum |y|.
    """
    df = series.with_totals(
        smoothed,
        slope="regr_slope(sma, pos)",
        n="count(*)",
        length="count(sma)",
        level="max(abs(y))",
    )
    return with_columns(df.where("sma IS NOT NULL"), detrended="sma - slope * pos")


def power_spectrum(smoothed: DataFrame, series: Groups) -> DataFrame:
    """Return `(bin, period, power)` for every signal of `length` 2 or more. The last bin mirrors an earlier one."""
    signals = series.by("length", "level", fan_out=1)
    samples = detrend(smoothed, series).where("length >= 2")
    samples = samples.selectExpr(
        *signals.keys, "pos - (n - length) AS index", "detrended AS value"
    )
    return compute_power_spectrum(samples, signals).selectExpr(
        *series.keys,
        "length",
        "bin",
        "length / bin AS period",
        f"IF(power < pow({NOISE_FLOOR} * length * level, 2), 0, power) AS power",
    )
