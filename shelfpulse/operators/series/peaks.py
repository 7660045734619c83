"""Spectral peak detection: the highest distinct powers of a series, each at the lowest bin where it occurs.

Peaks are returned as an array of `(bin, period, power)` in descending power order. A series that fits in one
task is already sent to NumPy for the FFT, so smoothing and peak detection run there too, and only the peaks
are returned. A split series uses `spectrum`, which implements the same steps on DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from shelfpulse.functions.columns import with_columns
from shelfpulse.functions.packed import apply_numpy_udf, collect_sorted_structs
from shelfpulse.operators.groups import Groups, SplitGroups
from shelfpulse.operators.series.settings import SMOOTH_N
from shelfpulse.operators.series.spectrum import NOISE_FLOOR, power_spectrum, smooth

NUM_PEAKS = 5

_VALUES = f"{collect_sorted_structs('ds', 'double(y) AS y')}.y"
_PEAKS_SCHEMA = "array<struct<n: bigint, peaks: array<struct<bin: bigint, period: double, power: double>>>>"

# Target number of samples to transform per task when computing expanding-window peaks.
_LANE_SAMPLES = 1_000_000


def strongest_peaks(
    points: DataFrame,
    series: Groups,
    smooth_n: int | str = SMOOTH_N,
    names: Sequence[str] = ("peaks",),
    **aggregates: str,
) -> DataFrame:
    """Return one row per series with the given `aggregates`, its length `n`, and a peaks column for each of `names`.

    The first column covers the full history, and each subsequent one excludes one more of the latest points.
    """
    if isinstance(series, SplitGroups):
        pivot_exprs = {
            name: f"any_value(IF(dropped = {i}, peaks, NULL), true)"
            for i, name in enumerate(names)
        }
        peak_columns = series.aggregate(
            _find_distributed_peaks(points, series, smooth_n, len(names)), **pivot_exprs
        )
        return series.aggregate(points, **aggregates, n="count(*)").join(
            peak_columns, list(series.keys), "left"
        )
    packed = series.aggregate(
        points, **aggregates, n="count(*)", _values=_VALUES, _width=f"max({smooth_n})"
    )
    prefix_lengths = f"sequence(n, n - {len(names) - 1})"
    peaks_df = packed.withColumn(
        "_found",
        apply_numpy_udf(
            _peaks_of_first, _PEAKS_SCHEMA, "_values", "_width", prefix_lengths
        ),
    )
    peak_columns = (f"_found[{i}].peaks AS {name}" for i, name in enumerate(names))
    return peaks_df.selectExpr(*series.keys, *aggregates, "n", *peak_columns)


def compute_expanding_peaks(
    points: DataFrame, series: Groups, smooth_n: int = SMOOTH_N
) -> DataFrame:
    """Compute the `peaks` of the first `n` points of each series, for every `n`.

    Frequency bins depend on the length, so every prefix needs its own FFT and the runtime is quadratic in the
    series length. A series that fits in one task is packed into an array once, and its prefixes are distributed
    across tasks according to the workload. Each prefix of a split series uses the distributed FFT.
    """
    if isinstance(series, SplitGroups):
        return _find_distributed_peaks(points, series, smooth_n).selectExpr(
            *series.keys, "kept AS n", "peaks"
        )
    num_partitions = 4 * series.partitions
    parallelism = (
        f"least(ceil(pow(count(*), 2) / 2 / {_LANE_SAMPLES}), {num_partitions})"
    )
    packed = with_columns(
        series.aggregate(points, y=_VALUES, lanes=parallelism),
        lane="explode(sequence(1, lanes))",
    )
    prefix_peaks = apply_numpy_udf(
        _peaks_of_first,
        _PEAKS_SCHEMA,
        "y",
        str(smooth_n),
        "sequence(lane, size(y), lanes)",
    )
    return packed.repartition(num_partitions, *series.keys, "lane").select(
        *series.keys, inline(prefix_peaks)
    )


def _find_distributed_peaks(
    points: DataFrame,
    series: SplitGroups,
    smooth_n: int | str,
    num_prefixes: int | None = None,
) -> DataFrame:
    """Find the `peaks` of the longest `num_prefixes` prefixes (all by default), with `kept` and `dropped` point counts."""
    prefixes = series.by("kept", "dropped", fan_out=num_prefixes)
    block_size = series.block_rows
    df = series.with_totals(smooth(points, series, smooth_n), total="count(*)")
    df = with_columns(df, most=f"least(total - pos, {num_prefixes or 'NULL'}) - 1")
    # Replicate each point to every prefix that contains it, exploding one block of prefixes at a time.
    df = with_columns(df, fewest=f"explode(sequence(0L, most, {block_size}))")
    if num_prefixes is None:
        df = df.repartition(series.partitions, *series.keys, "pos", "fewest")
    df = with_columns(
        df, dropped=f"explode(sequence(fewest, least(fewest + {block_size - 1}, most)))"
    )
    df = df.selectExpr(
        *series.keys, "total - dropped AS kept", "dropped", "pos", "y", "sma"
    )
    spectrum = power_spectrum(df, prefixes).where("bin <= length div 2")
    distinct_powers = prefixes.by("power").aggregate(
        spectrum, bin="min(bin)", period="max(period)"
    )
    # Spark pushes the limit down into each task, so only a few rows per task reach the window.
    peaks = with_columns(
        distinct_powers, place=f"row_number() {prefixes.over('-power')}"
    ).where(f"place <= {NUM_PEAKS}")
    return prefixes.aggregate(
        peaks,
        peaks=f"{collect_sorted_structs('place', 'struct(bin, period, power) AS peak')}.peak",
    )


def _peaks_of_first(y, width, prefix_lengths):
    prefix_sums = np.append(0, np.cumsum(y - y[0], dtype=np.longdouble))
    sma = ((prefix_sums[width:] - prefix_sums[:-width]) / width).astype(float)
    running_max_abs = np.maximum.accumulate(np.abs(y))
    return [
        (
            n,
            (
                _find_peaks(sma[: n - width + 1], running_max_abs[n - 1])
                if n > width
                else []
            ),
        )
        for n in prefix_lengths.tolist()
    ]


def _find_peaks(sma, max_abs):
    x = np.arange((1 - len(sma)) / 2, len(sma) / 2)
    power = np.abs(np.fft.rfft(sma - x * (x @ sma / (x @ x)))[1:]) ** 2
    power[power < (NOISE_FLOOR * len(sma) * max_abs) ** 2] = 0
    peaks = []
    while len(peaks) < NUM_PEAKS and power[peak_index := int(power.argmax())] >= 0:
        peaks.append(
            (peak_index + 1, len(sma) / (peak_index + 1), float(power[peak_index]))
        )
        power[power == power[peak_index]] = -1
    return peaks
