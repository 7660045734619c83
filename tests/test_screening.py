"""Test screening replay on long series against a reference that screens each prefix from scratch."""

from itertools import groupby

import numpy as np

from shelfpulse.plans import series
from shelfpulse.plans.readers import read_points
from shelfpulse.sources.inputs import Inputs
from tests.compare import assert_same_rows, to_pandas, collect_rows


def _reference_cycle_profile(y):
    """Return the dominant period, the longest period and its power, or None if there are fewer than five peaks."""
    if len(y) < 14:
        return None
    moving_avg = np.lib.stride_tricks.sliding_window_view(y, 5).mean(1)
    length = len(moving_avg)
    indices = np.arange(len(moving_avg))
    magnitudes = np.abs(
        np.fft.rfft(moving_avg - np.polyfit(indices, moving_avg, 1)[0] * indices)
    )[1:]
    powers, first_bins = np.unique(
        (magnitudes * (magnitudes >= 1e-9 * length * np.abs(y).max())) ** 2,
        return_index=True,
    )
    if len(powers) < 5:
        return None
    periods = length / (first_bins[-5:] + 1)
    periods[-1] = round(periods[-1])
    longest_period, power = max(zip(periods + 1, powers[-5:]))
    return periods[-1] + 1, round(longest_period), power


def _reference_routes(times, y):
    prev_profile = None
    for n in range(1, len(y) + 1):
        profile = _reference_cycle_profile(y[:n])
        year_ago_values = y[times <= times[n - 1] - np.timedelta64(365, "D")]
        if not (profile and prev_profile):
            yield "insufficient_data"
        elif 0.5 < profile[0] / n < 1.5:
            yield "no_cycle"
        elif (
            0.5 < profile[1] / n < 1.5
            and profile[2] > prev_profile[2]
            and len(year_ago_values)
        ):
            p90_abs_diff = np.quantile(np.abs(np.diff(y[:n])), 0.9)
            yield (
                "trend_anomaly"
                if abs(y[n - 1] - year_ago_values[-1]) > p90_abs_diff * (1 + 1e-9)
                else "forecast"
            )
        else:
            yield "forecast"
        prev_profile = profile


def test_route_intervals_match_reference_screening_on_sample_data(spark, sample_dir):
    expected = []
    for series_id, points in to_pandas(
        read_points(Inputs(spark, sample_dir)).rows
    ).groupby("series_id"):
        times, y = (
            points.sort_values("ds")[column].to_numpy() for column in ("ds", "y")
        )
        for route, interval in groupby(
            zip(_reference_routes(times, y), times.tolist()), key=lambda pair: pair[0]
        ):
            interval_times = [time for _, time in interval]
            expected.append(
                (
                    series_id,
                    interval_times[0],
                    interval_times[-1],
                    route,
                    len(interval_times),
                )
            )
    assert_same_rows(collect_rows(series.triage_replay(spark, sample_dir)), expected)
