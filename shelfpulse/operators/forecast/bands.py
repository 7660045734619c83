"""Prediction intervals that account for observation noise and future trend changes.

Future changepoints are assumed to have the same frequency and magnitude as those in the training period: they
follow a Poisson process, with Laplace-distributed slope changes (Taylor and Letham, 2018). Such intervals are
usually simulated. Here they are solved numerically, so they are deterministic and computed independently per row.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from shelfpulse.functions.columns import with_columns
from shelfpulse.functions.times import micros_between
from shelfpulse.operators.forecast.predict import with_forecast
from shelfpulse.operators.groups import Groups

_BISECTIONS = 30


def with_bands(
    rows: DataFrame,
    series: Groups,
    models: DataFrame,
    calendar: DataFrame | None,
    coverage: float = 0.8,
) -> DataFrame:
    """Add the forecast `yhat` and its central prediction interval, `yhat_lower` to `yhat_upper`, at `coverage`."""
    n_changepoints = "size(changepoints)"
    mean_abs_delta = f"try_divide(aggregate(changepoints, 0D, (sum, bend) -> sum + abs(bend.delta)), {n_changepoints})"
    uncertainty_exprs = {
        "noise": "abs(sigma_obs) * y_scale",
        "rate": n_changepoints,
        "bend": f"coalesce({mean_abs_delta}, 0) * y_scale",
    }
    forecasts_df = with_forecast(
        rows,
        series,
        with_columns(models, **uncertainty_exprs),
        calendar,
        *uncertainty_exprs,
    )
    horizon = f"greatest({micros_between('train_end', 'ds')} / {micros_between('train_start', 'train_end')}, 0)"

    def half_width(
        noise_std: pa.Array, expected_changes: pa.Array, change_scale: pa.Array
    ) -> pa.Array:
        return pa.array(
            half_widths(
                coverage, *map(np.asarray, (noise_std, expected_changes, change_scale))
            )
        )

    udf_args = map(
        expr, ("noise", f"rate * {horizon}", f"bend * {horizon} * abs(trend_gain)")
    )
    intervals_df = forecasts_df.withColumn(
        "half", arrow_udf(half_width, "double")(*udf_args)
    )
    return intervals_df.selectExpr(
        *rows.columns, "yhat", "yhat - half AS yhat_lower", "yhat + half AS yhat_upper"
    )


def half_widths(
    coverage: float,
    noise_std: np.ndarray,
    expected_changes: np.ndarray,
    change_scale: np.ndarray,
) -> np.ndarray:
    """Compute the half-widths of the intervals around 0 that contain the forecast error with probability `coverage`.

    The error is Gaussian noise plus a Poisson number of trend changes with mean `expected_changes`. Each change is
    a Laplace variable with scale `change_scale`, times the uniformly distributed fraction of the horizon since
    it occurred. The error's characteristic function has a closed form.
    """
    widths = noise_std * NormalDist().inv_cdf((1 + coverage) / 2)
    trend_change_idx = np.flatnonzero(expected_changes * change_scale > 0)
    noise_std, expected_changes, change_scale = (
        values[trend_change_idx, None]
        for values in (noise_std, expected_changes, change_scale)
    )
    frequencies, weights = _fit_inversion_quadrature()
    # Trend changes can only widen the noise-only interval, and Chebyshev's inequality gives an upper bound.
    low = widths[trend_change_idx, None]
    high = np.hypot(
        noise_std, change_scale * np.sqrt(2 * expected_changes / 3)
    ) / math.sqrt(1 - coverage)
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        scaled_freqs = frequencies * (change_scale / mid)
        characteristic = np.exp(
            expected_changes * (np.arctan(scaled_freqs) / scaled_freqs - 1)
            - (frequencies * (noise_std / mid)) ** 2 / 2
        )
        too_narrow = characteristic @ weights[:, None] < coverage
        low = np.where(too_narrow, mid, low)
        high = np.where(too_narrow, high, mid)
    widths[trend_change_idx] = low[:, 0]
    return widths


def _fit_inversion_quadrature() -> tuple[np.ndarray, np.ndarray]:
    """Return quadrature frequencies and weights for computing P(|x| <= 1) from a characteristic function.

    The weights are fitted to normal distributions over a wide range of standard deviations, so they also hold for
    scale mixtures of normals. The forecast error is such a mixture because the Laplace distribution is one.
    """
    frequencies = np.geomspace(1e-5, 30, 80)
    sigmas = np.geomspace(1e-3, 1e7, 600)
    probabilities = [math.erf(1 / (sigma * math.sqrt(2))) for sigma in sigmas]
    return (
        frequencies,
        np.linalg.lstsq(
            np.exp(-np.outer(sigmas, frequencies) ** 2 / 2), probabilities, rcond=1e-10
        )[0],
    )
