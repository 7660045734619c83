"""Features for outlier detection: each point's value and forecast error."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import with_columns
from shelfpulse.operators.groups import Groups
from shelfpulse.operators.series.points import with_steps
from shelfpulse.operators.series.settings import SEN_LEVEL, with_settings

EPS_LEVEL = 95
POWER = 2


def scale_factor(mean_abs_y: str) -> str:
    """Return a factor that scales rates and other metrics below 1 to percentages, so squared errors do not vanish."""
    return f"IF({mean_abs_y} < 1, 100, 1)"


def with_residuals(
    pairs: DataFrame,
    series: Groups,
    power: int | str = POWER,
    legacy_scaling: bool = False,
) -> DataFrame:
    """Add the coordinates `(y1, resid_pow)` for every row with a `yhat`, and the series' `scale_factor`.

    Residuals are raised to `power`, a number or a column name; an odd power preserves their sign.
    `legacy_resid_pow` is an older formula that scales only the forecast, so a perfect forecast of
    a small metric shows a large error. `legacy_scaling` uses it for `resid_pow` too.
    """
    df = series.with_totals(pairs, scale_factor="avg(IF(yhat IS NULL, NULL, abs(y)))")
    df = with_columns(df, scale_factor=scale_factor("scale_factor"))
    current_expr = f"pow(scale_factor * (y - yhat), {power})"
    legacy_expr = f"pow(y - scale_factor * yhat, {power})"
    return with_columns(
        df,
        y1="scale_factor * double(y)",
        resid_pow=legacy_expr if legacy_scaling else current_expr,
        legacy_resid_pow=legacy_expr,
    )


def with_radius(
    df: DataFrame, series: Groups, eps_level: int | str = EPS_LEVEL
) -> DataFrame:
    """Add the neighbourhood radius `eps`: the absolute value of the series' `eps_level` percentile of `resid_pow`."""
    return with_columns(
        series.with_percentile(df, "eps", "resid_pow", eps_level), eps="abs(eps)"
    )


def with_features(pairs: DataFrame, series: Groups, **options) -> DataFrame:
    """Apply `with_residuals`, then `with_radius`."""
    return with_radius(with_residuals(pairs, series, **options), series)


def with_radius_override(
    features: DataFrame, series: Groups, settings: DataFrame
) -> DataFrame:
    """Override `eps` where the series' owner has configured one, and add the effective `min_samples`."""
    df = with_settings(
        features.withColumnRenamed("eps", "_usual_eps"),
        series,
        settings,
        "eps",
        "min_samples",
    )
    return with_columns(df, eps="coalesce(eps, _usual_eps)").drop("_usual_eps")


def estimate_thresholds(
    points: DataFrame, series: Groups, accuracy: int = 1000
) -> DataFrame:
    """Estimate the step threshold and outlier radius from quantile sketches, with relative rank error `1 / accuracy`."""
    return series.aggregate(
        with_residuals(with_steps(points, series), series),
        n_steps="count(step)",
        sen_threshold=f"percentile_approx(step, {SEN_LEVEL / 100}, {accuracy})",
        n_pairs="count(yhat)",
        eps=f"percentile_approx(resid_pow, {EPS_LEVEL / 100}, {accuracy})",
    )
