"""Iteratively clean the training data: fit a model, mask its outliers and refit."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import with_columns
from shelfpulse.operators.forecast.fit import fit_models
from shelfpulse.operators.forecast.predict import with_forecast
from shelfpulse.operators.groups import GroupedRows, Groups, union_all
from shelfpulse.operators.outliers.density import with_outlier_flags
from shelfpulse.operators.outliers.features import with_features
from shelfpulse.operators.outliers.grid import AXES
from shelfpulse.session import cached, temporary_checkpoints

MAX_FITS = 5


def refit_without_outliers(
    points: GroupedRows, calendar: DataFrame | None, max_fits: int = MAX_FITS
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their final fitted values, and the final model for each series.

    `masked_round` is the iteration after which a point was masked, or 0 for a known anomaly. A series has
    `converged` once a fit yields no new outliers. It also stops after `max_fits`, or if masking would
    leave too few points to fit. Finished series are excluded from later iterations.
    """
    finished_dfs, model_dfs = [], []
    for df, series in points.parts:
        active_points = df.selectExpr(
            *series.keys, "ds", "y", "IF(masked, 0, NULL) AS masked_round"
        )
        for iteration in range(1, max_fits + 1):
            # Fitting and outlier detection share one shuffle of the points, which are cached for this iteration only.
            with temporary_checkpoints() as retain:
                cached_points = cached(active_points)
                fitted_models = retain(
                    fit_models(
                        cached_points, series, calendar, trains="masked_round IS NULL"
                    )
                )
                evaluated_df = retain(
                    _judge(
                        with_forecast(cached_points, series, fitted_models, calendar),
                        series,
                        iteration,
                        max_fits,
                    )
                )
            finished_dfs.append(evaluated_df.where("stops").drop("stops", "suspect"))
            model_dfs.append(
                fitted_models.join(
                    finished_dfs[-1].select(*series.keys).distinct(),
                    list(series.keys),
                    "left_semi",
                )
            )
            active_points = evaluated_df.where("NOT stops").selectExpr(
                *series.keys,
                "ds",
                "y",
                f"IF(suspect, {iteration}, masked_round) AS masked_round",
            )
            if active_points.isEmpty():
                break
            active_points = series.gather(active_points)
    return union_all(finished_dfs), union_all(model_dfs)


def _judge(
    forecasts: DataFrame, series: Groups, iteration: int, max_fits: int
) -> DataFrame:
    output_columns = (*series.keys, "ds", "y", "yhat", "masked_round")
    # Prune columns first, since the neighbour search copies every input column into each of its sorts.
    features = with_features(forecasts.selectExpr(*output_columns), series).selectExpr(
        *output_columns, *AXES, "eps"
    )
    flagged = with_outlier_flags(features, series)
    flagged = with_columns(flagged, suspect="outlier_pred = 1 AND masked_round IS NULL")
    counted_df = series.with_totals(
        flagged, suspects="count_if(suspect)", unmasked="count_if(masked_round IS NULL)"
    )
    return counted_df.selectExpr(
        *output_columns,
        f"{iteration} AS rounds",
        "suspects = 0 AS converged",
        "suspect",
        f"suspects = 0 OR unmasked - suspects < 2 OR {iteration == max_fits} AS stops",
    )
