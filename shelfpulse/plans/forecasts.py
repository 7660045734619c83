"""Jobs that fit, score and evaluate forecast models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators.forecast import backtest, bands, predict, tuning
from shelfpulse.operators.forecast.fit import fit_models
from shelfpulse.operators.forecast.holidays import with_holiday_offsets
from shelfpulse.operators.forecast.params import (
    PRIOR_SCALES,
    SEASONALITY_FLAGS,
    ModelParams,
)
from shelfpulse.operators.groups import GroupedRows, Groups
from shelfpulse.operators.series.points import nullify_masked_values
from shelfpulse.operators.series.settings import with_settings
from shelfpulse.plans.readers import read_calendar, read_points
from shelfpulse.session import checkpoint, resolve_output_folder, temporary_checkpoints
from shelfpulse.sources.files import publish_table
from shelfpulse.sources.inputs import Inputs


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every metric point with each holiday offset that covers its date."""
    inputs = Inputs(spark, data_dir)
    tagged = with_holiday_offsets(read_points(inputs).rows, read_calendar(inputs))
    return tagged.selectExpr("series_id", "ds", "explode(offsets) AS day_offset", "y")


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every stored model at its series' points, decomposed into trend, seasonal and holiday effects."""
    inputs = Inputs(spark, data_dir)
    forecasts = read_points(inputs).apply(
        predict.with_forecast, inputs.read("model_store"), read_calendar(inputs)
    )
    return forecasts.selectExpr("series_id", "ds", *predict.COMPONENTS)


def plan_catch_up(points: GroupedRows, inputs: Inputs) -> DataFrame:
    """Compute each stored model's forecast horizon, given the number of steps configured for its series."""
    latest = points.map(lambda df, series: series.aggregate(df, last_ds="max(ds)"))
    latest = latest.apply(
        with_settings, inputs.read("series_settings"), "predict_freq_num"
    )
    models = inputs.read("model_store").selectExpr(
        "series_id", "freq", "train_start", "train_end"
    )
    return predict.with_catch_up_plan(
        latest.join(models, "series_id"), "predict_freq_num"
    )


def catch_up_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored model's required forecast horizon, or that its data is too stale to evaluate."""
    inputs = Inputs(spark, data_dir)
    plan = plan_catch_up(read_points(inputs), inputs)
    return plan.selectExpr(
        "series_id", "last_ds", "gap", "status", "periods", "forecast_end"
    )


def catch_up_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extend every stored model's forecast to the latest observation, and publish the forecasts and stale series."""
    inputs = Inputs(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    with temporary_checkpoints():
        points = read_points(inputs)
        plan = checkpoint(plan_catch_up(points, inputs))
        publish_table(
            plan.where("status = 'stale_data'").select(
                "series_id", "last_ds", "train_end"
            ),
            f"{output_folder}/stale_series",
        )
        future = points.map(predict.future_frame, plan)
        forecasts = future.apply(
            predict.with_forecast, inputs.read("model_store"), read_calendar(inputs)
        )
        return publish_table(
            forecasts.selectExpr("series_id", "ds", "step", "yhat"),
            f"{output_folder}/forecasts",
        )


def uncertainty_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored model's forecast up to the latest observation, with an 80% uncertainty interval for plotting."""
    inputs = Inputs(spark, data_dir)
    points = read_points(inputs)
    future = points.map(predict.future_frame, plan_catch_up(points, inputs))
    forecasts = future.apply(
        bands.with_bands, inputs.read("model_store"), read_calendar(inputs)
    )
    return forecasts.select(
        "series_id", "ds", "step", "yhat", "yhat_lower", "yhat_upper"
    )


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored model's error on new data with its training error, to identify models that need a refit."""
    inputs = Inputs(spark, data_dir)
    models = inputs.read("model_store")
    errors = read_points(inputs, marks=True).apply(
        predict.drift, models, read_calendar(inputs)
    )
    return (
        models.select("series_id")
        .join(errors, "series_id", "left")
        .fillna(0, ["n_train", "n_new"])
    )


def forecast_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a model with the default parameters for every metric, and return its fitted components."""
    inputs = Inputs(spark, data_dir)
    points = read_points(inputs, marks=True)
    calendar = read_calendar(inputs)
    with temporary_checkpoints():
        models = publish_table(
            points.apply(fit_models, calendar),
            f"{resolve_output_folder(spark, out_dir)}/models",
        )
    fitted = nullify_masked_values(
        points.apply(predict.with_forecast, models, calendar)
    )
    return fitted.selectExpr("series_id", "ds", "y", *predict.COMPONENTS)


def backtest_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose each metric's holdout split and score weight from the length of its history."""
    return read_points(Inputs(spark, data_dir), marks=True).apply(
        backtest.backtest_plan
    )


def backtest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every metric up to its cutoff and predict the held-out points.

    Yearly seasonality is disabled because the training set rarely covers enough years to estimate it.
    """
    inputs = Inputs(spark, data_dir)
    calendar = read_calendar(inputs)

    def predict_holdout(df: DataFrame, series: Groups) -> DataFrame:
        models = fit_models(
            df.where("ds <= cutoff"),
            series,
            calendar,
            ModelParams(yearly_seasonality=False),
        )
        return predict.with_forecast(df.where("ds > cutoff"), series, models, calendar)

    usable_points = (
        read_points(inputs, marks=True)
        .map(backtest.with_backtest_plan)
        .where("usable AND NOT masked")
    )
    return usable_points.apply(predict_holdout).selectExpr(
        "series_id", "ds", "cutoff", "y", "yhat"
    )


def horizon_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAPE of the owners' plans by forecast horizon, measured from the cutoff."""
    return read_points(Inputs(spark, data_dir), plans=True, marks=True).apply(
        backtest.errors_by_horizon
    )


def blended_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each owner's plan using the hyperparameter tuning objective."""
    return read_points(Inputs(spark, data_dir), plans=True, marks=True).apply(
        backtest.score_forecasts
    )


def _read_backtest_blocks(inputs: Inputs) -> GroupedRows:
    return read_points(inputs, marks=True).map(
        tuning.backtest_blocks, read_calendar(inputs)
    )


def seasonality_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all combinations of yearly, weekly and daily seasonality and mode for every metric, and flag the best."""
    scores = _read_backtest_blocks(Inputs(spark, data_dir)).apply(tuning.grid_search)
    param_cols = (f"params.{name}" for name in (*SEASONALITY_FLAGS, "seasonality_mode"))
    return scores.selectExpr(
        "series_id",
        "ordinal",
        *param_cols,
        "train_mape",
        "holdout_mape",
        "score",
        "is_best",
    )


def prior_scale_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each metric's three prior scales one at a time, and log every trial."""
    with temporary_checkpoints() as retain:
        trials = retain(
            _read_backtest_blocks(Inputs(spark, data_dir))
            .cached()
            .apply(tuning.search_scales)
        )
    return trials.selectExpr(
        "series_id",
        "trial",
        *(f"params.{name}" for name in PRIOR_SCALES),
        "score",
        "pruned",
        "best_score",
    )
