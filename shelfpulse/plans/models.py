"""Jobs that create, restore and update the persisted model state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.columns import aliased_exprs, with_columns
from shelfpulse.functions.numeric import finite_or_null, percentage_error
from shelfpulse.functions.packed import collect_sorted_structs
from shelfpulse.operators.forecast import lifecycle
from shelfpulse.operators.forecast.predict import with_forecast
from shelfpulse.operators.groups import Groups
from shelfpulse.plans.readers import read_calendar, read_points, read_supplied_state
from shelfpulse.session import checkpoint, resolve_output_folder, temporary_checkpoints
from shelfpulse.sources import schemas
from shelfpulse.sources.files import publish_table
from shelfpulse.sources.inputs import Inputs
from shelfpulse.sources.upsert_table import UpsertTable, keep_latest_by

_FITTED = f"{collect_sorted_structs('ds', 'yhat')}.yhat"


def open_state_table(
    spark: SparkSession,
    state_dir: str | None = None,
    seed: Inputs | None = None,
    key_type: str = schemas.METRIC_KEY_TYPE,
) -> UpsertTable:
    """Open the model state table in `state_dir`. A new table starts empty, or with the tags and models in `seed`."""
    location = f"{resolve_output_folder(spark, state_dir)}/model_state"
    table = UpsertTable(
        spark,
        location,
        schemas.with_series_key_type(key_type, schemas.MODEL_STATE),
        keep_latest_by("series_id"),
    )
    if seed:
        table.upsert(read_supplied_state(seed), version=0)
    return table


def model_params_restore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each metric's tag and tuned parameters as typed columns, validated against the saved models."""
    state = lifecycle.with_restored_params(read_supplied_state(Inputs(spark, data_dir)))
    typed_params = state.selectExpr("series_id", "model_tag", "params.*", "status")
    return publish_table(
        typed_params, f"{resolve_output_folder(spark, out_dir)}/model_params"
    )


def tune_and_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune, fit and save a model for every metric, and report each saved model's in-sample fit."""
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_folder(spark, out_dir)
    table = open_state_table(spark, output_dir)
    calendar = read_calendar(inputs)

    def evaluate_fit(df: DataFrame, series: Groups, models: DataFrame) -> DataFrame:
        predictions = with_forecast(df, series, models, calendar)
        return series.aggregate(
            predictions,
            train_mape=f"avg(IF(masked, NULL, {percentage_error()}))",
            fitted=_FITTED,
        )

    with temporary_checkpoints():
        points = read_points(inputs, marks=True).cached()
        trained_state = lifecycle.trained_state(
            points, inputs.read("series_settings"), calendar
        )
        tuning_results = trained_state.selectExpr(
            "series_id",
            "model_tag",
            "freq",
            "train_start",
            "train_end",
            "n_fit",
            "params.*",
            "trials",
            "score",
        )
        saved_models = table.upsert(lifecycle.select_saveable_models(trained_state))
        return publish_table(
            tuning_results.join(points.apply(evaluate_fit, saved_models), "series_id"),
            f"{output_dir}/fit_report",
        )


def warm_start_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the stored models on current data with a warm start, save them, and report RMSE before and after."""
    inputs = Inputs(spark, data_dir)
    table = open_state_table(spark, out_dir, seed=inputs)
    points = read_points(inputs, marks=True)
    calendar = read_calendar(inputs)
    old_state = table.read()
    with temporary_checkpoints():
        saved_models = table.upsert(
            lifecycle.select_saveable_models(
                lifecycle.refit_models(points, old_state, calendar)
            )
        )

    def evaluate_fit(df: DataFrame, series: Groups) -> DataFrame:
        old_predictions = with_forecast(df, series, old_state, calendar).selectExpr(
            *df.columns, "yhat AS old_yhat"
        )
        return series.aggregate(
            with_forecast(old_predictions, series, saved_models, calendar),
            n_fit="count_if(NOT masked)",
            rmse_before="sqrt(avg(IF(masked, NULL, pow(y - old_yhat, 2))))",
            rmse_after="sqrt(avg(IF(masked, NULL, pow(y - yhat, 2))))",
            fitted=_FITTED,
        )

    model_metadata = saved_models.selectExpr(
        "series_id", "model_tag", "train_start", "train_end"
    )
    return model_metadata.join(points.apply(evaluate_fit), "series_id")


def model_lifecycle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Advance the model state by one run, without screening: reuse loadable models and train the rest."""
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_folder(spark, out_dir)
    table = open_state_table(spark, output_dir, seed=inputs)
    with temporary_checkpoints():
        points = read_points(inputs, marks=True)
        old_state = table.read()
        # Any finite load yields a point, so only the series being trained need deduplication.
        agg_exprs = aliased_exprs(has_points=f"count({finite_or_null('y')}) > 0")
        all_series = checkpoint(
            inputs.read("metric_points").groupBy("series_id").agg(*agg_exprs)
        )
        eligible = all_series.where("has_points").select("series_id")
        training_points = points.attach(
            old_state.where(lifecycle.IS_LOADABLE).select("series_id"), "left_anti"
        )
        trained_state = lifecycle.trained_state(
            training_points, inputs.read("series_settings"), read_calendar(inputs)
        )
        table.upsert(lifecycle.build_state_upserts(old_state, eligible, trained_state))
        return publish_table(
            _compute_run_outcomes(old_state, table.read(), all_series, eligible),
            f"{output_dir}/outcomes",
        )


def _compute_run_outcomes(
    old_state: DataFrame,
    new_state: DataFrame,
    all_series: DataFrame,
    eligible: DataFrame,
) -> DataFrame:
    """Return the run outcome for each series in `all_series` or `new_state`. Series not in `eligible` are 'idle'."""
    joined = (
        new_state.join(all_series.select("series_id").distinct(), "series_id", "full")
        .join(
            old_state.selectExpr("series_id", "model_tag AS tag_before"),
            "series_id",
            "left",
        )
        .join(with_columns(eligible, due="true"), "series_id", "left")
        .fillna("offline", ["tag_before", "model_tag"])
    )
    outcome_expr = """CASE
        WHEN due IS NULL THEN 'idle'
        WHEN model_tag = 'load' THEN 'loaded'
        WHEN model_tag = 'started' THEN 'trained'
        ELSE 'untrainable' END"""
    return joined.selectExpr(
        "series_id",
        "tag_before",
        f"{outcome_expr} AS outcome",
        "model_tag AS tag_after",
        "train_end",
    )
