"""Intermediate tables of the two scheduled jobs, for tracing where a row was dropped or changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.columns import aliased_exprs
from shelfpulse.functions.text import is_zero
from shelfpulse.operators.forecast import lifecycle, predict
from shelfpulse.operators.search import catalog, exposure, ranking
from shelfpulse.operators.series.points import with_differences, without_newest
from shelfpulse.plans.forecasts import plan_catch_up
from shelfpulse.plans.readers import (
    read_calendar,
    read_counts,
    read_exposures,
    read_points,
    read_ranks,
    read_supplied_state,
)
from shelfpulse.sources.inputs import Inputs


def normalize_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw keyword with its normalized query and log row count."""
    keyword_counts = (
        Inputs(spark, data_dir)
        .read("search_log")
        .groupBy("key_word")
        .agg(*aliased_exprs(n_rows="count(*)"))
    )
    return exposure.with_query(keyword_counts)


def fraud_tag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud tag values per day and flag those parsed as clean, to help detect new value formats."""
    tags = (
        Inputs(spark, data_dir)
        .read("search_log")
        .selectExpr("dt", "explode(cheat_tag) AS (tag, verdict)")
    )
    agg_exprs = aliased_exprs(
        n_rows="count(*)", is_clean=f"{is_zero('verdict')} IS TRUE"
    )
    return tags.groupBy("dt", "tag", "verdict").agg(*agg_exprs)


def valid_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid exposures counted by the rank and share reports."""
    return read_exposures(Inputs(spark, data_dir)).select(
        *exposure.PAIR_KEYS, "list_index", "pvid", "request_time"
    )


def sku_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ranks, shares and query totals before the rank report's query and rank cutoffs are applied."""
    return ranking.compute_exposure_shares(
        ranking.checkpoint_counts(read_counts(Inputs(spark, data_dir)))
    )


def top_skus_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the query-SKU pairs in each daily rank report, with the count and position used to rank them."""
    return read_ranks(Inputs(spark, data_dir))


def rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranked pair's daily rank change from the current log; a stored report that differs is stale."""
    return ranking.with_daily_rank_change(read_ranks(Inputs(spark, data_dir)))


def item_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active item records available to the rank report, with exact duplicates removed."""
    return catalog.get_distinct_item_versions(Inputs(spark, data_dir).read("item_dim"))


def first_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point with its position and signed first difference, excluding the first point of each series."""
    return read_points(Inputs(spark, data_dir)).apply(with_differences).where("pos > 0")


def history_before_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the screening baseline: each series' history without its latest point."""
    return read_points(Inputs(spark, data_dir)).apply(without_newest)


def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved models that a run would load, with their training period and changepoint and term counts."""
    models = read_supplied_state(Inputs(spark, data_dir)).where(lifecycle.IS_LOADABLE)
    size_exprs = (
        f"size({column}) AS n_{column}"
        for column in ("changepoints", "seasonal_terms", "holiday_terms")
    )
    return models.selectExpr(
        "series_id", "freq", "seasonality_mode", "train_start", "train_end", *size_exprs
    )


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps each saved model must forecast to catch up with its latest observation."""
    inputs = Inputs(spark, data_dir)
    points = read_points(inputs)
    return points.apply(predict.future_frame, plan_catch_up(points, inputs))


def join_actual_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join observations to their saved model's forecasts, keeping only matching timestamps."""
    inputs = Inputs(spark, data_dir)
    return read_points(inputs).apply(
        predict.forecast_pairs, inputs.read("model_store"), read_calendar(inputs)
    )
