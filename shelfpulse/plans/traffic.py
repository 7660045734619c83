"""Jobs that run the metric monitor on hourly traffic series built from the search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.columns import aliased_exprs, text_literal, with_columns
from shelfpulse.functions.times import shift_day
from shelfpulse.operators.forecast.fit import fit_models
from shelfpulse.operators.forecast.params import ModelParams
from shelfpulse.operators.forecast.predict import with_forecast
from shelfpulse.operators.groups import GroupedRows, Groups
from shelfpulse.operators.search import catalog, exposure, traffic
from shelfpulse.operators.series import screening, sensitivity
from shelfpulse.operators.series.points import SERIES_KEYS
from shelfpulse.plans.monitor import IS_ALERT, Monitor, MonitorOptions
from shelfpulse.session import checkpoint, resolve_output_folder, temporary_checkpoints
from shelfpulse.sources.files import publish_table
from shelfpulse.sources.inputs import Inputs, collect_distinct_days
from shelfpulse.sources.upsert_table import sum_by

_DAILY_SEASONALITY_PARAMS = ModelParams(
    yearly_seasonality=False, weekly_seasonality=False
)

# A traffic series is keyed by query or top-level category. Uncategorized products fall under the null category.
_TRAFFIC_KEY_TYPE = "STRUCT<scope: STRING, name: STRING>"


def _load_query_traffic(inputs: Inputs) -> tuple[GroupedRows, str]:
    """Return the hourly series of each high-volume query, and the log's latest day as a SQL literal."""
    log_df = inputs.read("search_log")
    days = collect_distinct_days(log_df)
    impressions_df = with_columns(
        traffic.with_hour(exposure.filter_valid_exposures(log_df)), expo_cnt="1"
    )
    return traffic.build_hourly_series(
        impressions_df, ["query"], days
    ), _latest_day_literal(days)


def _latest_day_literal(days: list[str]) -> str:
    """Return the last of `days` as a SQL literal, or NULL if the list is empty."""
    return text_literal(days[-1]) if days else "NULL"


def query_traffic_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours with an anomalous day-over-day traffic change for each high-volume query."""
    points, _ = _load_query_traffic(Inputs(spark, data_dir))
    return points.apply(sensitivity.judge_all, cycle_day=1, hindsight=True).drop("pos")


def query_traffic_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periodicity in the hourly traffic of each high-volume query."""
    points, _ = _load_query_traffic(Inputs(spark, data_dir))
    return points.apply(screening.cycle_profile, total_y="sum(y)")


def query_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each high-volume query's hourly traffic for the latest day, training on the preceding days."""
    points, latest_day = _load_query_traffic(Inputs(spark, data_dir))

    def forecast_latest_day(df: DataFrame, query_groups: Groups) -> DataFrame:
        models_df = fit_models(
            df,
            query_groups,
            None,
            _DAILY_SEASONALITY_PARAMS,
            trains=f"to_date(ds) < {latest_day}",
        )
        latest_df = df.where(f"to_date(ds) = {latest_day}")
        forecasts_df = with_forecast(latest_df, query_groups, models_df, None).select(
            "query", "ds", "yhat"
        )
        return latest_df.join(forecasts_df, ["query", "ds"], "left")

    return points.apply(forecast_latest_day)


def build_traffic_monitor(inputs: Inputs, folder: str) -> Monitor:
    """Build a monitor for hourly traffic with a one-day cycle, storing its models and verdicts in `folder`."""
    return Monitor.open(
        inputs,
        folder,
        folder,
        MonitorOptions(cycle_day=1, step="H"),
        key_type=_TRAFFIC_KEY_TYPE,
    )


def search_traffic_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full monitor on the hourly traffic of each high-volume query and top-level category.

    Models are tuned once, on the days before the latest, and refitted as new days arrive. The latest hour
    is evaluated against them. Each series reports a `status` and its latest-day, previous-day and forecast
    traffic; category traffic sums to the total of valid impressions. A series that raises an `alert` has
    one row for each of the three products with the largest change in share.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    days = collect_distinct_days(inputs.read("search_log"))
    monitor = build_traffic_monitor(inputs, folder)
    latest_day = _latest_day_literal(days)
    with temporary_checkpoints():
        impressions_df = _load_hourly_impressions(inputs)
        category_df = _aggregate_by_category(impressions_df, inputs.read("item_dim"))
        totals_df = _aggregate_by_query(impressions_df, "ds").unionByName(
            category_df.drop("sku")
        )
        hourly_counts = traffic.build_hourly_series(
            totals_df, SERIES_KEYS, days, always="series_id.scope = 'category'"
        )
        points = hourly_counts.map(
            lambda df, _: with_columns(df, y="double(y)")
        ).cached()
        monitor.learn(points, history=f"to_date(ds) < {latest_day}")
        verdicts_df = with_columns(monitor.run(points, points.rows), alert=IS_ALERT)
        is_recent = f"dt >= {shift_day(latest_day, -1)}"
        volume_exprs = aliased_exprs(
            day_expo=f"sum(IF(dt = {latest_day}, expo_cnt, 0))",
            before_expo=f"sum(IF(dt < {latest_day}, expo_cnt, 0))",
        )
        movers_df = _get_alert_share_movers(
            impressions_df.where(is_recent),
            category_df.where(is_recent),
            verdicts_df.where("alert"),
        )
        movers_df = with_columns(
            movers_df.where(f"dt = {latest_day}").drop("dt"), alert="true"
        )
        report_df = (
            verdicts_df.select(
                "series_id", "alert", "status", "cycle", "ds", "y", "yhat"
            )
            .join(
                totals_df.where(is_recent).groupBy("series_id").agg(*volume_exprs),
                "series_id",
                "left",
            )
            .fillna(0, ["day_expo", "before_expo"])
            .join(
                _compute_expected_traffic(
                    points.where(f"to_date(ds) = {latest_day}"), monitor, verdicts_df
                ),
                "series_id",
                "left",
            )
            .join(movers_df, ["series_id", "alert"], "left")
        )
        return publish_table(
            report_df.select("series_id.*", *report_df.columns[1:]),
            f"{folder}/traffic_report",
        )


def _load_hourly_impressions(inputs: Inputs) -> DataFrame:
    """Checkpoint valid impressions with their hour. In log order they take less space than their aggregates would."""
    hourly_df = traffic.with_hour(
        exposure.filter_valid_exposures(inputs.read("search_log"))
    )
    return checkpoint(hourly_df.select(*exposure.PAIR_KEYS, "ds", "list_index"))


def _aggregate_by_query(impressions_df: DataFrame, group_col: str) -> DataFrame:
    """Aggregate exposures by day, query and `group_col`, keyed by the query's `series_id`."""
    totals_df = exposure.aggregate_exposures(impressions_df, ("dt", "query", group_col))
    return with_columns(
        totals_df, series_id="struct('query' AS scope, query AS name)"
    ).drop("query")


def _aggregate_by_category(impressions_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Aggregate exposures by day, hour and product, keyed by the `series_id` of the product's category."""
    totals_df = exposure.aggregate_exposures(
        impressions_df, (*catalog.PRODUCT_KEYS, "ds")
    )
    # No skew handling is needed: a product has only one row per hour of a day.
    categorized_df = catalog.with_category(totals_df, items_df, may_be_hot=False)
    series_id_expr = (
        "struct('category' AS scope, item_first_cate_name AS name) AS series_id"
    )
    return checkpoint(categorized_df.selectExpr(series_id_expr, *totals_df.columns))


def _get_alert_share_movers(
    impressions_df: DataFrame, category_df: DataFrame, alerts_df: DataFrame
) -> DataFrame:
    """Run `find_share_movers` on the series in `alerts_df`."""
    daily_df = sum_by("series_id", *catalog.PRODUCT_KEYS)(category_df.drop("ds"))
    totals_df = _aggregate_by_query(impressions_df, "sku").unionByName(daily_df)
    return traffic.find_share_movers(
        totals_df.join(alerts_df.select("series_id"), "series_id", "left_semi"),
        SERIES_KEYS,
    )


def _compute_expected_traffic(
    points: GroupedRows, monitor: Monitor, verdicts_df: DataFrame
) -> DataFrame:
    """Sum the forecast over the given hourly points for each evaluated series."""
    models_df = monitor.state.read().join(
        verdicts_df.where("yhat IS NOT NULL"), "series_id", "left_semi"
    )
    forecasts = points.map(with_forecast, models_df, monitor.calendar)
    return forecasts.apply(
        lambda df, groups: groups.aggregate(df, expected_expo="sum(yhat)")
    )
