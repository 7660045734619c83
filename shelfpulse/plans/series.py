"""Jobs that ingest, profile and screen the monitored time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.columns import aliased_exprs
from shelfpulse.operators.groups import GroupedRows
from shelfpulse.operators.series import feed, screening, sensitivity, spectrum
from shelfpulse.operators.series.peaks import strongest_peaks
from shelfpulse.operators.series.points import nullify_masked_values, describe
from shelfpulse.operators.series.settings import validate_settings, with_settings
from shelfpulse.plans.history import MetricHistory
from shelfpulse.plans.readers import read_points
from shelfpulse.session import resolve_output_folder, temporary_checkpoints
from shelfpulse.sources import schemas
from shelfpulse.sources.files import publish_table
from shelfpulse.sources.inputs import Inputs
from shelfpulse.sources.upsert_table import UpsertTable, keep_latest_by


def screen_all(
    points: GroupedRows, known: DataFrame, **settings: int | str
) -> DataFrame:
    """Screen every series in `known`, routing those without valid values to 'insufficient_data'."""
    checks = points.apply(screening.screen, **settings)
    all_checks = (
        known.select(*points.keys).distinct().join(checks, list(points.keys), "left")
    )
    return all_checks.fillna({"sen_anomaly": 0, "route": "insufficient_data"})


def _quarantine_invalid_lines(lines: DataFrame, folder: str) -> None:
    """Upsert invalid feed lines into the quarantine table, deduplicating redelivered lines."""
    raw_columns = ("line_id", "series_id", "ds_text", "y_text", "loaded_at")
    schema = f"{schemas.METRIC_FEED}, status STRING"
    table = UpsertTable(
        lines.sparkSession, f"{folder}/quarantine", schema, keep_latest_by(*raw_columns)
    )
    table.upsert(
        lines.where(f"NOT {feed.IS_ACCEPTED}").selectExpr(*raw_columns, "status")
    )


def series_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse and validate the text feed, write accepted points, and quarantine invalid lines with their raw text."""
    folder = resolve_output_folder(spark, out_dir)
    lines = feed.parse_feed_lines(Inputs(spark, data_dir).read("metric_feed"))
    publish_table(
        lines.where(feed.IS_ACCEPTED).selectExpr("series_id", "ds", "y", "loaded_at"),
        f"{folder}/points",
    )
    _quarantine_invalid_lines(lines, folder)
    return lines.selectExpr("line_id", "series_id", "ds", "y", "status")


def upsert_feed(
    inputs: Inputs, history: MetricHistory, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Refresh the history from `metric_points`, upsert the feed, and return the history after and before the upsert.

    Invalid lines are quarantined in `folder`.
    """
    history.refresh(inputs.path("metric_points"), log_idle=False)
    history_before = history.read()
    lines = feed.parse_feed_lines(inputs.read("metric_feed"))
    _quarantine_invalid_lines(lines, folder)
    history.merge(lines.where("status = 'ok'"))
    return history.read(), history_before


def series_feed_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored history, keeping each point's latest load, and return the merge outcomes."""
    folder = resolve_output_folder(spark, out_dir)
    return feed.with_merge_outcome(
        *upsert_feed(Inputs(spark, data_dir), MetricHistory.open(spark, folder), folder)
    )


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series: time range, sampling interval, gaps, mean magnitude, and raw and valid row counts."""
    inputs = Inputs(spark, data_dir)
    raw_counts = (
        inputs.read("metric_points")
        .groupBy("series_id")
        .agg(*aliased_exprs(raw_rows="count(*)"))
    )
    return raw_counts.join(
        read_points(inputs).apply(describe), "series_id", "left"
    ).fillna(0, ["n", "rows_per_cycle"])


def series_settings_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each series' settings against the allowed ranges and return the effective values."""
    inputs = Inputs(spark, data_dir)
    return validate_settings(
        inputs.read("series_settings"), inputs.read("metric_points")
    )


def masked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full training history with the values at known anomalies set to null."""
    return nullify_masked_values(read_points(Inputs(spark, data_dir), marks=True).rows)


def detrended_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each series with its configured window size and remove its long-run linear trend."""
    inputs = Inputs(spark, data_dir)
    points = read_points(inputs).map(
        with_settings, inputs.read("series_settings"), "smooth_n"
    )
    detrended = points.map(spectrum.smooth, "smooth_n").apply(spectrum.detrend)
    return detrended.selectExpr("series_id", "ds", "pos", "sma", "slope", "detrended")


def power_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the power spectrum of each smoothed, detrended series over the periods its history can resolve."""
    bins = (
        read_points(Inputs(spark, data_dir))
        .map(spectrum.smooth)
        .apply(spectrum.power_spectrum)
    )
    return bins.where("length >= 3").selectExpr(
        "series_id", "int(bin) AS bin", "period", "power"
    )


def top_spectral_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five strongest spectral peaks of each series."""
    peak_arrays = read_points(Inputs(spark, data_dir)).apply(strongest_peaks)
    peaks = peak_arrays.selectExpr(
        "series_id", "posexplode_outer(peaks) AS (place, peak)"
    ).where("peak IS NOT NULL")
    return peaks.selectExpr(
        "series_id",
        "place + 1 AS peak_rank",
        "int(peak.bin) AS bin",
        "peak.period",
        "peak.power",
    )


def cycle_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' dominant cycle and longest strong cycle, and flag series with no cycle."""
    return read_points(Inputs(spark, data_dir)).apply(screening.cycle_profile)


def sensitivity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag series whose latest value is unusually far from the value one cycle earlier, using per-series settings."""
    inputs = Inputs(spark, data_dir)
    points = read_points(inputs).map(
        with_settings, inputs.read("series_settings"), "cycle_day", "sen_level"
    )
    return points.apply(sensitivity.judge_newest, "cycle_day", "sen_level").drop("n")


def series_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unusually large changes between consecutive points and flag those that reverse at the next point."""
    inputs = Inputs(spark, data_dir)
    points = read_points(inputs).map(
        with_settings, inputs.read("series_settings"), "sen_level"
    )
    return points.apply(sensitivity.jumps, "sen_level")


def cycle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' cycle, whether the latest point shifts it, and the cycle-over-cycle change."""
    inputs = Inputs(spark, data_dir)
    return screen_all(read_points(inputs), inputs.read("metric_points")).drop("route")


def series_triage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route each series, write alerts for missing cycles and trend anomalies, and publish the forecasting input."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    with temporary_checkpoints():
        points = read_points(inputs).cached()
        checks = publish_table(
            screen_all(points, inputs.read("metric_points")), f"{folder}/checks"
        )
        publish_table(
            checks.where("route IN ('no_cycle', 'trend_anomaly')"), f"{folder}/alerts"
        )
        forecast_series = checks.where("route = 'forecast'").select("series_id")
        publish_table(
            points.attach(forecast_series, "left_semi").rows,
            f"{folder}/forecast_points",
        )
    return checks.selectExpr("series_id", "ds", "route")


def sensitivity_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the sensitivity rule on each series' history to show how often it would have fired."""
    return read_points(Inputs(spark, data_dir)).apply(sensitivity.judge_all).drop("pos")


def triage_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest screening on each series' history and return the intervals of consecutive points with the same route."""
    return read_points(Inputs(spark, data_dir)).apply(screening.replay_routes)
