"""Monitoring pipeline: screen every metric, train or load its model, and run outlier detection on its latest point."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.columns import text_literal, with_columns
from shelfpulse.operators.forecast import lifecycle, predict
from shelfpulse.operators.groups import GroupedRows, Groups
from shelfpulse.operators.outliers import density
from shelfpulse.operators.outliers.features import (
    POWER,
    with_features,
    with_radius_override,
)
from shelfpulse.operators.series.points import (
    SERIES_KEYS,
    get_current_points,
    newest_and_pace,
    without_newest,
)
from shelfpulse.operators.series.screening import CYCLE_CHECK_COLUMNS
from shelfpulse.operators.series.settings import (
    CYCLE_DAY,
    SEN_LEVEL,
    SMOOTH_N,
    resolve_option,
    with_settings,
)
from shelfpulse.plans.history import MetricHistory
from shelfpulse.plans.models import open_state_table
from shelfpulse.plans.readers import read_calendar, read_points
from shelfpulse.plans.series import upsert_feed, screen_all
from shelfpulse.session import checkpoint, resolve_output_folder, temporary_checkpoints
from shelfpulse.sources import schemas
from shelfpulse.sources.files import publish_table
from shelfpulse.sources.inputs import Inputs
from shelfpulse.sources.upsert_table import UpsertTable, keep_latest_by

IS_ALERT = "status IN ('no_cycle', 'trend_anomaly', 'outlier')"
DETECTION_COLUMNS = ("judged_ds", "yhat", "outlier_pred", "n_pairs", "eps")

_STATUS_EXPR = """CASE
    WHEN route != 'forecast' THEN route
    WHEN stale IS NULL THEN {without_model}
    WHEN stale THEN 'stale_data'
    WHEN outlier_pred = 1 THEN 'outlier'
    WHEN outlier_pred = 0 THEN 'normal'
    ELSE 'insufficient_data' END"""


@dataclass(frozen=True)
class MonitorOptions:
    """Configuration for a monitoring run.

    `owner_settings` uses per-series settings, where present, for screening and outlier detection.
    `update_models` refits the models used for detection afterwards, keeping them current between runs.
    `legacy_scaling` selects the older error formula for small metrics.
    `cycle_day`, `sen_level` and `smooth_n` are the cycle length in days, the percentile threshold for a normal change
    and the smoothing window size for series without overrides. Forecast errors are raised to `power`.
    `step` overrides each model's `freq` with 'H' (hourly), 'D' (daily) or 'M' (month-end).
    """

    owner_settings: bool = False
    update_models: bool = False
    legacy_scaling: bool = False
    cycle_day: int = CYCLE_DAY
    sen_level: int = SEN_LEVEL
    smooth_n: int = SMOOTH_N
    power: int = POWER
    step: str | None = None

    def __post_init__(self) -> None:
        for name, value in (self.screening | {"power": self.power}).items():
            if not isinstance(value, int) or value < 1:
                raise ValueError(
                    f"{name} must be a whole number of at least 1, got {value!r}"
                )
        if self.sen_level > 99:
            raise ValueError(f"sen_level must be at most 99, got {self.sen_level}")
        if self.step not in (None, "H", "D", "M"):
            raise ValueError(f"step must be 'H', 'D' or 'M', got {self.step!r}")

    @property
    def screening(self) -> dict[str, int]:
        return {
            "cycle_day": self.cycle_day,
            "sen_level": self.sen_level,
            "smooth_n": self.smooth_n,
        }


DEFAULT_OPTIONS = MonitorOptions()


@dataclass(frozen=True)
class Monitor:
    """Anomaly monitor that stores each series' model in `state` and its latest result in `verdicts`."""

    settings: DataFrame
    calendar: DataFrame
    state: UpsertTable
    verdicts: UpsertTable
    options: MonitorOptions

    @classmethod
    def open(
        cls,
        inputs: Inputs,
        state_dir: str,
        out_dir: str,
        options: MonitorOptions = DEFAULT_OPTIONS,
        seeded: bool = False,
        key_type: str = schemas.METRIC_KEY_TYPE,
    ) -> Monitor:
        """Open a monitor. If `seeded` is set, a new state table is initialized with the tags and models in `inputs`.

        For non-metric series, `key_type` is the data type of `series_id`. These series have no per-series settings.
        """
        spark = inputs.spark
        schema = schemas.with_series_key_type(key_type, schemas.MONITOR_RESULTS)
        results = UpsertTable(
            spark, f"{out_dir}/verdicts", schema, keep_latest_by("series_id")
        )
        state = open_state_table(spark, state_dir, inputs if seeded else None, key_type)
        if key_type == schemas.METRIC_KEY_TYPE:
            settings = inputs.read("series_settings")
        else:
            settings = spark.read.schema(
                schemas.with_series_key_type(key_type, schemas.SERIES_SETTINGS)
            ).parquet()
        return cls(settings, read_calendar(inputs), state, results, options)

    def run(self, points: GroupedRows, all_series: DataFrame) -> DataFrame:
        """Run anomaly detection on `points` and return the stored results, one row per series in `all_series`.

        The points are shuffled once, and screening, training and detection all reuse that partitioning. The state
        is committed last and atomically, so an interrupted run is safe to retry.
        """
        with temporary_checkpoints():
            points, state = points.cached(), self.state.read()
            screened = checkpoint(self._screen(points, all_series, state))
            eligible = screened.where("route = 'forecast'")
            models = state.join(eligible.where("NOT stale"), "series_id", "left_semi")
            # Run detection concurrently: tuning a few new series is a chain of small jobs that underuses the cluster.
            with ThreadPoolExecutor(1) as pool:
                detection_future = pool.submit(
                    copy_context().run,
                    lambda: checkpoint(points.apply(self._judge, models)),
                )
                fitted_models = self._train(points, eligible, state)
            screened = screened.join(
                fitted_models.selectExpr("series_id", "'trained' AS training"),
                "series_id",
                "left",
            )
            statuses = with_status(
                screened,
                detection_future.result(),
                "coalesce(training, 'insufficient_data')",
            )
            results = self.verdicts.upsert(
                statuses.select(
                    "series_id", *CYCLE_CHECK_COLUMNS, "status", *DETECTION_COLUMNS
                )
            )
            if self.options.update_models:
                fitted_models = fitted_models.unionByName(self._refit(points, models))
            self.state.upsert(
                lifecycle.build_state_upserts(state, eligible, fitted_models)
            )
        return results

    def learn(self, points: GroupedRows, history: str) -> None:
        """Fit models on the points matching the `history` predicate, so a later run can evaluate the rest.

        Only series that pass screening are fitted. Series without a model are tuned, models whose `train_end`
        precedes the end of the history are refitted, and all other models are unchanged.
        """
        with temporary_checkpoints():
            points, state = points.cached(), self.state.read()
            eligible = checkpoint(
                self._screen(points, points.rows, state).where("route = 'forecast'")
            )
            training_points = points.where(history)
            history_ends = training_points.apply(
                lambda df, series: series.aggregate(df, history_end="max(ds)")
            )
            outdated_models = (
                state.join(eligible, "series_id", "left_semi")
                .join(history_ends, "series_id")
                .where("train_end < history_end")
            )
            self.state.upsert(
                self._train(training_points, eligible, state).unionByName(
                    self._refit(training_points, outdated_models)
                )
            )

    def _screen(
        self, points: GroupedRows, all_series: DataFrame, state: DataFrame
    ) -> DataFrame:
        defaults = self.options.screening
        models = self._stepped(state)
        if not self.options.owner_settings:
            return with_staleness(screen_all(points, all_series, **defaults), models)
        points_with_settings = points.map(
            with_settings, self.settings, *defaults, **defaults
        )
        screened = screen_all(
            points_with_settings, all_series, **{name: name for name in defaults}
        )
        screened = screened.join(
            self.settings.select("series_id", "predict_freq_num"), "series_id", "left"
        )
        return with_staleness(screened, models, resolve_option("predict_freq_num"))

    def _stepped(self, models: DataFrame) -> DataFrame:
        return (
            with_columns(models, freq=text_literal(self.options.step))
            if self.options.step
            else models
        )

    def _train(
        self, points: GroupedRows, eligible: DataFrame, state: DataFrame
    ) -> DataFrame:
        """Train the eligible series that have no model and return their state rows. Most runs skip tuning."""
        untrained_ids = eligible.where("stale IS NULL").select("series_id")
        if untrained_ids.isEmpty():
            return state.limit(0)
        training_points = points.attach(untrained_ids, "left_semi")
        return lifecycle.select_saveable_models(
            lifecycle.trained_state(training_points, self.settings, self.calendar)
        )

    def _refit(self, points: GroupedRows, models: DataFrame) -> DataFrame:
        return checkpoint(
            lifecycle.select_saveable_models(
                lifecycle.refit_models(points, models, self.calendar)
            )
        )

    def _judge(self, df: DataFrame, series: Groups, models: DataFrame) -> DataFrame:
        """Run outlier detection on each series' latest point that has a forecast."""
        if not self.options.owner_settings:
            return density.judge_newest(self._features(df, series, models), series)
        large_min_samples_ids = self.settings.where(
            f"{resolve_option('min_samples')} > {density.SMALL_MIN_SAMPLES_LIMIT}"
        ).select("series_id")

        def detect(small_min_samples: bool) -> DataFrame:
            selected_models = models.join(
                large_min_samples_ids,
                "series_id",
                "left_anti" if small_min_samples else "left_semi",
            )
            features = with_radius_override(
                self._features(df, series, selected_models), series, self.settings
            )
            return density.judge_newest(
                features, series, "min_samples", small_min_samples
            )

        return (
            detect(small_min_samples=True)
            if large_min_samples_ids.isEmpty()
            else detect(small_min_samples=True).unionByName(
                detect(small_min_samples=False)
            )
        )

    def _features(self, df: DataFrame, series: Groups, models: DataFrame) -> DataFrame:
        pairs = predict.forecast_pairs(df, series, self._stepped(models), self.calendar)
        return with_features(
            pairs,
            series,
            power=self.options.power,
            legacy_scaling=self.options.legacy_scaling,
        )


def with_staleness(
    screened: DataFrame, state: DataFrame, steps: int | str = 1
) -> DataFrame:
    """Add a `stale` flag for series whose data is stale relative to their model; null if no model is loadable."""
    loadable_models = state.where(lifecycle.IS_LOADABLE).selectExpr(
        "series_id", "freq", "train_end"
    )
    plan = predict.with_catch_up_plan(
        with_columns(screened, last_ds="ds").join(loadable_models, "series_id", "left"),
        steps,
    )
    return plan.selectExpr(
        *screened.columns,
        f"IF({lifecycle.HAS_MODEL}, status = 'stale_data', NULL) AS stale",
    )


def with_status(
    screened: DataFrame,
    detections: DataFrame,
    no_model_expr: str,
    join_keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add `DETECTION_COLUMNS` and `status` to the output of `with_staleness`.

    `no_model_expr` is a SQL expression for the status of series that pass screening but have no loadable model.
    """
    results = detections.withColumnRenamed("ds", "judged_ds").select(
        *join_keys, *DETECTION_COLUMNS
    )
    return with_columns(
        screened.join(results, list(join_keys), "left"),
        status=_STATUS_EXPR.format(without_model=no_model_expr),
    )


def anomaly_monitor(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    out_dir: str | None = None,
    options: MonitorOptions = DEFAULT_OPTIONS,
    seeded: bool = True,
) -> DataFrame:
    """Run the scheduled monitoring job: assign every metric a `status` and update the model state in `state_dir`.

    In order of precedence, the statuses are 'insufficient_data', 'no_cycle', 'trend_anomaly', 'trained'
    (a model was just fitted, so there is no detection result yet), 'stale_data', and 'outlier' or 'normal'.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_folder(spark, out_dir)
    monitor = Monitor.open(inputs, state_dir or output_dir, output_dir, options, seeded)
    with temporary_checkpoints():
        return monitor.run(
            read_points(inputs, marks=True), inputs.read("metric_points")
        ).drop("n_pairs", "eps")


def configured_monitor(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the monitor with per-series owner settings, then refit the models used for detection."""
    return anomaly_monitor(
        spark,
        data_dir,
        state_dir,
        out_dir,
        MonitorOptions(owner_settings=True, update_models=True),
    )


def hourly_monitor(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest new loads and the latest feed delivery, then run detection on each hourly metric's latest hour.

    Other metrics get the status 'not_hourly', and their models are unchanged.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_folder(spark, out_dir)
    state_dir = state_dir or output_dir
    monitor = Monitor.open(
        inputs, state_dir, output_dir, MonitorOptions(step="H"), seeded=True
    )
    history, _ = upsert_feed(inputs, MetricHistory.open(spark, state_dir), state_dir)
    with temporary_checkpoints():
        points = get_current_points(
            checkpoint(history), marks=inputs.read("known_anomalies")
        ).cached()
        latest_points = publish_table(
            points.apply(newest_and_pace), f"{output_dir}/newest_points"
        )
        hourly_ids = latest_points.where("is_hourly").select("series_id")
        results = monitor.run(
            points.attach(hourly_ids, "left_semi"), hourly_ids
        ).select("series_id", "status", *DETECTION_COLUMNS)
    return (
        latest_points.drop("is_hourly")
        .join(results, "series_id", "left")
        .fillna({"status": "not_hourly"})
    )


def monitor_cold_start(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Start the monitor from empty state: train with each series' latest point held out, then evaluate that point."""
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_folder(spark, out_dir)
    monitor = Monitor.open(inputs, output_dir, output_dir)
    all_series = inputs.read("metric_points")
    outcome_expr = "IF(outlier_pred IS NULL, status, 'judged')"
    with temporary_checkpoints():
        points = read_points(inputs, marks=True).cached()
        first_run = monitor.run(points.map(without_newest), all_series).selectExpr(
            "series_id", f"{outcome_expr} AS first_status"
        )
        second_run = monitor.run(points, all_series).where("ds IS NOT NULL")
    return second_run.join(first_run, "series_id").selectExpr(
        "series_id",
        "ds",
        "y",
        "first_status",
        f"{outcome_expr} AS second_status",
        "yhat",
        "outlier_pred",
    )
