"""Streaming tables over the metric points. Each point keeps its latest load, regardless of processing order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.columns import aliased_exprs
from shelfpulse.operators.forecast.predict import with_forecast
from shelfpulse.operators.groups import group_by_size
from shelfpulse.operators.series import sensitivity
from shelfpulse.operators.series.points import SERIES_KEYS, last_loaded
from shelfpulse.plans.readers import read_calendar
from shelfpulse.session import checkpoint
from shelfpulse.sources import schemas
from shelfpulse.sources.inputs import Inputs
from shelfpulse.sources.upsert_table import UpsertTable, keep_latest_by
from shelfpulse.streaming.runner import StreamingTable, catch_up

_COLUMNS = ("series_id", "ds", "y", "loaded_at")


class LiveSensitivity(StreamingTable):
    """Sensitivity results per metric. A correction can change any step, so affected series are fully recomputed."""

    source = "metric_points"
    columns = _COLUMNS

    def __init__(self, inputs: Inputs, folder: str) -> None:
        schema = """series_id BIGINT, n BIGINT, ds TIMESTAMP_NTZ, y DOUBLE, diff_cycle DOUBLE, sen_threshold DOUBLE,
            sen_anomaly INT"""
        self.points = UpsertTable(
            inputs.spark, f"{folder}/points", schemas.METRIC_POINTS, last_loaded
        )
        self.verdicts = UpsertTable(
            inputs.spark, f"{folder}/verdicts", schema, keep_latest_by(*SERIES_KEYS)
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        affected_keys = (
            self.points.upsert(last_loaded(batch), batch_id)
            .select(*SERIES_KEYS)
            .distinct()
        )
        histories = self.points.read(
            lambda rows: rows.join(affected_keys, list(SERIES_KEYS), "left_semi")
        )
        results = group_by_size(checkpoint(histories), *SERIES_KEYS).apply(
            sensitivity.judge_newest
        )
        self.verdicts.upsert(
            results.select(*SERIES_KEYS, "n", *sensitivity.SENSITIVITY_COLUMNS),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.verdicts.read()


class LiveResiduals(StreamingTable):
    """Forecast residuals for points after the training window of their series' stored model."""

    source = "metric_points"
    columns = _COLUMNS

    def __init__(self, inputs: Inputs, folder: str) -> None:
        self.models = inputs.read("model_store")
        self.calendar = read_calendar(inputs)
        self.scored = UpsertTable(
            inputs.spark,
            f"{folder}/scored",
            f"{schemas.METRIC_POINTS}, yhat DOUBLE",
            _get_latest_records,
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        points = group_by_size(batch, *SERIES_KEYS).map(
            lambda rows, _: last_loaded(rows)
        )
        scored_df = points.apply(with_forecast, self.models, self.calendar)
        self.scored.upsert(
            scored_df.where("ds > train_end").select(*_COLUMNS, "yhat"), batch_id
        )

    def read(self) -> DataFrame:
        return self.scored.read().selectExpr(
            *SERIES_KEYS, "ds", "y", "yhat", "y - yhat AS residual"
        )


def _get_latest_records(scored_df: DataFrame) -> DataFrame:
    latest_df = scored_df.groupBy(*SERIES_KEYS, "ds").agg(
        *aliased_exprs(winner="max(struct(loaded_at, y, yhat))")
    )
    return latest_df.selectExpr(*SERIES_KEYS, "ds", "winner.*")


def stream_sensitivity_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each metric's sensitivity alert as new points, late data and corrections arrive."""
    return catch_up(spark, LiveSensitivity, data_dir, out_dir)


def stream_forecast_residuals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score incoming points against the stored models and maintain a table of their residuals."""
    return catch_up(spark, LiveResiduals, data_dir, out_dir)
