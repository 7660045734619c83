"""Tests for the side outputs that jobs write in addition to their returned result."""

from collections import Counter
from pathlib import Path

import pytest

from shelfpulse.plans import forecasts, models, search, series
from shelfpulse.sources import files
from tests import tables
from tests.compare import assert_same_rows, collect_rows


def _read_stored_rows(spark, table_dir, *columns, part=""):
    path = (
        f"{table_dir}/*"
        if Path(table_dir).name == "quarantine"
        else files.get_published_path(spark, str(table_dir))
    )
    return collect_rows(spark.read.parquet(f"{path}/{part}").selectExpr(*columns))


def test_filter_audit_writes_each_log_row_to_exactly_one_zone(spark, odd_dir, tmp_path):
    search.exposure_filter_audit(spark, odd_dir, str(tmp_path))
    valid = _read_stored_rows(
        spark,
        tmp_path / "impressions",
        "outcome",
        "query = lower(key_word)",
        part="zone=valid",
    )
    rejected = _read_stored_rows(
        spark, tmp_path / "impressions", "outcome", part="zone=quarantine"
    )
    assert set(valid) == {("valid", True)}
    assert len(set(rejected) - {("valid",)}) == len(set(rejected)) == 7
    assert len(valid) + len(rejected) == len(
        tables.make_edge_case_search_tables()["search_log"]
    )


def test_previous_output_survives_failed_and_successful_publishes(spark, tmp_path):
    table_dir = str(tmp_path)
    first_df = files.publish_table(spark.range(3), table_dir)
    with pytest.raises(Exception, match="lost"):
        files.publish_table(
            spark.range(4).selectExpr("IF(id < 3, id, raise_error('lost')) AS id"),
            table_dir,
        )
    assert len(_read_stored_rows(spark, table_dir, "id")) == 3
    files.publish_table(spark.range(5), table_dir)
    assert (first_df.count(), len(_read_stored_rows(spark, table_dir, "id"))) == (3, 5)


def test_feed_ingest_splits_rows_into_points_and_quarantine(spark, odd_dir, tmp_path):
    status_counts = Counter(
        collect_rows(
            series.series_feed_ingest(spark, odd_dir, str(tmp_path)).select("status")
        )
    )
    accepted_counts = {
        (False,): status_counts.pop(("ok",)),
        (True,): status_counts.pop(("missing_value",)),
    }
    assert (
        Counter(_read_stored_rows(spark, tmp_path / "points", "y IS NULL"))
        == accepted_counts
    )
    assert (
        Counter(_read_stored_rows(spark, tmp_path / "quarantine", "status"))
        == status_counts
    )
    assert ("1,5", "bad_value") in _read_stored_rows(
        spark, tmp_path / "quarantine", "y_text", "status"
    )


def test_incremental_feed_merge_is_idempotent_and_matches_full_merge(
    spark, odd_dir, make_tables, tmp_path
):
    rows_by_table = tables.make_edge_case_metric_tables()
    for batch in rows_by_table["metric_feed"][15:], rows_by_table["metric_feed"][:15]:
        series.series_feed_merge(
            spark, make_tables(**rows_by_table | {"metric_feed": batch}), str(tmp_path)
        )
    rerun_df = series.series_feed_merge(spark, odd_dir, str(tmp_path))
    assert set(collect_rows(rerun_df.select("outcome"))) == {("unchanged",)}
    assert_same_rows(
        collect_rows(rerun_df.drop("outcome")),
        collect_rows(series.series_feed_merge(spark, odd_dir).drop("outcome")),
    )


def test_triage_writes_alerts_and_forecast_points(spark, odd_dir, tmp_path):
    routes = collect_rows(
        series.series_triage(spark, odd_dir, str(tmp_path)).select("series_id", "route")
    )
    alerts = set(_read_stored_rows(spark, tmp_path / "alerts", "series_id", "route"))
    assert alerts == {row for row in routes if row[1] in ("no_cycle", "trend_anomaly")}
    assert {
        (tables.NO_CYCLE, "no_cycle"),
        (tables.TREND_BREAK, "trend_anomaly"),
    } <= alerts
    point_counts = Counter(
        _read_stored_rows(
            spark, tmp_path / "forecast_points", "series_id", "'forecast'"
        )
    )
    assert point_counts.keys() == {row for row in routes if row[1] == "forecast"}
    assert point_counts[tables.WEEKLY, "forecast"] == 400


def test_catch_up_forecast_writes_stale_series(spark, odd_dir, tmp_path):
    forecasts.catch_up_forecast(spark, odd_dir, str(tmp_path))
    assert _read_stored_rows(spark, tmp_path / "stale_series", "series_id") == [
        (tables.STALE,)
    ]


def test_second_lifecycle_run_does_not_retrain(spark, make_tables, tmp_path):
    rows = (
        tables.points(1, tables.add_noise(tables.make_weekly_series(40), 2))
        + tables.points(2, [1.0])
        + tables.points(3, [None])
    )
    data_dir = make_tables(metric_points=rows)
    first_df, second_df = (
        models.model_lifecycle(spark, data_dir, str(tmp_path)).drop("train_end")
        for _ in range(2)
    )
    offline_rows = [
        (2, "offline", "untrainable", "offline"),
        (3, "offline", "idle", "offline"),
    ]
    assert sorted(collect_rows(first_df)) == [
        (1, "offline", "trained", "started"),
        *offline_rows,
    ]
    assert sorted(collect_rows(second_df)) == [
        (1, "started", "loaded", "load"),
        *offline_rows,
    ]
