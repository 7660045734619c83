"""Test the monitoring pipeline end to end."""

from datetime import datetime
from math import pi, sin

import numpy as np
import pytest

from shelfpulse.cli import main
from shelfpulse.operators.forecast import lifecycle
from shelfpulse.plans import models, monitor, monitor_sql, monitor_studies, traffic
from shelfpulse.sources.inputs import Inputs
from tests import tables
from tests.compare import assert_same_rows, to_pandas, collect_rows, run_sql
from tests.tables import DAY, HOUR, START


def _read_state(spark, state_dir, *columns):
    rows = collect_rows(
        models.open_state_table(spark, str(state_dir))
        .read()
        .select("series_id", *columns)
    )
    return {series_id: tuple(values) for series_id, *values in rows}


def test_assigns_expected_statuses_and_recovers_from_failed_run(
    spark, odd_dir, tmp_path
):
    state_dir = tmp_path / "state"
    blocking_file = tmp_path / "a file in the way of the verdicts"
    blocking_file.touch()
    with pytest.raises(Exception, match="verdicts"):
        monitor.anomaly_monitor(spark, odd_dir, str(state_dir), str(blocking_file))
    state_before = _read_state(spark, state_dir, "model_tag", "train_end")
    assert state_before[tables.NEW] == ("load", None)

    main(
        [
            "monitor",
            "--data",
            odd_dir,
            "--state",
            str(state_dir),
            "--out",
            str(tmp_path),
        ]
    )
    verdicts_df = monitor.Monitor.open(
        Inputs(spark, odd_dir), str(state_dir), str(tmp_path)
    ).verdicts.read()
    expected = {
        tables.NO_VALUES: "insufficient_data",
        tables.FLAT: "insufficient_data",
        tables.SHORT: "insufficient_data",
        tables.NO_CYCLE: "no_cycle",
        tables.TREND_BREAK: "trend_anomaly",
        tables.NEW: "trained",
        tables.STALE: "stale_data",
        tables.SPIKE: "outlier",
        tables.WEEKLY: "normal",
    }
    assert (
        expected.items()
        <= dict(collect_rows(verdicts_df.select("series_id", "status"))).items()
    )

    state_after = _read_state(spark, state_dir, "model_tag", "train_end")
    assert state_after[tables.NEW] == ("started", START + 79 * DAY)
    assert state_after[tables.SPIKE] == ("load", state_before[tables.SPIKE][1])
    assert all(
        state_after[series_id] == state_before[series_id]
        for series_id in (tables.ZEROS, tables.UNKNOWN)
    )


def test_cold_start_trains_once_then_detects_spike(spark, make_tables, tmp_path):
    history = tables.add_noise(tables.make_weekly_series(199), 5)
    expected = tables.make_weekly_series(200)[-1]
    records = (
        tables.points(1, [*history, expected])
        + tables.points(2, [*history, 5000.0])
        + tables.points(3, [1.0])
    )
    result_df = monitor.monitor_cold_start(
        spark, make_tables(metric_points=records), str(tmp_path)
    )
    normal_row, spike_row, single_point_row = sorted(
        collect_rows(result_df.drop("ds", "y"))
    )
    assert normal_row == (1, "trained", "judged", pytest.approx(expected, rel=0.01), 0)
    assert spike_row == (2, "trained", "judged", pytest.approx(normal_row[3]), 1)
    assert single_point_row == (3, "insufficient_data", "insufficient_data", None, None)
    assert set(_read_state(spark, tmp_path, "model_tag", "train_end").values()) == {
        ("load", START + 198 * DAY)
    }


def test_cold_start_forecasts_sample_data_accurately(spark, sample_dir):
    evaluated = to_pandas(
        monitor.monitor_cold_start(spark, sample_dir).where(
            "second_status = 'judged' AND y != 0"
        )
    )
    assert len(evaluated) >= 20
    assert (evaluated.yhat / evaluated.y - 1).abs().median() < 0.1
    assert evaluated.outlier_pred.mean() < 0.5


def test_series_settings_determine_verdict_and_evaluated_models_are_refitted(
    spark, make_tables, tmp_path
):
    values = [*tables.add_noise(tables.make_weekly_series(99), 5), 1500.0]
    data_dir = make_tables(
        metric_points=[
            point
            for series_id in (1, 2, 3)
            for point in tables.points(series_id, values)
        ],
        series_settings=[
            {"series_id": 2, "eps": 1e9, "cycle_day": 7},
            {"series_id": 3, "predict_freq_num": 10},
        ],
        model_store=[
            tables.make_model(series_id, START + 90 * DAY) for series_id in (1, 2, 3)
        ],
        model_conf=[
            tables.conf(1, "started"),
            tables.conf(2, "started", seasonality_mode=""),
            tables.conf(3, "load"),
        ],
    )
    verdicts_df = monitor.configured_monitor(spark, data_dir, str(tmp_path)).select(
        "series_id", "status", "diff_cycle"
    )
    week_on_week = values[-1] - values[-8]
    assert sorted(collect_rows(verdicts_df)) == [
        (1, "outlier", None),
        (2, "normal", week_on_week),
        (3, "stale_data", None),
    ]
    assert _read_state(spark, tmp_path, "model_tag", "train_end") == {
        1: ("online", START + 99 * DAY),
        2: ("load", START + 90 * DAY),
        3: ("load", START + 90 * DAY),
    }


@pytest.mark.parametrize(
    "option",
    [
        {"cycle_day": 0},
        {"sen_level": 0},
        {"sen_level": 100},
        {"smooth_n": 0},
        {"power": 0.5},
        {"step": "W"},
    ],
)
def test_rejects_out_of_range_monitor_options(option):
    with pytest.raises(ValueError):
        monitor.MonitorOptions(**option)


def test_preview_matches_run_with_same_options(spark, odd_dir, tmp_path):
    preview_df = monitor_studies.monitor_option_preview(spark, odd_dir)
    assert set(
        collect_rows(preview_df.groupBy("series_id").count().drop("series_id"))
    ) == {(16,)}
    default_df = preview_df.where(
        "(cycle_day, sen_level, smooth_n, power) = (365, 90, 5, 2)"
    )
    custom_df = preview_df.where(
        "(cycle_day, sen_level, smooth_n, power) = (7, 99, 1, 1)"
    )
    default_statuses = dict(collect_rows(default_df.select("series_id", "status")))
    assert all(
        row.changed == (row.status != default_statuses[row.series_id])
        for row in preview_df.collect()
    )
    assert not custom_df.where("changed").isEmpty()

    base_args = [
        "--data",
        odd_dir,
        "--state",
        str(tmp_path),
        "--out",
        str(tmp_path),
        "--import-models",
    ]
    main(
        [
            "monitor",
            *base_args,
            "--cycle-day",
            "7",
            "--sen-level",
            "99",
            "--smooth-n",
            "1",
            "--power",
            "1",
        ]
    )
    verdicts_df = monitor.Monitor.open(
        Inputs(spark, odd_dir), str(tmp_path), str(tmp_path)
    ).verdicts.read()
    status_expr = "replace(status, 'trained', 'no_model')"
    columns = (
        "series_id",
        "cycle",
        "diff_cycle",
        "sen_threshold",
        status_expr,
        "yhat",
        "eps",
    )
    assert_same_rows(
        collect_rows(custom_df.selectExpr(*columns)),
        collect_rows(verdicts_df.selectExpr(*columns)),
    )
    assert default_statuses == dict(
        run_sql(
            f"SELECT series_id, {status_expr} FROM ({monitor_sql.ANOMALY_MONITOR})",
            odd_dir,
        )[1]
    )


def test_each_monitor_option_takes_effect(spark, make_tables):
    values = np.array(
        tables.add_noise(
            [
                900 + 50 * sin(2 * pi * i / 5) + 10 * sin(2 * pi * i / 20)
                for i in range(100)
            ],
            1,
        )
    )
    data_dir = make_tables(
        metric_points=tables.points(1, values),
        model_store=[tables.make_model(1, START + 90 * DAY)],
        model_conf=[tables.conf(1, "load")],
    )
    options = monitor.MonitorOptions(
        owner_settings=True, cycle_day=3, sen_level=40, smooth_n=1, power=1
    )
    inputs = Inputs(spark, data_dir)
    job = monitor.Monitor.open(
        inputs, f"{data_dir}/state", f"{data_dir}/out", options, seeded=True
    )
    verdict = job.run(monitor.read_points(inputs), inputs.read("metric_points")).first()
    # The default five-point smoothing window would cancel out the five-day cycle.
    assert (verdict.cycle, verdict.diff_cycle) == (6, values[-1] - values[-4])
    assert verdict.sen_threshold == pytest.approx(
        np.percentile(np.abs(np.diff(values)), 40)
    )
    assert verdict.eps == pytest.approx(abs(np.percentile(values - 1000, 95)))


def test_backfill_verdicts_match_point_in_time_runs(spark, make_tables, tmp_path):
    values = tables.add_noise(tables.make_weekly_series(94), 5)
    values[91] = values[92] = 1300.0
    records = [
        point | {"loaded_at": point["ds"] + DAY + HOUR}
        for point in tables.points(1, values)
    ]
    records.append(tables.make_point(1, START + 91 * DAY, 1000.0, START + 96 * DAY))
    records += [
        tables.make_point(series_id, START + 91 * DAY, None, START + 92 * DAY)
        for series_id in (2, 3)
    ]
    state_tables = {
        "model_store": [
            tables.make_model(series_id, START + 89 * DAY) for series_id in (1, 2, 3)
        ],
        "model_conf": [
            tables.conf(1, "load"),
            tables.conf(2, "online"),
            tables.conf(3, "offline"),
        ],
    }
    data_dir = make_tables(metric_points=records, **state_tables)
    first_run, rerun = (
        sorted(
            collect_rows(
                monitor_studies.monitor_backfill(spark, data_dir, str(tmp_path))
            )
        )
        for _ in range(2)
    )
    assert first_run == rerun
    assert [(series_id, n, change) for series_id, _, n, *_, change in first_run] == [
        *zip(
            [1] * 5,
            (91, 92, 93, 94, 94),
            ("none", "opened", "ongoing", "closed", "none"),
        ),
        (2, 0, "none"),
    ]
    for series_id, run_dt, _, *verdict, _ in first_run:
        snapshot_dir = make_tables(
            metric_points=[
                row for row in records if str(row["loaded_at"].date()) <= run_dt
            ],
            **state_tables,
        )
        statement = f"SELECT ds, y, status, judged_ds, yhat, outlier_pred FROM ({monitor_sql.ANOMALY_MONITOR})"
        assert_same_rows(
            [verdict],
            run_sql(f"{statement} WHERE series_id = {series_id}", snapshot_dir)[1],
        )


def test_hourly_monitor_evaluates_latest_ingested_hour(spark, make_tables, tmp_path):
    hourly_values = tables.add_noise(
        [1000 + 200 * sin(2 * pi * hour / 24) for hour in range(200)], 5
    )
    records = [
        point
        for series_id in (1, 2, 3, 4)
        for point in tables.points(series_id, hourly_values, step=HOUR)
    ]
    spike = {
        "line_id": 1,
        "series_id": 2,
        "ds_text": str(START + 200 * HOUR),
        "y_text": "9e3",
        "loaded_at": START,
    }
    trained_until = {
        1: START + 190 * HOUR,
        2: START + 190 * HOUR,
        3: START + 198.5 * HOUR,
        5: START + DAY,
    }
    data_dir = make_tables(
        metric_points=records
        + tables.points(5, hourly_values)
        + tables.points(6, [1.0])
        + tables.points(7, [None]),
        metric_feed=[spike],
        model_store=[
            tables.make_model(
                *model_args, freq="M", seasonal_terms=[(1.0, 1, 0.2, 0.0)]
            )
            for model_args in trained_until.items()
        ],
        model_conf=[tables.conf(series_id, "started") for series_id in trained_until],
    )
    verdicts_df = monitor.hourly_monitor(spark, data_dir, str(tmp_path))
    assert sorted(
        collect_rows(verdicts_df.select("series_id", "status", "judged_ds", "n_pairs"))
    ) == [
        (1, "normal", START + 199 * HOUR, 200),
        (2, "outlier", START + 200 * HOUR, 201),
        (3, "stale_data", None, None),
        (4, "trained", None, None),
        (5, "not_hourly", None, None),
        (6, "not_hourly", None, None),
    ]
    expected_state = {series_id: ("load", "M") for series_id in (1, 2, 3)} | {
        4: ("started", "D"),
        5: ("started", "M"),
    }
    assert _read_state(spark, tmp_path, "model_tag", "freq") == expected_state


def test_traffic_monitor_attributes_spike_to_sku_and_reuses_models(
    spark, make_tables, tmp_path, monkeypatch
):
    impressions = []
    for hour in range(6 * 24):
        timestamp = datetime(2024, 1, 1) + hour * HOUR
        baseline_count = round(20 + 12 * sin(2 * pi * hour / 24) + hour * 7 % 11 - 5)
        for query in "calm", "stormed":
            spike_count = 60 if (query, hour) == ("stormed", 6 * 24 - 1) else 0
            skus = [f"sku{i % 4}" for i in range(baseline_count)] + [
                "novelty"
            ] * spike_count
            impressions += [
                tables.make_impression(
                    str(timestamp.date()), query, sku, request_time=timestamp
                )
                for sku in skus
            ]
    items = [
        tables.item(dt, "sku0", item_first_cate_name="drinks")
        for dt in {row["dt"] for row in impressions}
    ]
    items.append(tables.item("2024-01-06", "rare", item_first_cate_name="quiet"))
    impressions.append(
        tables.make_impression("2024-01-06", "seldom", "rare", request_time=None)
    )

    def run_monitor(rows):
        data_dir = make_tables(search_log=rows, item_dim=items)
        return to_pandas(traffic.search_traffic_monitor(spark, data_dir, str(tmp_path)))

    run_monitor([row for row in impressions if row["dt"] < "2024-01-06"])
    monkeypatch.delattr(lifecycle, "trained_state")
    report = run_monitor(impressions)
    assert report.fillna({"name": ""}).groupby(
        ["scope", "name", "status", "alert"]
    ).size().to_dict() == {
        ("category", "", "outlier", True): 3,
        ("category", "drinks", "normal", False): 1,
        ("category", "quiet", "insufficient_data", False): 1,
        ("query", "calm", "normal", False): 1,
        ("query", "stormed", "outlier", True): 3,
    }
    categories = report[report.scope == "category"].drop_duplicates("name")
    assert categories.day_expo.sum() == sum(
        row["dt"] == "2024-01-06" for row in impressions
    )
    top_cause = report[(report.place == 1) & (report.scope == "query")].iloc[0]
    assert (top_cause.sku, top_cause.sku_rank, top_cause.share_change) == (
        "novelty",
        5,
        pytest.approx(60 / top_cause.day_expo),
    )
    assert top_cause.expected_expo == pytest.approx(top_cause.day_expo - 60, rel=0.1)

    traffic_monitor = traffic.build_traffic_monitor(
        Inputs(spark, make_tables()), str(tmp_path)
    )
    assert (
        collect_rows(traffic_monitor.state.read().select("train_end"))
        == [(datetime(2024, 1, 5, 23),)] * 4
    )
    assert traffic_monitor.verdicts.read().count() == 5
