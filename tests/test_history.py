"""Test incremental refresh of the stored metric history."""

import os
from contextlib import contextmanager
from datetime import datetime
from math import nan, pi, sin
from pathlib import Path
from random import Random

import pytest

from shelfpulse.cli import main
from shelfpulse.operators.series.points import last_loaded
from shelfpulse.plans import monitor, series
from shelfpulse.plans.history import MetricHistory, history_revisions, refresh_history
from shelfpulse.plans.history_sql import HISTORY_LOG, HISTORY_REVISIONS
from shelfpulse.sources import files
from shelfpulse.sources.inputs import Inputs
from shelfpulse.sources.upsert_table import UpsertTable, keep_latest_by
from tests import tables
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import DAY, HOUR, LOADED_AT, START, make_point, points


def _write_loads(path: Path, records):
    path.parent.mkdir(parents=True, exist_ok=True)
    tables.write_file(path, "metric_points", records)
    return path


def _refresh(spark, base_dir, **options):
    log_df = refresh_history(
        spark,
        str(base_dir / "metric_points.parquet"),
        str(base_dir / "state"),
        **options,
    )
    return sorted(collect_rows(log_df.drop("ds")))


@contextmanager
def _interrupt_at(monkeypatch, step):
    original_touch = files.touch

    def touch_or_interrupt(session, marker_path):
        if f"/state/{step}/" in marker_path:
            raise InterruptedError
        original_touch(session, marker_path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", touch_or_interrupt)
        yield


def test_incremental_refresh_log_matches_sql_and_history_matches_full_load(
    spark, tmp_path
):
    rng = Random(3)
    source = tmp_path / "metric_points.parquet"
    records = tables.make_edge_case_metric_tables()["metric_points"]
    for row in rng.choices(records[:100], k=400):
        records.append(
            row
            | {
                "y": rng.choice([row["y"], 1.0, 2.0, nan]),
                "loaded_at": rng.choice([START, LOADED_AT]),
            }
        )
    rng.shuffle(records)
    for run in 1, 2, 3:
        _write_loads(source / f"{run}.parquet", records[run - 1 :: 3])
        main(["refresh", "--source", str(source), "--state", str(tmp_path / "state")])
    assert {row[2:6] for row in _refresh(spark, tmp_path)} == {(0, 0, 0, 0)}

    history = MetricHistory.open(spark, str(tmp_path / "state"))
    deliveries_sql = f"SELECT *, parse_filename(filename, true)::INT AS run, NULL AS gone FROM read_parquet('{source}/*')"
    statement = f"WITH deliveries AS ({deliveries_sql}), runs(run) AS (FROM range(1, 5)) FROM ({HISTORY_LOG})"
    assert any(
        row[4]
        for row in assert_matches_sql(history.log.read(), statement, str(tmp_path))
    )
    full_load_df = last_loaded(Inputs(spark, str(tmp_path)).read("metric_points"))
    assert_same_rows(collect_rows(history.read()), collect_rows(full_load_df))


def test_reads_only_new_files_regardless_of_name_mtime_or_directory(spark, tmp_path):
    source = tmp_path / "metric_points.parquet"
    first_file = _write_loads(source / "zone=b" / "z.parquet", points(1, [1.0, 2.0]))
    assert _refresh(spark, tmp_path) == [(1, 1, 2, 2, 0, 0, 2, 2.0)]

    tables.corrupt_preserving_metadata(first_file)
    late_records = [
        make_point(1, START, 9.0, LOADED_AT - DAY),
        make_point(1, START + DAY, 3.0),
        make_point(2, START, None),
    ]
    os.utime(
        _write_loads(source / "zone=a" / "a [late] 100%, {old}.parquet", late_records),
        (0, 0),
    )
    assert _refresh(spark, tmp_path) == [
        (2, 1, 2, 0, 1, 0, 2, 3.0),
        (2, 2, 1, 0, 0, 0, 0, None),
    ]
    history = MetricHistory.open(spark, str(tmp_path / "state"))
    assert collect_rows(history.points.applied(1).select("y")) == [(3.0,)]
    assert sorted(collect_rows(history.manifest.table.read().select("run"))) == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(
    "step", ["history_files", "history_counts", "history", "history_log"]
)
def test_rows_are_counted_exactly_once_after_interruption(
    spark, tmp_path, monkeypatch, step
):
    source = tmp_path / "metric_points.parquet"
    _write_loads(source / "1.parquet", points(1, [1.0, 2.0]))
    with _interrupt_at(monkeypatch, step):
        _refresh(spark, tmp_path)
    _write_loads(source / "2.parquet", points(1, [1.0, 5.0, 6.0]))
    one_run_log = [(1, 1, 5, 3, 0, 0, 3, 6.0)]
    two_run_log = [(1, 1, 2, 2, 0, 0, 2, 2.0), (2, 1, 3, 1, 1, 0, 3, 6.0)]
    assert _refresh(spark, tmp_path) == (
        one_run_log if step == "history_files" else two_run_log
    )


def test_merge_and_monitor_pick_up_new_points_corrections_and_new_series(
    spark, make_tables, tmp_path
):
    hourly_values = tables.add_noise(
        [1000 + 200 * sin(2 * pi * hour / 24) for hour in range(200)], 5
    )
    records = points(1, hourly_values, step=HOUR)
    data_dir = make_tables(
        metric_points=records,
        model_store=[
            tables.make_model(
                1, START + 190 * HOUR, seasonal_terms=[(1.0, 1, 0.2, 0.0)]
            )
        ],
        model_conf=[tables.conf(1, "load")],
    )
    merge_state_dir = str(tmp_path / "merged")
    monitor_state_dir = str(tmp_path / "watched")
    series.series_feed_merge(spark, data_dir, merge_state_dir)
    assert collect_rows(
        monitor.hourly_monitor(spark, data_dir, monitor_state_dir).select("status")
    ) == [("normal",)]

    records += [
        make_point(1, START + 200 * HOUR, 9e3),
        make_point(1, START, 990.0, LOADED_AT + DAY),
        make_point(2, START, 1.0),
    ]
    _write_loads(Path(data_dir, "metric_points.parquet"), records)
    for job, state_dir in (series.series_feed_merge, merge_state_dir), (
        monitor.hourly_monitor,
        monitor_state_dir,
    ):
        rerun_df = job(spark, data_dir, state_dir)
        assert_same_rows(collect_rows(rerun_df), collect_rows(job(spark, data_dir)))
    assert sorted(collect_rows(rerun_df.select("y", "status"))) == [
        (1.0, "not_hourly"),
        (9e3, "outlier"),
    ]
    series.series_feed_merge(spark, data_dir, merge_state_dir)
    assert MetricHistory.open(spark, merge_state_dir).runs() == 2


def test_rewritten_withdrawn_and_restored_files_match_sql_and_full_load(
    spark, tmp_path
):
    rng = Random(5)
    source = tmp_path / "metric_points.parquet"
    values = [1.0, 2.0, 3.0, nan, None]
    # One of these timestamps falls in the session time zone's DST gap.
    timestamps = [datetime(2024, 3, 10, 2) + hour * HOUR for hour in range(25)]
    # File versions as (name, run that first sees the version, run that detects its removal).
    versions = [
        ("a", 1, 2),
        ("a", 2, 9),
        ("b [100%]", 1, 3),
        ("b [100%]", 4, 9),
        ("c", 1, 4),
        ("d", 2, 3),
        ("d", 3, 9),
    ]
    for run in 1, 2, 3, 4:
        for name, added_run, removed_run in versions:
            if run == removed_run:
                (source / f"{name}.parquet").unlink()
            if run == added_run:
                choices = range(4), timestamps, values, [START, LOADED_AT]
                records = [make_point(*map(rng.choice, choices)) for _ in range(90)]
                _write_loads(source / f"{name}.parquet", records)
                _write_loads(
                    tmp_path
                    / "sent"
                    / f"run={run}"
                    / f"gone={removed_run}"
                    / f"{name[0]}.parquet",
                    records,
                )
        main(
            [
                "refresh",
                "--source",
                str(source),
                "--state",
                str(tmp_path / "state"),
                "--withdraw-missing",
            ]
        )

    history = MetricHistory.open(spark, str(tmp_path / "state"))
    deliveries_sql = (
        f"FROM read_parquet('{tmp_path}/sent/*/*/*', hive_partitioning = true)"
    )
    statement = f"WITH deliveries AS ({deliveries_sql}), runs(run) AS (FROM range(1, 5)) FROM ({HISTORY_LOG})"
    log = assert_matches_sql(history.log.read(), statement, str(tmp_path / "sent"))
    assert {row[0] for row in log if row[5]} == {2, 3, 4}
    statement = statement.replace(HISTORY_LOG, HISTORY_REVISIONS)
    revisions = assert_matches_sql(
        history_revisions(spark, str(tmp_path / "state")),
        statement,
        str(tmp_path / "sent"),
    )
    assert len(revisions) == sum(row[4] + row[5] for row in log)
    full_load_df = last_loaded(Inputs(spark, str(tmp_path)).read("metric_points"))
    assert_same_rows(collect_rows(history.read()), collect_rows(full_load_df))


def test_retains_archived_points_and_restores_superseded_feed_value(spark, tmp_path):
    source = tmp_path / "metric_points.parquet"
    history = MetricHistory.open(spark, str(tmp_path / "state"))
    archived_file = _write_loads(
        source / "old.parquet", [make_point(1, START + DAY, 5.0)]
    )
    _write_loads(
        source / "new.parquet",
        [make_point(1, START, 1.0), make_point(1, START + 2 * DAY, 2.0)],
    )
    _refresh(spark, tmp_path)
    history.merge(
        spark.read.parquet(
            str(
                _write_loads(
                    tmp_path / "fed", [make_point(1, START, 7.0, LOADED_AT - DAY)]
                )
            )
        )
    )
    assert sorted(collect_rows(history.read().select("y"))) == [(1.0,), (2.0,), (5.0,)]

    archived_file.unlink()
    _write_loads(source / "new.parquet", [])
    assert _refresh(spark, tmp_path) == [(2, 1, 0, 0, 1, 1, 2, 5.0)]
    assert sorted(collect_rows(history.read().select("ds", "y"))) == [
        (START, 7.0),
        (START + DAY, 5.0),
    ]


def test_append_only_change_writes_new_points_without_reading_other_files(
    spark, tmp_path
):
    source = tmp_path / "metric_points.parquet"
    other_file = _write_loads(source / "other.parquet", points(1, [0.0]))
    _write_loads(source / "growing.parquet", points(1, [1.0, 2.0]))
    _refresh(spark, tmp_path)
    tables.corrupt_preserving_metadata(other_file)
    _write_loads(source / "growing.parquet", points(1, [1.0, 2.0, 3.0]))
    assert _refresh(spark, tmp_path) == [(2, 1, 3, 1, 0, 0, 3, 3.0)]
    assert collect_rows(
        MetricHistory.open(spark, str(tmp_path / "state")).points.applied(1).select("y")
    ) == [(3.0,)]


@pytest.mark.parametrize("step", ["history", "history_log"])
def test_default_refresh_completes_interrupted_withdrawal(
    spark, tmp_path, monkeypatch, step
):
    source = tmp_path / "metric_points.parquet"
    _write_loads(source / "good.parquet", points(1, [1.0]))
    bad_file = _write_loads(source / "bad.parquet", points(1, [8.0, 9.0]))
    _refresh(spark, tmp_path)
    bad_file.unlink()
    with _interrupt_at(monkeypatch, step):
        _refresh(spark, tmp_path, withdraw_missing=True)
    assert _refresh(spark, tmp_path) == [(2, 1, 0, 0, 1, 1, 1, 1.0)]


@pytest.mark.parametrize("step", ["history_revisions", "history_log"])
def test_correction_is_recorded_exactly_once_after_interruption(
    spark, tmp_path, monkeypatch, capsys, step
):
    source = tmp_path / "metric_points.parquet"
    state_dir = str(tmp_path / "state")
    _write_loads(source / "1.parquet", points(1, [1.0, 2.0]))
    _refresh(spark, tmp_path)
    assert history_revisions(spark, state_dir).isEmpty()
    _write_loads(source / "2.parquet", points(1, [1.0, 5.5, 6.0]))
    with _interrupt_at(monkeypatch, step):
        _refresh(spark, tmp_path)
    _refresh(spark, tmp_path)
    assert collect_rows(history_revisions(spark, state_dir)) == [
        (2, 1, START + DAY, 2.0, 5.5)
    ]
    for filter_args, expect_match in (
        (["--series", "1"], True),
        (["--series", "2"], False),
        (["--after-run", "2"], False),
    ):
        main(["revisions", "--state", state_dir, *filter_args])
        assert ("5.5" in capsys.readouterr().out) == expect_match


def test_deleted_key_stays_deleted_after_compaction_and_tombstone_is_purged(
    spark, tmp_path
):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "key INT, value INT",
        keep_latest_by("key"),
        fan_in=2,
        deleted="value IS NULL",
    )
    for key, value in (1, 1), (2, 2), (3, 3), (4, 4), (1, "NULL"), (5, 5):
        table.upsert(spark.sql(f"SELECT {key} AS key, int({value}) AS value"))
    assert sorted(collect_rows(table.read())) == [(2, 2), (3, 3), (4, 4), (5, 5)]
    table.expire()
    assert sorted(collect_rows(table.stored_rows())) == [(2, 2), (3, 3), (4, 4), (5, 5)]
