"""Test incremental refresh of the rank and share reports as search log files change."""

from random import Random

import pytest

from shelfpulse.cli import main
from shelfpulse.operators.search.ranking import RankRules
from shelfpulse.plans import report_refresh
from shelfpulse.plans.report_refresh import ReportRefresh
from shelfpulse.plans.report_refresh_sql import REFRESH_LOG
from shelfpulse.plans.reports import SearchReports
from shelfpulse.plans.reports_sql import REPORT_ROWS
from tests import tables
from tests.compare import assert_matches_sql, collect_rows
from tests.tables import LOG_DAYS, make_impression

FIRST, SECOND, THIRD = LOG_DAYS[:3]


def _write_log(path, log):
    path.parent.mkdir(parents=True, exist_ok=True)
    tables.write_file(path, "search_log", log)
    return path


def _make_impressions(day, **sku_counts):
    return [
        make_impression(day, "tea", sku)
        for sku, count in sku_counts.items()
        for _ in range(count)
    ]


@pytest.fixture
def refresh(spark, make_tables, tmp_path):
    return ReportRefresh.open(
        spark, make_tables(), str(tmp_path / "out"), RankRules(min_query_expo=0)
    )


def test_refresh_matches_full_recompute_after_late_rewritten_and_deleted_files(
    spark, odd_dir, tmp_path
):
    log = tables.make_edge_case_search_tables()["search_log"]
    source = tmp_path / "log"
    out_dir = str(tmp_path / "out")
    Random(2).shuffle(log)
    incorrect_rows = [row | {"sku": "wrong"} for row in log if row["dt"] == SECOND]
    # One entry per file version: (name, rows, run in which it is added, run in which it is removed).
    file_versions = [
        ("bulk", log[0::3], 1, 9),
        ("mended", incorrect_rows, 1, 2),
        ("stray", _make_impressions("2024-03-20", a=5), 1, 2),
        ("mended", log[1::3], 2, 9),
        ("late", log[2::3], 2, 9),
    ]
    deliveries_sql = (
        f"FROM read_parquet('{tmp_path}/sent/*/*/*', hive_partitioning = true)"
    )
    refresh = ReportRefresh.open(spark, odd_dir, out_dir)
    for run in 1, 2:
        for name, rows, added_run, removed_run in file_versions:
            if run == removed_run:
                (source / name).unlink()
            if run == added_run:
                _write_log(source / name, rows)
                _write_log(
                    tmp_path / "sent" / f"run={run}" / f"gone={removed_run}" / name,
                    rows,
                )
        main(
            [
                "republish",
                "--data",
                odd_dir,
                "--out",
                out_dir,
                "--source",
                str(source),
                "--withdraw-missing",
            ]
        )
        expected_sql = f"WITH deliveries AS ({deliveries_sql}), this_run AS (SELECT {run} AS r) FROM ({REFRESH_LOG})"
        log_entries = assert_matches_sql(
            refresh.log.applied(run - 1), expected_sql, odd_dir
        )
    assert sorted(row[1] for row in log_entries if row[2]) == [SECOND, "2024-03-20"]
    assert_matches_sql(
        refresh.reports.ranks.read(), f"WITH {REPORT_ROWS} FROM rank_report", odd_dir
    )
    assert_matches_sql(
        refresh.reports.shares.read(), f"WITH {REPORT_ROWS} FROM share_report", odd_dir
    )


def test_refresh_reads_only_late_file_and_updates_next_day_rank_change(
    refresh, tmp_path
):
    source = tmp_path / "log"
    bulk_path = _write_log(
        source / "bulk",
        [row for day in (FIRST, SECOND) for row in _make_impressions(day, a=3, b=2)],
    )
    archived_path = _write_log(source / "archived", _make_impressions(FIRST, c=1))
    refresh.run(str(source))
    tables.corrupt_preserving_metadata(bulk_path)
    archived_path.unlink()

    _write_log(
        source / "late",
        _make_impressions(FIRST, b=2)
        + [make_impression(FIRST, "TEA", "c", list_index=4)],
    )
    assert collect_rows(refresh.run(str(source))) == [(2, FIRST, False, 3, 9, 3, 3, 3)]
    shares_df = refresh.reports.shares.read(FIRST).select(
        "sku", "expo_cnt", "sku_avg_index", "query_rank"
    )
    assert collect_rows(shares_df) == [
        ("b", 4, 1.0, 1),
        ("a", 3, 1.0, 2),
        ("c", 2, 2.5, 3),
    ]
    assert collect_rows(
        refresh.reports.ranks.read(SECOND).select("sku", "rank_change")
    ) == [("a", 1), ("b", -1)]
    assert refresh.run(str(source)).isEmpty() and refresh.manifest.runs() == 2


@pytest.mark.parametrize("step", ["publish_counts", "refresh_movement"])
def test_rows_are_counted_once_when_interrupted_before_or_after_writing_sums(
    refresh, tmp_path, monkeypatch, step
):
    source = tmp_path / "log"
    original_step = getattr(SearchReports, step)

    def interrupt_after_step(*args):
        original_step(*args)
        raise InterruptedError

    _write_log(source / f"dt={FIRST}" / "part", _make_impressions(FIRST, a=2))
    _write_log(
        source / f"dt={THIRD}" / "part",
        [make_impression(THIRD, "tea", "a", true_expo=0)],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SearchReports, step, interrupt_after_step)
        refresh.run(str(source))
    log_entries = sorted(collect_rows(refresh.run(str(source))))
    assert log_entries == [
        (1, FIRST, False, 2, 2, 1, 1, 1),
        (1, THIRD, False, 1, 0, 0, 0, 0),
    ]


def test_large_sums_partition_is_written_by_multiple_tasks(
    spark, make_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(report_refresh, "SUMS_FILE_BYTES", 2000)
    refresh = ReportRefresh.open(spark, make_tables(), str(tmp_path / "out"))
    _write_log(
        tmp_path / "log" / "bulk",
        [make_impression(FIRST, "tea", str(sku)) for sku in range(1000)] * 2,
    )
    assert collect_rows(
        refresh.run(str(tmp_path / "log")).select("impressions", "n_pairs")
    ) == [(2000, 1000)]
    assert (
        len(refresh.sums.read().inputFiles()) > 1
        and len(refresh.reports.shares.read().inputFiles()) == 1
    )
