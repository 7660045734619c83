"""Tests for streaming tables with late-arriving data, failures and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfpulse.cli import main
from shelfpulse.sources.files import get_file_version
from shelfpulse.sources.inputs import Inputs
from shelfpulse.sources.schemas import INPUT_TABLES
from shelfpulse.streaming import metrics, metrics_sql, search, search_sql
from shelfpulse.streaming.runner import start_stream
from tests import tables
from tests.compare import assert_matches_sql, collect_rows
from tests.tables import make_impression

STREAMING_TABLE_CASES = [
    (search.LiveRanks, search_sql.STREAM_SKU_RANK),
    (search.LiveTraffic, search_sql.STREAM_QUERY_TRAFFIC),
    (search.LiveFirstExposures, search_sql.PASSED_EXPOSURES),
    (metrics.LiveSensitivity, metrics_sql.STREAM_SENSITIVITY_CHECK),
    (metrics.LiveResiduals, metrics_sql.STREAM_FORECAST_RESIDUALS),
]

JOBS = [
    (search.stream_share_report, "search_log", search_sql.STREAM_SHARE_REPORT),
    (search.stream_sku_rank, "search_log", search_sql.STREAM_SKU_RANK),
    (search.stream_query_traffic, "search_log", search_sql.STREAM_QUERY_TRAFFIC),
    (search.stream_first_exposures, "search_log", search_sql.STREAM_FIRST_EXPOSURES),
    (
        metrics.stream_sensitivity_check,
        "metric_points",
        metrics_sql.STREAM_SENSITIVITY_CHECK,
    ),
    (
        metrics.stream_forecast_residuals,
        "metric_points",
        metrics_sql.STREAM_FORECAST_RESIDUALS,
    ),
]


def _write_to_inbox(inbox: Path, table, rows):
    inbox.mkdir(parents=True, exist_ok=True)
    tables.write_file(inbox / f"{len(list(inbox.iterdir()))}.parquet", table, rows)


@pytest.mark.parametrize(
    ("kind", "statement"),
    STREAMING_TABLE_CASES,
    ids=[kind.__name__ for kind, _ in STREAMING_TABLE_CASES],
)
def test_batch_replayed_after_crash_is_applied_exactly_once(
    spark, odd_dir, tmp_path, kind, statement
):
    class CrashingTable(kind):
        def absorb(self, batch_df, batch_id):
            super().absorb(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("lost before Spark could record the batch")

    inputs = Inputs(spark, odd_dir)
    inbox = tmp_path / "inbox"
    rows = (
        tables.make_edge_case_search_tables() | tables.make_edge_case_metric_tables()
    )[kind.source]
    # Reverse the load order so corrections arrive before the original values.
    rows.sort(key=lambda row: row.get("loaded_at", 0), reverse=True)
    _write_to_inbox(inbox, kind.source, rows[: len(rows) // 3])
    _write_to_inbox(inbox, kind.source, rows[len(rows) // 3 :])
    with pytest.raises(StreamingQueryException, match="lost before"):
        start_stream(
            inputs, CrashingTable, str(inbox), str(tmp_path), maxFilesPerTrigger=1
        ).awaitTermination()
    start_stream(inputs, kind, str(inbox), str(tmp_path)).awaitTermination()
    assert_matches_sql(kind(inputs, str(tmp_path)).read(), statement, odd_dir)


def test_catch_up_is_idempotent_and_ignores_partially_written_inbox(
    spark, odd_dir, tmp_path
):
    stream_dir = (
        tmp_path / f"file-{get_file_version(spark, f'{odd_dir}/search_log.parquet')}"
    )
    _write_to_inbox(
        stream_dir / "inbox-00000000",
        "search_log",
        [make_impression("2024-01-01", "left by a stopped run", "a")],
    )
    for _ in range(2):
        traffic_df = search.stream_query_traffic(spark, odd_dir, str(tmp_path))
        assert_matches_sql(traffic_df, search_sql.STREAM_QUERY_TRAFFIC, odd_dir)
    assert len(list(stream_dir.glob("progress/commits/[0-9]*"))) >= 3


@pytest.mark.parametrize(
    ("job", "source", "statement"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_stream_processes_growing_source_from_first_file(
    spark, tmp_path, job, source, statement
):
    rows_by_table = (
        tables.make_edge_case_search_tables() | tables.make_edge_case_metric_tables()
    )
    for table in INPUT_TABLES.keys() - {source}:
        tables.write_file(tmp_path / f"{table}.parquet", table, rows_by_table[table])
    rows = rows_by_table[source]
    offsets = [0, *(len(rows) * tenths // 10 for tenths in (8, 9)), -100, None]
    for file_indices in [0], [1], [2, 3]:
        for i in file_indices:
            _write_to_inbox(
                tmp_path / f"{source}.parquet",
                source,
                rows[offsets[i] : offsets[i + 1]],
            )
        assert_matches_sql(
            job(spark, str(tmp_path), str(tmp_path / "live")), statement, str(tmp_path)
        )


def test_single_file_source_can_be_replaced(spark, make_tables, tmp_path):
    data_dir = make_tables()
    for count in 3, 5:
        log = [make_impression("2024-01-01", "tea", "a")] * count
        tables.write_file(Path(data_dir, "search_log.parquet"), "search_log", log)
        assert collect_rows(
            search.stream_query_traffic(spark, data_dir, str(tmp_path)).select(
                "expo_cnt"
            )
        ) == [(count,)]


def test_late_rows_evict_sku_from_ranking_and_update_next_day(spark, tmp_path):
    monday = "2024-01-01"
    tuesday = "2024-01-02"
    out_dir = str(tmp_path / "live")

    def ingest_and_get_ranks(rows):
        _write_to_inbox(tmp_path / "search_log.parquet", "search_log", rows)
        main(["follow", "ranks", "--data", str(tmp_path), "--out", out_dir])
        ranks_df = search.LiveRanks(Inputs(spark, str(tmp_path)), out_dir).read()
        return sorted(
            collect_rows(
                ranks_df.where("sku IN ('1', '500')").drop("query", "before_rank")
            )
        )

    initial_rows = [
        make_impression(dt, "tea", str(rank), rank)
        for dt in (monday, tuesday)
        for rank in range(1, 501)
    ] * 3
    assert ingest_and_get_ranks(initial_rows) == [
        (monday, "1", 1, None),
        (monday, "500", 500, None),
        (tuesday, "1", 1, 0),
        (tuesday, "500", 500, 0),
    ]
    assert ingest_and_get_ranks([make_impression(monday, "tea", "late")] * 4) == [
        (monday, "1", 2, None),
        (tuesday, "1", 1, 1),
        (tuesday, "500", 500, None),
    ]


def test_deduplication_uses_state_store_without_reading_previous_output(
    spark, tmp_path
):
    inputs = Inputs(spark, str(tmp_path))
    inbox = tmp_path / "inbox"
    out_dir = tmp_path / "live"
    for pvids in ["a", "a", None], ["a", "b", None], ["b", "a", "c"]:
        _write_to_inbox(
            inbox,
            "search_log",
            [make_impression("2024-01-01", "tea", None, pvid=pvid) for pvid in pvids],
        )
        query = start_stream(
            inputs, search.LiveFirstExposures, str(inbox), str(out_dir)
        )
        query.awaitTermination()
        (state_operator,) = query.lastProgress.stateOperators
        assert (
            state_operator.numRowsUpdated == 1
            and "rocksdbGetCount" in state_operator.customMetrics
        )
        output_table = search.LiveFirstExposures(inputs, str(out_dir)).passed
        assert output_table.applied(output_table.version()).count() == 1 + pvids.count(
            None
        )
        # Corrupt the output files so that any later batch that reads them fails.
        for path in out_dir.glob("first_exposures/*/*.parquet"):
            path.write_bytes(b"this is not a Parquet file")
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_deduplication_keeps_one_state_row_per_page_view_and_reads_log_once(
    spark, tmp_path
):
    inputs = Inputs(spark, str(tmp_path))
    inbox = tmp_path / "inbox"
    out_dir = str(tmp_path / "live")
    skus = [None, "", *map(str, range(58))]
    for batch_skus in skus[:40], skus[20:] + skus[:2]:
        log = [
            make_impression("2024-01-01", "tea", sku, pvid=pvid)
            for sku in batch_skus
            for pvid in ("a", "a", None)
        ]
        _write_to_inbox(inbox, "search_log", log)
        query = start_stream(inputs, search.LiveFirstExposures, str(inbox), out_dir)
        query.awaitTermination()
        assert (
            query.lastProgress.stateOperators[0].numRowsTotal,
            query.lastProgress.numInputRows,
        ) == (1, len(log))
    deduped_df = search.LiveFirstExposures(inputs, out_dir).read()
    assert sorted(
        (row.sku for row in deduped_df.where("pvid = 'a'").collect()), key=repr
    ) == sorted(skus, key=repr)
    assert deduped_df.where("pvid IS NULL").count() == 82


def test_state_partition_count_is_fixed_by_initial_log_size(
    spark, tmp_path, monkeypatch
):
    inputs = Inputs(spark, str(tmp_path))
    inbox = tmp_path / "inbox"
    out_dir = str(tmp_path / "live")
    log = [
        make_impression("2024-01-01", "tea", "a", pvid=str(pvid)) for pvid in range(50)
    ]
    for _ in range(2):
        _write_to_inbox(inbox, "search_log", log)
        monkeypatch.setattr(
            search, "_PARTITION_LOG_BYTES", (inbox / "0.parquet").stat().st_size // 10
        )
        monkeypatch.setattr(search, "_BUCKET_LOG_BYTES", 1)
        query = start_stream(inputs, search.LiveFirstExposures, str(inbox), out_dir)
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numShufflePartitions == 10
    assert search.LiveFirstExposures(inputs, out_dir).read().count() == 50
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
