"""Tests for file sizing, compaction and expiry of stored tables."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import orc

from shelfpulse.cli import main
from shelfpulse.plans import reports, series, series_sql, storage, storage_sql
from shelfpulse.plans.history import MetricHistory
from shelfpulse.sources import files
from shelfpulse.sources.day_table import DayPartitionedTable
from shelfpulse.sources.file_layout import DataFile, FileLayout
from shelfpulse.sources.upsert_table import UpsertTable, sum_by
from tests.compare import assert_matches_sql, collect_rows

MONDAY, TUESDAY = "2024-01-01", "2024-01-02"


def _create_share_table(spark, out_dir, **options):
    return reports.open_report_table(spark, str(out_dir), "share", **options).create()


def _make_share_rows(spark, num_rows, dt=MONDAY, query="'tea'", sku="string(id)"):
    metric_exprs = (
        "2L AS expo_cnt",
        "1D AS sku_avg_index",
        "0.5D AS query_expo_ratio",
        "int(id div 3) AS query_rank",
    )
    return spark.range(num_rows).selectExpr(
        f"{query} AS query", f"{sku} AS sku", *metric_exprs, f"'{dt}' AS dt"
    )


def _to_local_paths(uris):
    return [Path(urlparse(uri).path) for uri in sorted(uris)]


def _raise_interrupted(*_, **__):
    raise InterruptedError


def _assert_file_layout(table, day, expected_df):
    paths = _to_local_paths(table.read(day).inputFiles())
    target_bytes = table.layout.target_bytes
    orc_files = list(map(orc.ORCFile, paths))
    sizes = [path.stat().st_size for path in paths]
    assert {file.compression for file in orc_files} == {"SNAPPY"}
    assert len(sizes) <= 1 + 4 * sum(sizes) / target_bytes
    assert all(
        size <= 2 * target_bytes or file.nrows == 1
        for file, size in zip(orc_files, sizes)
    )
    rows = [
        (*row.values(), day) for file in orc_files for row in file.read().to_pylist()
    ]
    assert Counter(rows) == Counter(collect_rows(expected_df))
    assert rows == sorted(rows, key=lambda row: (row[0], row[5]))
    return sizes


@given(st.lists(st.tuples(st.integers(1, 500), st.integers(1, 4))))
def test_layout_splits_large_files_and_merges_adjacent_small_files(file_stats):
    layout = FileLayout(("query",), 100)
    data_files = [DataFile("", size, num_rows) for size, num_rows in file_stats]
    destinations = layout.destinations(data_files)
    output_ids = [output_id for dest in destinations for output_id in dest]
    assert output_ids == sorted(output_ids) and set(output_ids) == set(
        range(len(set(output_ids)))
    )
    assert [len(dest) > 1 for dest in destinations] == [
        file.bytes > 200 and file.rows > 1 for file in data_files
    ]
    groups = [
        [file.bytes for file, dest in zip(data_files, destinations) if dest == group]
        for group in set(destinations)
    ]
    assert all(len(group) == 1 or sum(group) <= 100 for group in groups)
    assert not layout.misses([DataFile("", sum(group)) for group in groups])


def test_files_meet_target_size_with_skewed_query_and_row_sizes(spark, tmp_path):
    noise = "array_join(transform(sequence(1, {}), i -> sha2(string(id * 1000 + i), 512)), '')"
    sku = f"CASE WHEN id = 7 THEN {noise.format(400)} WHEN id BETWEEN 900 AND 999 THEN {noise.format(8)} ELSE 'a' END"
    df = _make_share_rows(spark, 20_000, sku=sku)
    table = _create_share_table(spark, tmp_path, target_bytes=16_384)
    table.replace([MONDAY, TUESDAY], df, "kept")
    assert len(_assert_file_layout(table, MONDAY, df)) > 4
    assert table.superseded() == []

    main(["compact", "share", "--out", str(tmp_path)])
    assert (
        len(_assert_file_layout(_create_share_table(spark, tmp_path), MONDAY, df)) == 1
    )
    assert (table.days(), table.notes()) == (
        [MONDAY, TUESDAY],
        {MONDAY: "kept", TUESDAY: "kept"},
    )
    assert spark.table(table.name).count() == 20_000
    assert storage.compact_report(spark, str(tmp_path), "share") == []


def test_partition_similar_to_previous_day_needs_no_rewrite(
    spark, tmp_path, monkeypatch
):
    def make_day_df(dt):
        return _make_share_rows(
            spark, 6000, dt, query="string(id % 50)", sku="md5(string(id))"
        )

    _create_share_table(spark, tmp_path, target_bytes=32_768).replace(
        [MONDAY], make_day_df(MONDAY), expected_rows=6000
    )
    monkeypatch.setattr(FileLayout, "measured", _raise_interrupted)
    table = _create_share_table(spark, tmp_path, target_bytes=32_768)
    table.replace([TUESDAY], make_day_df(TUESDAY), expected_rows=6000)
    assert len(_assert_file_layout(table, TUESDAY, make_day_df(TUESDAY))) > 4


@pytest.mark.parametrize(
    "step",
    [(files, "write_text"), (DayPartitionedTable, "_mirror")],
    ids=["index", "catalog"],
)
def test_interrupted_compaction_keeps_all_rows_readable(
    spark, tmp_path, monkeypatch, step
):
    df = _make_share_rows(spark, 1000, sku="md5(string(id))")
    _create_share_table(spark, tmp_path, target_bytes=8192).replace(
        [MONDAY], df, expected_rows=1000
    )
    table = _create_share_table(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*step, _raise_interrupted)
        table.compact()
    assert table.read().count() == spark.table(table.name).count() == 1000
    storage.compact_report(spark, str(tmp_path), "share")
    assert len(_assert_file_layout(table, MONDAY, df)) == 1
    assert spark.table(table.name).select("_metadata.file_name").distinct().count() == 1


def test_compaction_preserves_contents_of_both_reports(spark, odd_dir):
    stats_df = storage.report_compaction(spark, odd_dir, published_bytes=2048)
    stats_df = spark.createDataFrame(stats_df.toArrow())
    for target in 2048, 2**31:
        stage_df = stats_df.where(f"target_bytes = {target}").select(
            "report", "dt", "n_rows", "n_queries", "rank_sum"
        )
        assert_matches_sql(stage_df, storage_sql.REPORT_CONTENTS, odd_dir)
    for day_stats in stats_df.collect():
        assert (
            1
            <= day_stats.n_files
            <= 1 + 4 * day_stats.total_bytes / day_stats.target_bytes
        )
        assert (
            day_stats.total_bytes / day_stats.n_files
            <= day_stats.largest_bytes
            <= 2 * day_stats.target_bytes
        )
    assert not stats_df.where("n_files > 1").isEmpty()


def test_expiry_deletes_superseded_files_and_keeps_tables_writable(
    spark, odd_dir, tmp_path
):
    log_df = storage.storage_expiry(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        log_df.drop("bytes_before", "bytes_after"), storage_sql.STORED_ROWS, odd_dir
    )
    assert log_df.where("bytes_after >= bytes_before").isEmpty()
    remaining_files = [
        *tmp_path.glob("query_sku_share/*/*/*.orc"),
        *tmp_path.glob("history/*/*.parquet"),
    ]
    assert log_df.groupBy().sum("bytes_after").first()[0] == sum(
        path.stat().st_size for path in remaining_files
    )
    assert [
        storage.list_superseded_folders(spark, str(tmp_path), table)
        for table in ("share", "history")
    ] == [[], []]

    assert (
        reports.sku_share_report(spark, odd_dir, str(tmp_path)).count()
        == log_df.orderBy("dt").tail(1)[0].n_rows
    )
    merged_df = series.series_feed_merge(spark, odd_dir, str(tmp_path)).drop("outcome")
    assert_matches_sql(
        merged_df,
        f"SELECT * EXCLUDE (outcome) FROM ({series_sql.SERIES_FEED_MERGE})",
        odd_dir,
    )
    assert MetricHistory.open(spark, str(tmp_path)).runs() == 1


def test_expiry_is_idempotent_and_skips_current_days_other_runs_and_unmanaged_dirs(
    spark, tmp_path, monkeypatch, capsys
):
    _create_share_table(spark, tmp_path).replace([MONDAY], _make_share_rows(spark, 1))
    (
        unmanaged_dir := tmp_path / "query_sku_share" / "batch=mine" / f"dt={MONDAY}"
    ).mkdir(parents=True)
    table = _create_share_table(spark, tmp_path)
    table.replace(
        [MONDAY, TUESDAY],
        _make_share_rows(spark, 2).union(_make_share_rows(spark, 4, TUESDAY)),
    )
    table.replace([MONDAY], _make_share_rows(spark, 8))
    table.replace([MONDAY], _make_share_rows(spark, 16))
    prior_run_dir, first_dir, second_dir = table.superseded()
    assert table.stored_rows().count() == 31

    locate = files.locate
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            files,
            "locate",
            lambda session, path: (
                _raise_interrupted() if path == second_dir else locate(session, path)
            ),
        )
        table.expire()
    assert table.read().count() == 20
    assert (table.expire(), table.expire()) == ([second_dir], [])
    assert [
        path.exists()
        for path in (
            *_to_local_paths([prior_run_dir, first_dir, second_dir]),
            unmanaged_dir,
        )
    ] == [True, False, False, True]
    assert (spark.table(table.name).count(), table.stored_rows().count()) == (20, 21)
    main(["superseded", "share", str(tmp_path)])
    assert capsys.readouterr().out.split() == [prior_run_dir]


def test_upsert_table_expiry_preserves_rows_and_versions(spark, tmp_path):
    def open_table():
        return UpsertTable(
            spark, str(tmp_path), "key STRING, n BIGINT", sum_by("key"), fan_in=4
        )

    increment_df = spark.sql("SELECT 'a' AS key, 1L AS n")
    table = open_table()
    open_table().upsert(increment_df)
    table.upsert(increment_df)
    table.upsert(increment_df)
    assert (len(table.expire()), table.expire(), len(table.superseded())) == (2, [], 1)
    assert collect_rows(table.upsert(increment_df, 3)) == [("a", 1)]
    assert collect_rows(open_table().read()) == [("a", 4)]


def test_second_writer_cannot_commit_same_version(spark, tmp_path):
    files.write_text(spark, f"{tmp_path}/index", "é")
    with pytest.raises(FileExistsError):
        files.write_text(spark, f"{tmp_path}/index", "other")
    assert files.read_text(spark, f"{tmp_path}/index") == "é"
