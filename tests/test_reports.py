"""Test publishing of the daily reports."""

from pathlib import Path

import pytest
from pyarrow import orc

from shelfpulse.cli import main
from shelfpulse.operators.search.ranking import RankRules, rank_top_products
from shelfpulse.plans import reports
from shelfpulse.plans.reports import SearchReports
from shelfpulse.sources.inputs import Inputs
from tests.compare import assert_same_rows, group_limit, get_physical_plan, collect_rows
from tests.tables import make_impression, item, write_file

RULES = RankRules(min_query_expo=0, top_n=2)
MONDAY = "2024-01-01"
TUESDAY = "2024-01-02"
WEDNESDAY = "2024-01-03"
THURSDAY = "2024-01-04"


def _make_log(dt, **sku_counts):
    return [
        make_impression(dt, "tea", sku)
        for sku, count in sku_counts.items()
        for _ in range(count)
    ]


@pytest.fixture
def data_dir(make_tables):
    return make_tables(
        search_log=_make_log(MONDAY, a=3, b=2)
        + _make_log(TUESDAY, a=2, b=3)
        + _make_log(WEDNESDAY, a=2, c=3)
    )


def _collect_rank_changes(df):
    return sorted(collect_rows(df.select("dt", "sku", "query_sku_rank", "rank_change")))


def test_ties_share_rank_and_low_exposure_products_count_towards_total(
    spark, make_tables, tmp_path
):
    exposures = [("a", 5, 1), ("b", 4, 2), ("c", 4, 2), ("d", 4, 3), ("e", 1, 1)]
    log = [
        make_impression(MONDAY, "tea", sku, index)
        for sku, count, index in exposures
        for _ in range(count)
    ]
    items = [item(MONDAY, "a", shop_id="x")] * 2 + [
        item(MONDAY, "b", shop_id="x"),
        item(MONDAY, "b", shop_id="y"),
    ]
    tables = SearchReports.open(
        spark, make_tables(search_log=log, item_dim=items), str(tmp_path), RULES
    )
    tables.publish(MONDAY)
    ranks = sorted(
        collect_rows(tables.ranks.read().select("sku", "query_sku_rank", "shop_id"))
    )
    assert ranks == [("a", 1, "x"), ("b", 2, "x"), ("b", 2, "y"), ("c", 2, None)]
    shares = sorted(
        collect_rows(
            tables.shares.read().select("sku", "query_rank", "query_expo_ratio")
        )
    )
    assert shares == [
        ("a", 1, 5 / 18),
        ("b", 2, 4 / 18),
        ("c", 2, 4 / 18),
        ("d", 4, 4 / 18),
    ]


def test_rank_table_is_sorted_snappy_orc_with_column_comments(spark, odd_dir, tmp_path):
    report_df = reports.sku_rank_report(spark, odd_dir, str(tmp_path))
    files = [
        orc.ORCFile(path.removeprefix("file://"))
        for path in sorted(report_df.inputFiles())
    ]
    assert {file.compression for file in files} == {"SNAPPY"}
    sort_keys = [
        (row["query"], row["query_sku_rank"])
        for file in files
        for row in file.read().to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)
    columns = spark.catalog.listColumns(
        SearchReports.open(spark, odd_dir, str(tmp_path)).ranks.name
    )
    assert all(column.description for column in columns)
    assert [column.name for column in columns if column.isPartition] == ["dt"]


def test_rerun_overwrites_only_its_partition_even_when_empty(
    spark, data_dir, make_tables, tmp_path
):
    tables = SearchReports.open(spark, data_dir, str(tmp_path), RULES)
    tables.publish(MONDAY)
    tables.publish(TUESDAY)
    reports.run_daily(spark, WEDNESDAY, make_tables(), str(tmp_path), RULES)
    for table in tables.ranks, tables.shares:
        assert table.days() == [MONDAY, TUESDAY]
        assert [Path(folder).name for folder in table.superseded()] == [f"dt={TUESDAY}"]
        assert (
            collect_rows(table.read().select("dt"))
            == collect_rows(spark.table(table.name).select("dt"))
            == [(MONDAY,)] * 2
        )

    # Rank change is computed against the previous day's stored partition, now empty, unless --compare-day is set.
    tables.publish(WEDNESDAY)
    assert _collect_rank_changes(tables.ranks.read(WEDNESDAY)) == [
        (WEDNESDAY, "a", 2, None),
        (WEDNESDAY, "c", 1, None),
    ]
    path_args = ["--data", data_dir, "--out", str(tmp_path)]
    main(
        ["rank", THURSDAY, *path_args, "--min-query-expo", "0", "--compare-day", MONDAY]
    )
    assert _collect_rank_changes(tables.ranks.read(WEDNESDAY)) == [
        (WEDNESDAY, "a", 2, -1),
        (WEDNESDAY, "c", 1, None),
    ]


@pytest.mark.parametrize(
    "run_date", ["2024-02-30", "20240102", "2024-1-2", "2024-W01-2", "yesterday", ""]
)
def test_malformed_run_date_is_rejected_before_writing(spark, tmp_path, run_date):
    with pytest.raises(ValueError):
        reports.run_daily(spark, run_date, "unread", str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_failed_report_aborts_run_and_preserves_previous_output(
    spark, data_dir, tmp_path
):
    tables = SearchReports.open(spark, data_dir, str(tmp_path), RULES)
    tables.publish_ranks([MONDAY])
    # Write dummy bytes to simulate a corrupt snapshot.
    Path(data_dir, "item_dim.parquet").write_bytes(b"this is not a Parquet file")
    with pytest.raises(Exception, match="item_dim"):
        tables.publish(MONDAY)
    assert tables.ranks.read().count() == 2
    assert tables.shares.days() == []


def test_backfill_skips_completed_partitions_and_rewrites_partial_ones(
    spark, data_dir, tmp_path
):
    initial_df = reports.run_backfill(spark, data_dir, str(tmp_path), RULES, max_days=1)
    initial_df.drop("dt").limit(1).write.orc(
        str(tmp_path / "query_sku_rank" / "batch=00000009" / f"dt={TUESDAY}")
    )
    resumed_df = reports.run_backfill(spark, data_dir, str(tmp_path), RULES)
    assert set(initial_df.inputFiles()) < set(resumed_df.inputFiles())
    assert _collect_rank_changes(resumed_df) == [
        (MONDAY, "a", 1, None),
        (MONDAY, "b", 2, None),
        (TUESDAY, "a", 2, -1),
        (TUESDAY, "b", 1, 1),
        (WEDNESDAY, "a", 2, 0),
        (WEDNESDAY, "c", 1, None),
    ]

    main(
        [
            "backfill",
            "--data",
            data_dir,
            "--out",
            str(tmp_path),
            "--recreate",
            "--max-days",
            "1",
        ]
    )
    table = SearchReports.open(spark, data_dir, str(tmp_path)).ranks
    assert table.days() == [MONDAY]
    assert spark.table(table.name).isEmpty()


@pytest.mark.parametrize("stopped", [False, True])
def test_backfill_updates_next_day_rank_change(spark, data_dir, tmp_path, stopped):
    out_dir = str(tmp_path)
    latest_df = reports.sku_rank_report(spark, data_dir, out_dir, RULES)
    if stopped:
        SearchReports.open(spark, data_dir, out_dir, RULES).publish_ranks([MONDAY])
    backfilled_df = reports.run_backfill(spark, data_dir, out_dir, RULES)
    assert_same_rows(
        collect_rows(backfilled_df),
        collect_rows(reports.sku_rank_backfill(spark, data_dir, rules=RULES)),
    )
    assert set(latest_df.inputFiles()) < set(backfilled_df.inputFiles())
    assert set(
        reports.run_backfill(spark, data_dir, out_dir, RULES).inputFiles()
    ) == set(backfilled_df.inputFiles())


def test_daily_reports_read_only_required_log_partitions(spark, data_dir, tmp_path):
    log_dir = tmp_path / "search_log.parquet"
    Inputs(spark, data_dir).read("search_log").write.partitionBy("dt").parquet(
        str(log_dir)
    )
    for table in "item_dim", "item_picture":
        write_file(tmp_path / f"{table}.parquet", table, [])
    # Write dummy bytes to simulate a corrupt file.
    (log_dir / f"dt={MONDAY}" / "damaged.parquet").write_bytes(
        b"this is not a Parquet file"
    )
    (log_dir / f"dt={THURSDAY}").mkdir()
    for job in reports.sku_rank_report, reports.sku_share_report:
        assert_same_rows(
            collect_rows(job(spark, str(tmp_path), rules=RULES)),
            collect_rows(job(spark, data_dir, rules=RULES)),
        )
    assert Inputs(spark, str(tmp_path)).read_days("search_log", "2023-01-01").isEmpty()


def test_hot_query_with_large_top_n_uses_range_partitioning(spark):
    pair_exprs = [f"'{MONDAY}' AS dt", "'tea' AS query", "string(id) AS sku"]
    pair_exprs += ["9999 - id div 2 AS expo_cnt", "1D AS sku_avg_index"]
    with group_limit(spark, 500):
        ranks_df = rank_top_products(
            spark.range(3000).selectExpr(*pair_exprs), RankRules(top_n=2000)
        )
    assert "_range" in get_physical_plan(ranks_df)
    assert_same_rows(
        collect_rows(ranks_df.select("sku", "query_sku_rank")),
        [(str(i), i // 2 * 2 + 1) for i in range(2000)],
    )
