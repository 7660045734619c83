"""Maintenance of the stored reports and metric history: file compaction and expiry of data superseded by reruns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.columns import aliased_exprs, sql_string_array
from shelfpulse.operators.groups import union_all
from shelfpulse.operators.search.ranking import DEFAULT_RULES, RankRules
from shelfpulse.plans.history import MetricHistory
from shelfpulse.plans.report_refresh import SUMS_REPORT
from shelfpulse.plans.reports import (
    REPORTS,
    SearchReports,
    open_day_table,
    open_report_table,
)
from shelfpulse.plans.series import upsert_feed
from shelfpulse.session import checkpoint, resolve_output_folder, temporary_checkpoints
from shelfpulse.sources.day_table import DayPartitionedTable
from shelfpulse.sources.file_layout import TARGET_FILE_BYTES
from shelfpulse.sources.files import publish_table
from shelfpulse.sources.inputs import Inputs
from shelfpulse.sources.upsert_table import UpsertTable

SMALL_FILE_BYTES = 128 * 1024

DAY_TABLES = REPORTS | {"sums": SUMS_REPORT}


def compact_report(
    spark: SparkSession,
    out_dir: str,
    report: str,
    target_bytes: int = TARGET_FILE_BYTES,
    database: str | None = None,
    days: Sequence[str] = (),
) -> list[str]:
    """Compact the stored 'rank' or 'share' report, merging or splitting its files to about `target_bytes` each.

    Process the partitions in `days` (all by default) and return the dates that were rewritten. Rows are unchanged,
    and no input table is read.
    """
    return (
        open_report_table(spark, out_dir, report, database, target_bytes)
        .create()
        .compact(*days)
    )


def list_superseded_folders(spark: SparkSession, folder: str, table: str) -> list[str]:
    """List the superseded data folders, from any run, of a table in `DAY_TABLES` or of 'history' under `folder`.

    Nothing is deleted, but the returned folders are safe to remove. The history is consolidated first because its
    superseded points would otherwise share folders with current ones.
    """
    if table in DAY_TABLES:
        return open_day_table(spark, folder, DAY_TABLES[table]).superseded()
    points = MetricHistory.open(spark, folder).points
    points.consolidate()
    return points.superseded(replayable=False)


def aggregate_file_stats(df: DataFrame, *keys: str) -> DataFrame:
    """Return `n_rows`, `n_files`, `total_bytes` and `largest_bytes` per key for the source files of `df`."""
    per_file = df.groupBy(*keys, "_metadata.file_path", "_metadata.file_size").count()
    return per_file.groupBy(*keys).agg(
        *aliased_exprs(
            n_rows="sum(count)",
            n_files="count(*)",
            total_bytes="sum(file_size)",
            largest_bytes="max(file_size)",
        )
    )


def report_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: RankRules = DEFAULT_RULES,
    published_bytes: int = SMALL_FILE_BYTES,
    compacted_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Publish all days of both reports as small files, compact them, and return partition stats before and after."""
    folder = resolve_output_folder(spark, out_dir)
    reports = SearchReports.open(
        spark, data_dir, folder, rules, target_bytes=published_bytes
    )
    reports.publish_days(reports.log_days())
    stats = []
    for report in REPORTS:
        stats.append(
            _compute_partition_stats(
                report,
                open_report_table(spark, folder, report, target_bytes=published_bytes),
            )
        )
        compact_report(spark, folder, report, compacted_bytes)
        stats.append(
            _compute_partition_stats(
                report,
                open_report_table(spark, folder, report, target_bytes=compacted_bytes),
            )
        )
    return union_all(stats)


def storage_expiry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Republish share partitions with late rows, upsert the feed, expire superseded data, and log the space freed.

    Return one row per 'share' partition and one for 'history', each with its current `n_rows` and the row and byte
    counts of all its data files before and after expiry. Data left in `out_dir` by earlier runs is counted but
    never removed; see `list_superseded_folders`.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    reports = SearchReports.open(spark, data_dir, folder)
    history = MetricHistory.open(spark, folder)
    reports.publish_timely_shares()
    reports.republish_late_shares()
    upsert_feed(inputs, history, folder)
    with temporary_checkpoints():
        share_stats = _get_partition_dates(reports.shares).join(
            _expire_and_measure(reports.shares, "dt"), "dt", "left"
        )
        history_stats = _expire_and_measure(history.points).selectExpr(
            "'history' AS store", "*"
        )
        expiry_log = share_stats.selectExpr("'share' AS store", "*").unionByName(
            history_stats, allowMissingColumns=True
        )
        return publish_table(expiry_log.fillna(0), f"{folder}/expiry_log")


def _get_partition_dates(table: DayPartitionedTable) -> DataFrame:
    return table.spark.range(1).selectExpr(
        f"explode({sql_string_array(table.days())}) AS dt"
    )


def _compute_partition_stats(report: str, table: DayPartitionedTable) -> DataFrame:
    df = table.read()
    rank_column = REPORTS[report].rank
    content_stats = df.groupBy("dt").agg(
        *aliased_exprs(
            n_queries="count(DISTINCT query)", rank_sum=f"sum({rank_column})"
        )
    )
    stats = (
        _get_partition_dates(table)
        .join(content_stats, "dt", "left")
        .join(aggregate_file_stats(df, "dt"), "dt", "left")
        .fillna(0)
    )
    stat_columns = (
        "n_rows",
        "n_queries",
        "rank_sum",
        "n_files",
        "total_bytes",
        "largest_bytes",
    )
    return stats.selectExpr(
        f"'{report}' AS report",
        "dt",
        f"{table.layout.target_bytes}L AS target_bytes",
        *stat_columns,
    )


def _expire_and_measure(
    table: DayPartitionedTable | UpsertTable, *keys: str
) -> DataFrame:
    """Expire the table's superseded data and return row and byte counts per key, before and after."""

    def compute_storage_stats(suffix: str) -> DataFrame:
        totals = aggregate_file_stats(table.stored_rows(), *keys)
        return totals.selectExpr(
            *keys, f"n_rows AS rows_{suffix}", f"total_bytes AS bytes_{suffix}"
        )

    stats_before = checkpoint(compute_storage_stats("before"))
    table.expire()
    stats = table.read().groupBy(*keys).agg(*aliased_exprs(n_rows="count(*)"))
    for storage_stats in stats_before, compute_storage_stats("after"):
        stats = stats.unionByName(storage_stats, allowMissingColumns=True)
    sum_exprs = {
        name: f"sum({name})"
        for name in (
            "n_rows",
            "rows_before",
            "rows_after",
            "bytes_before",
            "bytes_after",
        )
    }
    return stats.groupBy(*keys).agg(*aliased_exprs(**sum_exprs))
