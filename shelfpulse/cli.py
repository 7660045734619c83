"""Command-line interface for the scheduled jobs."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import asdict, fields

from pyspark.sql import SparkSession

from shelfpulse.operators.search.ranking import DEFAULT_RULES, RankRules
from shelfpulse.plans import history, monitor, reports, storage
from shelfpulse.plans.report_refresh import ReportRefresh
from shelfpulse.session import build_session
from shelfpulse.sources.file_layout import TARGET_FILE_BYTES
from shelfpulse.sources.inputs import Inputs
from shelfpulse.streaming import metrics, search
from shelfpulse.streaming.runner import start_stream

LIVE_TABLES = {
    "shares": search.StreamingShares,
    "ranks": search.LiveRanks,
    "traffic": search.LiveTraffic,
    "first-exposures": search.LiveFirstExposures,
    "sensitivity": metrics.LiveSensitivity,
    "residuals": metrics.LiveResiduals,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.run(SparkSession.getActiveSession() or build_session(), options)


def _build_rank_rules(options: Namespace) -> RankRules:
    return RankRules(
        options.min_sku_expo,
        options.min_query_expo,
        options.top_n,
        options.excluded_sort,
    )


def _run_rank(spark: SparkSession, options: Namespace) -> None:
    report_args = (
        options.data,
        options.out,
        _build_rank_rules(options),
        options.database,
    )
    reports.run_daily(
        spark, options.run_date, *report_args, options.compare_day, options.file_bytes
    )


def _run_backfill(spark: SparkSession, options: Namespace) -> None:
    report_args = (
        options.data,
        options.out,
        _build_rank_rules(options),
        options.database,
    )
    reports.run_backfill(
        spark, *report_args, options.recreate, options.max_days, options.file_bytes
    )


def _run_republish(spark: SparkSession, options: Namespace) -> None:
    report_args = (
        options.data,
        options.out,
        _build_rank_rules(options),
        options.database,
    )
    log_df = ReportRefresh.open(spark, *report_args, options.file_bytes).run(
        options.source, options.withdraw_missing
    )
    log_df.orderBy("run", "dt").show()


def _compact(spark: SparkSession, options: Namespace) -> None:
    table_args = options.out, options.report, options.file_bytes, options.database
    for day in storage.compact_report(spark, *table_args, options.day):
        print(day)


def _list_superseded(spark: SparkSession, options: Namespace) -> None:
    for folder in storage.list_superseded_folders(spark, options.folder, options.table):
        print(folder)


def _run_refresh(spark: SparkSession, options: Namespace) -> None:
    log_df = history.refresh_history(
        spark, options.source, options.state, options.withdraw_missing
    )
    log_df.groupBy("run").sum(
        "n_read", "n_inserted", "n_updated", "n_removed", "n_points"
    ).orderBy("run").show()


def _show_revisions(spark: SparkSession, options: Namespace) -> None:
    revisions_df = history.history_revisions(spark, options.state, options.after_run)
    filtered_df = (
        revisions_df.where(revisions_df["series_id"].isin(options.series))
        if options.series
        else revisions_df
    )
    filtered_df.orderBy(filtered_df["run"].desc(), "series_id", "ds").show(options.rows)


def _run_monitor(spark: SparkSession, options: Namespace) -> None:
    config = monitor.MonitorOptions(
        **{
            field.name: getattr(options, field.name)
            for field in fields(monitor.DEFAULT_OPTIONS)
        }
    )
    results_df = monitor.anomaly_monitor(
        spark, options.data, options.state, options.out, config, options.import_models
    )
    results_df.groupBy("status").count().orderBy("status").show()


def _run_follow(spark: SparkSession, options: Namespace) -> None:
    inputs = Inputs(spark, options.data)
    table_cls = LIVE_TABLES[options.table]
    start_stream(
        inputs, table_cls, inputs.path(table_cls.source), options.out, options.every
    ).awaitTermination()


def _build_parser() -> ArgumentParser:
    io_parser = ArgumentParser(add_help=False)
    io_parser.add_argument("--data", required=True, help="folder of the input tables")
    io_parser.add_argument("--out", required=True, help="folder of the output tables")

    storage_parser = ArgumentParser(add_help=False)
    storage_parser.add_argument(
        "--database", help="catalog database in which to list the tables"
    )
    storage_parser.add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="target size of the reports' files",
    )

    rank_parser = ArgumentParser(add_help=False, parents=[io_parser, storage_parser])
    rank_parser.add_argument(
        "--min-sku-expo", type=int, default=DEFAULT_RULES.min_sku_expo
    )
    rank_parser.add_argument(
        "--min-query-expo", type=int, default=DEFAULT_RULES.min_query_expo
    )
    rank_parser.add_argument("--top-n", type=int, default=DEFAULT_RULES.top_n)
    rank_parser.add_argument("--excluded-sort", default=DEFAULT_RULES.excluded_sort)

    refresh_parser = ArgumentParser(add_help=False)
    refresh_parser.add_argument(
        "--withdraw-missing",
        action="store_true",
        help="take out the rows of files that are gone",
    )

    parser = ArgumentParser(
        prog="shelfpulse",
        description="Search exposure rankings and metric anomaly monitoring.",
    )
    subparsers = parser.add_subparsers(required=True)

    command = subparsers.add_parser(
        "rank",
        parents=[rank_parser],
        help="publish both reports for the day before the run date",
    )
    command.add_argument("run_date", help="yyyy-MM-dd")
    command.add_argument("--compare-day", help="stored day to measure movement against")
    command.set_defaults(run=_run_rank)

    command = subparsers.add_parser(
        "backfill",
        parents=[rank_parser],
        help="publish the days that the rank table lacks",
    )
    command.add_argument(
        "--recreate", action="store_true", help="drop the table and start over"
    )
    command.add_argument("--max-days", type=int, help="stop after this many days")
    command.set_defaults(run=_run_backfill)

    command = subparsers.add_parser(
        "republish",
        parents=[rank_parser, refresh_parser],
        help="publish the days whose log has changed",
    )
    command.add_argument(
        "--source",
        help="Parquet file or folder of the log, if it is not among the input tables",
    )
    command.set_defaults(run=_run_republish)

    command = subparsers.add_parser(
        "compact",
        parents=[storage_parser],
        help="merge a stored report's files to the target size",
    )
    command.add_argument("report", choices=reports.REPORTS)
    command.add_argument("--out", required=True, help="folder of the report tables")
    command.add_argument(
        "--day", action="append", default=[], help="only this day; may be repeated"
    )
    command.set_defaults(run=_compact)

    command = subparsers.add_parser(
        "superseded", help="list the folders of replaced data, which are safe to delete"
    )
    command.add_argument("table", choices=(*storage.DAY_TABLES, "history"))
    command.add_argument(
        "folder", help="folder of the report tables, or of the history's state"
    )
    command.set_defaults(run=_list_superseded)

    command = subparsers.add_parser(
        "refresh",
        parents=[refresh_parser],
        help="take changed files of loads into the history",
    )
    command.add_argument(
        "--source", required=True, help="Parquet file or folder of the loads"
    )
    command.add_argument(
        "--state", required=True, help="folder that keeps the history between runs"
    )
    command.set_defaults(run=_run_refresh)

    command = subparsers.add_parser(
        "revisions", help="show the stored values that refreshes replaced, newest first"
    )
    command.add_argument(
        "--state", required=True, help="folder that keeps the history between runs"
    )
    command.add_argument(
        "--after-run", type=int, default=0, help="only the runs after this one"
    )
    command.add_argument(
        "--series", type=int, action="append", help="only this series; may be repeated"
    )
    command.add_argument("--rows", type=int, default=50, help="how many to show")
    command.set_defaults(run=_show_revisions)

    command = subparsers.add_parser(
        "monitor", parents=[io_parser], help="judge the newest point of every metric"
    )
    command.add_argument(
        "--state", required=True, help="folder that keeps the models between runs"
    )
    command.add_argument(
        "--import-models",
        action="store_true",
        help="start a new state from the supplied models",
    )
    command.add_argument(
        "--owner-settings", action="store_true", help="use each series' own settings"
    )
    command.add_argument(
        "--update-models",
        action="store_true",
        help="refit the judged models afterwards",
    )
    command.add_argument(
        "--legacy-scaling",
        action="store_true",
        help="use the older error formula for small metrics",
    )
    command.add_argument("--cycle-day", type=int, help="length of a cycle in days")
    command.add_argument(
        "--sen-level",
        type=int,
        help="percentile of the changes that counts as a usual step, 1 to 99",
    )
    command.add_argument("--smooth-n", type=int, help="smoothing width in points")
    command.add_argument(
        "--power", type=int, help="power to which forecast errors are raised"
    )
    command.add_argument(
        "--step", choices=("H", "D", "M"), help="forecast by hours, days or month ends"
    )
    command.set_defaults(run=_run_monitor, **asdict(monitor.DEFAULT_OPTIONS))

    command = subparsers.add_parser(
        "follow",
        parents=[io_parser],
        help="keep a live table up to date as files arrive",
    )
    command.add_argument("table", choices=LIVE_TABLES)
    command.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    command.set_defaults(run=_run_follow)
    return parser
