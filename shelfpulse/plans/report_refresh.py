"""Incremental refresh of the exposure counts and both daily reports as search log files change."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.columns import aliased_exprs, sql_string_array, with_columns
from shelfpulse.operators.search import exposure, ranking
from shelfpulse.operators.search.ranking import DEFAULT_RULES, RankRules
from shelfpulse.plans.reports import ReportSpec, SearchReports, open_day_table
from shelfpulse.session import temporary_checkpoints
from shelfpulse.sources import schemas
from shelfpulse.sources.day_table import DAYS_PER_PASS, DayPartitionedTable
from shelfpulse.sources.file_layout import TARGET_FILE_BYTES
from shelfpulse.sources.inputs import collect_distinct_days
from shelfpulse.sources.manifest import (
    FileClaim,
    FileManifest,
    FileSource,
    collect_distinct_paths,
)
from shelfpulse.sources.upsert_table import UpsertTable, appended, sum_by

SUMS_REPORT = ReportSpec(
    "query_sku_sums", schemas.EXPOSURE_SUMS, "expo_cnt", row_bytes=10.0
)

# Keep these files small: each is sorted and written by a single task, and every late log file rewrites the
# partitions it affects.
SUMS_FILE_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class ReportRefresh:
    """Publishes `reports` from stored `sums` per day, query and product, merging in each log file exactly once.

    A late file only requires reading its own rows and the affected days' sums, not rescanning those days' logs.
    The sums are not tracked per file, so a day that loses rows is recomputed from its remaining files, as listed in
    `file_days`. Archive a day's files only once none of them will be rewritten or withdrawn.

    Each `sums` partition records the run that last updated it and is written after that day's reports. The next run
    resumes an interrupted one, skipping the partitions it already wrote, so no impression is double-counted.
    """

    reports: SearchReports
    sums: DayPartitionedTable
    manifest: FileManifest
    file_days: UpsertTable
    log: UpsertTable

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        rules: RankRules = DEFAULT_RULES,
        database: str | None = None,
        target_bytes: int = TARGET_FILE_BYTES,
    ) -> ReportRefresh:
        """Open the tables under `out_dir`, creating any that are missing. `data_dir` holds the product snapshots."""
        return cls(
            SearchReports.open(spark, data_dir, out_dir, rules, database, target_bytes),
            open_day_table(
                spark,
                out_dir,
                SUMS_REPORT,
                database,
                min(target_bytes, SUMS_FILE_BYTES),
            ).create(),
            FileManifest.open(spark, f"{out_dir}/log_files"),
            UpsertTable(
                spark, f"{out_dir}/log_file_days", schemas.LOG_FILE_DAYS, appended
            ),
            UpsertTable(spark, f"{out_dir}/refresh_log", schemas.REFRESH_LOG, appended),
        )

    def run(
        self, location: str | None = None, withdraw_missing: bool = False
    ) -> DataFrame:
        """Republish the days whose log files have changed, and update rank changes for the days that follow them.

        The log is read from `location`, which defaults to the `search_log` input. Rows from deleted files stay
        counted unless `withdraw_missing` is set. Nothing is written if no files have changed.

        Returns one row per `run` and republished `dt`, with whether it was `recounted`, the number of log rows
        read (`n_read`), and the valid `impressions`, `n_pairs`, `n_shares` and `n_ranks` now stored.
        """
        inputs = self.reports.inputs
        last_completed_run = self.log.version() + 1
        source = FileSource(
            inputs.spark, location or inputs.path("search_log"), schemas.SEARCH_LOG
        )
        for claim in self.manifest.due(source, last_completed_run, withdraw_missing):
            self._take_in(source, claim)
        return self.log.read().where(f"run > {last_completed_run}")

    def _take_in(self, source: FileSource, claim: FileClaim) -> None:
        row_counts = (
            source.read(claim.paths)
            .groupBy("origin", "dt")
            .agg(*aliased_exprs(n_rows="count(*)"))
        )
        new_file_days = self.file_days.upsert(
            with_columns(row_counts, run=str(claim.run)), claim.run - 1
        )
        recounted = self._days_that_lose_rows(claim)
        days = sorted({*collect_distinct_days(new_file_days), *recounted})
        last_run_by_day = self.sums.notes()
        files_to_read = self.file_days.read().where(
            f"run = {claim.run} OR {_among(recounted)}"
        )
        files_to_read = files_to_read.join(
            self.manifest.intact(source), ["origin", "run"]
        )
        for batch in batched(
            [day for day in days if last_run_by_day.get(day) != str(claim.run)],
            DAYS_PER_PASS,
        ):
            self._publish(
                source, files_to_read.where(_among(batch)), batch, recounted, claim.run
            )
        self.reports.refresh_movement()
        log_entries = with_columns(
            self._measures(days, files_to_read),
            run=str(claim.run),
            recounted=_among(recounted),
        )
        self.log.upsert(log_entries, claim.run - 1)

    def _days_that_lose_rows(self, claim: FileClaim) -> list[str]:
        if not claim.outdated:
            return []
        outdated = self.file_days.read().where(
            f"run < {claim.run} AND {claim.outdated}"
        )
        return collect_distinct_days(
            with_columns(outdated, last="max(run) OVER (PARTITION BY origin)").where(
                "run = last"
            )
        )

    def _publish(
        self,
        source: FileSource,
        files_to_read: DataFrame,
        days: Sequence[str],
        recounted: Sequence[str],
        run: int,
    ) -> None:
        new_rows = source.read(
            collect_distinct_paths(files_to_read.where(f"run = {run}"))
        )
        old_rows = source.read(
            collect_distinct_paths(files_to_read.where(f"run < {run}"))
            if recounted
            else []
        )
        log = new_rows.unionByName(old_rows.where(old_rows["dt"].isin(*recounted)))
        exposures = exposure.filter_valid_exposures(
            log.where(log["dt"].isin(*days)), self.reports.rules.excluded_sort
        )
        stored_sums = self.sums.read(*days).where(f"NOT {_among(recounted)}")
        sums = sum_by(*exposure.PAIR_KEYS)(
            stored_sums.unionByName(exposure.to_partial_sums(exposures))
        )
        with temporary_checkpoints():
            counts = ranking.checkpoint_counts(
                with_columns(sums, sku_avg_index=exposure.MEAN_INDEX),
                self.reports.rules,
            )
            self.reports.publish_counts(days, counts)
            self.sums.replace(
                days, counts.rows.select(stored_sums.columns), str(run), counts.total
            )

    def _measures(self, days: Sequence[str], files_read: DataFrame) -> DataFrame:
        metric_specs = (
            (files_read, aliased_exprs(n_read="sum(n_rows)")),
            (
                self.sums.read(*days),
                aliased_exprs(impressions="sum(expo_cnt)", n_pairs="count(*)"),
            ),
            (self.reports.shares.read(*days), aliased_exprs(n_shares="count(*)")),
            (self.reports.ranks.read(*days), aliased_exprs(n_ranks="count(*)")),
        )
        daily_metrics = files_read.sparkSession.range(1).selectExpr(
            f"explode({sql_string_array(days)}) AS dt"
        )
        for df, aggregates in metric_specs:
            daily_metrics = daily_metrics.join(
                df.groupBy("dt").agg(*aggregates), "dt", "left"
            )
        return daily_metrics.fillna(0)


def _among(days: Sequence[str]) -> str:
    return f"array_contains({sql_string_array(days)}, dt)"
