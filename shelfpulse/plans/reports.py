"""The two daily search reports: product ranks for high-volume queries, and exposure shares for all queries."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from hashlib import sha256
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.columns import (
    aliased_exprs,
    sql_string_array,
    text_literal,
    with_columns,
)
from shelfpulse.functions.times import shift_day
from shelfpulse.operators.search import catalog, exposure, ranking
from shelfpulse.operators.search.ranking import DEFAULT_RULES, RankRules
from shelfpulse.operators.skew import SizedCheckpoint
from shelfpulse.session import (
    checkpoint,
    checkpoint_with_metrics,
    resolve_output_folder,
    temporary_checkpoints,
)
from shelfpulse.sources import schemas
from shelfpulse.sources.day_table import (
    DAYS_PER_PASS,
    INITIAL_BYTES_PER_ROW,
    DayPartitionedTable,
)
from shelfpulse.sources.file_layout import TARGET_FILE_BYTES, FileLayout
from shelfpulse.sources.inputs import Inputs, collect_distinct_days

_ON_TIME = "to_date(received_at) <= to_date(dt)"


class ReportSpec(NamedTuple):
    table: str
    columns: str
    rank: str
    row_bytes: float = INITIAL_BYTES_PER_ROW


REPORTS = {
    "rank": ReportSpec("query_sku_rank", schemas.RANK_REPORT, "query_sku_rank"),
    "share": ReportSpec("query_sku_share", schemas.SHARE_REPORT, "query_rank"),
}


def open_report_table(
    spark: SparkSession,
    out_dir: str,
    report: str,
    database: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DayPartitionedTable:
    """Open the table for the 'rank' or 'share' report. See `open_day_table`."""
    return open_day_table(spark, out_dir, REPORTS[report], database, target_bytes)


def open_day_table(
    spark: SparkSession,
    out_dir: str,
    spec: ReportSpec,
    database: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DayPartitionedTable:
    """Open a day-partitioned table under `out_dir`, sorted by query and rank in files of about `target_bytes`.

    If no `database` is given, the table's catalog name is suffixed with a hash of the folder path.
    """
    (table, columns, rank_col, row_bytes), folder = spec, out_dir.rstrip("/")
    name = (
        f"{database}.{table}"
        if database
        else f"{table}_{sha256(folder.encode()).hexdigest()[:12]}"
    )
    layout = FileLayout(("query", rank_col, "sku"), target_bytes)
    return DayPartitionedTable(
        spark, f"{folder}/{table}", columns, name, layout, row_bytes
    )


def day_before(day: str) -> str:
    """Return the previous calendar day. Raises `ValueError` unless `day` is a valid `yyyy-MM-dd` date."""
    parsed = date.fromisoformat(day)
    if parsed.isoformat() != day:
        raise ValueError(f"expected a date written yyyy-MM-dd, got {day!r}")
    return (parsed - timedelta(days=1)).isoformat()


class _RankingMetadata(NamedTuple):
    """Metadata for a rank table partition: its `ranking` ID, and the day and ID of its rank-change baseline."""

    ranking: str
    earlier_day: str
    earlier_ranking: str


@dataclass(frozen=True)
class SearchReports:
    """Publishes daily partitions of the rank and share tables from one input folder."""

    inputs: Inputs
    ranks: DayPartitionedTable
    shares: DayPartitionedTable
    rules: RankRules

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        rules: RankRules = DEFAULT_RULES,
        database: str | None = None,
        target_bytes: int = TARGET_FILE_BYTES,
    ) -> SearchReports:
        """Open the report tables under `out_dir`, creating any that are missing."""
        folder = resolve_output_folder(spark, out_dir)
        ranks, shares = (
            open_report_table(spark, folder, report, database, target_bytes).create()
            for report in REPORTS
        )
        return cls(Inputs(spark, data_dir), ranks, shares, rules)

    def log_days(self) -> list[str]:
        return collect_distinct_days(self.inputs.read("search_log"))

    def publish(self, day: str, compare_day: str | None = None) -> None:
        """Overwrite one day's partition in both tables from a single log scan, stopping at the first failure."""
        self._publish_both([day], compare_day)

    def publish_days(self, days: Sequence[str]) -> None:
        """Publish both reports for the given days, oldest first, batching several days per scan."""
        for batch in batched(sorted(days), DAYS_PER_PASS):
            self._publish_both(batch)

    def publish_counts(
        self,
        days: Sequence[str],
        counts: SizedCheckpoint,
        compare_day: str | None = None,
    ) -> None:
        """Overwrite `days` in both tables, in the order given, from the output of `checkpoint_counts`."""
        shares = checkpoint(ranking.compute_exposure_shares(counts, self.rules))
        self._describe_and_publish(
            days, ranking.filter_top_shares(shares, self.rules), counts, compare_day
        )
        self._publish_shares(days, shares, counts)

    def publish_shares(self, days: Sequence[str], condition: str = "true") -> None:
        """Overwrite the share partitions for `days`, using the log rows that match `condition`."""
        with temporary_checkpoints():
            counts = self._counts(days, condition)
            self._publish_shares(
                days, ranking.compute_exposure_shares(counts, self.rules), counts
            )

    def publish_timely_shares(self) -> None:
        """Overwrite every day's share partition, using only the log rows received by the end of that day."""
        self.publish_shares(self.log_days(), _ON_TIME)

    def republish_late_shares(self) -> None:
        """Overwrite only the share partitions for days with late-arriving log rows."""
        self.publish_shares(
            collect_distinct_days(
                self.inputs.read("search_log").where(f"NOT ({_ON_TIME})")
            )
        )

    def publish_ranks(self, days: Sequence[str]) -> None:
        """Overwrite the rank partitions for `days`, oldest first, since each is compared with the previous day.

        Only that comparison depends on the order, so several days are ranked and enriched in one pass.
        """
        for batch in batched(sorted(days), DAYS_PER_PASS):
            with temporary_checkpoints():
                counts = self._counts(batch)
                self._describe_and_publish(
                    batch, ranking.rank_top_products(counts.rows, self.rules), counts
                )

    def refresh_movement(self) -> None:
        """Recompute rank changes for stored days whose baseline day has since been published or re-ranked.

        The ranks themselves do not change, so the log is not read and later days are unaffected.
        """
        metadata_by_day = self._comparisons()
        for day, meta in sorted(metadata_by_day.items()):
            if (
                meta.earlier_day in metadata_by_day
                and metadata_by_day[meta.earlier_day].ranking != meta.earlier_ranking
            ):
                enriched = self.ranks.read(day).drop("before_rank", "rank_change")
                self._publish_ranks(
                    day, enriched, enriched.count(), meta.earlier_day, meta.ranking
                )

    def _comparisons(self) -> dict[str, _RankingMetadata]:
        defaults = {
            day: _RankingMetadata("unknown", day_before(day), "")
            for day in self.ranks.days()
        }
        return defaults | {
            day: _RankingMetadata(*raw_meta.split("_"))
            for day, raw_meta in self.ranks.notes().items()
        }

    def _counts(self, days: Sequence[str], condition: str = "true") -> SizedCheckpoint:
        """Checkpoint pair counts for the log rows of `days` matching `condition`, measuring size in the same write."""
        log = self.inputs.read_days("search_log", *days).where(condition)
        exposures = exposure.filter_valid_exposures(log, self.rules.excluded_sort)
        return ranking.checkpoint_counts(
            ranking.nullify_unlisted_products(
                exposure.compute_pair_counts(exposures), self.rules
            ),
            self.rules,
        )

    def _publish_both(
        self, days: Sequence[str], compare_day: str | None = None
    ) -> None:
        with temporary_checkpoints():
            self.publish_counts(days, self._counts(days), compare_day)

    def _publish_shares(
        self, days: Sequence[str], shares: DataFrame, counts: SizedCheckpoint
    ) -> None:
        self.shares.replace(
            days, shares.drop("query_expo"), expected_rows=counts.measures["listed"]
        )

    def _describe_and_publish(
        self,
        days: Sequence[str],
        ranks: DataFrame,
        counts: SizedCheckpoint,
        compare_day: str | None = None,
    ) -> None:
        ranks = ranks.select(*exposure.PAIR_KEYS, "query_sku_rank")
        may_be_skewed = ranking.may_have_hot_products(counts, self.rules)
        items = self.inputs.read_days("item_dim", *days)
        pictures = self.inputs.read_days("item_picture", *days)
        enriched, metrics = checkpoint_with_metrics(
            catalog.with_product_details(
                checkpoint(ranks) if may_be_skewed else ranks,
                items,
                pictures,
                may_be_skewed,
            ),
            rows=f"array({', '.join(f'count_if(dt = {text_literal(day)})' for day in days)})",
        )
        for day, row_count in zip(days, metrics["rows"]):
            self._publish_ranks(
                day, enriched.where(f"dt = {text_literal(day)}"), row_count, compare_day
            )

    def _publish_ranks(
        self,
        day: str,
        enriched: DataFrame,
        row_count: int,
        compare_day: str | None,
        ranking_id: str | None = None,
    ) -> None:
        baseline_day = compare_day or day_before(day)
        baseline = self.ranks.read(baseline_day)
        baseline_meta = self._comparisons().get(baseline_day)
        meta = _RankingMetadata(
            ranking_id or uuid.uuid4().hex,
            baseline_day,
            baseline_meta.ranking if baseline_meta else "",
        )
        report = ranking.with_rank_change(
            enriched, with_columns(baseline, dt=text_literal(day))
        ).select(baseline.columns)
        self.ranks.replace([day], report, "_".join(meta), row_count)


def run_daily(
    spark: SparkSession,
    run_date: str,
    data_dir: str,
    out_dir: str,
    rules: RankRules = DEFAULT_RULES,
    database: str | None = None,
    compare_day: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Run the scheduled job, which publishes both reports for the day before `run_date`. It is idempotent.

    Ranks are compared with the stored report for `compare_day`, which defaults to the day before the report date.
    """
    day = day_before(run_date)
    SearchReports.open(spark, data_dir, out_dir, rules, database, target_bytes).publish(
        day, compare_day
    )


def run_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    rules: RankRules = DEFAULT_RULES,
    database: str | None = None,
    recreate: bool = False,
    max_days: int | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Backfill missing rank partitions, update rank changes for the days that follow them, and return the table.

    `max_days` caps the run so it fits a time slot; the next run resumes from there. `recreate` rebuilds the table.
    """
    reports = SearchReports.open(
        spark, data_dir, out_dir, rules, database, target_bytes
    )
    if recreate:
        reports.ranks.create(recreate=True)
    published_days = reports.ranks.days()
    reports.publish_ranks(
        [day for day in reports.log_days() if day not in published_days][:max_days]
    )
    reports.refresh_movement()
    return reports.ranks.read()


def sku_rank_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: RankRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the latest day's ranking for each high-volume query, with product details and rank changes."""
    reports = SearchReports.open(spark, data_dir, out_dir, rules)
    latest_days = reports.inputs.latest_days("search_log")
    missing_baseline_days = {day_before(day) for day in latest_days} - set(
        reports.ranks.days()
    )
    reports.publish_ranks([*missing_baseline_days, *latest_days])
    return reports.ranks.read(*latest_days)


def sku_share_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: RankRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the latest day's impressions, mean position, share and rank per query and product."""
    reports = SearchReports.open(spark, data_dir, out_dir, rules)
    latest_days = reports.inputs.latest_days("search_log")
    reports.publish_shares(latest_days)
    return reports.shares.read(*latest_days)


def sku_rank_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: RankRules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill the rank table for every day in the log: one day as a trial run, then the rest."""
    folder = resolve_output_folder(spark, out_dir)
    run_backfill(spark, data_dir, folder, rules, max_days=1)
    return run_backfill(spark, data_dir, folder, rules)


def daily_ranking_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: RankRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the daily job for every day in the log, rerun the last day, and return counts per report partition."""
    folder = resolve_output_folder(spark, out_dir)
    reports = SearchReports.open(spark, data_dir, folder, rules)
    days = reports.log_days()
    for day in days + days[-1:]:
        run_daily(
            spark,
            str(date.fromisoformat(day) + timedelta(days=1)),
            data_dir,
            folder,
            rules,
        )

    ranks = reports.ranks.read().selectExpr(
        "'rank' AS report", *exposure.PAIR_KEYS, "before_rank"
    )
    shares = reports.shares.read().selectExpr(
        "'share' AS report", *exposure.PAIR_KEYS, "NULL AS before_rank"
    )
    # Aggregate in stages, since two distinct counts in one aggregation would triple the rows.
    pairs = ranks.unionByName(shares).groupBy("report", *exposure.PAIR_KEYS)
    pairs = pairs.agg(
        *aliased_exprs(n_rows="count(*)", n_compared="count(before_rank)")
    )
    sum_exprs = aliased_exprs(n_rows="sum(n_rows)", n_compared="sum(n_compared)")
    query_counts = pairs.groupBy("report", "dt", "query").agg(
        *sum_exprs, *aliased_exprs(n_pairs="count(*)")
    )
    daily_counts = query_counts.groupBy("report", "dt").agg(
        *sum_exprs, *aliased_exprs(n_pairs="sum(n_pairs)", n_queries="count(query)")
    )
    runs = spark.range(1).selectExpr(f"explode({sql_string_array(days)}) AS dt")
    runs = with_columns(runs, report="explode(array('rank', 'share'))").join(
        daily_counts, ["report", "dt"], "left"
    )
    return runs.fillna(0).selectExpr(
        f"{shift_day('dt', 1)} AS run_date",
        "report",
        "dt",
        "n_rows",
        "n_queries",
        "n_pairs",
        "IF(report = 'rank', n_compared, NULL) AS n_compared",
    )


def share_report_late_rerun(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: RankRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish shares from on-time rows, reprocess the days with late-arriving rows, and compare the results."""
    reports = SearchReports.open(spark, data_dir, out_dir, rules)
    reports.publish_timely_shares()
    initial_shares = reports.shares.read().selectExpr(
        "struct(dt, query, sku) AS pair",
        "expo_cnt AS first_expo_cnt",
        "query_rank AS first_rank",
    )
    reports.republish_late_shares()
    final_shares = reports.shares.read().selectExpr(
        "struct(dt, query, sku) AS pair", "expo_cnt", "query_rank"
    )
    comparison = final_shares.join(initial_shares, "pair", "left")
    return comparison.selectExpr(
        "pair.*", "expo_cnt", "query_rank", "first_expo_cnt", "first_rank"
    )
