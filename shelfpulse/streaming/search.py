"""Streaming tables over the search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.columns import aliased_exprs, with_columns
from shelfpulse.functions.times import hour_start, shift_day
from shelfpulse.operators.groups import group_by_size
from shelfpulse.operators.search import exposure, ranking
from shelfpulse.operators.search.exposure import MEAN_INDEX, PAIR_KEYS
from shelfpulse.session import checkpoint
from shelfpulse.sources import files
from shelfpulse.sources.inputs import Inputs, collect_distinct_days
from shelfpulse.sources.upsert_table import (
    UpsertTable,
    appended,
    keep_latest_by,
    sum_by,
)
from shelfpulse.streaming.repeats import deduplicate_exposures
from shelfpulse.streaming.runner import StreamingTable, catch_up, store_once

_FILTER_COLUMNS = (
    "dim_type",
    "source_code",
    "cheat_tag",
    "key_word",
    "true_expo",
    "sort_type",
)
_PAIR_SCHEMA = "dt STRING, query STRING, sku STRING"
_SUMS_SCHEMA = "expo_cnt BIGINT, index_sum BIGINT, index_cnt BIGINT"

# Log bytes per state partition and per daily page view bucket, used to size a new stream.
_PARTITION_LOG_BYTES = 8 * 1024 * 1024
_BUCKET_LOG_BYTES = 1024 * 1024
_MIN_BUCKETS = 128


class _StreamingExposures(StreamingTable):
    """Base class for tables that consume the search log's valid impressions."""

    source = "search_log"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return exposure.filter_valid_exposures(stream).drop(*_FILTER_COLUMNS)


class StreamingShares(_StreamingExposures):
    """Impressions per day, query and product. Shares are computed on read, as one row changes all of a query's shares."""

    columns = (*_FILTER_COLUMNS, "dt", "sku", "list_index")

    def __init__(self, inputs: Inputs, folder: str) -> None:
        schema = f"{_PAIR_SCHEMA}, {_SUMS_SCHEMA}"
        self.sums = UpsertTable(
            inputs.spark, f"{folder}/pair_sums", schema, sum_by(*PAIR_KEYS)
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.add(batch, batch_id)

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Add the batch to the running totals and return the batch's aggregates."""
        return self.sums.upsert(exposure.aggregate_exposures(batch), batch_id)

    def read(self) -> DataFrame:
        counts = group_by_size(
            checkpoint(exposure.counts_from_sums(self.sums.read())), "query", "dt"
        )
        eligible_df = counts.apply(ranking.with_query_totals).where(
            f"expo_cnt > {ranking.DEFAULT_RULES.min_sku_expo}"
        )
        return with_columns(eligible_df, query_expo_ratio="expo_cnt / query_expo").drop(
            "query_expo"
        )


class LiveRanks(_StreamingExposures):
    """Product ranks and rank changes for high-volume queries. Each batch recomputes only the affected queries."""

    columns = StreamingShares.columns

    def __init__(self, inputs: Inputs, folder: str) -> None:
        schema = f"{_PAIR_SCHEMA}, query_sku_rank INT, before_rank INT, rank_change INT"
        self.shares = StreamingShares(inputs, folder)
        self.ranks = UpsertTable(
            inputs.spark, f"{folder}/ranks", schema, keep_latest_by("dt", "query")
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Overwrite the affected rankings in full, so that query-product pairs can drop out.

        The next day's rankings are also overwritten, since their rank changes depend on the affected day.
        """
        affected_keys = checkpoint(
            self.shares.add(batch, batch_id).select("dt", "query").distinct()
        )

        def expand_keys(*day_offsets: int) -> DataFrame:
            return with_columns(
                affected_keys,
                dt=f"explode(array({', '.join(shift_day('dt', offset) for offset in day_offsets)}))",
            )

        sums = self.shares.sums.read(
            lambda rows: _filter_with_day_pruning(
                rows, expand_keys(-1, 0, 1), ["dt", "query"]
            )
        )
        ranked_df = ranking.with_daily_rank_change(
            ranking.rank_top_products(checkpoint(exposure.counts_from_sums(sums)))
        )
        self.ranks.upsert(
            ranked_df.join(expand_keys(0, 1), ["dt", "query"], "left_semi"), batch_id
        )

    def read(self) -> DataFrame:
        return self.ranks.read()


class LiveTraffic(_StreamingExposures):
    """Hourly impressions per query, with their mean position and the number that arrived over an hour late."""

    columns = (*_FILTER_COLUMNS, "request_time", "received_at", "list_index")

    def __init__(self, inputs: Inputs, folder: str) -> None:
        schema = (
            f"query STRING, hour_start TIMESTAMP_NTZ, {_SUMS_SCHEMA}, late_cnt BIGINT"
        )
        self.sums = UpsertTable(
            inputs.spark, f"{folder}/hourly_sums", schema, sum_by("query", "hour_start")
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        hourly_df = with_columns(
            batch.where("request_time IS NOT NULL"),
            hour_start=hour_start("request_time"),
        )
        late_count_expr = "count_if(received_at - request_time > INTERVAL 1 HOUR)"
        self.sums.upsert(
            exposure.aggregate_exposures(
                hourly_df, ["query", "hour_start"], late_cnt=late_count_expr
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.sums.read().selectExpr(
            "query", "hour_start", "expo_cnt", f"{MEAN_INDEX} AS avg_index", "late_cnt"
        )


class LiveFirstExposures(_StreamingExposures):
    """Valid impressions, deduplicated within each page view. Rows with a null `pvid` are always kept.

    Previously seen keys are held in Spark's state store, and a batch loads only the buckets for its own page
    views. There is no watermark, as a duplicate may arrive at any time.
    """

    columns = (*_FILTER_COLUMNS, "dt", "sku", "pvid")

    def __init__(self, inputs: Inputs, folder: str) -> None:
        self.passed = UpsertTable(
            inputs.spark,
            f"{folder}/first_exposures",
            f"{_PAIR_SCHEMA}, pvid STRING",
            appended,
        )
        self._buckets_path = f"{folder}/page_view_buckets"

    def lay_out_state(self, source_bytes: int) -> int:
        if not files.exists(self.passed.spark, self._buckets_path):
            buckets_per_day = max(source_bytes // _BUCKET_LOG_BYTES, _MIN_BUCKETS)
            files.write_text(
                self.passed.spark, self._buckets_path, str(buckets_per_day)
            )
        return source_bytes // _PARTITION_LOG_BYTES

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_exposures(
            super().prepare(stream),
            int(files.read_text(self.passed.spark, self._buckets_path)),
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        store_once(self.passed, batch, batch_id)

    def read(self) -> DataFrame:
        return self.passed.read()


def _filter_with_day_pruning(
    rows: DataFrame, keys_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Semi-join `rows` with `keys_df`, filtering on literal `dt` values so that files for other days are skipped."""
    return rows.where(rows["dt"].isin(collect_distinct_days(keys_df))).join(
        keys_df, join_keys, "left_semi"
    )


def stream_share_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the share report incrementally and return it once the log has been processed."""
    return catch_up(spark, StreamingShares, data_dir, out_dir)


def stream_sku_rank(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update ranks and rank changes for high-volume queries and return them once the log has been processed."""
    return catch_up(spark, LiveRanks, data_dir, out_dir)


def stream_query_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build hourly traffic metrics per query from the log stream, as input for monitoring."""
    return catch_up(spark, LiveTraffic, data_dir, out_dir)


def stream_first_exposures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the log stream and count the remaining impressions and page views per day and query."""
    deduplicated_df = catch_up(spark, LiveFirstExposures, data_dir, out_dir)
    return deduplicated_df.groupBy("dt", "query").agg(
        *aliased_exprs(first_cnt="count(*)", page_views="count(DISTINCT pvid)")
    )
