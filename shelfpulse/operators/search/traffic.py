"""Build hourly search traffic series for monitoring and attribute traffic changes to products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import (
    column_list,
    aliased_exprs,
    sql_string_array,
    with_columns,
)
from shelfpulse.functions.times import hour_start
from shelfpulse.operators.groups import GroupedRows, Groups, group_by_size
from shelfpulse.operators.search.exposure import MEAN_INDEX
from shelfpulse.operators.search.movement import align_with_previous_day
from shelfpulse.operators.search.ranking import (
    EXPOSURE_SORT_ORDER,
    DEFAULT_RULES,
    with_query_totals,
)
from shelfpulse.operators.series.points import POINTS_PER_TASK
from shelfpulse.session import checkpoint


def with_hour(exposures: DataFrame) -> DataFrame:
    """Add `ds`, the request time truncated to the hour, or null if the device timestamp falls outside `dt`."""
    return with_columns(
        exposures,
        ds=f"IF(to_date(request_time) = to_date(dt), {hour_start('request_time')}, NULL)",
    )


def build_hourly_series(
    counts: DataFrame,
    keys: Sequence[str],
    days: Sequence[str],
    min_expo: int = DEFAULT_RULES.min_query_expo,
    always: str = "false",
) -> GroupedRows:
    """Build a zero-filled hourly `(ds, y)` series over `days` for each key with more than `min_expo` total impressions.

    Keys matching the `always` predicate bypass the threshold. `counts` holds `expo_cnt` by key and `ds`. Each
    key collects at most 24 hourly values per day, regardless of its traffic volume.
    """
    hourly_counts = counts.groupBy(*keys, "ds").agg(*aliased_exprs(y="sum(expo_cnt)"))
    observed_series = hourly_counts.groupBy(*keys).agg(
        *aliased_exprs(total="sum(y)", hours="collect_list(struct(ds, y))")
    )
    daily_zeros_expr = "transform(sequence(0, 23), h -> struct(timestampadd(HOUR, h, to_timestamp_ntz(day)) AS ds, 0L AS y))"
    zero_fill_expr = (
        f"flatten(transform({sql_string_array(days)}, day -> {daily_zeros_expr}))"
    )
    padded = observed_series.where(f"total > {min_expo} OR {always}").selectExpr(
        *keys, f"inline(concat(hours, {zero_fill_expr}))"
    )
    points = (
        padded.where("ds IS NOT NULL")
        .groupBy(*keys, "ds")
        .agg(*aliased_exprs(y="sum(y)"))
    )
    return group_by_size(checkpoint(points), *keys, task_rows=POINTS_PER_TASK)


def find_share_movers(
    sums: DataFrame, keys: Sequence[str], top_n: int = 3
) -> DataFrame:
    """Return the products with the largest day-over-day traffic share change per key, with both days' ranks.

    `sums` holds exposure sums by `dt`, key and `sku`.
    """

    def rank_products(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.with_rank(
            with_query_totals(df, groups), "sku_rank", EXPOSURE_SORT_ORDER
        )

    agg_exprs = aliased_exprs(
        **{
            column: f"sum({column})"
            for column in ("expo_cnt", "index_sum", "index_cnt")
        }
    )
    counts = with_columns(
        sums.groupBy("dt", *keys, "sku").agg(*agg_exprs), sku_avg_index=MEAN_INDEX
    )
    ranked = (
        group_by_size(checkpoint(counts), *keys, "dt")
        .apply(rank_products)
        .where("sku IS NOT NULL")
    )
    aligned_shares = align_with_previous_day(
        ranked, [*keys, "sku"], "struct(expo_cnt / query_expo AS share, sku_rank)"
    )
    share_changes = aligned_shares.selectExpr(
        "dt",
        *keys,
        "sku",
        "coalesce(now.share, 0) - coalesce(before.share, 0) AS share_change",
        "now.sku_rank",
        "before.sku_rank AS before_rank",
    )
    row_number_expr = f"row_number() OVER (PARTITION BY dt, {column_list(keys)} ORDER BY abs(share_change) DESC, sku)"
    return with_columns(share_changes, place=row_number_expr).where(f"place <= {top_n}")
