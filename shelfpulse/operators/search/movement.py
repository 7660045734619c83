"""Day-over-day rank and share changes, and exposure concentration metrics.

A window partitioned by query and product has at most one row per day, so it needs no skew handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import aliased_exprs, with_columns
from shelfpulse.functions.times import shift_day


def align_with_previous_day(
    df: DataFrame, keys: Sequence[str], value_expr: str
) -> DataFrame:
    """Return `value_expr` as `now` and `before` for each `dt` and key present on that day or the previous one.

    Equivalent to a null-safe full outer self-join, but needs only one scan.
    """
    stacked = df.selectExpr(
        *keys,
        f"stack(2, dt, {value_expr}, NULL, {shift_day('dt', 1)}, NULL, {value_expr}) AS (dt, now, before)",
    )
    return stacked.groupBy("dt", *keys).agg(
        *aliased_exprs(now="max(now)", before="max(before)")
    )


def _align_daily_ranks(ranks: DataFrame) -> DataFrame:
    return align_with_previous_day(
        ranks.where("sku IS NOT NULL"), ["query", "sku"], "query_sku_rank"
    )


def find_top_movers(ranks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the products with the largest rank gains and the largest losses per query and day."""
    rank_changes = (
        _align_daily_ranks(ranks)
        .where("now != before")
        .selectExpr(
            "*",
            "before - now AS rank_change",
            "IF(before > now, 'up', 'down') AS direction",
        )
    )
    row_number_expr = "row_number() OVER (PARTITION BY query, dt, direction ORDER BY abs(rank_change) DESC, now, sku)"
    top_movers = with_columns(rank_changes, place=row_number_expr).where(
        f"place <= {top_n}"
    )
    return top_movers.selectExpr(
        "dt",
        "query",
        "direction",
        "place",
        "sku",
        "now AS query_sku_rank",
        "before AS before_rank",
        "rank_change",
    )


def compute_rank_churn(ranks: DataFrame, days: DataFrame) -> DataFrame:
    """Count the products that entered, exited or moved within each query's ranking, for every `dt` in `days`."""
    agg_exprs = aliased_exprs(
        entered="count_if(before IS NULL)",
        exited="count_if(now IS NULL)",
        moved_up="count_if(now < before)",
        moved_down="count_if(now > before)",
        unchanged="count_if(now = before)",
        mean_abs_change="avg(abs(now - before))",
    )
    changes = _align_daily_ranks(ranks).groupBy("dt", "query").agg(*agg_exprs)
    return changes.join(days.select("dt").distinct(), "dt", "left_semi")


def compute_rank_stability(ranks: DataFrame) -> DataFrame:
    """Compute days ranked, rank statistics and the longest streak per query and product."""
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    streak_id = "unix_date(to_date(dt)) - row_number() OVER (PARTITION BY query, sku ORDER BY dt)"
    daily_ranks = with_columns(ranks.where("sku IS NOT NULL"), streak=streak_id)
    daily_ranks = with_columns(
        daily_ranks, streak_days="count(*) OVER (PARTITION BY query, sku, streak)"
    )
    return daily_ranks.groupBy("query", "sku").agg(
        *aliased_exprs(
            days_ranked="count(*)",
            first_dt="min(dt)",
            last_dt="max(dt)",
            best_rank="min(query_sku_rank)",
            worst_rank="max(query_sku_rank)",
            mean_rank="avg(query_sku_rank)",
            longest_streak="max(streak_days)",
        )
    )


def compute_concentration(counts: DataFrame) -> DataFrame:
    """Measure how concentrated each query's daily exposure is among its products.

    Products with equal counts are first aggregated into one bucket. A query with n impressions has fewer
    than sqrt(2n) buckets, regardless of its number of products.
    """
    buckets = counts.groupBy("dt", "query", "expo_cnt").agg(
        *aliased_exprs(skus="count(*)", expo="sum(expo_cnt)")
    )
    cumulative_window = "OVER (PARTITION BY query, dt ORDER BY expo_cnt DESC)"
    buckets = with_columns(
        buckets,
        skus_above=f"sum(skus) {cumulative_window} - skus",
        expo_above=f"sum(expo) {cumulative_window} - expo",
        query_expo="sum(expo) OVER (PARTITION BY query, dt)",
    )
    remaining_to_half = "greatest((query_expo + 1) div 2 - expo_above, 0)"
    return buckets.groupBy("dt", "query", "query_expo").agg(
        *aliased_exprs(
            n_skus="sum(skus)",
            top10_share="sum(least(skus, greatest(10 - skus_above, 0)) * expo_cnt) / query_expo",
            hhi="sum(double(expo) * expo_cnt) / query_expo / query_expo",
            skus_for_half=f"sum(least(skus, ({remaining_to_half} + expo_cnt - 1) div expo_cnt))",
        )
    )


def compute_share_shift(counts: DataFrame) -> DataFrame:
    """Compute the fraction (0 to 1) of each query's exposure that shifted between products since the previous day.

    Products with the same current and previous counts are aggregated into one row before the per-query window.
    """
    aligned_counts = align_with_previous_day(
        counts, ["query", "sku"], "expo_cnt"
    ).fillna(0, ["now", "before"])
    buckets = with_columns(
        aligned_counts.groupBy("dt", "query", "now", "before").agg(
            *aliased_exprs(skus="count(*)")
        ),
        query_expo="sum(now * skus) OVER (PARTITION BY query, dt)",
        before_expo="sum(before * skus) OVER (PARTITION BY query, dt)",
    ).where("query_expo > 0 AND before_expo > 0")
    return buckets.groupBy("dt", "query", "query_expo", "before_expo").agg(
        *aliased_exprs(
            share_shift="least(sum(skus * abs(now / query_expo - before / before_expo)) / 2, 1)",
            new_share="sum(IF(before = 0, now * skus, 0)) / query_expo",
        )
    )
