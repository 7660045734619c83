"""Rank products for each search query."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from shelfpulse.functions.columns import aliased_exprs, with_columns
from shelfpulse.functions.times import shift_day
from shelfpulse.operators.groups import Groups, group_by_size, group_sized_checkpoint
from shelfpulse.operators.search.exposure import (
    EXCLUDED_SORT,
    MEAN_INDEX,
    PAIR_KEYS,
    aggregate_exposures,
    compute_page_view_counts,
)
from shelfpulse.operators.skew import (
    SizedCheckpoint,
    max_group_rows,
    checkpoint_with_sizes,
)
from shelfpulse.session import checkpoint

# Sort by impressions descending, then by mean list position ascending.
EXPOSURE_SORT_ORDER = ("-expo_cnt", "sku_avg_index")

_RANK_CHANGE = "before_rank - query_sku_rank"


@dataclass(frozen=True)
class RankRules:
    """Eligibility rules for ranking. Both minimums are exclusive; `top_n` is inclusive."""

    min_sku_expo: int = 1
    min_query_expo: int = 1000
    top_n: int = 500
    excluded_sort: str = EXCLUDED_SORT


DEFAULT_RULES = RankRules()


def checkpoint_counts(
    counts: DataFrame, rules: RankRules = DEFAULT_RULES
) -> SizedCheckpoint:
    """Checkpoint pair counts, recording group sizes by query and day and totals of `listed` pairs and `impressions`.

    Sorting within partitions keeps a query's rows together, which improves compression in files and later shuffles.
    """
    counts = counts.sortWithinPartitions(xxhash64("query", "dt"))
    eligible_count = f"count_if(expo_cnt > {rules.min_sku_expo})"
    return checkpoint_with_sizes(
        counts,
        "query",
        "dt",
        listed=eligible_count,
        impressions="coalesce(sum(expo_cnt), 0)",
    )


def nullify_unlisted_products(
    counts: DataFrame, rules: RankRules = DEFAULT_RULES
) -> DataFrame:
    """Null out the SKU and position of pairs with too few impressions to rank. They only count towards query totals."""
    masked_columns = {
        column: f"IF(expo_cnt > {rules.min_sku_expo}, {column}, NULL)"
        for column in ("sku", "sku_avg_index")
    }
    return with_columns(counts, **masked_columns)


def may_have_hot_products(
    counts: SizedCheckpoint, rules: RankRules = DEFAULT_RULES
) -> bool:
    """Check from the `checkpoint_counts` totals whether one product's ranks could exceed the per-task row limit."""
    max_queries = counts.measures["impressions"] // max(rules.min_query_expo + 1, 1)
    return max_queries > max_group_rows(counts.rows.sparkSession)


def with_query_totals(counts: DataFrame, query_groups: Groups) -> DataFrame:
    """Add `query_expo`, the query's total daily impressions across all products."""
    return query_groups.with_totals(counts, query_expo="sum(expo_cnt)")


def find_high_volume_queries(
    counts: DataFrame, rules: RankRules = DEFAULT_RULES
) -> DataFrame:
    """Return `query_expo` for each day and query with enough impressions to be ranked."""
    totals = counts.groupBy("dt", "query").agg(
        *aliased_exprs(query_expo="sum(expo_cnt)")
    )
    return totals.where(f"query_expo > {rules.min_query_expo}")


def rank_top_products(counts: DataFrame, rules: RankRules = DEFAULT_RULES) -> DataFrame:
    """Return the top products of each high-volume query with `query_sku_rank`, including ties at the cutoff.

    Up to the window group limit threshold, Spark applies the top-N filter within each task before the
    shuffle, so skewed queries need no special handling. Above it, they are ranked using range partitioning.
    `counts` is scanned more than once; pass it stored or checkpointed.
    """
    eligible = counts.where(f"expo_cnt > {rules.min_sku_expo}")
    if rules.top_n <= int(
        counts.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank_expr = f"rank() OVER (PARTITION BY query, dt ORDER BY {', '.join(EXPOSURE_SORT_ORDER)})"
        ranked = with_columns(eligible, query_sku_rank=rank_expr)
    else:
        grouped = group_by_size(eligible, "query", "dt")
        ranked = grouped.apply(
            lambda df, groups: groups.with_rank(
                df, "query_sku_rank", EXPOSURE_SORT_ORDER
            )
        )
    top_products = ranked.where(f"query_sku_rank <= {rules.top_n}")
    return top_products.join(
        find_high_volume_queries(counts, rules), ["dt", "query"], "left_semi"
    )


def with_rank_change(ranks: DataFrame, previous_ranks: DataFrame) -> DataFrame:
    """Add `before_rank` and `rank_change`, which is positive for a product that moved up and null for a new one.

    `previous_ranks` must already have `dt` shifted to the day it is compared with. It may contain
    duplicate pairs, as a stored report does.
    """
    baseline = previous_ranks.groupBy(*PAIR_KEYS).agg(
        *aliased_exprs(before_rank="min(query_sku_rank)")
    )
    return with_columns(
        ranks.join(baseline, list(PAIR_KEYS), "left"), rank_change=_RANK_CHANGE
    )


def with_daily_rank_change(ranks: DataFrame) -> DataFrame:
    """Compute the `with_rank_change` columns for multiple days, comparing each with the previous calendar day."""
    window = "OVER (PARTITION BY query, sku ORDER BY dt)"
    has_previous_day = f"sku IS NOT NULL AND lag(dt) {window} = {shift_day('dt', -1)}"
    previous_rank_expr = (
        f"IF({has_previous_day}, lag(query_sku_rank) {window}, NULL) AS before_rank"
    )
    return with_columns(
        ranks.selectExpr(*PAIR_KEYS, "query_sku_rank", previous_rank_expr),
        rank_change=_RANK_CHANGE,
    )


def compute_exposure_shares(
    counts: SizedCheckpoint, rules: RankRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each product's impression share and rank within every query, without a top-N limit.

    Products with too few impressions to rank still count towards the total. `counts` comes from `checkpoint_counts`.
    """

    def rank_products(df: DataFrame, query_groups: Groups) -> DataFrame:
        eligible = with_query_totals(df, query_groups).where(
            f"expo_cnt > {rules.min_sku_expo}"
        )
        return query_groups.with_rank(eligible, "query_rank", EXPOSURE_SORT_ORDER)

    ranked = group_sized_checkpoint(counts).apply(rank_products)
    ratio_expr = "expo_cnt / query_expo AS query_expo_ratio"
    return ranked.selectExpr(
        *PAIR_KEYS, "expo_cnt", "sku_avg_index", ratio_expr, "query_rank", "query_expo"
    )


def filter_top_shares(shares: DataFrame, rules: RankRules = DEFAULT_RULES) -> DataFrame:
    """Filter `compute_exposure_shares` output to the same rows as `rank_top_products`, without ranking again."""
    top_products = shares.where(
        f"query_expo > {rules.min_query_expo} AND query_rank <= {rules.top_n}"
    )
    return top_products.withColumnRenamed("query_rank", "query_sku_rank")


def compute_page_view_ranks(
    exposures: DataFrame, rules: RankRules = DEFAULT_RULES
) -> DataFrame:
    """Rank each product both by all impressions and by its first impression per page view."""

    def add_ranks(df: DataFrame, query_groups: Groups) -> DataFrame:
        ranked = query_groups.with_rank(df, "query_rank", EXPOSURE_SORT_ORDER)
        return query_groups.with_rank(
            ranked, "first_rank", ["-first_cnt", "first_avg_index"]
        )

    eligible = checkpoint(
        compute_page_view_counts(exposures).where(f"expo_cnt > {rules.min_sku_expo}")
    )
    ranks = group_by_size(eligible, "query", "dt").apply(add_ranks)
    return ranks.selectExpr(
        *PAIR_KEYS,
        "expo_cnt",
        "first_cnt",
        "first_avg_index",
        "query_rank",
        "first_rank",
    )


def find_top_queries(exposures: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each product's top queries by total impressions across all days."""
    sums = checkpoint(
        aggregate_exposures(exposures.where("sku IS NOT NULL"), ["sku", "query"])
    )
    ranked = with_columns(
        sums, place="row_number() OVER (PARTITION BY sku ORDER BY expo_cnt DESC, query)"
    )
    totals = sums.groupBy("sku").agg(*aliased_exprs(sku_expo="sum(expo_cnt)"))
    top_queries = ranked.where(f"place <= {top_n}").join(totals, "sku")
    return top_queries.selectExpr(
        "sku",
        "place",
        "query",
        "expo_cnt",
        f"{MEAN_INDEX} AS sku_avg_index",
        "expo_cnt / sku_expo AS sku_share",
    )
