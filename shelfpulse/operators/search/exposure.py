"""Validate search impressions and aggregate them by query and product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import aliased_exprs, text_literal, with_columns
from shelfpulse.functions.text import is_zero
from shelfpulse.operators.groups import Groups, group_by_size

PAIR_KEYS = ("dt", "query", "sku")

# Results sorted by price do not reflect the search ranking.
EXCLUDED_SORT = "price"

MEAN_INDEX = "try_divide(index_sum, index_cnt)"

_IMPRESSIONS_PER_TASK = 1_500_000


def exposure_rules(excluded_sort: str = EXCLUDED_SORT) -> dict[str, str]:
    """Return the named validation predicates for a log row, in order. A null result counts as a failure."""
    return {
        "dim_type": "dim_type = 'app'",
        "source_code": "source_code = 0",
        "cheat_l1": is_zero("cheat_tag['L1']"),
        "cheat_l2": is_zero("cheat_tag['L2_pv_logid']"),
        "key_word": "key_word != ''",
        "true_expo": "true_expo = 1",
        "sort_type": f"sort_type != {text_literal(excluded_sort)}",
    }


def with_query(log: DataFrame) -> DataFrame:
    """Add `query`, the lowercased keyword. Whitespace is preserved because it distinguishes searches."""
    return with_columns(log, query="lower(key_word)")


def filter_valid_exposures(
    log: DataFrame, excluded_sort: str = EXCLUDED_SORT
) -> DataFrame:
    """Keep impressions that a real user saw in the app after typing a search, and add `query`."""
    return with_query(log.where(" AND ".join(exposure_rules(excluded_sort).values())))


def with_outcome(log: DataFrame, excluded_sort: str = EXCLUDED_SORT) -> DataFrame:
    """Add `outcome`: the name of the first validation rule that the row fails, or 'valid'."""
    when_clauses = (
        f"WHEN ({predicate}) IS NOT TRUE THEN '{name}'"
        for name, predicate in exposure_rules(excluded_sort).items()
    )
    return with_columns(log, outcome=f"CASE {' '.join(when_clauses)} ELSE 'valid' END")


def compute_outcome_shares(outcomes: DataFrame) -> DataFrame:
    """Count rows per day and outcome, and compute their share of the daily total."""
    counts = outcomes.groupBy("dt", "outcome").agg(*aliased_exprs(n_rows="count(*)"))
    return with_columns(counts, day_share="n_rows / sum(n_rows) OVER (PARTITION BY dt)")


def aggregate_exposures(
    exposures: DataFrame, keys: Sequence[str] = PAIR_KEYS, **extra_aggs: str
) -> DataFrame:
    """Aggregate impressions and list positions per key into sums that are additive across batches."""
    agg_exprs = aliased_exprs(
        expo_cnt="count(*)",
        index_sum="sum(list_index)",
        index_cnt="count(list_index)",
        **extra_aggs,
    )
    return exposures.groupBy(*keys).agg(*agg_exprs)


def to_partial_sums(exposures: DataFrame) -> DataFrame:
    """Project impressions to the `aggregate_exposures` schema so they merge with stored sums in one shuffle."""
    position_exprs = (
        "bigint(list_index) AS index_sum",
        "IF(list_index IS NULL, 0L, 1L) AS index_cnt",
    )
    return exposures.selectExpr(*PAIR_KEYS, "1L AS expo_cnt", *position_exprs)


def counts_from_sums(sums: DataFrame) -> DataFrame:
    """Convert the sums per day, query and product to `expo_cnt` and the mean position `sku_avg_index`."""
    return sums.selectExpr(*PAIR_KEYS, "expo_cnt", f"{MEAN_INDEX} AS sku_avg_index")


def compute_pair_counts(exposures: DataFrame) -> DataFrame:
    """Compute `expo_cnt` and `sku_avg_index` per day, query and product. Duplicates count; null SKUs form one group."""
    return counts_from_sums(aggregate_exposures(exposures))


def compute_page_view_counts(exposures: DataFrame) -> DataFrame:
    """Compute the `compute_pair_counts` metrics with and without deduplicating products within each page view.

    Deduplication keeps the earliest impression, breaking ties by lowest list index. Impressions without a
    page view ID cannot be identified as duplicates, so they all count.

    Rows are partitioned by page view so their repeated values compress well in the shuffle. Only
    oversized page views are pre-aggregated and distributed by product. `exposures` is scanned twice.
    """
    first_impression = "min(struct(request_time IS NULL, request_time, list_index IS NULL, list_index))"

    def aggregate_page_views(df: DataFrame, _: Groups) -> DataFrame:
        # Using a hash as the first key avoids most string comparisons in the sort.
        hashed = with_columns(df, _hash="xxhash64(_view, sku)")
        return aggregate_exposures(
            hashed,
            ("_hash", "_view", "pvid", *PAIR_KEYS),
            first_index=f"{first_impression}.list_index",
        )

    view_key = (
        "xxhash64(dt, query, pvid, IF(pvid IS NULL, request_time, NULL)) AS _view"
    )
    impressions = exposures.selectExpr(
        view_key, "request_time", "pvid", *PAIR_KEYS, "list_index"
    )
    view_sums = group_by_size(
        impressions, "_view", task_rows=_IMPRESSIONS_PER_TASK
    ).apply(aggregate_page_views)
    return view_sums.groupBy(*PAIR_KEYS).agg(
        *aliased_exprs(
            expo_cnt="sum(expo_cnt)",
            sku_avg_index="try_divide(sum(index_sum), sum(index_cnt))",
            first_cnt="sum(IF(pvid IS NULL, expo_cnt, 1))",
            first_avg_index="""try_divide(
                sum(IF(pvid IS NULL, index_sum, first_index)),
                sum(IF(pvid IS NULL, index_cnt, IF(first_index IS NULL, 0, 1))))""",
        )
    )
