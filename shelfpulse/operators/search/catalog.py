"""Enrich and aggregate search exposure using the daily product snapshots.

Snapshots grow with the catalog, so none has a broadcast hint. One product may appear under most
queries, so every lookup uses a salted join to handle skew. This scans the counts or ranks twice; pass
them stored or checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import aliased_exprs, with_columns
from shelfpulse.operators.groups import Groups, group_by_size
from shelfpulse.operators.search.ranking import (
    DEFAULT_RULES,
    RankRules,
    with_query_totals,
)
from shelfpulse.operators.skew import salted_join
from shelfpulse.session import checkpoint

PRODUCT_KEYS = ("dt", "sku")
CATEGORY_PATH = (
    "item_first_cate_name",
    "item_second_cate_name",
    "item_third_cate_name",
)
ATTRIBUTES = (
    "shop_id",
    "supplier_code",
    "item_name",
    "brand_code",
    "brand_name",
    *CATEGORY_PATH,
)


def select_active_products(snapshot: DataFrame, *columns: str) -> DataFrame:
    """Select `dt`, `sku` and the given columns for the active products in a snapshot."""
    valid = snapshot.where("sku_valid_flag = 1 AND item_sku_id IS NOT NULL")
    return valid.selectExpr("dt", "item_sku_id AS sku", *columns)


def get_distinct_item_versions(items: DataFrame) -> DataFrame:
    """Return the distinct attribute rows of active products. A product may have several versions."""
    return select_active_products(items, *ATTRIBUTES).distinct()


def with_product_details(
    ranks: DataFrame, items: DataFrame, pictures: DataFrame, may_be_hot: bool = True
) -> DataFrame:
    """Left join attributes and pictures, returning one row per combination and nulls for unmatched products.

    If `may_be_hot` is false (no hot product keys), `ranks` is scanned only once.
    """
    # Collapse duplicate picture rows into a count for the join, then restore them afterwards.
    picture_paths = (
        select_active_products(pictures, "square_pic_path")
        .groupBy(*PRODUCT_KEYS, "square_pic_path")
        .agg(*aliased_exprs(copies="count(*)"))
    )
    enriched = salted_join(
        ranks,
        [get_distinct_item_versions(items), picture_paths],
        PRODUCT_KEYS,
        "left",
        may_be_hot,
    )
    return with_columns(enriched, copies="explode_outer(sequence(1L, copies))").drop(
        "copies"
    )


def find_key_conflicts(items: DataFrame, pictures: DataFrame) -> DataFrame:
    """Find products whose duplicate join keys make `with_product_details` expand one row into `fan_out` rows."""
    version_counts = (
        select_active_products(items, *ATTRIBUTES)
        .groupBy(*PRODUCT_KEYS, *ATTRIBUTES)
        .count()
    )
    item_counts = version_counts.selectExpr(
        *PRODUCT_KEYS, "count AS item_rows", "1L AS item_versions", "0L AS picture_rows"
    )
    picture_counts = select_active_products(
        pictures, "0L AS item_rows", "0L AS item_versions", "1L AS picture_rows"
    )
    agg_exprs = aliased_exprs(
        item_rows="sum(item_rows)",
        item_versions="sum(item_versions)",
        picture_rows="sum(picture_rows)",
        fan_out="greatest(sum(item_versions), 1) * greatest(sum(picture_rows), 1)",
    )
    products = (
        item_counts.unionByName(picture_counts).groupBy(*PRODUCT_KEYS).agg(*agg_exprs)
    )
    return products.where("fan_out > 1").withColumnRenamed("sku", "item_sku_id")


def compute_coverage(
    counts: DataFrame, items: DataFrame, pictures: DataFrame
) -> DataFrame:
    """Aggregate daily exposure by the product's state in each snapshot: 'valid', 'invalid' or 'unknown' (missing)."""

    def get_product_states(snapshot: DataFrame, state_column: str) -> DataFrame:
        products = snapshot.withColumnRenamed("item_sku_id", "sku").groupBy(
            *PRODUCT_KEYS
        )
        return products.agg(
            *aliased_exprs(
                **{state_column: "IF(bool_or(sku_valid_flag = 1), 'valid', 'invalid')"}
            )
        )

    enriched = salted_join(
        counts.drop("sku_avg_index"),
        [
            get_product_states(items, "item_state"),
            get_product_states(pictures, "picture_state"),
        ],
        PRODUCT_KEYS,
        "left",
    ).fillna("unknown", ["item_state", "picture_state"])
    totals = enriched.groupBy("dt", "item_state", "picture_state").agg(
        *aliased_exprs(
            expo_cnt="sum(expo_cnt)",
            n_skus="count(DISTINCT sku)",
            n_queries="count(DISTINCT query)",
        )
    )
    return with_columns(
        totals, day_share="expo_cnt / sum(expo_cnt) OVER (PARTITION BY dt)"
    )


def compute_brand_shares(
    counts: DataFrame, items: DataFrame, rules: RankRules = DEFAULT_RULES
) -> DataFrame:
    """Compute brand share and rank per high-volume query. A product with several brands uses the minimum code."""

    def rank_brands(df: DataFrame, query_groups: Groups) -> DataFrame:
        high_volume = with_query_totals(df, query_groups).where(
            f"query_expo > {rules.min_query_expo}"
        )
        return query_groups.with_rank(high_volume, "brand_rank", ["-expo_cnt"])

    brands = (
        select_active_products(items, "brand_code")
        .groupBy(*PRODUCT_KEYS)
        .agg(*aliased_exprs(brand_code="min(brand_code)"))
    )
    enriched = salted_join(counts.drop("sku_avg_index"), [brands], PRODUCT_KEYS, "left")
    totals = enriched.groupBy("dt", "query", "brand_code").agg(
        *aliased_exprs(expo_cnt="sum(expo_cnt)", n_skus="count(sku)")
    )
    ranked = group_by_size(checkpoint(totals), "query", "dt").apply(rank_brands)
    return ranked.selectExpr(
        "dt",
        "query",
        "brand_code",
        "expo_cnt",
        "n_skus",
        "expo_cnt / query_expo AS brand_share",
        "brand_rank",
    )


def with_category(
    df: DataFrame, items: DataFrame, may_be_hot: bool = True
) -> DataFrame:
    """Add the product's category path. If it has several, use the lexicographic minimum with nulls last."""
    min_path = f"min(struct({', '.join(f'{level} IS NULL, {level}' for level in CATEGORY_PATH)}))"
    level_exprs = aliased_exprs(
        **{level: f"{min_path}.{level}" for level in CATEGORY_PATH}
    )
    category_paths = (
        select_active_products(items, *CATEGORY_PATH)
        .groupBy(*PRODUCT_KEYS)
        .agg(*level_exprs)
    )
    return salted_join(df, [category_paths], PRODUCT_KEYS, "left", may_be_hot)


def compute_category_totals(counts: DataFrame, items: DataFrame) -> DataFrame:
    """Roll up daily impression, product and query counts at each `depth` of the category tree (0 is the root)."""
    # A product has one path, so product counts are additive. A query spans many and needs a distinct count.
    stacked = with_category(counts.drop("sku_avg_index"), items).selectExpr(
        "dt",
        *CATEGORY_PATH,
        "stack(2, sku, NULL, expo_cnt, NULL, query, 0L) AS (sku, query, expo_cnt)",
    )
    leaf_totals = stacked.groupBy("dt", *CATEGORY_PATH, "sku", "query").agg(
        *aliased_exprs(expo_cnt="sum(expo_cnt)")
    )
    grouping_sets = [
        ["dt", *CATEGORY_PATH[:depth]] for depth in range(len(CATEGORY_PATH) + 1)
    ]
    totals = leaf_totals.groupingSets(grouping_sets, "dt", *CATEGORY_PATH).agg(
        *aliased_exprs(
            depth=f"{len(CATEGORY_PATH)} - bit_count(grouping_id())",
            expo_cnt="sum(expo_cnt)",
            n_skus="count(sku)",
            n_queries="count(DISTINCT query)",
        )
    )
    return totals.selectExpr(
        "dt", "depth", *CATEGORY_PATH, "expo_cnt", "n_skus", "n_queries"
    )


def build_shop_scorecard(ranks: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate daily ranking metrics per shop. A product listed by several shops counts towards each."""
    shops = (
        select_active_products(items, "shop_id").where("shop_id IS NOT NULL").distinct()
    )
    agg_exprs = aliased_exprs(
        n_pairs="count(*)",
        n_queries="count(DISTINCT query)",
        n_skus="count(DISTINCT sku)",
        top10_pairs="count_if(query_sku_rank <= 10)",
        best_rank="min(query_sku_rank)",
        expo_cnt="sum(expo_cnt)",
    )
    return (
        salted_join(ranks, [shops], PRODUCT_KEYS)
        .groupBy("dt", "shop_id")
        .agg(*agg_exprs)
    )
