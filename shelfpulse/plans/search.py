"""Search log audits and analyses that complement the two daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators.groups import group_sized_checkpoint
from shelfpulse.operators.search import catalog, exposure, movement, ranking, sketches
from shelfpulse.plans.readers import read_counts, read_exposures, read_ranks
from shelfpulse.session import checkpoint, resolve_output_folder, temporary_checkpoints
from shelfpulse.sources.files import publish_table
from shelfpulse.sources.inputs import Inputs


def exposure_filter_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the log into valid impressions and quarantined rows, and count each day's rows by outcome.

    Both are written in a single pass, as the `zone=valid` and `zone=quarantine` partitions of one table.
    """
    classified = exposure.with_query(
        exposure.with_outcome(Inputs(spark, data_dir).read_checked("search_log"))
    )
    with_zone = classified.selectExpr(
        "*", "IF(outcome = 'valid', 'valid', 'quarantine') AS zone"
    )
    return exposure.compute_outcome_shares(
        publish_table(
            with_zone,
            f"{resolve_output_folder(spark, out_dir)}/impressions",
            "zone",
            "dt",
        )
    )


def exposure_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily counts per query and product, with query totals and no thresholds applied."""
    with temporary_checkpoints():
        counts = group_sized_checkpoint(
            ranking.checkpoint_counts(read_counts(Inputs(spark, data_dir)))
        )
        return publish_table(
            counts.apply(ranking.with_query_totals),
            f"{resolve_output_folder(spark, out_dir)}/exposure_stats",
            "dt",
        )


def repeated_exposure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how counts and ranks change when impressions are deduplicated by product and page view."""
    return ranking.compute_page_view_ranks(read_exposures(Inputs(spark, data_dir)))


def item_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with duplicate join keys in the snapshots, which would fan out rows in the rank report."""
    inputs = Inputs(spark, data_dir)
    return catalog.find_key_conflicts(
        inputs.read("item_dim"), inputs.read("item_picture")
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exposure goes to products whose details or picture are missing from the snapshots."""
    inputs = Inputs(spark, data_dir)
    return catalog.compute_coverage(
        checkpoint(read_counts(inputs)),
        inputs.read("item_dim"),
        inputs.read("item_picture"),
    )


def brand_exposure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's daily exposure share for every high-volume query."""
    inputs = Inputs(spark, data_dir)
    return catalog.compute_brand_shares(
        checkpoint(read_counts(inputs)), inputs.read("item_dim")
    )


def category_exposure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily exposure at every level of the category hierarchy."""
    inputs = Inputs(spark, data_dir)
    return catalog.compute_category_totals(
        checkpoint(read_counts(inputs)), inputs.read("item_dim")
    )


def shop_rank_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily scorecard of each shop's product ranks for high-volume queries."""
    inputs = Inputs(spark, data_dir)
    return catalog.build_shop_scorecard(
        checkpoint(read_ranks(inputs)), inputs.read("item_dim")
    )


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's ten largest rank gains and drops for every high-volume query."""
    return movement.find_top_movers(read_ranks(Inputs(spark, data_dir)))


def rank_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that entered, left or moved within each ranking since the previous day."""
    inputs = Inputs(spark, data_dir)
    return movement.compute_rank_churn(read_ranks(inputs), inputs.read("search_log"))


def rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rank stability per query and product across all days."""
    return movement.compute_rank_stability(read_ranks(Inputs(spark, data_dir)))


def sku_top_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's top ten queries by exposure."""
    return ranking.find_top_queries(read_exposures(Inputs(spark, data_dir)))


def query_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each query's daily exposure is concentrated on a few products."""
    return movement.compute_concentration(read_counts(Inputs(spark, data_dir)))


def query_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the day-over-day shift in exposure share between products for each query."""
    return movement.compute_share_shift(read_counts(Inputs(spark, data_dir)))


def approx_query_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each query's distinct page views and products, per day and overall, from stored sketches."""
    summaries = sketches.reach_summaries(read_exposures(Inputs(spark, data_dir)))
    return sketches.reach_estimates(
        publish_table(
            summaries, f"{resolve_output_folder(spark, out_dir)}/reach_summaries", "dt"
        )
    )


def approx_heavy_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter queries, those with at least 0.1% of a day's exposure, using bounded memory."""
    return sketches.heavy_queries(read_exposures(Inputs(spark, data_dir)))
