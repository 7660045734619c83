"""Test size statistics collected on write, and the number of Spark jobs and file listings the search jobs need."""

import uuid
from contextlib import contextmanager

import pytest

from shelfpulse.operators import skew
from shelfpulse.operators.groups import SplitGroups, WholeGroups, group_sized_checkpoint
from shelfpulse.operators.search.ranking import RankRules
from shelfpulse.operators.skew import checkpoint_with_sizes
from shelfpulse.plans import reports, search, search_sql
from shelfpulse.sources import files
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    group_limit,
    collect_rows,
)
from tests.tables import LOG_DAYS, make_impression, item


@contextmanager
def _capture_job_ids(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def _make_skewed_df(spark):
    """Build a skewed DataFrame with duplicate rows.

    A third of the keys are null. Key -1 just exceeds a 5,000-row limit and key -2 is exactly at the limit.
    """
    key_expr = "CASE WHEN id < 20000 THEN NULL WHEN id < 25001 THEN -1 WHEN id < 30001 THEN -2 ELSE id % 999 END"
    return spark.range(60_000).selectExpr(f"struct({key_expr} AS value) AS key")


@pytest.mark.parametrize("sketched_keys", [1_000_000, 64], ids=["sharp", "overfull"])
def test_checkpoint_detects_exactly_the_oversized_groups(
    spark, monkeypatch, sketched_keys
):
    monkeypatch.setattr(skew, "_SKETCHED_KEYS", sketched_keys)
    monkeypatch.setattr(skew, "_MAX_SUSPECTS", 10)
    with group_limit(spark, 5000):
        checkpoint = checkpoint_with_sizes(
            _make_skewed_df(spark), "key", lowest="min(key.value)"
        )
        (_, whole_groups), (oversized_df, split_groups) = group_sized_checkpoint(
            checkpoint
        ).parts
    assert (checkpoint.total, checkpoint.measures, checkpoint.rows.columns) == (
        60_000,
        {"lowest": -2},
        ["key"],
    )
    assert checkpoint.crowded.count() == (30_001 if sketched_keys > 64 else 60_000)
    assert (type(whole_groups), type(split_groups), split_groups.count) == (
        WholeGroups,
        SplitGroups,
        2,
    )
    assert set(collect_rows(oversized_df.groupBy("key.value").count())) == {
        (None, 20_000),
        (-1, 5001),
    }


@pytest.mark.parametrize("condition", ["key.value >= 0", "false"])
def test_sizing_unskewed_groups_needs_no_extra_job(spark, condition):
    with group_limit(spark, 5000), _capture_job_ids(spark) as job_ids:
        groups = group_sized_checkpoint(
            checkpoint_with_sizes(_make_skewed_df(spark).where(condition), "key")
        )
    assert (len(job_ids), len(groups.parts)) == (1, 1)


def test_exposure_stats_uses_two_shuffles_and_two_writes(spark, odd_dir):
    with _capture_job_ids(spark) as job_ids:
        search.exposure_stats(spark, odd_dir)
    assert len(job_ids) == 4
    with group_limit(spark, 100):
        assert_matches_sql(
            search.exposure_stats(spark, odd_dir), search_sql.EXPOSURE_STATS, odd_dir
        )


def test_publishing_shares_runs_no_count_job_and_lists_table_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    tables = reports.SearchReports.open(spark, odd_dir, str(tmp_path))
    with _capture_job_ids(spark) as job_ids:
        tables.publish_shares(LOG_DAYS[:1])
    # The same four jobs as for the exposure counts, plus one shuffle to partition the output files.
    assert len(job_ids) == 5

    patterns, original_find = [], files.find
    monkeypatch.setattr(
        files,
        "find",
        lambda session, pattern: patterns.append(pattern)
        or original_find(session, pattern),
    )
    assert not reports.sku_share_report(spark, odd_dir, str(tmp_path)).isEmpty()
    assert [
        pattern.partition("_share/")[2] for pattern in patterns if "_share/" in pattern
    ] == ["_index/*.json"]


def test_hot_sku_is_enriched_with_item_attributes(spark, make_tables):
    log = [
        make_impression(LOG_DAYS[0], f"query {i}", "everywhere") for i in range(40)
    ] * 2
    data_dir = make_tables(
        search_log=log, item_dim=[item(LOG_DAYS[0], "everywhere", shop_id="x")]
    )
    with group_limit(spark, 10):
        report_df = reports.sku_rank_report(
            spark, data_dir, rules=RankRules(min_query_expo=1)
        )
    assert_same_rows(
        collect_rows(report_df.select("query", "shop_id")),
        [(f"query {i}", "x") for i in range(40)],
    )
