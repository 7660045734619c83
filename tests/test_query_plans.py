"""Test the physical plan properties that determine how the jobs scale."""

from itertools import groupby

import pytest
from pyspark.sql import DataFrameWriter

from shelfpulse.operators import groups
from shelfpulse.operators.forecast import tuning
from shelfpulse.operators.outliers import density
from shelfpulse.operators.search import exposure, ranking
from shelfpulse.plans import (
    models,
    monitor,
    monitor_studies,
    reports,
    series,
    stages,
    traffic,
)
from shelfpulse.plans.readers import read_points
from shelfpulse.session import temporary_checkpoints
from shelfpulse.sources.inputs import Inputs
from tests import tables
from tests.compare import get_physical_plan
from tests.tables import LOG_DAYS


def test_single_day_scan_uses_partition_pruning_and_predicate_pushdown(
    spark, odd_dir, tmp_path
):
    Inputs(spark, odd_dir).read("search_log").write.partitionBy("dt").parquet(
        str(tmp_path / "search_log.parquet")
    )
    inputs = Inputs(spark, str(tmp_path))
    assert dict(inputs.read_checked("search_log").dtypes)["dt"] == "string"
    counts_df = exposure.compute_pair_counts(
        exposure.filter_valid_exposures(inputs.read_days("search_log", LOG_DAYS[0]))
    )
    scan = dict(
        line.split(": ", 1)
        for line in get_physical_plan(counts_df, "formatted").splitlines()
        if ": " in line
    )
    assert LOG_DAYS[0] in scan["PartitionFilters"]
    assert "EqualTo(dim_type,app)" in scan["PushedFilters"]
    assert "pvid" not in scan["ReadSchema"]


def test_page_view_rows_are_shuffled_to_same_partition(spark, odd_dir):
    counts_df = exposure.compute_page_view_counts(
        exposure.filter_valid_exposures(Inputs(spark, odd_dir).read("search_log"))
    )
    pair_exchange, view_exchange = (
        line for line in get_physical_plan(counts_df).splitlines() if "Exchange" in line
    )
    assert "sku" in pair_exchange and "sku" not in view_exchange


def test_ranking_applies_limit_before_shuffle_without_python_udfs(spark, odd_dir):
    plan = get_physical_plan(stages.top_skus_per_query(spark, odd_dir))
    assert "500, Partial" in plan
    assert "Python" not in plan


def test_triage_replay_has_no_broadcast_or_join(spark, odd_dir):
    plan = get_physical_plan(series.triage_replay(spark, odd_dir))
    assert "Broadcast" not in plan and "Join" not in plan


@pytest.fixture
def shuffles(monkeypatch):
    """Capture the columns of every shuffle in the plans of subsequent Parquet writes."""
    captured = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args):
        captured.extend(
            iter_shuffle_columns(writer._df._jdf.queryExecution().executedPlan())
        )
        original_parquet(writer, *args)

    def iter_shuffle_columns(node):
        """Yield the columns of each shuffle. Cached relations are leaf nodes, so their upstream shuffles are skipped."""
        if node.nodeName() == "Exchange":
            yield set(node.schema().fieldNames())
        children = (
            [node.initialPlan()] if node.nodeName() == "AdaptiveSparkPlan" else []
        )
        for child in children or map(
            node.children().apply, range(node.children().size())
        ):
            yield from iter_shuffle_columns(child)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return captured


def _filter_point_shuffles(shuffles):
    return [
        columns
        for columns in shuffles
        if columns & {"y", "block"} and not columns & {"route", "outlier_pred"}
    ]


def test_tuning_and_monitoring_shuffle_points_only_once(spark, odd_dir, shuffles):
    assert (
        not monitor.anomaly_monitor(spark, odd_dir)
        .where("status = 'trained'")
        .isEmpty()
    )
    assert shuffles and not _filter_point_shuffles(shuffles)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_backfill_replicates_points_per_run_only_after_shuffle(
    spark, make_tables, shuffles, monkeypatch
):
    cached_counts, original_cached = [], groups.cached
    monkeypatch.setattr(
        groups,
        "cached",
        lambda df: cached_counts.append(df.count()) or original_cached(df),
    )
    data_dir = make_tables(
        metric_points=[
            row | {"loaded_at": row["ds"]}
            for row in tables.points(
                1, tables.add_noise(tables.make_weekly_series(90), 5)
            )
        ],
        model_store=[tables.make_model(1, tables.START + 59 * tables.DAY)],
        model_conf=[tables.conf(1, "load")],
    )
    predictions_df = monitor_studies.monitor_backfill(spark, data_dir).where(
        "outlier_pred IS NOT NULL"
    )
    assert sorted(row.n for row in predictions_df.collect()) == list(range(61, 91))
    assert cached_counts == [90] and shuffles and not _filter_point_shuffles(shuffles)


def test_traffic_is_never_shuffled_at_query_sku_hour_grain(
    spark, make_tables, shuffles
):
    log = [tables.make_impression(LOG_DAYS[0], "tea", "a")]
    assert not traffic.search_traffic_monitor(
        spark, make_tables(search_log=log)
    ).isEmpty()
    assert shuffles and not [
        columns for columns in shuffles if {"query", "sku", "ds"} <= columns
    ]


def test_stored_reports_are_counted_without_expand(spark, make_tables):
    data_dir = make_tables(
        search_log=[
            tables.make_impression(LOG_DAYS[0], "tea", sku) for sku in ("a", None)
        ]
        * 2
    )
    counts_df = reports.daily_ranking_run(spark, data_dir)
    assert "Expand" not in get_physical_plan(counts_df)
    assert tuple(
        counts_df.where("report = 'share'")
        .select("n_rows", "n_queries", "n_pairs")
        .first()
    ) == (2, 1, 2)


def test_tuning_caches_under_40_bytes_per_point_per_fold(spark, make_tables):
    points = read_points(
        Inputs(
            spark,
            make_tables(
                metric_points=tables.points(1, tables.make_weekly_series(1000))
            ),
        )
    )
    with temporary_checkpoints():
        blocks_df = points.map(tuning.backtest_blocks, None).cached().rows.select("*")
        assert (
            2 * 1000 * 16
            < blocks_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
            < 2 * 1000 * 40
        )


def test_model_lifecycle_does_not_cache_points_of_load_only_series(
    spark, make_tables, monkeypatch
):
    cached_counts, original_cached = [], groups.cached
    monkeypatch.setattr(
        groups,
        "cached",
        lambda df: cached_counts.append(df.count()) or original_cached(df),
    )
    data_dir = make_tables(
        metric_points=tables.points(1, tables.make_weekly_series(90))
        + tables.points(2, [None, float("nan"), float("inf")]),
        model_store=[tables.make_model(1, tables.START + 59 * tables.DAY)],
        model_conf=[tables.conf(1, "load")],
    )
    outcomes_df = models.model_lifecycle(spark, data_dir).select("series_id", "outcome")
    assert dict(outcomes_df.collect()) == {1: "loaded", 2: "idle"} and not any(
        cached_counts
    )


def test_only_series_with_large_min_samples_use_block_search(
    spark, make_tables, monkeypatch
):
    searched_ids = set()
    original_in_blocks = density.in_blocks

    def spy_in_blocks(points_df, series):
        searched_ids.update(row.series_id for row in points_df.collect())
        return original_in_blocks(points_df, series)

    monkeypatch.setattr(density, "in_blocks", spy_in_blocks)
    dbscan_params = {1: (5, 1e9), 2: (32, 1e-9), 3: (33, 1e9), 4: (91, 1e9)}
    data_dir = make_tables(
        metric_points=[
            row
            for key in dbscan_params
            for row in tables.points(
                key, tables.add_noise(tables.make_weekly_series(90), 5)
            )
        ],
        model_store=[
            tables.make_model(key, tables.START + 59 * tables.DAY)
            for key in dbscan_params
        ],
        model_conf=[tables.conf(key, "load") for key in dbscan_params],
        series_settings=[
            {"series_id": key, "min_samples": min_samples, "eps": eps}
            for key, (min_samples, eps) in dbscan_params.items()
        ],
    )
    statuses = dict(
        monitor.configured_monitor(spark, data_dir)
        .select("series_id", "status")
        .collect()
    )
    assert statuses == {
        1: "normal",
        2: "outlier",
        3: "normal",
        4: "outlier",
    } and searched_ids == {3, 4}


def test_checkpointed_counts_are_clustered_by_query(spark):
    pairs_df = spark.range(0, 300, 1, 1).selectExpr(
        "'2024-01-01' AS dt", "string(id % 3) AS query", "id AS expo_cnt"
    )
    rows = ranking.checkpoint_counts(pairs_df).rows.collect()
    assert [len(list(run)) for _, run in groupby(row.query for row in rows)] == [
        100
    ] * 3
