"""Tests that the task count scales with input size while task size stays bounded."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from shelfpulse.functions.packed import apply_numpy_udf
from shelfpulse.operators.groups import WholeGroups
from shelfpulse.operators.series import points
from shelfpulse.operators.series.points import get_current_points
from shelfpulse.plans import monitor_studies, reports, search
from shelfpulse.sources.inputs import Inputs
from shelfpulse.streaming.runner import start_stream
from shelfpulse.streaming.search import LiveRanks
from tests import tables
from tests.compare import assert_same_rows, collect_rows
from tests.tables import LOG_DAYS, make_impression

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


class _TaskCountChosen(Exception):
    """Raised to abort a job once its task count has been determined."""


@pytest.fixture
def tasks_of(spark, monkeypatch):
    """Provide a function that runs a job up to the points shuffle and returns the shuffle partition count."""

    def abort_with_task_count(groups, df):
        raise _TaskCountChosen(groups.partitions)

    def run_until_shuffle(job, data_dir):
        with pytest.raises(_TaskCountChosen) as exc_info:
            job(spark, data_dir)
        return exc_info.value.args[0]

    monkeypatch.setattr(WholeGroups, "gather", abort_with_task_count)
    return run_until_shuffle


def _make_loads(spark, num_points):
    """Build ``num_points`` metric points, split into daily series of 500 points each."""
    ds = "timestampadd(DAY, id % 500, TIMESTAMP_NTZ '2023-01-01')"
    return spark.range(num_points).selectExpr(
        "id div 500 AS series_id", f"{ds} AS ds", "1D AS y", f"{ds} AS loaded_at"
    )


def _get_task_count(grouped):
    ((_, groups),) = grouped.parts
    return groups.partitions


@pytest.mark.parametrize(
    ("count", "tasks"), [(0, 4), (1_000_000, 4), (1_000_001, 8), (2_300_000, 12)]
)
def test_task_count_scales_with_points_in_multiples_of_core_count(spark, count, tasks):
    assert _get_task_count(get_current_points(_make_loads(spark, count))) == tasks


def test_backfill_task_count_uses_total_points_across_runs(
    make_tables, tasks_of, monkeypatch
):
    monkeypatch.setattr(points, "_COPIES_PER_TASK", 200)
    data_dir = make_tables(
        metric_points=[
            row | {"loaded_at": row["ds"]}
            for row in tables.points(1, tables.make_weekly_series(90))
        ],
        model_store=[tables.make_model(1, tables.START + 59 * tables.DAY)],
        model_conf=[tables.conf(1, "load")],
    )
    # The 30 runs process 61 to 90 points each, 2,265 in total.
    assert tasks_of(monitor_studies.monitor_backfill, data_dir) == 12


def test_preview_task_count_uses_total_points_across_option_combinations(
    make_tables, tasks_of, monkeypatch
):
    monkeypatch.setattr(points, "_COPIES_PER_TASK", 80)
    data_dir = make_tables(
        metric_points=tables.points(1, tables.make_weekly_series(160))
    )
    assert tasks_of(monitor_studies.monitor_option_preview, data_dir) == 16


def test_filter_audit_uses_concurrent_writers_to_avoid_sort(
    spark, make_tables, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    write_parquet = DataFrameWriter.parquet

    def record_limit_and_write(writer, path):
        writer_limits.append(int(spark.conf.get(conf_key)))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_limit_and_write)
    log = [
        make_impression(dt, keyword, "a") for keyword in ("tea", "") for dt in LOG_DAYS
    ] * 3
    search.exposure_filter_audit(spark, make_tables(search_log=log), str(tmp_path))
    assert [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ] == [3] * 10
    assert min(writer_limits) > 10 and spark.conf.get(conf_key, None) is None


@pytest.fixture
def unset_split(spark):
    spark.conf.unset(MAX_PARTITION_BYTES_KEY)
    yield
    spark.conf.unset(MAX_PARTITION_BYTES_KEY)


@pytest.mark.parametrize("chosen", [None, "64m"])
def test_stream_limits_split_size_unless_explicitly_configured(
    spark, tmp_path, unset_split, chosen
):
    inbox, split_sizes = tmp_path / "inbox", []

    class SplitSizeSpy(LiveRanks):
        def absorb(self, batch_df, batch_id):
            split_sizes.append(batch_df.sparkSession.conf.get(MAX_PARTITION_BYTES_KEY))

    if chosen:
        spark.conf.set(MAX_PARTITION_BYTES_KEY, chosen)
    inbox.mkdir()
    tables.write_file(
        inbox / "0.parquet", "search_log", [make_impression(LOG_DAYS[0], "tea", "a")]
    )
    start_stream(
        Inputs(spark, str(tmp_path)), SplitSizeSpy, str(inbox), str(tmp_path / "live")
    ).awaitTermination()
    assert split_sizes == [chosen or str(32 * 1024 * 1024)]


def test_arrow_batch_size_is_bounded_for_packed_series(spark):
    def get_batch_bytes(values):
        return values.base.base.get_total_buffer_size()

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    sizes_df = spark.range(0, 400, 1, 1).select(
        apply_numpy_udf(get_batch_bytes, "bigint", "sequence(id, id + 9999)").alias(
            "held"
        )
    )
    assert 80_000 < sizes_df.selectExpr("max(held)").first()[0] < 5 * 1024 * 1024


def test_single_impression_skus_are_nulled_but_still_count_toward_total(
    spark, make_tables
):
    data_dir = make_tables(
        search_log=[
            make_impression(LOG_DAYS[0], "tea", sku) for sku in ("a", "a", "b", "c")
        ]
    )
    counts_df = reports.SearchReports.open(spark, data_dir)._counts(LOG_DAYS[:1]).rows
    assert_same_rows(
        collect_rows(counts_df.drop("dt", "query")),
        [("a", 2, 1.0), (None, 1, None), (None, 1, None)],
    )
    assert collect_rows(
        reports.sku_share_report(spark, data_dir).select("sku", "query_expo_ratio")
    ) == [("a", 0.5)]
