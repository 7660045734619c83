"""Test the input readers, the upsert table and the shared checkpoint folder."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfpulse.session import (
    checkpoint,
    resolve_output_folder,
    get_shared_folder,
    temporary_checkpoints,
)
from shelfpulse.sources.files import find
from shelfpulse.sources.inputs import Inputs
from shelfpulse.sources.upsert_table import UpsertTable, keep_latest_by, sum_by
from tests.compare import get_physical_plan, collect_rows


def _make_df(spark, values):
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(key, n)")


def _table(spark, folder, merge_fn, **options):
    return UpsertTable(spark, str(folder), "key STRING, n BIGINT", merge_fn, **options)


def test_upsert_replaces_all_existing_rows_for_key(spark, tmp_path):
    table = _table(spark, tmp_path, keep_latest_by("key"))
    assert table.read().isEmpty()
    table.upsert(_make_df(spark, "('a', 1L), ('a', 2L), ('b', 3L)"))
    snapshot_df = table.read()
    assert collect_rows(table.upsert(_make_df(spark, "('a', 0L)"))) == [("a", 0)]
    assert sorted(collect_rows(table.read())) == [("a", 0), ("b", 3)]
    assert snapshot_df.count() == 3


def test_versioned_upsert_is_idempotent_across_compaction(spark, tmp_path):
    table = _table(spark, tmp_path, sum_by("key"), fan_in=2)
    for version in (0, 1, 1, 2, 0, 3, 3, 4):
        assert (
            table.upsert(_make_df(spark, "('a', 1L), (NULL, 2L)"), version).count() == 2
        )
    assert set(collect_rows(table.read())) == {("a", 5), (None, 10)}
    active_folders = {Path(path).parent.name for path in table.read().inputFiles()}
    assert len(active_folders) == 2
    assert {Path(path).name for path in table.superseded()} == {
        path.name for path in tmp_path.iterdir()
    } - active_folders


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = _table(spark, tmp_path, sum_by("key"))
    table.upsert(_make_df(spark, "('a', 1L)"))
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            spark.range(4).selectExpr(
                "'a' AS key", "IF(id < 3, id, raise_error('lost')) AS n"
            )
        )
    assert (table.version(), collect_rows(table.read())) == (0, [("a", 1)])


def test_log_with_schema_mismatch_is_rejected(spark, make_tables):
    data_dir = make_tables()
    path = Path(data_dir, "search_log.parquet")
    invalid_table = (
        pq.read_table(path)
        .drop_columns(["sku", "true_expo"])
        .append_column("sku", pa.array([], pa.int64()))
    )
    pq.write_table(invalid_table, path)
    with pytest.raises(
        ValueError,
        match="sku should be string but is bigint; true_expo should be int but is missing",
    ):
        Inputs(spark, data_dir).read_checked("search_log")


def test_default_output_folders_are_unique_and_under_shared_folder(spark):
    folders = {resolve_output_folder(spark), resolve_output_folder(spark)}
    assert len(folders) == 2
    assert all(folder.startswith(get_shared_folder(spark)) for folder in folders)


def test_only_checkpoints_created_inside_context_are_removed(spark):
    retained_df = checkpoint(spark.range(3))
    with temporary_checkpoints():
        (temp_file,) = checkpoint(retained_df.coalesce(1)).inputFiles()
    assert not find(spark, temp_file)
    assert retained_df.count() == 3


def test_size_estimates_do_not_compound_across_checkpoints(spark):
    df = spark.range(3)
    for _ in range(4):
        df = checkpoint(df.join(df, "id"))
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)\)", get_physical_plan(df, "cost"))


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
