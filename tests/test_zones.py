"""Tests for reading an upsert table without shuffling its unchanged zones."""

from dataclasses import replace
from random import Random

from shelfpulse.sources.upsert_table import UpsertTable, keep_latest_by
from tests.compare import assert_same_rows, collect_rows


def _table(spark, table_dir, **options):
    schema = "key BIGINT, value INT"
    return UpsertTable(
        spark,
        str(table_dir),
        schema,
        keep_latest_by("key"),
        deleted="value = 0",
        zone="key div 100",
        **options,
    )


def _make_df(spark, pairs):
    values_sql = ", ".join(
        f"(bigint({'NULL' if key is None else key}), {value})" for key, value in pairs
    )
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS pairs(key, value)"
    ).coalesce(1)


def _count_shuffled_rows(plan):
    """Return the total shuffle records written by all Exchange nodes in an executed plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return _count_shuffled_rows(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return _count_shuffled_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if node_name == "Exchange"
        else 0
    )
    return records_written + sum(
        _count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_read_shuffles_only_changed_zones_and_lookup_prunes_folders(spark, tmp_path):
    table = _table(spark, tmp_path)
    for value, key_range in enumerate(
        [(0, 50_000), (49_990, 50_100), (50_100, 50_200), (7, 8)], 1
    ):
        table.upsert(
            spark.range(*key_range).selectExpr("id AS key", f"{value} AS value")
        )
    for table_variant, expected_shuffled_rows in (table, 211), (
        replace(table, zone=None),
        50_211,
    ):
        df = table_variant.read()
        rows = df.collect()
        assert (
            len(rows),
            [dict(rows)[key] for key in (6, 7, 49_989, 49_990, 50_199)],
        ) == (50_200, [1, 4, 1, 2, 3])
        assert (
            _count_shuffled_rows(df._jdf.queryExecution().executedPlan())
            == expected_shuffled_rows
        )

    matched_df = table.look_up(
        spark.range(50_150, 50_151).toDF("key"), table.applied_zones(2)
    )
    assert collect_rows(matched_df) == [(50_150, 3)]
    assert sorted(matched_df.inputFiles()) == sorted(table.applied(2).inputFiles())


def test_random_upserts_and_deletes_match_reference_dict(spark, tmp_path):
    table, rng, expected = _table(spark, tmp_path, fan_in=3), Random(8), {}
    # The zone IDs of the last two keys collide with the first zone's ID.
    keys = [None, *range(-300, 900, 45), 409_600, -409_601]
    keys_df = _make_df(spark, [(key, 1) for key in keys[1::3]]).select("key")
    zones = keys_df.selectExpr(table.zones_aggregate).first()[0]
    for version in range(7):
        changes = {key: rng.randrange(4) for key in rng.sample(keys, 8)}
        (table if version else replace(table, zone=None)).upsert(
            _make_df(spark, changes.items())
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(collect_rows(table.read()), list(expected.items()))
    table.upsert(_make_df(spark, [(1, 1)]).where("false"))
    assert table.applied_zones(7) == set()
    assert_same_rows(collect_rows(table.read()), list(expected.items()))
    assert_same_rows(
        collect_rows(table.look_up(keys_df, zones)),
        [row for row in expected.items() if row[0] in keys[1::3]],
    )
