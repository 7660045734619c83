"""Test that split groups produce the same results as standard window functions."""

from random import Random

import pandas as pd
import pyarrow as pa
import pytest

from shelfpulse.operators import groups as layouts
from shelfpulse.operators.groups import SplitGroups, WholeGroups, group_by_size
from shelfpulse.operators.series.running_percentile import with_running_percentile
from shelfpulse.operators.skew import salted_join
from tests.compare import assert_same_rows, group_limit, collect_rows
from tests.tables import HOUR, START

GROUP_SIZES = {"hot": 300, "warm": 41, "on the limit": 40, "single": 1}


@pytest.fixture(scope="module")
def table():
    rng = Random(3)
    rows = [
        (
            key,
            START + hour * HOUR,
            pos,
            rng.gauss(pos / 30, 1),
            rng.choice([0.0, 0.0, 1.0, 2.5, None]),
            width,
        )
        for (key, size), width in zip(GROUP_SIZES.items(), (23, 1, 4, 2))
        for pos, hour in enumerate(sorted(rng.sample(range(2000), size)))
    ]
    return pd.DataFrame(rows, columns=["key", "ds", "pos", "y", "tied", "width"])


@pytest.fixture(scope="module")
def grouped(spark, table):
    with group_limit(spark, 40):
        schema = "key STRING, ds TIMESTAMP_NTZ, pos BIGINT, y DOUBLE, tied DOUBLE, width BIGINT"
        yield group_by_size(spark.createDataFrame(pa.table(table), schema), "key")


def test_splits_only_groups_above_size_limit(grouped):
    keys_by_layout = {
        type(groups): {key for (key,) in collect_rows(df.select("key"))}
        for df, groups in grouped.parts
    }
    assert keys_by_layout == {
        WholeGroups: {"on the limit", "single"},
        SplitGroups: {"hot", "warm"},
    }


def _three_days_earlier(group):
    return pd.Series(
        group.set_index("ds").y.asof(group.ds - 72 * HOUR).to_numpy(), group.index
    )


CALCULATIONS = {
    "total": (
        lambda df, groups: groups.with_totals(df, out="sum(y)"),
        lambda group: group.y.sum(),
    ),
    "position": (
        lambda df, groups: groups.with_position(df, "out", ["-y"]),
        lambda group: (-group.y).rank() - 1,
    ),
    "running sum": (
        lambda df, groups: groups.with_running_sum(df, "out", "y", ["ds"]),
        lambda group: group.y.cumsum(),
    ),
    "rank with ties and nulls": (
        lambda df, groups: groups.with_rank(df, "out", ["tied"]),
        lambda group: group.tied.rank(method="min", na_option="top"),
    ),
    "percentile with ties and nulls": (
        lambda df, groups: groups.with_percentile(df, "out", "tied", 74),
        lambda group: group.tied.quantile(0.74),
    ),
    "percentile at each group's level": (
        lambda df, groups: groups.with_percentile(df, "out", "y", "width"),
        lambda group: group.y.quantile(group.width.max() / 100),
    ),
    "previous": (
        lambda df, groups: groups.with_previous(df, "out", "tied"),
        lambda group: group.tied.shift(),
    ),
    "mean of a fixed width": (
        lambda df, groups: groups.with_trailing_mean(df, "out", "y", 12),
        lambda group: group.y.rolling(12).mean(),
    ),
    "mean of each group's width": (
        lambda df, groups: groups.with_trailing_mean(df, "out", "y", "width"),
        lambda group: group.y.rolling(group.width.max()).mean(),
    ),
    "as of": (
        lambda df, groups: groups.with_as_of(df, "out", "y", 3),
        _three_days_earlier,
    ),
    "running percentile of a rising series": (
        lambda df, groups: with_running_percentile(df, groups, "out", "y", 90),
        lambda group: group.y.expanding().quantile(0.9),
    ),
    "running percentile with ties and nulls": (
        lambda df, groups: with_running_percentile(
            df, groups, "out", "tied - pos div 100", 45
        ),
        lambda group: (group.tied - group.pos // 100).expanding().quantile(0.45),
    ),
}


def _assert_matches_brute_force(grouped, table, operator, brute_force):
    expected = pd.concat(
        group.assign(out=brute_force(group)) for _, group in table.groupby("key")
    )
    expected_rows = [
        (row.key, row.pos, None if pd.isna(row.out) else float(row.out))
        for row in expected.itertuples()
    ]
    assert_same_rows(
        collect_rows(grouped.apply(operator).selectExpr("key", "pos", "double(out)")),
        expected_rows,
    )


@pytest.mark.parametrize("name", CALCULATIONS)
def test_both_layouts_match_pandas(grouped, table, name):
    _assert_matches_brute_force(grouped, table, *CALCULATIONS[name])


def test_falls_back_to_salted_join_above_broadcast_limit(grouped, table, monkeypatch):
    monkeypatch.setattr(layouts, "MAX_BROADCAST_ROWS", 1)
    _assert_matches_brute_force(grouped, table, *CALCULATIONS["total"])


def test_trailing_mean_keeps_precision_after_large_value(spark):
    df = spark.range(12).selectExpr(
        "0 AS key", "id AS pos", "id AS ds", "IF(id = 0, 1e18, 0.1D) AS y", "3 AS width"
    )
    means_df = (
        WholeGroups(("key",), 1)
        .with_trailing_mean(df, "mean", "y", "width")
        .where("pos >= 3")
    )
    assert [mean for (mean,) in collect_rows(means_df.select("mean"))] == pytest.approx(
        [0.1] * 9
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, grouped, how):
    skewed_df = spark.range(400).selectExpr(
        "CASE WHEN id < 200 THEN 0 WHEN id < 300 THEN id % 7 END AS key", "id % 5 AS n"
    )
    lookup_df = spark.range(7).selectExpr("nullif(id % 4, 3) AS key", "id AS found")
    assert_same_rows(
        collect_rows(salted_join(skewed_df, [lookup_df], ["key"], how)),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )
