"""Test outlier flags, clusters and silhouette scores against a brute-force distance matrix."""

import numpy as np
import pyarrow as pa
import pytest

from shelfpulse.operators.groups import group_by_size
from shelfpulse.operators.outliers import (
    blocks,
    clusters,
    density,
    features,
    silhouette,
    split_clusters,
)
from shelfpulse.sources.files import get_published_path
from tests.compare import to_pandas, group_limit, collect_rows
from tests.tables import DAY, HOUR, START


def _pairwise_distances(positions):
    return np.hypot(*(axis[:, None] - axis for axis in np.transpose(positions)))


def _brute_force_dbscan(positions, eps, min_samples=10):
    """Return the core flag and cluster label of each point."""
    neighbours = _pairwise_distances(positions) <= eps * (1 + 1e-9)
    is_core = neighbours.sum(1) >= min_samples
    labels = np.full(len(neighbours), -1)
    for cluster_id, seed in enumerate(
        point for point in np.flatnonzero(is_core) if labels[point] < 0
    ):
        reachable = neighbours[seed]
        while ((expanded := neighbours[reachable & is_core].any(0)) != reachable).any():
            reachable = expanded
        labels[reachable & (labels < 0)] = cluster_id
    return is_core, labels


def _make_shapes():
    rng = np.random.default_rng(5)
    diagonal = np.outer(rng.uniform(0, 3, 700), [1, -1])
    parallel_lines = np.vstack([diagonal, diagonal[::-1] + 0.708])
    return {
        "ten and nine copies": ([(0, 0)] * 10 + [(50, 0)] * 9, 1),
        "core, border and noise in a row": ([(0, 0)] * 9 + [(1, 0), (2, 0), (3, 0)], 1),
        "a border between two clusters": (
            [(3, 0)] * 9 + [(-1, 0)] * 9 + [(0, 0), (1, 0), (2, 0)],
            1,
        ),
        "no radius": (
            [(0.3, 0)] * 10 + [(0.1 + 0.2, 0)] * 3 + [(0.0, 1)] * 5 + [(-0.0, 1)] * 5,
            0,
        ),
        "a radius below rounding": (
            [(0.3, 0)] * 10 + [(0.1 + 0.2, 0)] * 9 + [(0.3, 1e-31), (1e9, 0)],
            1e-30,
        ),
        "whole numbers on the radius": (rng.integers(-8, 8, (500, 2)), 1),
        "a thin scatter": (rng.uniform(-7, 7, (600, 2)), 1),
        "a long chain": (rng.permutation(np.outer(np.arange(900) / 5.5, [1, 0])), 1),
        "lines just out of reach": (parallel_lines, 1),
        "lines with one bridge": (np.vstack([parallel_lines, diagonal[0] + 0.7]), 1),
    }


SHAPES = {
    name: (np.array(positions, float), eps)
    for name, (positions, eps) in _make_shapes().items()
}


def _group_shapes(spark, shapes):
    rows = [
        {
            "shape": name,
            "ds": START + index * HOUR,
            "y": x,
            "yhat": x,
            "y1": x,
            "resid_pow": y,
            "eps": float(eps),
        }
        for name, (positions, eps) in shapes.items()
        for index, (x, y) in enumerate(positions)
    ]
    schema = "shape STRING, ds TIMESTAMP_NTZ, y DOUBLE, yhat DOUBLE, y1 DOUBLE, resid_pow DOUBLE, eps DOUBLE"
    return group_by_size(
        spark.createDataFrame(pa.Table.from_pylist(rows), schema), "shape"
    )


@pytest.mark.parametrize("limit", [10_000, 8], ids=["whole", "split"])
def test_flags_and_clusters_match_brute_force_dbscan(spark, monkeypatch, limit):
    monkeypatch.setattr(split_clusters, "_RUN_POINTS", 16)
    with group_limit(spark, limit):
        labelled = to_pandas(
            _group_shapes(spark, SHAPES)
            .map(density.with_outlier_flags)
            .apply(clusters.with_clusters)
        )
    actual = dict(iter(labelled.sort_values("ds").groupby("shape")))
    for name, (positions, eps) in SHAPES.items():
        is_core, labels = _brute_force_dbscan(positions, eps)
        assert list(actual[name].is_core) == list(is_core), name
        assert list(actual[name].cluster_db) == list(labels), name
        assert list(actual[name].outlier_pred) == list(labels < 0), name
    assert list(actual["core, border and noise in a row"].point_kind[-3:]) == [
        "core",
        "border",
        "noise",
    ]
    assert [
        actual[name].cluster_db.nunique()
        for name in ("lines just out of reach", "lines with one bridge")
    ] == [2, 1]


@pytest.mark.parametrize("limit", [10_000, 550], ids=["whole", "split"])
def test_flags_match_brute_force_dbscan_for_any_min_samples(spark, monkeypatch, limit):
    monkeypatch.setattr(blocks, "BLOCK_POINTS", 16)
    cloud = np.random.default_rng(7).normal(0, 1, (600, 2))
    cloud[-1] = 2.5, 0
    cases = {
        f"{count} {name}": shape
        for name, shape in SHAPES.items()
        for count in (2, 10, 40)
    }
    cases |= {
        f"{count} cloud within {eps}": (cloud, eps)
        for count in (200, 550, 600, 601)
        for eps in (1, 2.4, 9)
    }
    with group_limit(spark, limit):
        points = _group_shapes(spark, cases).map(
            lambda df, _: df.selectExpr("*", "int(split(shape, ' ')[0]) AS wanted")
        )
        flagged = (
            to_pandas(points.apply(density.with_outlier_flags, "wanted"))
            .sort_values("ds")
            .groupby("shape")
        )
        latest_flags = dict(
            collect_rows(
                points.apply(density.judge_newest, "wanted").select(
                    "shape", "outlier_pred"
                )
            )
        )
    for name, (positions, eps) in cases.items():
        is_core, labels = _brute_force_dbscan(positions, eps, int(name.split()[0]))
        assert list(flagged.get_group(name).is_core) == list(is_core), name
        assert list(flagged.get_group(name).outlier_pred) == list(labels < 0), name
        assert latest_flags[name] == (labels[-1] < 0), name


def test_min_samples_can_be_half_of_a_long_series(spark):
    line_exprs = (
        "1 AS series_id",
        "timestamp_seconds(id) AS ds",
        "double(id) AS y1",
        "0D AS resid_pow",
        "25000D AS eps",
    )
    points = group_by_size(spark.range(100_000).selectExpr(*line_exprs), "series_id")
    flagged_df = points.apply(density.with_outlier_flags, 50_000)
    agg_exprs = (
        "min(IF(is_core, y1, NULL))",
        "max(IF(is_core, y1, NULL))",
        "count_if(is_core)",
        "sum(outlier_pred)",
    )
    assert collect_rows(flagged_df.selectExpr(*agg_exprs)) == [
        (24_999, 75_000, 50_002, 0)
    ]


def test_silhouette_matches_brute_force_when_clusters_span_blocks(spark):
    rng = np.random.default_rng(6)
    blobs = [
        rng.normal(centre, 0.5, (size, 2))
        for centre, size in ((0, 1500), (5, 700), (10, 600), (15, 40))
    ]
    positions = rng.permutation(np.vstack([*blobs, [[40, 40]]]))
    _, labels = _brute_force_dbscan(positions, 1)
    membership = labels[:, None] == np.unique(labels)
    dist_sums = _pairwise_distances(positions) @ membership
    intra_dist = dist_sums[membership] / np.maximum(
        (membership @ membership.sum(0)) - 1, 1
    )
    inter_dist = np.where(membership, np.inf, dist_sums / membership.sum(0)).min(1)
    expected = np.where(
        labels < 0, 0, (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)
    ).mean()

    labelled = (
        _group_shapes(spark, {"blobs": (positions, 1)})
        .map(density.with_outlier_flags)
        .map(clusters.with_clusters)
    )
    assert collect_rows(labelled.apply(silhouette.mean_silhouette)) == [
        ("blobs", 2841, 5, pytest.approx(expected))
    ]
    estimate = collect_rows(labelled.apply(silhouette.mean_silhouette, sample=200))
    assert estimate == [("blobs", 2841, 5, pytest.approx(expected, abs=0.02))]


def test_small_metrics_are_scaled_to_percentages(spark):
    predictions = group_by_size(
        spark.sql("SELECT 1 AS series_id, 0.5D AS y, 0.5D AS yhat"), "series_id"
    )
    assert collect_rows(
        predictions.apply(features.with_residuals).select("y1", "resid_pow")
    ) == [(50, 0)]
    assert collect_rows(
        predictions.apply(features.with_residuals, legacy_scaling=True).select(
            "resid_pow"
        )
    ) == [(2450.25,)]
