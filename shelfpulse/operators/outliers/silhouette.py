"""Silhouette scores for the density clusters of a series (Rousseeuw, 1987)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from shelfpulse.functions.columns import with_columns
from shelfpulse.functions.packed import apply_numpy_udf, collect_sorted_structs
from shelfpulse.operators.groups import Groups
from shelfpulse.session import checkpoint

# Points per block, and the number of rows of a block's distance matrix that fit in the CPU cache.
_BLOCK_POINTS = 1024
_CACHED_PROBES = 16

# This sample size per series keeps the standard error of the mean silhouette near 0.01.
SAMPLE_POINTS = 1024


def mean_silhouette(
    labelled: DataFrame, series: Groups, sample: int | None = None
) -> DataFrame:
    """Compute the mean Euclidean silhouette per series, or null if it has one label. Noise counts as a label.

    The exact value requires all pairwise distances. They are summed blockwise within tasks and never
    materialized as rows, but runtime is still quadratic in the series length. With `sample`, only that
    many points are scored, sampled evenly across labels and values. Each is still compared with all
    points, so runtime is linear.
    """
    df = labelled.selectExpr(*series.keys, "ds", "y1", "resid_pow", "cluster_db")
    df = series.with_position(df, "pos", ["cluster_db", "y1", "resid_pow", "ds"])
    df = series.by("cluster_db").with_totals(
        df, members="count(*)", first_pos="min(pos)"
    )
    df = checkpoint(
        series.with_totals(df, n_pairs="count(*)", n_labels="count_if(pos = first_pos)")
    )

    multi_cluster_points = df.where("n_labels > 1")
    sample_size = f"least({sample}, n_pairs)" if sample else "n_pairs"
    probes = with_columns(
        multi_cluster_points, turn=f"floor((pos + 0.5D) * ({sample_size} / n_pairs))"
    )
    probes = probes.where(f"pos = floor((turn + 0.5D) * (n_pairs / {sample_size}))")
    scores = series.aggregate(
        _compute_silhouette_scores(probes, multi_cluster_points, series),
        silhouette="avg(score)",
    )
    sizes = df.where("pos = 0").selectExpr(*series.keys, "n_pairs", "n_labels")
    return sizes.join(scores, list(series.keys), "left")


def _compute_silhouette_scores(
    probes: DataFrame, points: DataFrame, series: Groups
) -> DataFrame:
    """Compute the silhouette `score` of each probe against all points in its series.

    A block holds either complete small clusters or one chunk of a large cluster (`large_label`). A task can
    therefore select the nearest small cluster locally; only large clusters need their partial results summed first.
    """
    block_agg = collect_sorted_structs(
        "pos", "cluster_db", "members", "y1", "resid_pow"
    )
    is_large_cluster = f"members > {_BLOCK_POINTS}"
    points = with_columns(
        points,
        slot=f"IF({is_large_cluster}, pos, first_pos) div {_BLOCK_POINTS}",
        large_label=f"IF({is_large_cluster}, cluster_db, NULL)",
    )
    slot_groups = series.by("slot")
    blocks = slot_groups.by("large_label").aggregate(
        points.repartition(series.partitions, *slot_groups.keys), points=block_agg
    )
    probes = with_columns(probes, batch=f"turn div {_BLOCK_POINTS}")
    batches = series.by("n_pairs", "batch").aggregate(probes, probes=block_agg)
    batches = with_columns(
        batches, slot=f"explode(sequence(0L, (n_pairs - 1) div {_BLOCK_POINTS}))"
    )
    block_pairs = blocks.join(
        batches.repartition(series.partitions, *slot_groups.keys).hint("merge"),
        list(slot_groups.keys),
    )

    mean_distances = apply_numpy_udf(
        _mean_distances,
        "struct<own: array<double>, other: array<double>>",
        "probes",
        "points",
    )
    explode_expr = "inline(arrays_zip(probes.pos, probes.members, means.own, means.other)) AS (pos, members, own, other)"
    partial_means = series.gather(
        block_pairs.withColumn("means", mean_distances).selectExpr(
            *series.keys, "large_label", explode_expr
        )
    )
    partial_means = series.by("pos", "members", "large_label").aggregate(
        partial_means,
        own="sum(own)",
        other="IF(large_label IS NULL, min(other), sum(other))",
    )
    score_expr = "try_divide(min(other) - sum(own), greatest(min(other), sum(own)))"
    return series.by("pos", "members").aggregate(
        partial_means, score=f"IF(members = 1, 0, coalesce({score_expr}, 0))"
    )


def _mean_distances(probes, points):
    """Compute one block's contribution to each probe's mean intra-cluster and nearest-cluster distances."""
    cluster_offsets = np.flatnonzero(np.diff(points.cluster_db, prepend=-2))
    distance_sums = np.empty((len(probes.y1), len(cluster_offsets)))
    for start in range(0, len(distance_sums), _CACHED_PROBES):
        chunk = slice(start, start + _CACHED_PROBES)
        squared_distances = (probes.y1[chunk, None] - points.y1) ** 2 + (
            probes.resid_pow[chunk, None] - points.resid_pow
        ) ** 2
        distance_sums[chunk] = np.add.reduceat(
            np.sqrt(squared_distances), cluster_offsets, axis=1
        )
    is_same_cluster = probes.cluster_db[:, None] == points.cluster_db[cluster_offsets]
    return {
        "own": (distance_sums * is_same_cluster).sum(1)
        / np.maximum(probes.members - 1, 1),
        "other": np.where(
            is_same_cluster, np.inf, distance_sums / points.members[cluster_offsets]
        ).min(1),
    }
