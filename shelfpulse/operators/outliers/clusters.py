"""DBSCAN cluster assignment for density-connected core points and their border points."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from shelfpulse.functions.columns import with_columns
from shelfpulse.functions.packed import apply_numpy_udf, collect_sorted_structs
from shelfpulse.operators.groups import Groups, SplitGroups
from shelfpulse.operators.outliers import grid, split_clusters

# Point sets with at most this many pairs are compared by brute force.
_MAX_BRUTE_FORCE_PAIRS = 4096


def with_clusters(flagged: DataFrame, series: Groups) -> DataFrame:
    """Add `cluster_db` and `point_kind` to the result of `density.with_outlier_flags`.

    Cluster IDs start at 0 and are ordered by each cluster's earliest core point. A border point gets the
    lowest cluster ID among its neighbouring core points, and noise gets -1.
    """
    label_clusters = (
        split_clusters.number_clusters
        if isinstance(series, SplitGroups)
        else _label_clusters_in_task
    )
    kind_expr = "CASE WHEN is_core THEN 'core' WHEN outlier_pred = 1 THEN 'noise' ELSE 'border' END"
    return with_columns(label_clusters(flagged, series), point_kind=kind_expr)


def summarise_clusters(labelled_df: DataFrame, series: Groups) -> DataFrame:
    """Compute the noise ratio and cluster count for each series."""
    return series.aggregate(
        labelled_df,
        n_pairs="count(*)",
        eps="max(eps)",
        n_outliers="sum(outlier_pred)",
        noise_ratio="avg(outlier_pred)",
        n_clusters="max(cluster_db) + 1L",
    )


def _label_clusters_in_task(flagged: DataFrame, series: Groups) -> DataFrame:
    value_columns = (
        column for column in flagged.columns if column not in (*series.keys, "ds")
    )
    packed_df = series.aggregate(
        grid.with_cell(flagged),
        points=collect_sorted_structs("ds", *value_columns, *grid.CELL_COLUMNS),
        radius=f"max({grid.RADIUS})",
    )
    fields = (
        f"points.{field}"
        for field in (*grid.AXES, *grid.CELL_COLUMNS, "is_core", "outlier_pred")
    )
    labelled_df = packed_df.withColumn(
        "numbers", apply_numpy_udf(_cluster_numbers, "array<int>", *fields, "radius")
    )
    points = labelled_df.selectExpr(
        *series.keys, "inline(arrays_zip(points, numbers)) AS (point, cluster_db)"
    )
    return points.selectExpr(*series.keys, "point.*", "cluster_db").drop(
        *grid.CELL_COLUMNS
    )


def _cluster_numbers(x, y, cell_x, cell_y, is_core, is_noise, radius):
    """Flood-fill core cells in time order, then assign border points. Coordinates are encoded as complex numbers."""
    coords = x + 1j * y
    core_indices = np.flatnonzero(is_core)
    labels = np.full(len(x), -1, np.int32)
    cells, first_indices, cell_indices, cell_sizes = np.unique(
        (cell_x + 1j * cell_y)[core_indices],
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    cell_points = np.split(
        coords[core_indices[np.argsort(cell_indices)]], np.cumsum(cell_sizes)[:-1]
    )
    sorted_cell_x = cells.real.copy()
    cell_labels = np.full(len(cells), -1)

    def find_nearby_cells(cell):
        # Cells whose points can be neighbours have corners less than two radii apart.
        start = sorted_cell_x.searchsorted(cell.real - 2 * radius)
        end = sorted_cell_x.searchsorted(cell.real + 2 * radius, "right")
        return start + np.flatnonzero(np.abs(cells[start:end] - cell) <= 2 * radius)

    for cluster_id, seed in enumerate(
        cell for cell in np.argsort(first_indices) if cell_labels[cell] < 0
    ):
        cell_labels[seed], frontier = cluster_id, [seed]
        for cell in frontier:
            for neighbour in find_nearby_cells(cells[cell]):
                if cell_labels[neighbour] < 0 and _any_within_radius(
                    cell_points[cell], cell_points[neighbour], radius
                ):
                    cell_labels[neighbour] = cluster_id
                    frontier.append(neighbour)
    labels[core_indices] = cell_labels[cell_indices]
    for border_index in np.flatnonzero(~is_core & (is_noise == 0)):
        nearby_cells = sorted(
            find_nearby_cells(complex(cell_x[border_index], cell_y[border_index])),
            key=cell_labels.item,
        )
        reachable_labels = (
            cell_labels[cell]
            for cell in nearby_cells
            if _any_within_radius(coords[[border_index]], cell_points[cell], radius)
        )
        labels[border_index] = next(reachable_labels, -1)
    return labels


def _any_within_radius(left, right, radius):
    """Check whether any pair across the sets is within `radius`. Large sets are bisected and pruned by bounding box."""
    if len(left) * len(right) <= _MAX_BRUTE_FORCE_PAIRS:
        deltas = left[:, None] - right
        return np.sqrt((deltas.real**2 + deltas.imag**2).min()) <= radius
    axes = (left.real, right.real), (left.imag, right.imag)
    if (
        np.sqrt(sum(max(a.min() - b.max(), b.min() - a.max(), 0) ** 2 for a, b in axes))
        > radius
    ):
        return False
    smaller, larger = sorted((left, right), key=len)
    order = np.argsort(max(larger.real, larger.imag, key=np.ptp))
    return any(
        _any_within_radius(half, smaller, radius)
        for half in np.array_split(larger[order], 2)
    )
