"""Distributed density clustering for series that are too large for a single task.

Core points in the same cell always share a cluster, so they are merged into one graph node (`unit`).
Each border point is its own unit. Only the edges between nearby units need to be computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import with_columns
from shelfpulse.functions.times import epoch_micros
from shelfpulse.operators.groups import Groups
from shelfpulse.operators.outliers import grid
from shelfpulse.operators.outliers.components import find_connected_components
from shelfpulse.session import checkpoint

_POINT = "struct(y1, resid_pow)"

# Before pairwise comparison, points are split into sorted chunks of this size, each with a bounding box.
_RUN_POINTS = 256


def number_clusters(flagged: DataFrame, series: Groups) -> DataFrame:
    """Add `cluster_db` as defined by `clusters.with_clusters`."""
    cells = series.by(*grid.CELL_COLUMNS).with_totals(
        grid.with_cell(flagged), _first_core="min(IF(is_core, ds, NULL))"
    )
    unit_id = epoch_micros("IF(is_core, _first_core, ds)")
    points = checkpoint(cells.selectExpr(*flagged.columns, f"{unit_id} AS unit"))
    links = checkpoint(_links(points.where("outlier_pred = 0"), series))

    components = find_connected_components(links.where("is_core"), series, "corner")
    numbered_components = series.with_running_sum(
        components, "clusters", "int(node = root)", ["root", "node"]
    )
    reachable_clusters = links.join(
        numbered_components.withColumnRenamed("node", "b"), [*series.keys, "b"]
    ).withColumnRenamed("a", "unit")
    labels = series.by("unit").aggregate(
        reachable_clusters, cluster_db="int(min(clusters) - 1)"
    )
    labelled = series.by("unit").attach(points, labels, "left")
    return labelled.selectExpr(
        *flagged.columns, "coalesce(cluster_db, -1) AS cluster_db"
    )


def _bounding_box_agg(points: str) -> str:
    """Build a SQL aggregate of a bounding box's `low` and `high` corners and some or all of its `points`."""
    low, high = (
        f"struct({agg_func}(y1) AS y1, {agg_func}(resid_pow) AS resid_pow)"
        for agg_func in ("min", "max")
    )
    return f"struct({low} AS low, {high} AS high, {points} AS points)"


def _boxes_within_radius(low: str, high: str, other: str) -> str:
    """Build a SQL predicate for whether the box from `low` to `high` is within the radius of box `other`."""
    gaps = (
        f"greatest({low}.{axis} - {other}.high.{axis}, {other}.low.{axis} - {high}.{axis}, 0)"
        for axis in grid.AXES
    )
    return grid.within_radius(*gaps)


_BOXES_WITHIN_RADIUS = _boxes_within_radius("one.low", "one.high", "other")
_HAS_NEIGHBOUR_PAIR = (
    f"exists(one.points, p -> exists(other.points, q -> {grid.is_neighbour('p', 'q')}))"
)


def _links(points: DataFrame, series: Groups) -> DataFrame:
    """Find the edges between a unit `a` and a core unit `b` that have points within the radius of each other.

    Bounding boxes prune most pairs, and the extreme points on each axis confirm nearly all the
    rest. Every core unit has a self-loop, and each edge between core units appears once.
    """
    links = series.by("a", "b", "is_core", "corner", "eps")
    extreme_points = ", ".join(
        f"{agg_func}_by({_POINT}, {axis})"
        for axis in grid.AXES
        for agg_func in ("min", "max")
    )
    units = series.by("unit", "is_core", "eps").aggregate(
        points, one=_bounding_box_agg(f"array({extreme_points})")
    )
    # Index each unit by the low corner of its bounding box, which is less than one radius wide.
    units = grid.explode_search_tiles(
        units.selectExpr("*", "one.low.*"), f"(2 * {grid.RADIUS})"
    )
    core_units_expr = f"collect_list(IF(is_core, struct(unit, one), NULL)) {series.by(*grid.TILE_COLUMNS).over()}"
    pairs = with_columns(units, cores=core_units_expr, a="unit", corner="y1").where(
        "_home"
    )
    pairs = pairs.selectExpr("*", "inline(cores) AS (b, other)").where(
        f"(a >= b OR NOT is_core) AND {_BOXES_WITHIN_RADIUS}"
    )
    pairs = checkpoint(
        pairs.selectExpr(
            *links.keys, "one", "other", f"{_HAS_NEIGHBOUR_PAIR} AS touching"
        )
    )
    confirmed = _compare_boundary_points(
        pairs.where("NOT touching"), links, points, series.by("unit")
    )
    return pairs.where("touching").selectExpr(*links.keys).unionByName(confirmed)


def _compare_boundary_points(
    pairs: DataFrame, links: Groups, points: DataFrame, units: Groups
) -> DataFrame:
    """Check the remaining pairs exactly, comparing only the points near the other unit's bounding box."""
    endpoint_groups = links.by("unit")
    opposite_boxes = pairs.selectExpr(
        *links.keys, "stack(2, a, other, b, one) AS (unit, facing)"
    )
    boundary_points = units.join(
        points.selectExpr(*units.keys, *grid.AXES), opposite_boxes
    )
    boundary_points = boundary_points.where(
        _boxes_within_radius(_POINT, _POINT, "facing")
    ).selectExpr(*endpoint_groups.keys, *grid.AXES)
    boundary_points = with_columns(
        endpoint_groups.with_position(boundary_points.distinct(), "pos", grid.AXES),
        run=f"pos div {_RUN_POINTS}",
    )
    chunks = endpoint_groups.by("run").aggregate(
        boundary_points, _run=_bounding_box_agg(f"collect_list({_POINT})")
    )
    # Salt the join to spread a large boundary across tasks, replicating the other boundary for each salt value.
    num_salts = (
        f"least(max(IF(unit = a, run, 0)) {links.over()} + 1, {links.partitions})"
    )
    chunks = checkpoint(with_columns(chunks, lanes=num_salts))
    left_chunks = chunks.where("unit = a").selectExpr(
        *links.keys, "_run AS one", "run % lanes AS lane"
    )
    right_chunks = chunks.where("unit = b").selectExpr(
        *links.keys, "_run AS other", "explode(sequence(0L, lanes - 1)) AS lane"
    )
    matches = left_chunks.join(right_chunks, [*links.keys, "lane"]).where(
        f"{_BOXES_WITHIN_RADIUS} AND {_HAS_NEIGHBOUR_PAIR}"
    )
    return matches.selectExpr(*links.keys).distinct()
