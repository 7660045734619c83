"""Check points against a minimum neighbour count, at a cost independent of the threshold.

Each series is packed into compact blocks, like the leaves of an R-tree (Leutenegger et al., 1997).
Bounding boxes identify block pairs that are entirely within or entirely outside the radius, so most
blocks are resolved from point counts alone. The rest are compared with the blocks partially within
the radius, one block pair at a time, so point pairs are never materialised as rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfpulse.functions.columns import with_columns
from shelfpulse.functions.packed import apply_numpy_udf, collect_sorted_structs
from shelfpulse.operators.groups import Groups
from shelfpulse.operators.outliers.grid import AXES, RADIUS, within_radius
from shelfpulse.session import checkpoint

BLOCK_POINTS = 1024

_BOUNDING_BOX = f"struct({', '.join(f'min({axis}) AS low_{axis}, max({axis}) AS high_{axis}' for axis in AXES)})"
_BOXES_WITHIN_RADIUS = within_radius(
    *(
        f"greatest(other.low_{a} - box.high_{a}, box.low_{a} - other.high_{a}, 0)"
        for a in AXES
    )
)
_BOXES_FULLY_WITHIN_RADIUS = within_radius(
    *(
        f"greatest(other.high_{a} - box.low_{a}, box.high_{a} - other.low_{a})"
        for a in AXES
    )
)


def in_blocks(points: DataFrame, series: Groups) -> DataFrame:
    """Add `_block` using Sort-Tile-Recursive packing: split each series into strips by value, then blocks by error."""
    df = series.with_position(
        series.with_totals(points, _size="count(*)"), "_across", ["y1", "ds"]
    )
    df = with_columns(
        df, _strip=f"_across div ({BLOCK_POINTS} * ceil(sqrt(_size / {BLOCK_POINTS})))"
    )
    df = series.with_position(df, "_along", ["_strip", "resid_pow", "ds"])
    return with_columns(df, _block=f"_along div {BLOCK_POINTS}").drop(
        "_size", "_across", "_along"
    )


def with_min_neighbours_flag(
    points: DataFrame,
    series: Groups,
    name: str,
    enough: int | str,
    askers: str = "true",
    among: str = "true",
) -> DataFrame:
    """Flag points matching `askers` that have at least `enough` neighbours matching `among`, including themselves.

    `points` must come from `in_blocks`. `enough` is a number or a column that is constant within a series.
    """
    points = checkpoint(points)
    blocks = series.by("_block")
    query_points = points.where(askers)
    reference_points = points.where(among)
    block_keys = list(blocks.keys)
    query_boxes = blocks.aggregate(
        query_points, box=_BOUNDING_BOX, eps="max(eps)", enough=f"max({enough})"
    )
    pairs = checkpoint(
        _find_candidate_block_pairs(query_boxes, reference_points, series)
    )
    bounds = blocks.by("enough").aggregate(
        pairs, at_least="sum(IF(covered, size, 0))", at_most="sum(size)"
    )
    unresolved_blocks = bounds.where("at_least < enough AND enough <= at_most").drop(
        "enough"
    )
    partial_pairs = pairs.where("NOT covered").join(unresolved_blocks, block_keys)
    qualifying_points = _find_points_with_min_neighbours(
        partial_pairs, query_points, reference_points, series
    ).selectExpr(*series.keys, "ds", "true AS _passed")
    qualifying_blocks = bounds.where("at_least >= enough").selectExpr(
        *block_keys, "true AS _certain"
    )
    df = points.join(qualifying_blocks, block_keys, "left").join(
        qualifying_points, [*series.keys, "ds"], "left"
    )
    return df.selectExpr(
        *points.columns, f"({askers}) AND coalesce(_certain, _passed, false) AS {name}"
    )


def _find_candidate_block_pairs(
    query_boxes: DataFrame, reference_points: DataFrame, series: Groups
) -> DataFrame:
    """Pair each box with every `other_block` that may contain a neighbour. Boxes are batched by strip for the join."""
    reference_boxes = series.by("_strip", "_block").aggregate(
        reference_points, other=_BOUNDING_BOX, size="count(*)"
    )
    strips = series.by("_strip").aggregate(
        reference_boxes,
        strip="collect_list(struct(_block AS other_block, other, size))",
    )
    pairs = (
        series.join(query_boxes, strips)
        .selectExpr("*", "inline(strip)")
        .where(_BOXES_WITHIN_RADIUS)
    )
    return pairs.selectExpr(
        *series.keys,
        "_block",
        "other_block",
        "size",
        "eps",
        "enough",
        f"{_BOXES_FULLY_WITHIN_RADIUS} AS covered",
    )


def _find_points_with_min_neighbours(
    pairs: DataFrame,
    query_points: DataFrame,
    reference_points: DataFrame,
    series: Groups,
) -> DataFrame:
    """Return points whose neighbour count in the block pairs, plus the `at_least` lower bound, meets the threshold."""
    blocks = series.by("_block")
    query_blocks = blocks.aggregate(
        query_points, own=collect_sorted_structs("ds", *AXES)
    )
    reference_blocks = blocks.aggregate(
        reference_points, others=collect_sorted_structs(*AXES)
    ).withColumnRenamed("_block", "other_block")
    pairs = pairs.join(reference_blocks, [*series.keys, "other_block"]).repartition(
        series.partitions, *blocks.keys
    )
    counts = apply_numpy_udf(
        _neighbour_counts, "array<bigint>", "own.y1", "own.resid_pow", "others", RADIUS
    )
    counts_df = pairs.join(query_blocks, list(blocks.keys)).withColumns(
        {"count": counts, "ds": col("own.ds")}
    )
    counts_df = counts_df.selectExpr(
        *blocks.keys,
        "enough - at_least AS lacking",
        "inline_outer(arrays_zip(ds, count))",
    )
    return (
        blocks.by("ds", "lacking")
        .aggregate(counts_df, count="sum(count)")
        .where("count >= lacking")
    )


def _neighbour_counts(y1, resid_pow, others, radius):
    with np.errstate(over="ignore", invalid="ignore"):
        squared_distances = (
            np.subtract.outer(y1, others.y1) ** 2
            + np.subtract.outer(resid_pow, others.resid_pow) ** 2
        )
    return np.count_nonzero(
        np.sqrt(squared_distances, out=squared_distances) <= radius, axis=1
    )
