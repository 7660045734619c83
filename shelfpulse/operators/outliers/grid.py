"""Two spatial grids over `(y1, resid_pow)` that avoid all-pairs comparison (Gan and Tao, 2015).

A *cell* is small enough that all its points are neighbours, so dense cells need no distance calculations.
A *tile* is large enough that a neighbourhood overlaps at most four, which bounds the search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import with_columns
from shelfpulse.functions.numeric import EDGE_TOLERANCE

AXES = ("y1", "resid_pow")
CELL_COLUMNS = ("_cell_x", "_cell_y")
TILE_COLUMNS = ("_tile_x", "_tile_y")

RADIUS = f"(eps * {EDGE_TOLERANCE})"


def within_radius(dx: str, dy: str) -> str:
    """Build a predicate that checks whether the Euclidean distance for offsets `dx` and `dy` is within `RADIUS`."""
    return f"sqrt(pow({dx}, 2) + pow({dy}, 2)) <= {RADIUS}"


def is_neighbour(other: str, point: str = "") -> str:
    """Build a predicate that checks whether struct `other` is a neighbour of `point` (default: the current row)."""
    return within_radius(
        *(f"{other}.{axis} - {point and point + '.'}{axis}" for axis in AXES)
    )


def _floor_to_grid(value: str, spacing: str) -> str:
    """Build an expression that rounds `value` down to a grid line, or leaves it unchanged if `spacing` is 0.

    Uses the floating-point remainder, which is exact, because a cell index would overflow for a tiny radius.
    """
    return f"coalesce(({value}) - try_mod({value}, {spacing}) - IF({value} < 0, {spacing}, 0), {value})"


def with_cell(df: DataFrame, radius: str = "eps") -> DataFrame:
    """Add `CELL_COLUMNS` for a grid whose cell diagonal is shorter than the radius."""
    return with_columns(
        df,
        **{
            name: _floor_to_grid(axis, f"{radius} / 1.5")
            for name, axis in zip(CELL_COLUMNS, AXES)
        },
    )


def _floor_to_tile(value: str, radius: str) -> str:
    return _floor_to_grid(value, f"2.01 * {radius}")


def with_tile(df: DataFrame, radius: str = RADIUS) -> DataFrame:
    """Add `TILE_COLUMNS` for a grid sized for searches up to `radius`."""
    return with_columns(
        df,
        **{
            name: _floor_to_tile(axis, radius) for name, axis in zip(TILE_COLUMNS, AXES)
        },
    )


def explode_search_tiles(
    df: DataFrame, radius: str = RADIUS, searching: str = "true"
) -> DataFrame:
    """Explode each point matching `searching` into one row per tile within `radius`. `_home` marks its own tile."""
    for name, axis in zip(TILE_COLUMNS, AXES):
        own_tile, lower_tile, upper_tile = (
            _floor_to_tile(value, radius)
            for value in (axis, f"{axis} - {radius}", f"{axis} + {radius}")
        )
        tiles_expr = f"IF({searching}, array_distinct(array({own_tile}, {lower_tile}, {upper_tile})), array({own_tile}))"
        df = df.selectExpr("*", f"posexplode({tiles_expr}) AS ({name}_turn, {name})")
    index_columns = [f"{name}_turn" for name in TILE_COLUMNS]
    return with_columns(df, _home=f"{' + '.join(index_columns)} = 0").drop(
        *index_columns
    )
