"""Point-in-time outlier detection: classify each point using only the data available at its timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import with_columns
from shelfpulse.operators.groups import Groups
from shelfpulse.operators.outliers import grid
from shelfpulse.operators.outliers.features import EPS_LEVEL, scale_factor
from shelfpulse.operators.series.running_percentile import with_running_percentile
from shelfpulse.operators.series.settings import MIN_SAMPLES
from shelfpulse.session import checkpoint

# Each grid covers radii from `unit` up to 2 * `unit`.
_GRID_KEYS = ("factor", "unit")
_SEARCH_RADIUS = "(2.001 * unit)"


def replay_outlier_detection(
    pairs: DataFrame, series: Groups, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Compute `eps` and `outlier_pred` for each actual/forecast pair, using only that pair and earlier ones.

    A point whose cell already has enough points is an inlier. Only the first few points in each cell need
    a neighbour search, so the cost stays linear even though each point has its own radius.
    """
    grids = series.by(*_GRID_KEYS)
    grid_points = checkpoint(_assign_to_grids(pairs, series))
    tiled_points = grid.with_tile(grid_points, _SEARCH_RADIUS).selectExpr(
        *grids.keys, *grid.TILE_COLUMNS, "struct(ds, y1, resid_pow) AS neighbour"
    )

    def find_neighbours(probes: DataFrame) -> DataFrame:
        joined = grids.by(*grid.TILE_COLUMNS).join(
            tiled_points, grid.explode_search_tiles(probes, _SEARCH_RADIUS)
        )
        return joined.where(f"neighbour.ds <= ds AND {grid.is_neighbour('neighbour')}")

    # Both windows are top-N filters, which Spark applies within each task before the shuffle.
    ranked_points = with_columns(
        grid.with_cell(grid_points, "unit"),
        arrival=f"row_number() {grids.by(*grid.CELL_COLUMNS).over('ds')}",
    )
    earliest_points = ranked_points.where(
        f"arrival < {min_samples} AND judged"
    ).selectExpr(*grids.keys, "ds", "eps", *grid.AXES)
    probe_groups = grids.by("ds", "eps")
    neighbours = with_columns(
        find_neighbours(earliest_points),
        found=f"row_number() {probe_groups.over('neighbour.ds')}",
    )
    neighbours = probe_groups.aggregate(
        neighbours.where(f"found <= {min_samples}"), found="collect_list(neighbour)"
    )

    # A point with too few neighbours is still an inlier if one of them was a core point at that time.
    core_candidates = neighbours.where(f"size(found) < {min_samples}").selectExpr(
        *probe_groups.keys, "inline(found) AS (candidate, y1, resid_pow)"
    )
    densities = series.by("ds", "candidate").aggregate(
        find_neighbours(core_candidates), density="count(*)"
    )
    predictions = series.by("ds").aggregate(
        densities, outlier_pred=f"int(max(density) < {min_samples})"
    )
    evaluated_points = grid_points.where("judged").selectExpr(*series.keys, "ds", "eps")
    return evaluated_points.join(predictions, [*series.keys, "ds"], "left").fillna(
        0, ["outlier_pred"]
    )


def _assign_to_grids(pairs: DataFrame, series: Groups) -> DataFrame:
    """Replicate each pair to every grid used to evaluate it or a later pair. `judged` marks its own grid.

    A grid covers one scale factor and one power-of-two radius bucket, so a series uses only a few.
    """
    df = series.with_position(
        pairs.selectExpr(*series.keys, "ds", "double(y) AS y", "y - yhat AS error")
    )
    df = series.with_running_sum(df, "level", "abs(y)", ["ds"])
    df = with_running_percentile(df, series, "eps", "error * error", EPS_LEVEL)
    factor = scale_factor("level / (pos + 1)")
    df = with_columns(df, own_factor=factor, eps=f"eps * pow({factor}, 2)")
    df = with_columns(df, own_unit="IF(eps > 0, pow(2, floor(log2(eps))), 0)")
    df = series.by("own_factor", "own_unit").with_totals(df, last_use="max(ds)")
    df = series.with_totals(
        df,
        grids="collect_list(IF(ds = last_use, struct(own_factor, own_unit, ds), NULL))",
    )
    df = df.selectExpr("*", "inline(grids) AS (factor, unit, used_until)").where(
        "ds <= used_until"
    )
    return df.selectExpr(
        *series.keys,
        *_GRID_KEYS,
        "ds",
        "eps",
        "factor * y AS y1",
        "pow(factor * error, 2) AS resid_pow",
        "factor = own_factor AND unit = own_unit AS judged",
    )
