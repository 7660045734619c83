"""DBSCAN core point and outlier detection.

A core point has at least `min_samples` points within `eps`, including itself. An outlier has no core
point within `eps`. Inputs come from `features.with_features`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import column_list, sql_number_array, with_columns
from shelfpulse.functions.numeric import flag
from shelfpulse.operators.groups import Groups
from shelfpulse.operators.outliers import grid
from shelfpulse.operators.outliers.blocks import in_blocks, with_min_neighbours_flag
from shelfpulse.operators.outliers.features import with_radius
from shelfpulse.operators.series.settings import MIN_SAMPLES

# The grid-based search costs `min_samples` rows per point, so it is only used for constants up to this limit.
SMALL_MIN_SAMPLES_LIMIT = 32

EPS_LEVELS = (90, 95, 99)


def with_density(points: DataFrame, series: Groups, min_samples: int) -> DataFrame:
    """Add `density`, a point's neighbour count, and `peak_density`, the maximum density among its neighbours.

    Both are exact below `min_samples` and at least `min_samples` otherwise. Only points in cells with fewer
    than `min_samples` points need a neighbour search, which bounds the number of query points per tile. Each
    point is therefore compared with a short list, and the cost is linear regardless of the series' density.
    """
    df = (
        series.by(*grid.CELL_COLUMNS)
        .with_totals(grid.with_cell(points), _crowd="count(*)")
        .drop(*grid.CELL_COLUMNS)
    )
    df = _aggregate_neighbours(
        df, series, f"_crowd < {min_samples}", density="greatest(count(*), _crowd)"
    ).drop("_crowd")
    return _aggregate_neighbours(
        df, series, f"density < {min_samples}", peak_density="max(neighbour.density)"
    )


def _aggregate_neighbours(
    points: DataFrame, series: Groups, searching: str, **aggregates: str
) -> DataFrame:
    """Add aggregates over each `neighbour` of points matching `searching`. Other points aggregate only themselves."""
    value_columns = [column for column in points.columns if column not in series.keys]
    df = with_columns(
        grid.explode_search_tiles(points, searching=searching),
        neighbour=f"struct({column_list(value_columns)})",
    )
    df = series.by(*grid.TILE_COLUMNS).with_totals(
        df, _searchers=f"collect_list(IF({searching}, neighbour, NULL))"
    )
    query_points_expr = (
        f"IF({searching}, _searchers, array_append(_searchers, neighbour))"
    )
    candidate_pairs = df.where("_home").selectExpr(
        *series.keys, "neighbour", f"inline({query_points_expr})"
    )
    neighbour_pairs = candidate_pairs.where(
        f"neighbour.ds = ds OR {grid.is_neighbour('neighbour')}"
    )
    return series.by(*value_columns).aggregate(neighbour_pairs, **aggregates)


def _is_small_min_samples(min_samples: int | str) -> bool:
    return isinstance(min_samples, int) and min_samples <= SMALL_MIN_SAMPLES_LIMIT


def with_outlier_flags(
    points: DataFrame, series: Groups, min_samples: int | str = MIN_SAMPLES
) -> DataFrame:
    """Add `is_core` and `outlier_pred` (1 for an outlier). `min_samples` is a number or column name, with no limit."""
    if _is_small_min_samples(min_samples):
        df = with_density(points, series, min_samples)
        df = with_columns(
            df,
            is_core=f"density >= {min_samples}",
            reached=f"peak_density >= {min_samples}",
        )
    else:
        df = with_min_neighbours_flag(
            in_blocks(points, series), series, "is_core", min_samples
        )
        df = with_min_neighbours_flag(
            df, series, "reached", 1, askers="NOT is_core", among="is_core"
        )
    return df.selectExpr(
        *points.columns,
        "is_core",
        f"{flag('NOT (is_core OR reached)')} AS outlier_pred",
    )


def judge_newest(
    points: DataFrame,
    series: Groups,
    min_samples: int | str = MIN_SAMPLES,
    few: bool = False,
) -> DataFrame:
    """Classify only the latest point of each series and return it with `outlier_pred`, `n_pairs` and `eps`.

    If the latest point is not a core point, its neighbours (fewer than `min_samples`) are checked for one.
    Set `few` when a `min_samples` column never exceeds `SMALL_MIN_SAMPLES_LIMIT` to avoid the search's shuffles.
    """
    df = series.with_totals(points, newest="max(struct(ds, y, yhat, y1, resid_pow))")
    df = with_columns(df, near=grid.is_neighbour("newest"))
    df = series.with_totals(df, density="count_if(near)", n_pairs="count(*)")
    is_candidate = f"ds = newest.ds OR (near AND density < {min_samples} AND n_pairs >= {min_samples})"
    latest_point_groups = series.by("newest", "n_pairs", "eps")
    if few or _is_small_min_samples(min_samples):
        df = series.with_totals(
            df,
            candidates=f"collect_list(IF({is_candidate}, struct(ds, y1, resid_pow), NULL))",
        )
        df = with_columns(df, candidate="explode_outer(candidates)")
        is_core = f"count_if({grid.is_neighbour('candidate')}) >= max({min_samples})"
        df = latest_point_groups.by("candidate").aggregate(df, is_core=is_core)
    else:
        df = with_min_neighbours_flag(
            in_blocks(df, series), series, "is_core", min_samples, askers=is_candidate
        )
    predictions = latest_point_groups.aggregate(
        df, outlier_pred=flag("NOT bool_or(is_core)")
    )
    return predictions.selectExpr(
        *series.keys, "newest.*", "outlier_pred", "n_pairs", "eps"
    )


def sweep_parameters(
    residuals: DataFrame,
    series: Groups,
    eps_levels: Sequence[int] = EPS_LEVELS,
    sample_counts: Sequence[int] = (5, 10, 20),
) -> DataFrame:
    """Count core points and outliers per series for each radius and `min_samples` pair, searching once per radius."""
    radius_groups = series.by("eps_level", fan_out=len(eps_levels))
    df = residuals.selectExpr(
        *series.keys,
        "ds",
        *grid.AXES,
        f"explode({sql_number_array(eps_levels)}) AS eps_level",
    )
    df = with_density(
        with_radius(df, radius_groups, "eps_level"), radius_groups, max(sample_counts)
    )
    return radius_groups.by("min_samples", "eps").aggregate(
        with_columns(df, min_samples=f"explode({sql_number_array(sample_counts)})"),
        n_core="count_if(density >= min_samples)",
        n_outliers="count_if(peak_density < min_samples)",
        latest_pred=flag("max_by(peak_density, ds) < min_samples"),
    )
