"""Fit a model to every series, and score candidate hyperparameters.

A series small enough for one task is aggregated, solved and scored in a single UDF call. For a split series,
moments are computed per block and summed, then the model is solved from the totals and scored per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from shelfpulse.functions.columns import with_columns
from shelfpulse.functions.packed import apply_numpy_udf, collect_sorted_structs
from shelfpulse.functions.times import epoch_micros
from shelfpulse.operators.forecast.design import (
    block_errors,
    block_moments,
    block_terms,
    solve,
    solve_batch,
    to_stored_model,
)
from shelfpulse.operators.forecast.holidays import with_holiday_offsets
from shelfpulse.operators.forecast.params import ModelParams
from shelfpulse.operators.groups import Groups, SplitGroups
from shelfpulse.operators.series.points import with_mask
from shelfpulse.sources.schemas import MODEL_COEFFICIENTS

# The maximum number of trend changepoints, and the percentage of training points they are evenly spaced over.
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 80

DEFAULT_PARAMS = ModelParams()

# The number of series a task solves per batch. The moments take about 1 MB per series.
_SOLVER_BATCH_SIZE = 32


def fit_models(
    points: DataFrame,
    series: Groups,
    calendar: DataFrame | None,
    params: ModelParams | DataFrame = DEFAULT_PARAMS,
    trains: str = "NOT masked",
) -> DataFrame:
    """Fit one model per series that has at least two points matching the `trains` predicate.

    `params` is either a `ModelParams` applied to all series, or a DataFrame of the series to fit with their
    `params` and, optionally, an `earlier` model to warm-start from.
    """
    blocks = build_training_blocks(
        with_columns(with_mask(points), trains=trains, error_weight="0D"),
        series,
        calendar,
    )
    if isinstance(params, ModelParams):
        return fit_blocks(with_columns(blocks, params=params.sql()), series)
    return fit_blocks(series.attach(blocks, params), series)


def build_training_blocks(
    points: DataFrame, series: Groups, calendar: DataFrame | None
) -> DataFrame:
    """Pack `(ds, y, trains, error_weight)` into one row per `block`, with series-level metadata in `frame`."""
    df = series.with_position(points, "pos", ["NOT trains", "ds"])
    df = series.with_totals(df, n_fit="count_if(trains)").where("n_fit >= 2")
    df = with_columns(df, micros=epoch_micros("ds"), block_no=series.block_of("pos"))
    holiday_entries = "IF(size(offsets) > 0, transform(offsets, day_offset -> struct(pos, day_offset AS day_offset)), NULL)"
    blocks = series.by("n_fit", "block_no").aggregate(
        with_holiday_offsets(df, calendar),
        block=f"""struct(
            {collect_sorted_structs("pos", "micros", "double(y) AS y", "trains", "error_weight")} AS points,
            flatten(collect_list({holiday_entries})) AS holidays)""",
        train_start="min(ds)",
        train_end="max(ds)",
        first="min(IF(trains, micros, NULL))",
        last="max(IF(trains, micros, NULL))",
        y_scale="max(IF(trains, abs(y), NULL))",
        knots=f"collect_list(IF({_is_changepoint()}, micros, NULL))",
        offsets="flatten(collect_set(IF(trains AND size(offsets) > 0, offsets, NULL)))",
    )
    return _with_frame(blocks, series)


def _is_changepoint() -> str:
    """Return a SQL predicate on `pos` that selects the training point nearest to each evenly spaced changepoint."""
    last_knot = f"(n_fit * {CHANGEPOINT_RANGE} div 100 - 1)"
    spacing = f"greatest({last_knot} / {MAX_CHANGEPOINTS}, 1)"
    return f"pos BETWEEN 1 AND {last_knot} AND pos = rint(rint(pos / {spacing}) * {spacing})"


def _with_frame(blocks: DataFrame, series: Groups) -> DataFrame:
    """Aggregate per-block statistics into the series-level `frame` struct documented in `design`."""
    blocks = series.with_totals(
        blocks,
        _start="min(train_start)",
        _end="max(train_end)",
        _first="min(first)",
        _last="max(last)",
        _y_scale="max(y_scale)",
        _knots="collect_set(knots)",
        _offsets="collect_set(sort_array(offsets))",
    )
    frame = f"""struct(
        {epoch_micros("_start")} AS start, {epoch_micros("_end")} AS end, _first AS first, _last AS last,
        IF(_y_scale > 0, _y_scale, 1D) AS y_scale, sort_array(flatten(_knots)) AS knots,
        sort_array(array_distinct(flatten(_offsets))) AS offsets)"""
    # Tuning retains all blocks between passes, and a struct of arrays is far smaller than an array of structs.
    point_fields = ", ".join(
        f"block.points.{name} AS {name}"
        for name in ("pos", "micros", "y", "trains", "error_weight")
    )
    block = (
        f"struct(struct({point_fields}) AS points, block.holidays AS holidays) AS block"
    )
    return blocks.selectExpr(
        *series.keys,
        "_start AS train_start",
        "_end AS train_end",
        "n_fit",
        "block_no",
        block,
        f"{frame} AS frame",
    )


def fit_blocks(blocks: DataFrame, series: Groups) -> DataFrame:
    """Fit one model per series from `build_training_blocks` output, with `params` and an optional `earlier` model."""
    udf_args = ["array(params)", *(["earlier"] if "earlier" in blocks.columns else [])]
    return_type = f"struct<{MODEL_COEFFICIENTS}>"
    if isinstance(series, SplitGroups):
        df = _aggregate_moments(blocks, series)
        model = apply_numpy_udf(
            _model_from_sums, return_type, "frame", "moments", *udf_args
        )
    else:
        df = blocks
        model = apply_numpy_udf(
            _models_from_points,
            return_type,
            "frame",
            "block",
            *udf_args,
            together=_SOLVER_BATCH_SIZE,
        )
    models = df.withColumn("model", model).selectExpr(
        "*", "params.seasonality_mode", "frame.y_scale", "model.*"
    )
    return models.drop("block_no", "block", "moments", "frame", "earlier", "model")


def compute_candidate_errors(blocks: DataFrame, series: Groups) -> DataFrame:
    """Fit each candidate in the `candidates` column, and sum its weighted errors within each block.

    Returns one row per block and candidate, with its `ordinal`, `params` and `error`.
    """
    if isinstance(series, SplitGroups):
        fits = apply_numpy_udf(
            _fits_from_sums, "array<double>", "frame", "moments", "candidates"
        )
        blocks = series.attach(
            blocks,
            _aggregate_moments(blocks, series).select(*series.keys, fits.alias("fits")),
        )
        errors = apply_numpy_udf(
            block_errors, "array<double>", "frame", "block", "candidates", "fits"
        )
    else:
        udf_args = ("frame", "block", "candidates")
        errors = apply_numpy_udf(
            _errors_from_points, "array<double>", *udf_args, together=_SOLVER_BATCH_SIZE
        )
    errors_df = blocks.select(
        *series.keys, "candidates", posexplode(errors).alias("ordinal", "error")
    )
    return errors_df.selectExpr(
        *series.keys, "ordinal", "candidates[ordinal] AS params", "error"
    )


def _aggregate_moments(blocks: DataFrame, series: SplitGroups) -> DataFrame:
    """Return each series' first block row, with `block` replaced by the `moments` summed over all its blocks."""
    moments = apply_numpy_udf(block_moments, "array<double>", "frame", "block")
    exploded_df = blocks.select(
        *series.keys, posexplode(moments).alias("cell", "moment")
    )
    sums_df = series.by("cell").aggregate(exploded_df, moment="sum(moment)")
    moments_df = series.aggregate(
        sums_df, moments=f"{collect_sorted_structs('cell', 'moment')}.moment"
    )
    return (
        blocks.where("block_no = 0").drop("block").join(moments_df, list(series.keys))
    )


def _model_from_sums(frame, moments, candidates, earlier=None):
    return to_stored_model(
        frame, candidates, solve(frame, moments, candidates, earlier)
    )


def _models_from_points(rows):
    rows_with_fits = zip(
        rows,
        solve_batch(
            (frame, block_moments(frame, block), *rest) for frame, block, *rest in rows
        ),
    )
    return [
        to_stored_model(frame, candidates, fits)
        for (frame, _, candidates, *_), fits in rows_with_fits
    ]


def _fits_from_sums(frame, moments, candidates):
    return solve(frame, moments, candidates).ravel()


def _errors_from_points(rows):
    frames, blocks, candidates = zip(*rows)
    design_matrices = list(map(block_terms, frames, blocks))
    fits = solve_batch(
        zip(frames, map(block_moments, frames, blocks, design_matrices), candidates)
    )
    return list(map(block_errors, frames, blocks, candidates, fits, design_matrices))
