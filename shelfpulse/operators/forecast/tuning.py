"""Tune each series' hyperparameters: a grid search over seasonalities, then a staged search over prior scales.

All series are tuned together, with one pass over the training blocks per stage. A stage's values are
scored as a batch, and any trials after the point of pruning or early stopping are then discarded, so
the trial log matches that of a sequential search. Most series exit a long stage within its first
values, so those are scored in a separate pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import sql_number_array, with_columns
from shelfpulse.operators.forecast.backtest import (
    with_backtest_plan,
    with_error_weights,
    with_score,
)
from shelfpulse.operators.forecast.fit import (
    compute_candidate_errors,
    fit_blocks,
    build_training_blocks,
)
from shelfpulse.operators.forecast.params import (
    SEASONALITY_MODES,
    PARAMETERS,
    ModelParams,
    as_struct,
)
from shelfpulse.operators.forecast.solver import MIN_NOISE
from shelfpulse.operators.groups import Groups
from shelfpulse.session import cached, checkpoint, temporary_checkpoints

SEASONALITY_GRID = tuple(
    ModelParams(*combo)
    for combo in product((True, False), (True, False), (True, False), SEASONALITY_MODES)
)

# The prior scale that each search stage varies, and the values to try, in order.
SCALE_SEARCH_STAGES = (
    ("seasonality_prior_scale", tuple(range(10, 0, -1))),
    ("holidays_prior_scale", tuple(range(9, 0, -1))),
    (
        "changepoint_prior_scale",
        tuple(hundredths / 100 for hundredths in range(55, 1000, 50)),
    ),
)


@dataclass(frozen=True)
class Search:
    """Hyperparameter search space and stopping criteria.

    A stage in `turns` is pruned when a score exceeds `prune_ratio` times the last accepted score.
    The search stops early once it reaches `target_score`.
    """

    grid: tuple[ModelParams, ...] = SEASONALITY_GRID
    turns: tuple[tuple[str, tuple[float, ...]], ...] = SCALE_SEARCH_STAGES
    prune_ratio: float = 1.2
    target_score: float = 0.001


FULL_SEARCH = Search()

_LONG_TURN, _FIRST_VALUES = 12, 2


def _group_by_fold(series: Groups) -> Groups:
    return series.by("weight", "holdout", fan_out=2)


def backtest_blocks(
    points: DataFrame, series: Groups, calendar: DataFrame | None
) -> DataFrame:
    """Build training blocks for two folds per usable series: one trains on all data, the other up to the cutoff."""
    rows = with_error_weights(
        with_backtest_plan(points, series).where("usable"), series
    )
    rows = with_columns(rows, holdout="explode(array(false, true))").selectExpr(
        *_group_by_fold(series).keys,
        "ds",
        "y",
        "NOT masked AND (ds <= cutoff OR NOT holdout) AS trains",
        "coalesce(IF(holdout, holdout_weight, train_weight), 0) AS error_weight",
    )
    return build_training_blocks(rows, _group_by_fold(series), calendar)


def _score_candidates(blocks: DataFrame, series: Groups) -> DataFrame:
    """Score each candidate, rounding errors so that equivalent models tie and the earliest is selected.

    An error below the noise floor is floating-point error on an exact fit, and is treated as 0.
    """
    error_sums = {
        "train_mape": "sum(IF(holdout, 0, error))",
        "holdout_mape": "sum(IF(holdout, error, 0))",
    }
    rounded = {
        name: f"IF({error} < {MIN_NOISE}, 0, round({error}, 11))"
        for name, error in error_sums.items()
    }
    errors = compute_candidate_errors(blocks, _group_by_fold(series))
    return with_score(
        series.by("weight", "ordinal", "params").aggregate(errors, **rounded)
    )


def grid_search(
    blocks: DataFrame, series: Groups, search: Search = FULL_SEARCH
) -> DataFrame:
    """Score every parameter combination in the grid. `is_best` marks the lowest score, the earliest on ties."""
    grid = f"array({', '.join(params.sql() for params in search.grid)})"
    scores = _score_candidates(with_columns(blocks, candidates=grid), series)
    return with_columns(
        scores, is_best=f"row_number() {series.over('score', 'ordinal')} = 1"
    )


def search_prior_scales(
    grid_best: DataFrame,
    series: Groups,
    score_fn: Callable[[DataFrame], DataFrame],
    search: Search = FULL_SEARCH,
) -> DataFrame:
    """Search the prior scales and return the trial log. Trial 0 is each series' best grid `params` and `score`.

    `score_fn` maps a table of `candidates` per series to a row per candidate, with its `ordinal`, `params`
    and `score`. Each scale carries its last tried value into later stages, not its best.
    """
    trial_log = grid_best.selectExpr(
        *series.keys,
        "0 AS trial",
        "params",
        "score",
        "false AS pruned",
        "score AS best_score",
    )
    trial_log = checkpoint(trial_log)
    prune_ratio = search.prune_ratio
    target_score = search.target_score
    for scale, values, is_stage_start in _iter_search_passes(search):
        search_state = series.aggregate(
            series.gather(trial_log),
            last_trial="max(trial)",
            last_params="max_by(params, trial)",
            accepted="max_by(score, IF(pruned, NULL, trial))",
            best_before="min(score)",
            turn_ended="max_by(pruned, trial)",
        ).where(
            f"best_before > {target_score} AND ({is_stage_start} OR NOT turn_ended)"
        )
        candidate_params = as_struct(
            {name: f"last_params.{name}" for name in PARAMETERS}
            | {scale: "double(value)"}
        )
        candidates = f"transform({sql_number_array(values)}, value -> {candidate_params}) AS candidates"
        scores = score_fn(search_state.selectExpr(*series.keys, candidates))
        running_window = series.over("ordinal")
        trials = with_columns(
            scores.join(search_state, list(series.keys)),
            trial="last_trial + ordinal + 1",
            pruned=f"last_trial + ordinal > 0 AND score > {prune_ratio} * coalesce(lag(score) {running_window}, accepted)",
            best_score=f"least(best_before, min(score) {running_window})",
        )
        stop_trial = f"min(IF(pruned OR best_score <= {target_score}, trial, NULL)) {series.over()}"
        retained_trials = with_columns(trials, ending=stop_trial).where(
            "trial <= coalesce(ending, trial)"
        )
        trial_log = trial_log.unionByName(
            checkpoint(retained_trials.selectExpr(*trial_log.columns))
        )
    return trial_log


def _iter_search_passes(
    search: Search,
) -> Iterator[tuple[str, tuple[float, ...], bool]]:
    """Yield each pass's scale name, the values to score, and whether it is the first pass of its stage."""
    for scale, values in search.turns:
        if len(values) < _LONG_TURN:
            yield scale, values, True
        else:
            yield scale, values[:_FIRST_VALUES], True
            yield scale, values[_FIRST_VALUES:], False


def search_scales(
    blocks: DataFrame, series: Groups, search: Search = FULL_SEARCH
) -> DataFrame:
    """Run the grid search, then `search_prior_scales`. Cache `blocks` first, as every stage reads it."""
    grid_best = grid_search(blocks, series, search).where("is_best")
    return search_prior_scales(
        grid_best,
        series,
        lambda candidates: _score_candidates(series.attach(blocks, candidates), series),
        search,
    )


def tune_models(
    points: DataFrame,
    series: Groups,
    calendar: DataFrame | None,
    search: Search = FULL_SEARCH,
) -> DataFrame:
    """Return the model with the best `score` for every usable series, along with the number of `trials`."""
    with temporary_checkpoints() as checkpoint_result:
        blocks = cached(backtest_blocks(points, series, calendar))
        best_trials = series.aggregate(
            search_scales(blocks, series, search),
            params="min_by(params, struct(score, trial))",
            score="min(score)",
            trials=f"{len(search.grid)} + max(trial)",
        )
        return checkpoint_result(
            fit_blocks(
                series.attach(
                    blocks.where("NOT holdout").drop("weight", "holdout"), best_trials
                ),
                series,
            )
        )
