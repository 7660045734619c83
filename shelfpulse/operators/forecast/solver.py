"""Compute the posterior mode (MAP estimate) of a series' model from sufficient statistics.

The trend is linear within each segment between changepoints, so the likelihood depends only
on `moments[segment, p, i, j]`: the sum of `u**p * w[i] * w[j]` for p up to 2, where `u` is
the time since the segment start and `w` is `[1, features..., y]`. These sums are additive across
blocks of a series, and their size does not depend on its length.

A fit is laid out as `[slope changes..., m, k, effects..., noise]`, one row per candidate.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Standard deviations of the priors on the trend's offset and slope, and on the noise.
TREND_PRIOR = 5.0
NOISE_PRIOR = 0.5

# Noise floor that keeps the posterior bounded when a series can be fitted exactly.
MIN_NOISE = 1e-5

# A fit has converged once a step changes the posterior density by less than this fraction.
_TOLERANCE = 1e-3
_MIN_STEP_SIZE = 1e-14
_DAMPING = 1e-11


class FitProblem(NamedTuple):
    """Candidate fits of one series that share the initial values in `start`.

    Candidates differ in the Laplace prior scale of the slope changes and the normal prior scale of each
    effect; a scale of 0 disables the effect.
    """

    moments: np.ndarray
    knots: np.ndarray
    multiplicative: bool
    change_scales: np.ndarray
    effect_scales: np.ndarray
    start: np.ndarray


def posterior_mode(*fields, **named_fields) -> np.ndarray:
    """Build a single `FitProblem` from the given fields and return its fits."""
    return find_posterior_modes([FitProblem(*fields, **named_fields)])[0]


def find_posterior_modes(problems: Sequence[FitProblem]) -> list[np.ndarray]:
    """Fit the candidates of every problem. Fits are independent and batched only to amortize NumPy call overhead.

    Given the trend, the effects are a ridge regression, so only the trend is optimized (variable projection;
    Golub and Pereyra, 1973). Each step re-estimates the noise and solves a lasso problem for the trend;
    a step that increases the loss backtracks to a third of its size.

    No iteration limit is needed: the loss is bounded below, a fit only advances while steps reduce it by
    at least the tolerance, and a repeatedly rejected step soon falls below the minimum step size.
    """
    fits = {}
    for n_changepoints in {len(problem.knots) for problem in problems}:
        batch_indices = [
            i
            for i, problem in enumerate(problems)
            if len(problem.knots) == n_changepoints
        ]
        fits.update(
            zip(
                batch_indices,
                _optimize_batch([problems[i] for i in batch_indices], n_changepoints),
            )
        )
    return [fits[i] for i in range(len(problems))]


def _optimize_batch(problems, changes):
    """Optimize all candidates as one batch, one row each. Problems with fewer effects are zero-padded."""
    n_trend = changes + 2
    effect_counts = [problem.effect_scales.shape[1] for problem in problems]
    offsets = np.cumsum([0, *(len(problem.change_scales) for problem in problems)])
    n_candidates = offsets[-1]
    problem_idx = np.repeat(np.arange(len(problems)), np.diff(offsets))
    n_points = np.array([problem.moments[:, 0, 0, 0].sum() for problem in problems])[
        problem_idx
    ]
    is_change = np.arange(n_trend) < changes
    change_scales = np.concatenate([problem.change_scales for problem in problems])
    trend_lasso = is_change / change_scales[:, None]
    trend_ridge = ~is_change / TREND_PRIOR**2
    best = np.zeros((n_candidates, n_trend + max(effect_counts) + 1))
    effect_ridge = np.zeros((n_candidates, max(effect_counts)))
    evaluators = []
    for problem, n_effects, (start, end) in zip(
        problems, effect_counts, pairwise(offsets)
    ):
        best[start:end, : n_trend + n_effects], best[start:end, -1] = (
            problem.start[:-1],
            problem.start[-1],
        )
        # A disabled effect gets a prior so narrow that it stays at 0.
        effect_ridge[start:end, :n_effects] = (
            np.clip(problem.effect_scales, 1e-30, 1e30) ** -2.0
        )
        build_evaluator = (
            _build_multiplicative_evaluator
            if problem.multiplicative
            else _build_additive_evaluator
        )
        evaluators.append(
            build_evaluator(problem.moments, _build_segment_basis(problem.knots))
        )

    trial = best[:, :n_trend].copy()
    best_loss = np.full(n_candidates, np.inf)
    active = np.arange(n_candidates)
    while len(active):
        trend = trial[active]
        n = n_points[active]
        ridge = best[active, -1:] ** 2 * effect_ridge[active]
        effects = np.zeros_like(ridge)
        sse = np.empty(len(active))
        gram = np.empty((len(active), n_trend, n_trend))
        neg_grad = np.empty_like(trend)
        for evaluate, n_effects, (start, end) in zip(
            evaluators, effect_counts, pairwise(active.searchsorted(offsets).tolist())
        ):
            if start < end:
                rows = slice(start, end)
                effects[rows, :n_effects], sse[rows], gram[rows], neg_grad[rows] = (
                    evaluate(trend[rows], ridge[rows, :n_effects])
                )
        variance, loss = _estimate_noise_variance(np.maximum(sse, 0), n)
        loss += np.vecdot(np.abs(trend), trend_lasso[active])
        loss += (
            trend**2 @ trend_ridge + np.vecdot(effects**2, effect_ridge[active])
        ) / 2

        improved = loss < best_loss[active]
        converged = np.abs(best_loss[active] - loss) < _TOLERANCE + 1e-8 * n
        step_size = np.abs(trend - best[active, :n_trend]).max(1) / (
            1 + np.abs(trend).max(1)
        )
        converged |= ~improved & ~(step_size > _MIN_STEP_SIZE)
        best[active[improved]] = np.column_stack([trend, effects, np.sqrt(variance)])[
            improved
        ]
        best_loss[active[improved]] = loss[improved]
        trial[active] = (trend + 2 * best[active, :n_trend]) / 3
        if (needs_step := improved & ~converged).any():
            ridge = variance[needs_step, None] * trend_ridge
            lasso = variance[needs_step, None] * trend_lasso[active[needs_step]]
            gram = _add_diagonal_damping(
                gram[needs_step], ridge + _DAMPING * n[needs_step, None]
            )
            rhs = (
                neg_grad[needs_step]
                + np.matvec(gram, trend[needs_step])
                - ridge * trend[needs_step]
            )
            trial[active[needs_step]] = _lasso(gram, rhs, lasso, trend[needs_step])
        active = active[~converged]
    fits = [
        np.delete(padded, np.s_[n_trend + n_effects : -1], 1)
        for padded, n_effects in zip(np.split(best, offsets[1:-1]), effect_counts)
    ]
    for problem, fit in zip(problems, fits):
        fit[:, n_trend:-1] *= problem.effect_scales > 0
    return fits


def _estimate_noise_variance(sse, n):
    """Return the MAP noise variance for a sum of squared errors, and its term in the negative log posterior."""
    variance = np.maximum(
        2 * sse / (n + np.sqrt(n * n + 4 * sse / NOISE_PRIOR**2)), MIN_NOISE**2
    )
    return (
        variance,
        (n * np.log(variance) + sse / variance + variance / NOISE_PRIOR**2) / 2,
    )


def _solve_linear_systems(matrices, rhs):
    """Solve a batch of linear systems, falling back to the pseudoinverse.

    Rounding error can make a matrix singular, and one ill-conditioned series must not fail the whole job.
    """
    try:
        return np.linalg.solve(matrices, rhs)
    except np.linalg.LinAlgError:
        return np.linalg.pinv(np.nan_to_num(matrices, posinf=0, neginf=0)) @ rhs


def _build_segment_basis(knots):
    """Build the matrix mapping trend coefficients to each segment's starting value and slope.

    Its shape is (segments * 2, coefficients).
    """
    starts = np.append(0, knots)[:, None]
    ones = np.ones_like(starts)
    values = np.hstack([np.maximum(starts - knots, 0), ones, starts])
    slopes = np.hstack([np.tri(len(starts), len(knots), -1), 0 * ones, ones])
    return np.hstack([values, slopes]).reshape(2 * len(starts), -1)


def _trend_gram(basis, power_sums):
    """Compute the Gram matrix of the trend terms from the sums of `u**p` per candidate and segment."""
    by_segment = power_sums[:, :, [[0, 1], [1, 2]]] @ basis.reshape(
        -1, 2, basis.shape[1]
    )
    return basis.T @ by_segment.reshape(len(power_sums), *basis.shape)


def _build_additive_evaluator(moments, basis):
    """Build a function mapping trends to their optimal effects, squared error and reduced normal equations."""
    totals = moments[:, 0].sum(0)
    trend_moments = basis.T @ moments[:, :2, 0].reshape(len(basis), -1)
    trend_gram = _trend_gram(basis, moments[None, :, :, 0, 0])[0]
    cross_gram = trend_moments[:, 1:-1]
    effect_gram = totals[1:-1, 1:-1]
    effect_y = totals[1:-1, -1]

    def evaluate(trend, ridge):
        solution = _solve_linear_systems(
            _add_diagonal_damping(effect_gram, ridge + _DAMPING * totals[0, 0]),
            np.vstack([cross_gram, effect_y]).T,
        )
        effects = solution[:, :, -1] - np.matvec(solution[:, :, :-1], trend)
        neg_grad = trend_moments[:, -1] - trend @ trend_gram - effects @ cross_gram.T
        explained_ss = np.vecdot(
            effects, 2 * effect_y - trend @ cross_gram - effects @ effect_gram
        )
        sse = (
            totals[-1, -1]
            - np.vecdot(trend, trend_moments[:, -1] + neg_grad)
            - explained_ss
        )
        return effects, sse, trend_gram - cross_gram @ solution[:, :, :-1], neg_grad

    return evaluate


def _build_multiplicative_evaluator(moments, basis):
    """Like `_build_additive_evaluator`, but with the effects scaled by the trend and the equations linearized."""
    n_segments = len(moments)
    n_cols = moments.shape[-1]
    y_sum_sq = moments[:, 0, -1, -1].sum()
    y_moments = moments[:, :2, -1].reshape(len(basis), n_cols)

    def evaluate(trend, ridge):
        n_candidates = len(trend)
        segment_coefs = trend @ basis.T
        value = segment_coefs[:, 0::2, None]
        slope = segment_coefs[:, 1::2, None]
        trend_sq = np.concatenate(
            [value * value, 2 * value * slope, slope * slope], axis=2
        ).reshape(n_candidates, -1)
        totals = (trend_sq @ moments.reshape(3 * n_segments, -1)).reshape(
            n_candidates, n_cols, n_cols
        )
        effect_gram = _add_diagonal_damping(
            totals[:, 1:-1, 1:-1], ridge + _DAMPING * totals[:, 0, :1]
        )
        effects = _solve_linear_systems(
            effect_gram, (segment_coefs @ y_moments - totals[:, 0])[:, 1:-1, None]
        )[:, :, 0]

        weights = np.column_stack(
            [np.ones(n_candidates), effects, np.zeros(n_candidates)]
        )
        weighted_moments = (weights @ moments.reshape(-1, n_cols).T).reshape(
            n_candidates, n_segments, 3, n_cols
        )
        trend_gram = _trend_gram(basis, np.matvec(weighted_moments, weights[:, None]))
        trend_y = weights @ y_moments.T @ basis
        cross_moments = (
            value[..., None] * weighted_moments[:, :, :2]
            + slope[..., None] * weighted_moments[:, :, 1:]
        )
        cross_gram = (basis.T @ cross_moments.reshape(n_candidates, -1, n_cols))[
            :, :, 1:-1
        ]
        neg_grad = trend_y - np.matvec(trend_gram, trend)
        gram = trend_gram - cross_gram @ _solve_linear_systems(
            effect_gram, cross_gram.transpose(0, 2, 1)
        )
        return effects, y_sum_sq - np.vecdot(trend, trend_y + neg_grad), gram, neg_grad

    return evaluate


def _add_diagonal_damping(gram, diagonal):
    """Return one copy of the matrix per row of `diagonal`, with that row added to its diagonal."""
    damped = np.empty((len(diagonal), *gram.shape[-2:]))
    damped[:] = gram
    np.einsum("cii->ci", damped)[:] += diagonal
    return damped


def _lasso(gram, rhs, penalty, x):
    """Minimize `x'Gx/2 - rhs'x + penalty'|x|` with active-set feature-sign search (Lee et al., 2007).

    Coefficients enter the active set only after the objective decreases, so rounding error cannot cause cycling.
    """
    solution, pending, best_objective = (
        np.empty_like(x),
        np.arange(len(x)),
        np.full((len(x), 1), np.inf),
    )
    signs, identity = np.sign(x) * (penalty > 0), np.eye(x.shape[1])
    while True:
        active_set = (penalty == 0) | (signs != 0)
        system = np.where(
            active_set[:, :, None] & active_set[:, None, :], gram, identity
        )
        x_new = _solve_linear_systems(
            system, ((rhs - penalty * signs) * active_set)[:, :, None]
        )[:, :, 0]
        sign_flips = x_new * signs < 0
        step_limits = np.divide(x, x - x_new, out=np.ones_like(x), where=sign_flips)
        step_size = step_limits.min(1, keepdims=True)
        keep_mask = ~sign_flips | (step_limits > step_size)
        solution[pending] = x = (x + step_size * (x_new - x)) * keep_mask
        neg_grad = rhs - np.matvec(gram, x)
        objective = (penalty * np.abs(x) - x * (rhs + neg_grad) / 2).sum(
            1, keepdims=True
        )
        improved = ~sign_flips.any(1, keepdims=True) & (
            objective < best_objective[pending]
        )
        best_objective[pending] = np.where(improved, objective, best_objective[pending])
        violation = np.where(
            active_set | ~improved, 0, np.abs(neg_grad) - penalty * (1 + 1e-6)
        )
        # Adjacent changepoints are nearly collinear, so only activate local maxima of the KKT violation.
        entering = violation > 0
        entering[:, 1:] &= violation[:, 1:] >= violation[:, :-1]
        entering[:, :-1] &= violation[:, :-1] > violation[:, 1:]
        signs, unconverged = signs * keep_mask + entering * np.sign(neg_grad), (
            sign_flips | entering
        ).any(1)
        if not unconverged.any():
            return solution
        if not unconverged.all():
            pending, gram, rhs, penalty, x, signs = (
                arr[unconverged] for arr in (pending, gram, rhs, penalty, x, signs)
            )
