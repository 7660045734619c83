"""Test the per-task solver against a reference posterior evaluated point by point."""

from dataclasses import asdict
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.functions.times import MICROS_PER_DAY
from shelfpulse.operators.forecast import design, solver
from shelfpulse.operators.forecast.design import (
    block_errors,
    block_moments,
    solve,
    to_stored_model,
)
from shelfpulse.operators.forecast.fit import _errors_from_points
from shelfpulse.operators.forecast.params import SEASONALITY_MODES, ModelParams
from shelfpulse.operators.forecast.tuning import SEASONALITY_GRID

DAYS = np.arange(300)
WEEKLY_EFFECTS = slice(47, 53)


def _make_series(micros, y):
    last_knot = len(y) * 4 // 5 - 1
    knots = micros[
        np.rint(np.linspace(0, last_knot, min(last_knot, 25) + 1)).astype(int)[1:]
    ]
    empty = np.zeros(0, int)
    y_scale = np.abs(y).max() or 1
    frame = SimpleNamespace(
        first=micros[0], last=micros[-1], knots=knots, y_scale=y_scale, offsets=empty
    )
    train_mask = np.ones(len(y), bool)
    weights = (np.abs(y) > 1e-9) / len(y)
    points = SimpleNamespace(
        pos=np.arange(len(y)),
        micros=micros,
        y=y,
        trains=train_mask,
        error_weight=weights,
    )
    return frame, SimpleNamespace(
        points=points, holidays=SimpleNamespace(pos=empty, day_offset=empty)
    )


def _make_candidates(*param_sets):
    return SimpleNamespace(
        **{
            name: np.array([getattr(params, name) for params in param_sets])
            for name in asdict(param_sets[0])
        }
    )


def _make_piecewise_weekly_series(mode):
    trend = 100 + 0.2 * DAYS - 0.5 * np.maximum(DAYS - 153, 0)
    seasonality = np.sin(2 * np.pi * DAYS / 7)
    return (
        trend * (1 + 0.2 * seasonality)
        if mode == "multiplicative"
        else trend + 20 * seasonality
    )


def _evaluate_fit(frame, mode, fit):
    time = DAYS / DAYS[-1]
    knots = frame.knots / frame.last
    trend = (
        fit[25]
        + fit[26] * time
        + sum(delta * np.maximum(time - s, 0) for s, delta in zip(knots, fit))
    )
    fourier_terms = [
        trig_fn(2 * np.pi * harmonic * DAYS / 7)
        for harmonic in (1, 2, 3)
        for trig_fn in (np.sin, np.cos)
    ]
    return trend + fit[WEEKLY_EFFECTS] @ fourier_terms * (
        trend if mode == "multiplicative" else 1
    )


@pytest.mark.parametrize("mode", SEASONALITY_MODES)
@pytest.mark.parametrize(("change_scale", "wave_scale"), [(0.05, 10), (5.0, 0.01)])
def test_fit_is_posterior_mode(mode, change_scale, wave_scale):
    y = _make_piecewise_weekly_series(mode) + np.random.default_rng(0).normal(
        0, 2, len(DAYS)
    )
    frame, block = _make_series(DAYS * MICROS_PER_DAY, y)
    params = ModelParams(False, True, True, mode, change_scale, 10, wave_scale)
    (fit,) = solve(frame, block_moments(frame, block), _make_candidates(params))

    def log_posterior(x):
        residuals = y / frame.y_scale - _evaluate_fit(frame, mode, x)
        sigma = x[-1]
        z_scores = np.r_[
            residuals / sigma, x[25:27] / 5, x[WEEKLY_EFFECTS] / wave_scale, sigma / 0.5
        ]
        return (
            -len(y) * np.log(sigma)
            - z_scores @ z_scores / 2
            - np.abs(x[:25]).sum() / change_scale
        )

    directions = np.vstack(
        [
            np.eye(len(fit)),
            np.diff(np.eye(len(fit)), axis=0),
            np.diff(np.eye(len(fit)), 2, axis=0),
        ]
    )
    perturbed_scores = [
        log_posterior(fit + step * direction)
        for direction in directions
        for step in (1e-3, -1e-3, 1e-5, -1e-5)
    ]
    assert max(perturbed_scores) < log_posterior(fit) + 1e-3
    assert (
        np.abs(
            frame.y_scale * _evaluate_fit(frame, mode, fit)
            - _make_piecewise_weekly_series(mode)
        ).mean()
        < 0.7
    )


def test_candidates_are_fitted_independently():
    y = _make_piecewise_weekly_series("additive") + np.random.default_rng(1).normal(
        0, 2, len(DAYS)
    )
    frame, block = _make_series(DAYS * 2 * MICROS_PER_DAY, y)
    moments = block_moments(frame, block)
    individual_fits = [
        solve(frame, moments, _make_candidates(params))[0]
        for params in SEASONALITY_GRID
    ]
    np.testing.assert_allclose(
        solve(frame, moments, _make_candidates(*SEASONALITY_GRID)),
        individual_fits,
        atol=1e-7,
    )


def _pack_previous_model(frame, candidates, fits):
    """Convert the fit to a stored model in the packed format that a task receives."""
    model = to_stored_model(frame, candidates, fits)
    struct_fields = {
        "changepoints": ("s", "delta"),
        "seasonal_terms": ("period_days", "harmonic", "sin_beta", "cos_beta"),
        "holiday_terms": ("day_offset", "beta"),
    }
    for column, fields in struct_fields.items():
        model[column] = SimpleNamespace(
            **dict(zip(fields, np.reshape(model[column], (-1, len(fields))).T))
        )
    scaling = {"start": frame.start, "end": frame.end, "y_scale": frame.y_scale}
    return SimpleNamespace(
        **model, **scaling, seasonality_mode=candidates.seasonality_mode[0]
    )


@pytest.mark.parametrize("mode", SEASONALITY_MODES)
@pytest.mark.parametrize("rescale", [1, 0.5, 1e5])
def test_warm_start_initialises_from_stored_curve(monkeypatch, mode, rescale):
    frame, block = _make_series(
        DAYS * MICROS_PER_DAY,
        _make_piecewise_weekly_series(mode)
        + np.random.default_rng(2).normal(0, 2, 300),
    )
    # The model's time range is wider than the training range when endpoints are masked.
    frame.start, frame.end = -30 * MICROS_PER_DAY, 450 * MICROS_PER_DAY
    candidates = _make_candidates(ModelParams(False, True, False, mode))
    fits = solve(frame, block_moments(frame, block), candidates)
    previous_model = _pack_previous_model(frame, candidates, fits)
    stored_curve = frame.y_scale * _evaluate_fit(frame, mode, fits[0])

    frame.y_scale /= rescale
    monkeypatch.setattr(design, "posterior_mode", lambda *_, start, **__: start[None])
    (start,) = solve(frame, block_moments(frame, block), candidates, previous_model)
    np.testing.assert_allclose(
        frame.y_scale * _evaluate_fit(frame, mode, start), stored_curve
    )
    assert start[-1] == pytest.approx(rescale * fits[0, -1])


@pytest.mark.parametrize("mode", SEASONALITY_MODES)
@pytest.mark.parametrize("rescale", [1e-6, 1e4, 1e9])
def test_badly_scaled_warm_start_still_converges(mode, rescale):
    frame, block = _make_series(
        DAYS * MICROS_PER_DAY,
        _make_piecewise_weekly_series(mode)
        + np.random.default_rng(2).normal(0, 2, 300),
    )
    frame.start, frame.end = frame.first, frame.last
    moments = block_moments(frame, block)
    candidates = _make_candidates(ModelParams(False, True, False, mode))
    previous_model = _pack_previous_model(
        frame, candidates, solve(frame, moments, candidates)
    )
    previous_model.y_scale *= rescale
    (fit,) = solve(frame, moments, candidates, previous_model)
    assert (
        np.abs(
            frame.y_scale * _evaluate_fit(frame, mode, fit)
            - _make_piecewise_weekly_series(mode)
        ).mean()
        < 0.7
    )


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    gaps=st.lists(
        st.sampled_from([1, 10**9, MICROS_PER_DAY, 365 * MICROS_PER_DAY]),
        min_size=2,
        max_size=60,
    ),
    values=st.lists(
        st.sampled_from([0.0, 1.0, -1.0, 1e-6, 3.5, 1e12]), min_size=1, max_size=9
    ),
)
def test_fits_and_errors_are_finite_for_any_series(gaps, values):
    frame, block = _make_series(np.cumsum(gaps), np.resize(values, len(gaps)))
    fits = solve(
        frame, block_moments(frame, block), _make_candidates(*SEASONALITY_GRID)
    )
    assert np.isfinite(fits).all()
    assert np.isfinite(
        block_errors(frame, block, _make_candidates(*SEASONALITY_GRID), fits)
    ).all()


def test_batch_solve_matches_individual_fits_with_fewer_lasso_calls(monkeypatch):
    lasso_calls = []
    original_lasso = solver._lasso
    batch = []
    monkeypatch.setattr(
        solver, "_lasso", lambda *args: lasso_calls.append(1) or original_lasso(*args)
    )
    for seed, length in enumerate([300, 250, 200, 20, 280, 220, 150, 290]):
        y = (
            _make_piecewise_weekly_series(SEASONALITY_MODES[seed % 2])
            + np.random.default_rng(seed).normal(0, 2, len(DAYS))
        )[:length]
        frame, block = _make_series(DAYS[:length] * MICROS_PER_DAY, y)
        batch.append(
            (
                frame,
                block_moments(frame, block),
                _make_candidates(*SEASONALITY_GRID[8 * (seed % 2) :]),
            )
        )
    individual_fits = [solve(*args) for args in batch]
    individual_call_count = len(lasso_calls)
    for fits, expected in zip(design.solve_batch(batch), individual_fits, strict=True):
        np.testing.assert_array_equal(fits, expected)
    assert len(lasso_calls) - individual_call_count < individual_call_count / 2


def test_fitting_and_scoring_compute_fourier_terms_once(monkeypatch):
    frame, block = _make_series(
        DAYS * MICROS_PER_DAY,
        _make_piecewise_weekly_series("additive") + np.cos(DAYS**2),
    )
    candidates = _make_candidates(*SEASONALITY_GRID)
    vander_calls = []
    original_vander = np.vander
    expected = block_errors(
        frame, block, candidates, solve(frame, block_moments(frame, block), candidates)
    )
    monkeypatch.setattr(
        np,
        "vander",
        lambda *args, **kwargs: vander_calls.append(1)
        or original_vander(*args, **kwargs),
    )
    np.testing.assert_array_equal(
        _errors_from_points([(frame, block, candidates)]), [expected]
    )
    assert len(vander_calls) == len(design.SEASONALITIES)
