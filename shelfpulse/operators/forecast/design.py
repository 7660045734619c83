"""The model's terms for one block of a series: the part of a fit that runs inside a task.

The arguments are structs that `fit` has packed:

- `frame`, the whole series: its `first` and `last` training time, the `knots` between them and the
  model's `start` and `end`, all in microseconds, its `y_scale` and its holiday `offsets`
- `block`: `points` in order of `pos`, and the `holidays` that cover them
- `candidates`: an array per parameter
- `earlier`: a stored model, with the `start` and `end` of its own time in microseconds

`terms` are the `block_terms`, for a caller that both sums up and scores a block.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

import numpy as np

from shelfpulse.functions.packed import Packed
from shelfpulse.functions.times import MICROS_PER_DAY
from shelfpulse.operators.forecast.solver import (
    MIN_NOISE,
    FitProblem,
    posterior_mode,
    find_posterior_modes,
)

# The switch, period in days and number of harmonics of each seasonality.
SEASONALITIES = (
    ("yearly_seasonality", 365.25, 10),
    ("weekly_seasonality", 7.0, 3),
    ("daily_seasonality", 1.0, 4),
)

_FOURIER_TERMS = [
    (switch, period, harmonic)
    for switch, period, order in SEASONALITIES
    for harmonic in range(1, order + 1)
]


def block_moments(
    frame: Packed, block: Packed, terms: np.ndarray | None = None
) -> np.ndarray:
    """The block's share of the sums that `solver` works from, flattened."""
    trains = block.points.trains
    time = _scale_time(frame, block.points.micros[trains])
    begins = np.append(0, _scale_time(frame, frame.knots))
    terms = (block_terms(frame, block) if terms is None else terms)[trains]
    edges = np.append(np.searchsorted(time, begins), len(time)).tolist()
    powers = (time - np.repeat(begins, np.diff(edges))) ** np.arange(3)[:, None, None]
    moments = np.empty((len(begins), 3, terms.shape[1], terms.shape[1]))
    for segment, (first, last) in enumerate(pairwise(edges)):
        np.matmul(
            terms[first:last].T * powers[:, :, first:last],
            terms[first:last],
            out=moments[segment],
        )
    return moments.ravel()


def solve(
    frame: Packed,
    moments: np.ndarray,
    candidates: Packed,
    earlier: Packed | None = None,
) -> np.ndarray:
    """A fit per candidate in the solver's layout, starting from an `earlier` model if given."""
    problems, assemble = _build_problems(frame, moments, candidates, earlier)
    return assemble(posterior_mode(**problem._asdict()) for problem in problems)


def solve_batch(series: Iterable[tuple]) -> list[np.ndarray]:
    """`solve` for several series, each given by its arguments, in far fewer NumPy calls than one by one."""
    posed = [_build_problems(*arguments) for arguments in series]
    solved = iter(
        find_posterior_modes([problem for problems, _ in posed for problem in problems])
    )
    return [assemble([next(solved) for _ in problems]) for problems, assemble in posed]


def _build_problems(frame, moments, candidates, earlier=None):
    """The solver's problem for each seasonality mode, and a function from their solutions to the candidates' fits."""
    trend_size = len(frame.knots) + 2
    width = 2 * len(_FOURIER_TERMS) + len(frame.offsets) + 2
    moments = moments.reshape(-1, 3, width, width)
    means = moments[:, 0].sum(0) / moments[:, 0, 0, 0].sum()
    effect_scales = _effect_prior_scales(frame, candidates, means)
    start = _cold_start(frame, mean_y=means[0, -1])
    if earlier:
        start = _warm_start(frame, earlier, start)

    problems, places, narrowed = [], [], {}
    for mode in sorted(set(candidates.seasonality_mode)):
        chosen = np.flatnonzero(candidates.seasonality_mode == mode)
        effects = np.flatnonzero(effect_scales[chosen].any(0))
        terms = np.r_[0, effects + 1, width - 1]
        coefficients = np.r_[:trend_size, effects + trend_size, -1]
        if (used := terms.tobytes()) not in narrowed:
            narrowed[used] = moments.reshape(-1, 3, width**2).take(
                terms[:, None] * width + terms, 2
            )
        # Candidates that differ only in effects which stay 0 are solved once.
        priors = np.column_stack(
            [candidates.changepoint_prior_scale, effect_scales[:, effects]]
        )[chosen].tolist()
        distinct = sorted(set(map(tuple, priors)))
        places.append(
            (
                np.ix_(chosen, coefficients),
                [distinct.index(tuple(prior)) for prior in priors],
            )
        )
        scales = np.array(distinct)
        knots = _scale_time(frame, frame.knots)
        problems.append(
            FitProblem(
                narrowed[used],
                knots,
                mode == "multiplicative",
                scales[:, 0],
                scales[:, 1:],
                start[coefficients],
            )
        )

    def assemble(solutions):
        fits = np.zeros((len(effect_scales), len(start)))
        for (cells, copies), solved in zip(places, solutions):
            fits[cells] = solved[copies]
        return fits

    return problems, assemble


def block_errors(
    frame: Packed,
    block: Packed,
    candidates: Packed,
    fits: np.ndarray,
    terms: np.ndarray | None = None,
) -> np.ndarray:
    """Each candidate's percentage errors over the block, summed with the points' `error_weight`."""
    scored = block.points.error_weight > 0
    time = _scale_time(frame, block.points.micros[scored])
    knots = _scale_time(frame, frame.knots)
    fits = fits.reshape(len(candidates.seasonality_mode), -1).T
    trend = (
        np.column_stack(
            [np.maximum(time[:, None] - knots, 0), np.ones(len(time)), time]
        )
        @ fits[: len(knots) + 2]
    )
    terms = (block_terms(frame, block) if terms is None else terms)[scored]
    effects = terms[:, 1:-1] @ fits[len(knots) + 2 : -1]
    forecast = frame.y_scale * (
        trend
        + effects * np.where(candidates.seasonality_mode == "multiplicative", trend, 1)
    )
    return block.points.error_weight[scored] @ np.abs(
        forecast / block.points.y[scored, None] - 1
    )


def to_stored_model(frame: Packed, candidates: Packed, fits: np.ndarray) -> dict:
    """The first candidate's fit as stored coefficients, whose time runs from `start` to `end`."""
    changes, (m, k), waves, holidays, (noise,) = np.split(
        fits[0],
        np.cumsum([len(frame.knots), 2, 2 * len(_FOURIER_TERMS), len(frame.offsets)]),
    )
    stretch = (frame.end - frame.start) / (frame.last - frame.first)
    return {
        "k": k * stretch,
        "m": m + k * _scale_time(frame, frame.start),
        "sigma_obs": noise,
        "changepoints": list(
            zip(
                (frame.knots - frame.start) / (frame.end - frame.start),
                changes * stretch,
            )
        ),
        "seasonal_terms": [
            (period, harmonic, *betas)
            for (switch, period, harmonic), betas in zip(
                _FOURIER_TERMS, waves.reshape(-1, 2)
            )
            if getattr(candidates, switch)[0]
        ],
        "holiday_terms": list(zip(frame.offsets, holidays)),
    }


def _scale_time(frame, micros):
    return (micros - frame.first) / (frame.last - frame.first)


def block_terms(frame: Packed, block: Packed) -> np.ndarray:
    """For every point: 1, a sine and a cosine per wave, a 0/1 column per holiday offset, and the scaled y."""
    points = block.points
    holiday_start = 1 + 2 * len(_FOURIER_TERMS)
    terms = np.zeros((len(points.y), holiday_start + len(frame.offsets) + 1))
    terms[:, 0], terms[:, -1], column = 1, points.y / frame.y_scale, 1
    for _, period_days, order in SEASONALITIES:
        period = round(period_days * MICROS_PER_DAY)
        # Each power of the first harmonic on the unit circle is the next one.
        harmonics = np.vander(
            np.exp(2j * np.pi * (points.micros % period / period)),
            order + 1,
            increasing=True,
        )[:, 1:]
        waves = terms[:, column : column + 2 * order]
        column = column + 2 * order
        waves[:, 0::2], waves[:, 1::2] = harmonics.imag, harmonics.real
    entries, offsets = np.nonzero(block.holidays.day_offset[:, None] == frame.offsets)
    terms[
        np.searchsorted(points.pos, block.holidays.pos[entries]),
        holiday_start + offsets,
    ] = 1
    return terms


def _effect_prior_scales(frame, candidates, means):
    """Each candidate's prior scale for each effect; 0 leaves it out.

    A term that never varies in the training data, such as a daily wave on daily points, cannot be told
    from the trend, and is left out too.
    """
    waves = [
        getattr(candidates, switch) * candidates.seasonality_prior_scale
        for switch, _, _ in _FOURIER_TERMS
    ]
    holidays = [candidates.holidays_prior_scale] * len(frame.offsets)
    varies = means.diagonal() - means[0] ** 2 > 1e-12
    return np.column_stack([*np.repeat(waves, 2, axis=0), *holidays]) * varies[1:-1]


def _cold_start(frame, mean_y):
    """A level line, with all else taken for noise."""
    changes = np.zeros(len(frame.knots))
    effects = np.zeros(2 * len(_FOURIER_TERMS) + len(frame.offsets))
    return np.concatenate([changes, [mean_y, 0], effects, [1]])


def _warm_start(frame, model, cold):
    """A stored model's coefficients in this fit's units of time and value. Its trend needs as many changepoints."""
    rescale = model.y_scale / frame.y_scale
    span = model.end - model.start
    stretch = (frame.last - frame.first) / span
    begin = (frame.first - model.start) / span
    trend = (
        np.append(
            model.changepoints.delta * stretch,
            [model.m + model.k * begin, model.k * stretch],
        )
        * rescale
    )
    terms = model.seasonal_terms
    waves = dict(
        zip(zip(terms.period_days, terms.harmonic), zip(terms.sin_beta, terms.cos_beta))
    )
    holidays = dict(zip(model.holiday_terms.day_offset, model.holiday_terms.beta))
    effects = np.append(
        [
            waves.get((period, harmonic), (0.0, 0.0))
            for _, period, harmonic in _FOURIER_TERMS
        ],
        [holidays.get(offset, 0.0) for offset in frame.offsets],
    )
    return np.concatenate(
        [
            (
                trend
                if len(trend) == len(frame.knots) + 2
                else cold[: len(frame.knots) + 2]
            ),
            (
                effects
                if model.seasonality_mode == "multiplicative"
                else effects * rescale
            ),
            [max(abs(model.sigma_obs) * rescale, MIN_NOISE)],
        ]
    )
