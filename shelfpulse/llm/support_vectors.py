"""NB-SVM in NumPy: a linear SVM on binary features scaled by naive Bayes log-count ratios (Wang and Manning, 2012)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TOLERANCE = 0.01
_FOLDS = 3


@dataclass(frozen=True)
class NbSvm:
    """A linear classifier that represents each text by the L2-normalised vector of its features' `ratios`."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, counts: np.ndarray, rows: list[np.ndarray], labels: np.ndarray, cost: float
    ) -> NbSvm:
        """Fit the model from per-class document frequencies (`counts`) and each text's feature indices (`rows`)."""
        ratios = log_count_ratios(counts)
        values = [
            scaled / (np.linalg.norm(scaled) or 1) for scaled in map(ratios.take, rows)
        ]
        weights, bias, _ = dual_coordinate_descent(
            rows, values, 2.0 * labels - 1, len(ratios), cost
        )
        return cls(ratios, weights, bias)

    def margins(
        self, text_ids: np.ndarray, feature_ids: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Compute the margins of `num_texts` texts from sparse (text index, feature index) pairs."""
        scaled = self.ratios[feature_ids]
        norms = np.sqrt(np.bincount(text_ids, scaled * scaled, num_texts))
        return (
            np.bincount(text_ids, scaled * self.weights[feature_ids], num_texts)
            / np.where(norms, norms, 1)
            + self.bias
        )


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return each feature's log probability ratio of class 1 to class 0, with add-one smoothing."""
    probs = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    return np.log(probs[1] / probs[0])


def dual_coordinate_descent(
    rows: list[np.ndarray],
    values: list[np.ndarray],
    signs: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = _TOLERANCE,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Minimise `(||weights||^2 + bias^2) / 2 + cost * sum(hinge losses)` and return the weights, bias and duals.

    Each step solves exactly for one row's dual variable (Hsieh et al., 2008). Shrinking drops rows at a bound from
    the active set until the others converge. Stops when a full pass finds no projected gradient above `tolerance`.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [x @ x + 1 for x in values]
    rng = np.random.default_rng(0)
    active = all_indices = range(len(rows))
    while True:
        updated, max_gradient = [], 0.0
        for i in rng.permutation(active).tolist():
            gradient = signs[i] * (weights.take(rows[i]) @ values[i] + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if dual != duals[i]:
                step, duals[i], max_gradient = (
                    (dual - duals[i]) * signs[i],
                    dual,
                    max(max_gradient, abs(gradient)),
                )
                weights[rows[i]] += step * values[i]
                bias += step
                updated.append(i)
        if max_gradient <= tolerance and len(active) == len(rows):
            return weights, float(bias), duals
        active = updated if max_gradient > tolerance else all_indices


def held_out_margins(
    counts: np.ndarray, rows: list[np.ndarray], labels: np.ndarray, cost: float
) -> np.ndarray:
    """Return out-of-fold margins, scoring each row with a model whose counts and weights exclude it."""
    margins = np.zeros(len(rows))
    folds = np.arange(len(rows)) % _FOLDS
    for fold in range(min(_FOLDS, len(rows))):
        test_idx, train_idx = np.flatnonzero(folds == fold), np.flatnonzero(
            folds != fold
        )
        text_ids = np.repeat(np.arange(len(test_idx)), [len(rows[i]) for i in test_idx])
        feature_ids = np.concatenate([rows[i] for i in test_idx])
        test_counts = np.bincount(
            labels[test_idx][text_ids] * counts.shape[1] + feature_ids,
            minlength=counts.size,
        )
        model = NbSvm.fit(
            counts - test_counts.reshape(counts.shape),
            [rows[i] for i in train_idx],
            labels[train_idx],
            cost,
        )
        margins[test_idx] = model.margins(text_ids, feature_ids, len(test_idx))
    return margins


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that convert a margin to the log odds of class 1 (Platt, 1999).

    Rows are weighted to match the class proportions in `class_sizes`. The slope is never negative: if the margins
    do not discriminate between the classes, the fit falls back to the prior log odds.
    """
    label_counts = np.bincount(labels, minlength=2)
    targets = np.where(
        labels, (label_counts[1] + 1) / (label_counts[1] + 2), 1 / (label_counts[0] + 2)
    )
    sample_weights = class_sizes[labels] / label_counts[labels]
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        return np.average(
            np.logaddexp(0, design @ params) - targets * (design @ params),
            weights=sample_weights,
        )

    prior = np.average(targets, weights=sample_weights)
    params = prior_params = np.array([0, np.log(prior / (1 - prior))])
    while True:
        probs = sigmoid(design @ params)
        hessian = (design.T * (sample_weights * probs * (1 - probs))) @ design
        step = np.linalg.lstsq(
            hessian, design.T @ (sample_weights * (probs - targets))
        )[0]
        candidate = min(
            (params - step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(candidate) > loss(params) - 1e-10:
            return tuple((params if params[0] > 0 else prior_params).tolist())
        params = candidate
