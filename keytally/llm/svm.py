"""Naive Bayes SVM (Wang and Manning, "Baselines and bigrams", 2012), run within a single task.

Each example is a sorted array of feature indices. Its feature vector holds the log-count ratios of
those features, L2-normalised.
"""

from collections.abc import Sequence

import numpy as np

from keytally.execution import register_module_by_value

register_module_by_value(__name__)

MAX_EPOCHS = 30
TOLERANCE = 0.1
CALIBRATION_FOLDS = 3


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return each feature's log-count ratio of class 1 to class 0, with add-one smoothing."""
    probabilities = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    return np.log(probabilities[1] / probabilities[0])


def _normalized_feature_values(example: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[example]
    return values / (np.sqrt(values @ values) or 1.0)


def compute_margins(
    examples: Sequence[np.ndarray], ratios: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the decision value of each example. The last element of `weights` is the bias."""
    return (
        np.array(
            [
                weights[example] @ _normalized_feature_values(example, ratios)
                for example in examples
            ]
        )
        + weights[-1]
    )


def fit_linear_svm(
    examples: Sequence[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float
) -> np.ndarray:
    """Fit a linear SVM by dual coordinate descent, minimising `||w||^2 / 2 + cost * hinge_loss`.

    Each step solves exactly for one example's dual variable and updates the weights to match (Hsieh
    et al., "A dual coordinate descent method for large-scale linear SVM", 2008).
    """
    vectors = [
        _normalized_feature_values(example, ratios).astype(np.float32)
        for example in examples
    ]
    hessian_diag = [float(vector @ vector) + 1 for vector in vectors]
    signs = (2.0 * labels - 1).tolist()
    duals = [0.0] * len(examples)
    weights = np.zeros(len(ratios) + 1)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(examples)).tolist():
            gradient = (
                signs[i] * (weights.take(examples[i]) @ vectors[i] + weights[-1]) - 1
            )
            new_dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := (new_dual - duals[i]) * signs[i]:
                weights[examples[i]] += step * vectors[i]
                weights[-1] += step
                duals[i], max_violation = new_dual, max(max_violation, abs(gradient))
        if max_violation < TOLERANCE:
            break
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def _fit_platt_scaling(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to logits, using Platt scaling."""
    n_negative, n_positive = np.bincount(labels, minlength=2)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([values, np.ones(len(values))])
    prior = np.array([2.0, 0.0])
    # Weak L2 regularisation towards the prior keeps the fit stable with very few examples.
    l2_penalty, params = 0.5, prior
    inv_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + l2_penalty * np.eye(2))
    for _ in range(1000):
        params = params - inv_hessian_bound @ (
            inputs.T @ (sigmoid(inputs @ params) - targets)
            + l2_penalty * (params - prior)
        )
    return params


def fit_calibrated_svm(
    examples: Sequence[np.ndarray], labels: np.ndarray, counts: np.ndarray, cost: float
) -> np.ndarray:
    """Fit weights for which `compute_margins` returns class 1 logits.

    `counts` must include the examples. Calibration uses out-of-fold margins, with each validation
    fold excluded from both the log-count ratios and the SVM fit.
    """
    folds = np.argsort(np.argsort(labels, kind="stable")) % CALIBRATION_FOLDS
    out_of_fold_margins = np.zeros(len(labels))
    for fold in range(CALIBRATION_FOLDS):
        val_indices, train_indices = np.flatnonzero(folds == fold), np.flatnonzero(
            folds != fold
        )
        train_counts = counts.copy()
        for i in val_indices:
            train_counts[labels[i], examples[i]] -= 1
        ratios = log_count_ratios(train_counts)
        weights = fit_linear_svm(
            [examples[i] for i in train_indices], labels[train_indices], ratios, cost
        )
        out_of_fold_margins[val_indices] = compute_margins(
            [examples[i] for i in val_indices], ratios, weights
        )
    slope, intercept = _fit_platt_scaling(out_of_fold_margins, labels)
    weights = slope * fit_linear_svm(examples, labels, log_count_ratios(counts), cost)
    weights[-1] += intercept
    return weights
