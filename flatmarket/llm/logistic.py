"""Logistic regression from sums over rows, and its use to calibrate scores."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, expr, lit, zip_with

_CHUNK_ROWS = 1024


@dataclass(frozen=True)
class Linear:
    """Log-odds as a linear function of some inputs."""

    weights: np.ndarray
    bias: float

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights + self.bias

    def log_odds_column(self, inputs: Column | str) -> Column:
        """The same, of an array column."""
        weights = expr(
            f"array({', '.join(f'{weight!r}D' for weight in self.weights.tolist())})"
        )
        return aggregate(
            zip_with(inputs, weights, lambda x, w: x * w),
            lit(self.bias),
            lambda a, b: a + b,
        )

    def then(self, calibration: "Linear") -> "Linear":
        slope = float(calibration.weights[0])
        return Linear(slope * self.weights, slope * self.bias + calibration.bias)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def fit_logistic(
    inputs: np.ndarray, targets: np.ndarray, row_weights: np.ndarray, penalty: float
) -> Linear:
    """``minimize_loss`` of rows in memory."""
    start = Linear(np.zeros(inputs.shape[1]), 0.0)
    return minimize_loss(
        partial(loss_sums, inputs, targets, row_weights), start, penalty
    )


def loss_sums(
    inputs: np.ndarray,
    targets: np.ndarray,
    row_weights: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """The weighted log loss, its gradient and its Hessian in one vector, which adds up over sets of rows.

    The last of the ``weights`` is the bias. The inputs are never copied whole, but ``_CHUNK_ROWS`` rows at a time.
    """
    loss = 0.0
    gradient = np.zeros(len(weights))
    hessian = np.zeros((len(weights), len(weights)))
    for rows in (
        slice(start, start + _CHUNK_ROWS)
        for start in range(0, len(inputs), _CHUNK_ROWS)
    ):
        design = np.column_stack((inputs[rows], np.ones(len(inputs[rows]))))
        log_odds = design @ weights
        chances = (1 + np.tanh(log_odds / 2)) / 2
        loss += row_weights[rows] @ (
            np.logaddexp(0, log_odds) - targets[rows] * log_odds
        )
        gradient += design.T @ (row_weights[rows] * (chances - targets[rows]))
        design *= np.sqrt(row_weights[rows] * chances * (1 - chances))[:, None]
        hessian += design.T @ design
    return np.concatenate(([loss], gradient, hessian.ravel()))


def minimize_loss(
    sums_at: Callable[[np.ndarray], np.ndarray], start: Linear, penalty: float
) -> Linear:
    """Minimise a loss, given by its ``loss_sums``, plus an L2 penalty. Newton steps are halved until the loss falls."""
    penalties = np.append(np.full(len(start.weights), penalty), 1e-6)

    def loss_and_derivatives(
        weights: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        (loss,), gradient, hessian = np.split(sums_at(weights), [1, 1 + len(weights)])
        hessian = hessian.reshape(len(weights), -1) + np.diag(penalties)
        return (
            loss + penalties @ weights**2 / 2,
            gradient + penalties * weights,
            hessian,
        )

    weights = np.append(start.weights, start.bias)
    loss, gradient, hessian = loss_and_derivatives(weights)
    for _ in range(50):
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-6:
            break
        while (after_step := loss_and_derivatives(weights - step))[0] > loss:
            step /= 2
        weights, (loss, gradient, hessian) = weights - step, after_step
    return Linear(weights[:-1], float(weights[-1]))


def calibrate(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> Linear:
    """Platt scaling, from held-out scores and how often each came with its 0 or 1 label.

    The targets are softened by one case on each side. Scores that point the wrong way carry no evidence, and give
    the plain odds of the labels.
    """
    positives = counts @ labels
    negatives = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    fitted = fit_logistic(scores[:, None], targets, counts, penalty=1e-3)
    if positives and negatives and fitted.weights[0] > 0:
        return fitted
    return Linear(np.zeros(1), float(np.log((positives + 1) / (negatives + 1))))
