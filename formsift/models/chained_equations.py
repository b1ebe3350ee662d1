"""Models for multiple imputation by chained equations (MICE), fitted from weighted cross products.

Each chain has two cross-product matrices: for rows with a missing and with an observed salary.
Their columns are the indicators of all choices, the log salary, and a constant 1. A model is a
coefficient matrix, and a row's scores are its terms multiplied by that matrix.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Ridge penalty, expressed as pseudo-observations with no effect. It stabilises rare choices.
_PRIOR_ROWS = 1.0
_LOG_ZERO = -1e300

# Chains have converged if their squared mean drift is at most this multiple of its sampling
# variance, or if the drift is below this tolerance in standard deviations.
_MAX_DRIFT_RATIO = 1.5
_DRIFT_TOLERANCE = 1e-3


class Question(NamedTuple):
    """A question's slice of the model terms, and whether it allows multiple selections."""

    terms: slice
    is_multi_value: bool


class Chain(NamedTuple):
    """The conditional models of one imputation chain.

    `answers` holds each question's coefficients, or None if it has no responses. They give the log
    odds of single choices, and the probability of each multi-value item given the preceding items.
    `salary` predicts the log salary, and `salary_spread` is the residual standard deviation.
    """

    answers: list[np.ndarray | None]
    salary: np.ndarray
    salary_spread: float


class _Moments(NamedTuple):
    """The total weight, term means and scatter matrix (centred cross products)."""

    weight: float
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, products: np.ndarray) -> "_Moments":
        weight = products[-1, -1] or 1
        sums = products[-1, :-1]
        return cls(
            weight, sums / weight, products[:-1, :-1] - np.outer(sums, sums) / weight
        )

    def apart(self, own: slice) -> "_Moments":
        """Zero the scatter matrix outside the `own` block, decoupling those terms from the rest."""
        scatter = np.zeros_like(self.scatter)
        scatter[own, own] = self.scatter[own, own]
        return self._replace(scatter=scatter)

    def with_constant(
        self, coefs: np.ndarray, scores_at_means: np.ndarray
    ) -> np.ndarray:
        return np.vstack([coefs, scores_at_means - self.means @ coefs])


def fit_chain(
    products: np.ndarray, questions: Sequence[Question], alone: bool = False
) -> Chain:
    """Fit a model of each answer given all others, or a marginal model if `alone` is set.

    The salary model is fitted on observed salaries only.
    """
    all_rows = _Moments.of(products.sum(axis=0))
    with_salary = _Moments.of(products[1])
    answers = []
    for terms, is_multi_value in questions:
        fit = _fit_regression if is_multi_value else _fit_discriminant
        moments = all_rows.apart(terms) if alone else all_rows
        answers.append(fit(moments, terms) if moments.means[terms].any() else None)

    terms = slice(len(with_salary.means) - 1, len(with_salary.means))
    salary_coefs = _fit_regression(
        with_salary.apart(terms) if alone else with_salary, terms
    )[:, 0]
    residual_coefs = np.r_[-salary_coefs[:-2], 1]
    variance = (
        max(residual_coefs @ with_salary.scatter @ residual_coefs, 0)
        / with_salary.weight
    )
    return Chain(answers, salary_coefs, float(np.sqrt(variance)))


def has_settled(before: np.ndarray, after: np.ndarray) -> bool:
    """Check for convergence using the chains' cross products before and after an iteration.

    Monitors each term's standardised mean and covariance with the salary. Converged chains change
    only by sampling noise, whereas unconverged chains all drift in the same direction.
    """
    old, new = (
        [_Moments.of(chain.sum(axis=0)) for chain in chains]
        for chains in (before, after)
    )
    std_devs = np.sqrt(
        np.mean([m.scatter.diagonal() / m.weight for m in new], axis=0).clip(0)
    )
    scales = np.r_[std_devs, std_devs * std_devs[-1]]

    def compute_statistics(chains: list[_Moments]) -> np.ndarray:
        stats = np.array([np.r_[m.means, m.scatter[-1] / m.weight] for m in chains])
        return stats[:, scales > 1e-6] / scales[scales > 1e-6]

    deltas = compute_statistics(new) - compute_statistics(old)
    drift = deltas.mean(axis=0)
    sampling_variance = deltas.var(axis=0) / max(len(deltas) - 1, 1)
    is_negligible = np.abs(drift).max(initial=0) < _DRIFT_TOLERANCE
    return bool(
        is_negligible or drift @ drift <= _MAX_DRIFT_RATIO * sampling_variance.sum()
    )


def _solve_ridge(scatter: np.ndarray, targets: np.ndarray, own: slice) -> np.ndarray:
    """Solve for ridge coefficients, excluding the terms in `own` from the predictors."""
    predictors = np.delete(np.arange(len(scatter)), own)
    matrix = scatter[np.ix_(predictors, predictors)] + _PRIOR_ROWS * np.eye(
        len(predictors)
    )
    coefs = np.zeros(targets.shape)
    coefs[predictors] = np.linalg.solve(matrix, targets[predictors])
    return coefs


def _fit_discriminant(moments: _Moments, own: slice) -> np.ndarray:
    weight, means, scatter = moments
    class_weights = means[own] * weight
    offsets = scatter[:, own] / (class_weights + _PRIOR_ROWS)
    coefs = _solve_ridge(scatter - offsets @ scatter[own], offsets * weight, own)
    log_priors = np.where(
        class_weights > 0, np.log(np.maximum(class_weights, 1e-300)), _LOG_ZERO
    )
    return moments.with_constant(coefs, log_priors - (offsets * coefs).sum(axis=0) / 2)


def _fit_regression(moments: _Moments, own: slice) -> np.ndarray:
    """Regress each term in `own` on all terms outside it and on the preceding terms within it."""
    _, means, scatter = moments
    ridge_coefs = _solve_ridge(scatter, scatter[:, own], own)
    identity = np.eye(ridge_coefs.shape[1])
    lower = np.linalg.cholesky(
        scatter[own, own] - scatter[own] @ ridge_coefs + _PRIOR_ROWS * identity
    )
    # Row i maps the residuals to the part of term i that the preceding terms don't explain.
    whitening = np.tril(np.linalg.inv(lower / lower.diagonal()))
    coefs = ridge_coefs @ whitening.T
    coefs[own] = np.triu(-whitening.T, 1)
    return moments.with_constant(coefs, means[own])
