"""Least squares and lasso regression, solved from precomputed moments.

One-hot features with no dropped level are collinear, so the solution is not unique. Both solvers return the
minimum-norm solution, which makes coefficients comparable and predictions for unseen categories well defined.
They access the Gram matrix only through matrix-vector products, so the same code handles any number of features.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit

from fieldclock.operators.encoding import Encoding, array_literal
from fieldclock.operators.moments import Moments

# Directions in the scaled feature space with relative variance below this threshold are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-11
# Ridge penalty too small to affect the fit; it breaks ties in favour of the minimum-norm lasso solution.
_TIE_BREAK = 1e-8
_OPTIMALITY_TOLERANCE = 1e-14
_STEPS_PER_CHECK = 25

MatVec = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. ``weights`` apply to raw features and ``coefficients`` to standardized features."""

    encoding: Encoding
    intercept: float
    weights: np.ndarray
    scale: np.ndarray

    @classmethod
    def solve(
        cls,
        encoding: Encoding,
        moments: Moments,
        penalty: float = 0.0,
        scale: np.ndarray | None = None,
    ) -> "LinearModel":
        """Fit on features divided by ``scale`` (default: their standard deviation), with an unpenalized intercept."""
        scale = moments.scale if scale is None else scale
        return cls(encoding, *solve_weights(moments, penalty, scale), scale)

    @property
    def coefficients(self) -> np.ndarray:
        return self.weights * self.scale

    def transform(self, rows: DataFrame, output_col: str) -> DataFrame:
        weights = array_literal(self.weights.tolist(), "double")
        return with_linear_prediction(
            rows, self.encoding, lit(self.intercept), weights, output_col
        )

    def rmse(self, moments: Moments) -> float:
        """Compute the RMSE from ``moments`` without rescanning the underlying rows."""
        residual_weights = np.append(-self.weights, 1.0)
        variance = max(
            residual_weights @ moments.scatter_times(residual_weights) / moments.n, 0.0
        )
        return float(
            np.sqrt(variance + (residual_weights @ moments.mean - self.intercept) ** 2)
        )

    def save(self, path: str) -> dict:
        return {
            "intercept": self.intercept,
            "weights": self.weights.tolist(),
            "scale": self.scale.tolist(),
        }

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, encoding: Encoding, details: dict
    ) -> "LinearModel":
        return cls(
            encoding,
            details["intercept"],
            np.array(details["weights"]),
            np.array(details["scale"]),
        )


def solve_weights(
    moments: Moments, penalty: float, scale: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the intercept and weights for :meth:`LinearModel.solve`."""
    inverse_scale = (moments.squares[:-1] > 0) / scale

    def cov_matvec(coefs: np.ndarray, label_weight: float = 0.0) -> np.ndarray:
        return (
            inverse_scale
            * moments.scatter_times(np.append(inverse_scale * coefs, label_weight))[:-1]
            / moments.n
        )

    rhs = cov_matvec(np.zeros(len(scale)), 1.0)
    weights = inverse_scale * (
        _solve_lasso(cov_matvec, rhs, penalty)
        if penalty
        else _solve_min_norm(cov_matvec, rhs)
    )
    return float(moments.mean[-1] - weights @ moments.mean[:-1]), weights


def with_linear_prediction(
    df: DataFrame,
    encoding: Encoding,
    intercept: Column,
    weights: Column,
    output_col: str,
) -> DataFrame:
    """Add a linear prediction column from an intercept and a weight array, both of which may vary per row."""
    terms = [
        weights[position] * col(name) for position, name in enumerate(encoding.numeric)
    ]
    terms += [
        coalesce(get(weights, position), lit(0.0))
        for position in encoding.position_columns
    ]
    scored = encoding.with_positions(df).withColumn(output_col, sum(terms, intercept))
    return scored.drop(*encoding.position_columns)


def _solve_min_norm(gram: MatVec, rhs: np.ndarray) -> np.ndarray:
    """Apply the pseudo-inverse of ``gram`` to ``rhs``, expanding a Krylov subspace until the solution converges."""
    basis = gram_basis = np.empty((0, len(rhs)))
    direction, solution = rhs, np.zeros(len(rhs))

    def solve_in_subspace() -> np.ndarray:
        return basis.T @ (
            np.linalg.pinv(
                basis @ gram_basis.T, rcond=_COLLINEARITY_TOLERANCE, hermitian=True
            )
            @ (basis @ rhs)
        )

    while len(basis) < len(rhs):
        initial_norm = np.linalg.norm(direction)
        for _ in range(2):
            direction = direction - (basis @ direction) @ basis
        if np.linalg.norm(direction) <= _OPTIMALITY_TOLERANCE * initial_norm:
            break
        basis = np.vstack([basis, direction / np.linalg.norm(direction)])
        gram_basis = np.vstack([gram_basis, direction := gram(basis[-1])])
        if len(basis) % _STEPS_PER_CHECK == 0:
            previous, solution = solution, solve_in_subspace()
            if np.linalg.norm(
                solution - previous
            ) <= _COLLINEARITY_TOLERANCE * np.linalg.norm(solution):
                break
    return solve_in_subspace()


def _solve_lasso(gram: MatVec, rhs: np.ndarray, penalty: float) -> np.ndarray:
    """Solve the lasso exactly with an active-set method (Osborne, Presnell and Turlach, 2000)."""
    gram_cols = {}

    def gram_submatrix(features: np.ndarray) -> np.ndarray:
        return np.array([gram_cols[feature][features] for feature in features]).reshape(
            len(features), len(features)
        )

    weights = np.zeros(len(rhs))
    signs = np.zeros(len(rhs))
    visited = set()
    while tuple(signs) not in visited:
        visited.add(tuple(signs))
        neg_gradient = np.where(signs == 0, rhs - gram(weights), 0)
        if np.abs(neg_gradient).max(initial=0) <= penalty + _OPTIMALITY_TOLERANCE:
            break
        entering_feature = np.abs(neg_gradient).argmax()
        signs[entering_feature] = np.sign(neg_gradient[entering_feature])
        gram_cols[entering_feature] = gram(np.eye(1, len(rhs), entering_feature)[0])
        # Step towards the optimum for these signs, removing any coefficient that reaches 0 from the active set.
        while True:
            active = np.flatnonzero(signs)
            regularized_gram = gram_submatrix(active) + _TIE_BREAK * np.eye(len(active))
            optimum = np.linalg.solve(
                regularized_gram, rhs[active] - penalty * signs[active]
            )
            sign_flips = np.flatnonzero(signs[active] * optimum < 0)
            if not sign_flips.size:
                weights[active] = optimum
                break
            step_sizes = (
                weights[active][sign_flips] / (weights[active] - optimum)[sign_flips]
            )
            weights[active] += step_sizes.min() * (optimum - weights[active])
            leaving_feature = active[sign_flips[step_sizes.argmin()]]
            weights[leaving_feature] = signs[leaving_feature] = 0
    active = np.flatnonzero(signs)
    weights[active] = _solve_min_norm(
        gram_submatrix(active).dot, rhs[active] - penalty * signs[active]
    )
    return weights
