"""Least-squares polynomial fits for a single short series, and expressions to evaluate them."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.functions.conditions import quoted
from plumbline.functions.design import number

CURVE_COLUMNS = "nodes array<double>, scales array<double>, coefs array<double>"
# A series with at most this many distinct x values is stored uncompressed.
MAX_POINTS = 512


@dataclass(frozen=True)
class Polynomial:
    """Newton form: ``coefs[0] + (x - nodes[0]) / scales[0] * (coefs[1] + (x - nodes[1]) / scales[1] * (...))``.

    The nodes are data points, which avoids the cancellation errors of the power basis for inputs such as years.
    """

    nodes: np.ndarray
    scales: np.ndarray
    coefs: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        value = self.coefs[-1]
        for i in reversed(range(len(self.nodes))):
            value = self.coefs[i] + (x - self.nodes[i]) / self.scales[i] * value
        return value

    def column(self, x: str) -> Column:
        """Evaluate the polynomial on column ``x``."""
        return _evaluate_nested_form(
            x,
            *(
                [number(value) for value in part]
                for part in (self.nodes, self.scales, self.coefs)
            ),
        )


def evaluate_curve(x: str, degree: int) -> Column:
    """Evaluate the polynomial stored in each row's `CURVE_COLUMNS` on column ``x``."""
    return _evaluate_nested_form(
        x,
        *(
            [f"{part}[{i}]" for i in range(degree + 1)]
            for part in ("nodes", "scales", "coefs")
        ),
    )


def power_series(coefs: Column, x: Column) -> Column:
    """Sum ``coefs[j] * x ** j`` over a coefficient array of any length, using Horner's method."""
    return F.aggregate(F.reverse(coefs), F.lit(0.0), lambda acc, coef: acc * x + coef)


def _evaluate_nested_form(
    x: str, nodes: list[str], scales: list[str], coefs: list[str]
) -> Column:
    expr = coefs[-1]
    for i in reversed(range(len(coefs) - 1)):
        expr = f"{coefs[i]} + ({quoted(x)} - {nodes[i]}) / {scales[i]} * ({expr})"
    return F.expr(expr)


@dataclass(frozen=True)
class Series:
    """Observations grouped by x, with each group's count, mean y and sum of squared deviations from that mean."""

    x: np.ndarray
    weight: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, block) -> "Series":
        """Build a series from a summary table's ``block``, grouped by x and sorted in ascending order."""
        xs, weights, means, scatters = np.asarray(block, dtype=float).reshape(-1, 4).T
        if not (np.isfinite(xs).all() and np.isfinite(means).all()):
            raise ValueError("Cannot fit points that hold null, NaN or infinite values")
        x, group_ids = np.unique(xs, return_inverse=True)
        weight = np.bincount(group_ids, weights)
        mean = np.bincount(group_ids, weights * means) / weight
        return cls(
            x,
            weight,
            mean,
            np.bincount(group_ids, scatters + weights * (means - mean[group_ids]) ** 2),
        )

    @property
    def n(self) -> int:
        """The number of observations."""
        return round(self.weight.sum())

    def mse(self, polynomial: Polynomial) -> float:
        """Return the polynomial's mean squared error on the observations."""
        return float(
            (self.scatter.sum() + self.weight @ (self.mean - polynomial(self.x)) ** 2)
            / self.weight.sum()
        )

    def fit(self, degree: int, smallest_norm: bool = True) -> Polynomial:
        """Fit a least-squares polynomial.

        With at most ``degree`` distinct x values, the fit is underdetermined. In that case, return the interpolant with
        minimum-norm power-basis coefficients, or the lowest-degree interpolant if ``smallest_norm`` is false.
        """
        nodes, scales, basis = _newton_basis(self.x, degree)
        if len(self.x) <= degree and smallest_norm:
            return Polynomial(
                nodes,
                scales,
                _to_nested_coefs(self._smallest_interpolant(degree), nodes, scales),
            )
        sqrt_weight = np.sqrt(self.weight)
        return Polynomial(
            nodes,
            scales,
            np.linalg.lstsq(basis * sqrt_weight[:, None], self.mean * sqrt_weight)[0],
        )

    def fits(self, degree: int) -> list[Polynomial]:
        """Fit degrees 0..``degree`` with a single QR decomposition. Requires more than ``degree`` distinct x values."""
        nodes, scales, basis = _newton_basis(self.x, degree)
        weighted = np.column_stack([basis, self.mean]) * np.sqrt(self.weight)[:, None]
        factor = np.linalg.qr(weighted, mode="r")[: degree + 1]
        # A leading block of a triangular inverse is the inverse of that block, so each degree adds one term.
        coefs = (np.linalg.inv(factor[:, :-1]) * factor[:, -1]).cumsum(axis=1)
        return [
            Polynomial(nodes[:k], scales[:k], coefs[: k + 1, k])
            for k in range(degree + 1)
        ]

    def power_coefs(self, degree: int) -> list[float]:
        """Return the result of `fit` as power-basis coefficients for exponents 0..``degree``."""
        if len(self.x) <= degree:
            return [float(coef) for coef in self._smallest_interpolant(degree)]
        coefs = self.fit(degree)(np.polynomial.Polynomial([0.0, 1.0])).coef
        return np.pad(coefs, (0, degree + 1 - len(coefs))).tolist()

    def condensed(self, degree: int) -> np.ndarray:
        """Compress to at most `MAX_POINTS` rows, preserving the squared error of every polynomial up to ``degree``.

        A long series is reduced to ``2 * degree + 1`` of its points, reweighted to preserve the sum of squares of any
        such polynomial. These points store the fitted values, and the residual sum of squares is stored as scatter.
        The x values are selected rather than computed, so a large offset from zero does not affect accuracy.
        """
        if len(self.x) <= max(MAX_POINTS, 2 * degree + 1):
            return np.column_stack([self.x, self.weight, self.mean, self.scatter])
        basis = _newton_basis(self.x, 2 * degree)[2]
        sqrt_weight = np.sqrt(self.weight)
        design = basis[:, : degree + 1]
        fitted = (
            design
            @ np.linalg.lstsq(design * sqrt_weight[:, None], self.mean * sqrt_weight)[0]
        )
        scatter = self.scatter.sum() + self.weight @ (self.mean - fitted) ** 2
        indices, weight = _recombine(basis, self.weight)
        return np.column_stack(
            [
                self.x[indices],
                weight,
                fitted[indices],
                np.full(len(indices), scatter / len(indices)),
            ]
        )

    def _smallest_interpolant(self, degree: int) -> np.ndarray:
        """Compute power-basis coefficients by exact Gram-Schmidt; the powers span too many magnitudes for doubles."""
        solution = np.full(degree + 1, Fraction(0))
        orthogonal_basis = []
        for x, y in zip(self.x, self.mean):
            direction = row = np.array(
                [Fraction(x) ** exponent for exponent in range(degree + 1)]
            )
            for basis_vector in orthogonal_basis:
                direction = direction - basis_vector * (
                    row @ basis_vector / (basis_vector @ basis_vector)
                )
            solution = solution + direction * (
                (Fraction(y) - row @ solution) / (row @ direction)
            )
            orthogonal_basis.append(direction)
        return solution


def _newton_basis(
    x: np.ndarray, degree: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes, scales and values of a Newton basis that is well conditioned for any distribution of x.

    Each node is the point where the previous basis polynomial is largest (Leja ordering; Reichel, 1990).
    """
    nodes = np.zeros(degree)
    scales = np.ones(degree)
    basis = np.ones((degree + 1, len(x)))
    for i in range(degree):
        nodes[i] = x[np.abs(basis[i]).argmax()]
        product = basis[i] * (x - nodes[i])
        scales[i] = np.abs(product).max() or 1.0
        basis[i + 1] = product / scales[i]
    return nodes, scales, basis.T


def _recombine(rows: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and positive weights of at most ``rows.shape[1]`` rows with the same weighted sum as all rows.

    Caratheodory's theorem guarantees that such a subset exists. Each iteration groups consecutive rows and shifts
    weight along null-space directions, preserving the sum, until half the groups have zero weight
    (Litterer and Lyons, 2012).
    """
    indices = np.arange(len(rows))
    num_cols = rows.shape[1]
    while len(indices) > num_cols:
        group_ids = (
            np.arange(len(indices)) * min(2 * num_cols, len(indices)) // len(indices)
        )
        sums = np.add.reduceat(
            rows[indices] * weight[:, None],
            np.flatnonzero(np.diff(group_ids, prepend=-1)),
        )
        null_space = np.linalg.qr(sums, mode="complete").Q[:, num_cols:].T
        factors = np.ones(len(sums))
        while len(null_space):
            ratios = np.divide(
                null_space[0], factors, out=np.zeros(len(sums)), where=factors > 0
            )
            pivot = np.abs(ratios).argmax()
            factors = np.maximum(factors - null_space[0] / ratios[pivot], 0)
            factors[pivot] = 0
            for dropped_group in np.flatnonzero(
                (factors == 0) & null_space.any(axis=0)
            ):
                null_space = _eliminate_coordinate(null_space, dropped_group)
        weight = weight * factors[group_ids]
        indices = indices[weight > 0]
        weight = weight[weight > 0]
    return indices, weight


def _eliminate_coordinate(basis: np.ndarray, index: int) -> np.ndarray:
    """Reduce ``basis`` to span only the vectors whose coordinate at ``index`` is zero."""
    column = basis[:, index]
    if not column.any():
        return basis
    pivot = np.abs(column).argmax()
    reduced = basis - np.outer(column / column[pivot], basis[pivot])
    reduced[:, index] = 0
    return reduced[np.arange(len(column)) != pivot]


def _to_nested_coefs(
    power_coefs: np.ndarray, nodes: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Convert exact power-basis coefficients to nested Newton form by repeated synthetic division."""
    quotient, coefs = list(power_coefs), []
    for node, scale in zip(nodes, scales):
        for exponent in reversed(range(len(quotient) - 1)):
            quotient[exponent] += Fraction(node) * quotient[exponent + 1]
        coefs.append(quotient[0])
        quotient = [Fraction(scale) * coef for coef in quotient[1:]]
    return np.array([*coefs, *quotient], dtype=float)
