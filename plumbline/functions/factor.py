"""A compact QR factor that summarizes any number of regression rows."""

from dataclasses import dataclass

import numpy as np

# Singular values below this fraction of the largest are treated as zero.
RANK_CUTOFF = 1e-12
NOISE_TOLERANCE = 1e-9


def shrink(rows: np.ndarray) -> np.ndarray:
    """Reduce a tall matrix to its QR factor R, preserving the Gram matrix. Other shapes are returned unchanged."""
    return np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows


def _min_norm_solution(
    design: np.ndarray, label: np.ndarray, cutoff: float
) -> np.ndarray:
    u, singular_values, vt = np.linalg.svd(design)
    rank = np.count_nonzero(singular_values > cutoff * singular_values[0])
    coefs = (label @ u[:, :rank] / singular_values[:rank]) @ vt[:rank]
    # Null-space vectors pick up rounding noise in columns that are not collinear, and a large intercept amplifies it.
    # Zeroing that noise and projecting again gains about five digits of accuracy.
    null_space = vt[rank:]
    norms = np.linalg.norm(null_space, axis=0)
    scaled_norms = norms * np.abs(design).max(axis=0)
    null_space = null_space * (
        (norms > NOISE_TOLERANCE)
        | (scaled_norms > NOISE_TOLERANCE * scaled_norms.max())
    )
    return coefs - (null_space @ coefs) @ null_space


@dataclass(frozen=True)
class Factor:
    """``n`` rows of ``[1, features..., label]``, reduced by QR decomposition.

    Fits and errors computed from the factor equal those computed from the rows. Unlike the normal equations, it does
    not square the condition number, so collinear columns can be distinguished from poorly scaled ones.
    """

    n: int
    matrix: np.ndarray

    @classmethod
    def of(cls, n: int, stride: int, block) -> "Factor":
        """Build a factor from one row of a summary table."""
        return cls(n, np.asarray(block, dtype=float).reshape(-1, stride))

    def __add__(self, other: "Factor") -> "Factor":
        return Factor(self.n + other.n, shrink(np.vstack([self.matrix, other.matrix])))

    def select(
        self, feature_indices: list[int], label_index: int | None = None
    ) -> "Factor":
        """Select features by zero-based index. If ``label_index`` is given, use that feature as the label."""
        label_col = -1 if label_index is None else label_index + 1
        return Factor(
            self.n,
            self.matrix[:, [0, *(index + 1 for index in feature_indices), label_col]],
        )

    def solve(
        self, fit_intercept: bool = True, cutoff: float = RANK_CUTOFF
    ) -> np.ndarray:
        """Return the minimum-norm least-squares coefficients, starting with the intercept (0 if not fitted)."""
        if not np.isfinite(self.matrix).all():
            raise ValueError("Cannot fit rows that hold null, NaN or infinite values")
        if fit_intercept:
            return _min_norm_solution(self.matrix[:, :-1], self.matrix[:, -1], cutoff)
        return np.append(
            0.0, _min_norm_solution(self.matrix[:, 1:-1], self.matrix[:, -1], cutoff)
        )

    def solve_unit_free(self, min_scales: np.ndarray | float = 0.0) -> np.ndarray:
        """Return coefficients that minimize the error regardless of column scale, but may not have minimum norm.

        ``min_scales`` sets a lower bound on each feature's scale when determining the numerical rank.
        """
        scales = np.abs(self.matrix).max(axis=0)
        scales[1:-1] = np.maximum(scales[1:-1], np.sqrt(self.n) * min_scales)
        scales[scales == 0] = 1.0
        return Factor(self.n, self.matrix / scales).solve() * scales[-1] / scales[:-1]

    def whitening(self) -> np.ndarray:
        """Return a whitening matrix W with rank(design) rows. The leverage of a design row x is ``||W @ x|| ** 2``."""
        _, singular_values, vt = np.linalg.svd(self.matrix[:, :-1], full_matrices=False)
        rank = np.count_nonzero(singular_values > RANK_CUTOFF * singular_values[0])
        return vt[:rank] / singular_values[:rank, None]

    def errors(self, coefs: np.ndarray) -> tuple[float, float]:
        """Return the mean squared error and the population variance of the residuals for ``coefs``."""
        intercept_col = self.matrix[:, 0]
        residuals = self.matrix[:, -1] - self.matrix[:, :-1] @ coefs
        bias = intercept_col @ residuals / self.n
        variance = np.square(residuals - bias * intercept_col).sum() / self.n
        return float(variance + bias**2), float(variance)

    def mse(self, coefs: np.ndarray) -> float:
        """Return the mean squared error for ``coefs``."""
        return self.errors(coefs)[0]

    def least_error(self) -> float:
        """Return the minimum achievable mean squared error, or 0 if it is only floating-point noise."""
        error = self.mse(self.solve_unit_free())
        return error if error > RANK_CUTOFF**2 * self.label_mean_square else 0.0

    @property
    def label_mean_square(self) -> float:
        """The mean of the squared label."""
        return float(np.square(self.matrix[:, -1]).sum() / self.n)
