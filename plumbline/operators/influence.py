"""Per-row influence diagnostics for a least-squares fit, computed with one fitting pass and one projection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.design import linear_prediction
from plumbline.operators.checks import InsufficientRowsError
from plumbline.operators.least_squares import compute_global_factor

# Cook's distance is undefined for a row with leverage 1, and for an exact fit: one whose residual variance is at most
# EXACT_FIT_TOLERANCE times the mean squared label.
MAX_LEVERAGE = 1 - 1e-6
EXACT_FIT_TOLERANCE = 1e-12


def with_influence(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Add ``residual``, ``leverage`` and ``cooks_distance`` from a least-squares fit, with intercept, on all rows."""
    factor = compute_global_factor(df, features, label)
    if factor is None:
        raise InsufficientRowsError("rows to fit", 0, 1)
    coefs = factor.solve()
    whitening = factor.whitening()
    rank = len(whitening)
    variance = (
        factor.mse(coefs) * factor.n / (factor.n - rank) if factor.n > rank else 0.0
    )
    squared_norm = sum(
        F.pow(linear_prediction(features, direction), 2) for direction in whitening
    )
    diagnostics = df.withColumns(
        {
            "residual": F.col(label) - linear_prediction(features, coefs),
            "leverage": F.least(squared_norm, F.lit(1.0)),
        }
    )
    residual = F.col("residual")
    leverage = F.col("leverage")
    is_defined = (leverage <= MAX_LEVERAGE) & (
        variance > EXACT_FIT_TOLERANCE * factor.label_mean_square
    )
    cooks_distance = residual**2 * leverage / (rank * variance * (1 - leverage) ** 2)
    return diagnostics.withColumn("cooks_distance", F.when(is_defined, cooks_distance))
