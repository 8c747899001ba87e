"""Column expressions for report metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STDDEV_TOLERANCE = 1e-7


def round_half_even(column: Column, decimals: int = 2) -> Column:
    """Round the binary value with ties to even, matching NumPy. Spark's built-in rounding uses the decimal string."""
    return F.rint(column * 10**decimals) / 10**decimals


def error_band(mean_col: str, stddev_col: str, num_stddevs: float) -> dict[str, Column]:
    """Return ``band_low`` and ``band_high``: the mean +/- ``num_stddevs`` standard deviations, without clipping."""
    margin = F.col(stddev_col) * num_stddevs
    return {"band_low": F.col(mean_col) - margin, "band_high": F.col(mean_col) + margin}


def propagate_nulls(aggregate: Column, column: Column | str) -> Column:
    """Return ``aggregate``, or null if ``column`` has any nulls in the group. Spark would otherwise skip them."""
    return F.when(F.count(column) == F.count("*"), aggregate)


def mean_and_stddev(column: str) -> tuple[Column, Column]:
    """Return the null-propagating mean and population stddev. A stddev that is only numerical noise is set to 0."""
    mean, stddev = F.avg(column), F.stddev_pop(column)
    thresholded_stddev = F.when(stddev < F.abs(mean) * STDDEV_TOLERANCE, 0.0).otherwise(
        stddev
    )
    return propagate_nulls(mean, column), propagate_nulls(thresholded_stddev, column)


def error_metrics(residual: Column | str) -> list[Column]:
    """Return null-propagating ``mse`` and ``residual_var`` aggregates, computed so that ``residual_var <= mse``."""
    variance = F.var_pop(residual)
    bias = F.avg(residual)
    return [
        propagate_nulls(variance + bias * bias, residual).alias("mse"),
        propagate_nulls(variance, residual).alias("residual_var"),
    ]


def quantiles(
    column: Column | str, probabilities: dict[str, float], accuracy: int
) -> list[Column]:
    """Return named approximate quantiles from one shared sketch, with a rank error of about ``1 / accuracy``."""
    sketch = F.percentile_approx(column, list(probabilities.values()), accuracy)
    return [sketch[index].alias(name) for index, name in enumerate(probabilities)]
