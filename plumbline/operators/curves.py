"""Polynomial regression for many series at once.

Each group's points are reduced to a compact `Series` in one pass. Every degree is then fitted to that summary, and
test errors are computed from the test split's series, so only the first step reads the raw points.
"""

import warnings
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.conditions import quoted
from plumbline.functions.design import check_degree, vector
from plumbline.functions.polynomials import CURVE_COLUMNS, MAX_POINTS, Series
from plumbline.operators.summaries import (
    map_summaries,
    merge_summaries,
    to_row_summaries,
    pivot_by_split,
)


def summarize_points(
    df: DataFrame, x: str, y: str, degree: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Reduce each group to a series that is exact for polynomials up to ``degree``, for any x range or cardinality."""
    check_degree(degree)
    points = to_row_summaries(
        df, keys, F.expr(f"array(double({quoted(x)}), 1D, double({quoted(y)}), 0D)")
    )

    def compress(rows: np.ndarray) -> np.ndarray:
        return Series.of(rows).condensed(degree) if len(rows) > MAX_POINTS else rows

    return merge_summaries(points, keys, compress)


def aggregate_by_x(
    df: DataFrame, x: str, y: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate y into one cell per group and x: count ``n``, ``mean`` and sum of squared deviations ``scatter``."""
    return df.groupBy(*keys, x).agg(
        F.count("*").alias("n"),
        F.avg(y).alias("mean"),
        (F.var_pop(y) * F.count("*")).alias("scatter"),
    )


def merge_cells(cells: DataFrame, x: str, keys: Sequence[str] = ()) -> DataFrame:
    """Roll up finer-grained cells into one per group and x."""
    return cells.groupBy(*keys, x).agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(n * mean) / sum(n) AS mean"),
        F.expr(
            "sum(scatter) + greatest(0, sum(n * mean * mean) - pow(sum(n * mean), 2) / sum(n)) AS scatter"
        ),
    )


def cell_mse(prediction: Column) -> Column:
    """Return an aggregate over cells that computes the prediction's mean squared error on the underlying points."""
    return F.sum(
        F.col("scatter") + F.col("n") * F.pow(F.col("mean") - prediction, 2)
    ) / F.sum("n")


def summarize_cells(cells: DataFrame, x: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return each group's series and its cell count, ``n_x``.

    This collects a group's cells into one row, so use it only for a low-cardinality x, such as the day of the year.
    The benefit is that the points never leave the JVM. `summarize_points` supports any x.
    """
    summaries = cells.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_x"),
        F.flatten(F.collect_list(vector([x, "n", "mean", "scatter"]))).alias("block"),
    )
    return summaries.filter("n_x > 0")


def fit_curves(
    summaries: DataFrame, keys: Sequence[str], degree: int, smallest_norm: bool = True
) -> DataFrame:
    """Fit a polynomial per group, returning ``n``, the curve in `evaluate_curve` format and the training ``mse``."""
    check_degree(degree)

    def fit_group(block):
        series = Series.of(block)
        curve = series.fit(degree, smallest_norm)
        yield curve.nodes, curve.scales, curve.coefs, series.mse(curve)

    return map_summaries(
        summaries, [*keys, "n"], ["block"], fit_group, f"{CURVE_COLUMNS}, mse double"
    )


def holdout_errors(
    summaries: DataFrame, keys: Sequence[str], degrees: Sequence[int]
) -> DataFrame:
    """Compute test ``mse`` for each degree ``k`` from series per group and ``side``, skipping underdetermined fits."""
    degrees = list(degrees)
    check_degree(min(degrees))

    def evaluate_degrees(train_block, test_block):
        train = Series.of(train_block)
        test = Series.of(test_block)
        fits = train.fits(min(max(degrees), len(train.x) - 1))
        return [
            (degree, test.mse(fits[degree])) for degree in degrees if degree < len(fits)
        ]

    pivoted = pivot_by_split(summaries, keys).filter("n_train > 0 AND n_test > 0")
    return map_summaries(
        pivoted,
        [*keys, "n_train", "n_test"],
        ["train", "test"],
        evaluate_degrees,
        "k int, mse double",
    )


def warn_if_overfitted(degree: int, n: int) -> None:
    """Warn when a polynomial has more coefficients than there are points to fit."""
    if degree >= n:
        warnings.warn(
            f"Degree {degree} is not below the number of training points ({n})",
            stacklevel=2,
        )
