"""Robust polynomial fitting: iteratively remove outliers and refit until none remain."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.polynomials import Series, evaluate_curve
from plumbline.operators.curves import fit_curves, merge_cells, summarize_cells
from plumbline.operators.joins import adaptive_join, materialize_with_size
from plumbline.operators.keys import split_by_group_size
from plumbline.operators.summaries import map_summaries
from plumbline.runtime import materialize, materialize_with_totals

# Groups up to this size are trimmed in a single task; larger groups need one distributed pass per fit.
MAX_POINTS_IN_TASK = 250_000


@dataclass(frozen=True)
class TrimmingConfig:
    """A point is an outlier if its absolute residual exceeds both ``deviations`` times the RMSE and ``tolerance``."""

    deviations: float = 3.0
    tolerance: float = 1e-6
    max_fits: int = 10

    def far_off(self, residual: Column, mse: Column | str) -> Column:
        """Return a boolean column that is true where the residual exceeds the outlier threshold."""
        return F.abs(residual) > F.greatest(
            F.sqrt(mse) * self.deviations, F.lit(self.tolerance)
        )


def fit_trimmed_polynomials(
    df: DataFrame,
    x: str,
    y: str,
    keys: Sequence[str],
    degree: int,
    min_distinct_x: int,
    config: TrimmingConfig = TrimmingConfig(),
) -> DataFrame:
    """Fit a polynomial with outlier trimming to each group that has enough distinct x values.

    Returns each group's point count ``n``, ``n_fits``, and the final fit's ``n_kept`` and ``mse``.
    As with `summarize_cells`, x must have low cardinality.
    """
    points = df.select(
        *keys, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    small_groups, large_groups = split_by_group_size(points, keys, MAX_POINTS_IN_TASK)
    fits = _trim_in_tasks(small_groups, keys, degree, min_distinct_x, config)
    return (
        fits
        if large_groups is None
        else fits.unionByName(
            _trim_in_passes(large_groups, keys, degree, min_distinct_x, config)
        )
    )


def _trim_in_tasks(
    points: DataFrame,
    keys: Sequence[str],
    degree: int,
    min_distinct_x: int,
    config: TrimmingConfig,
) -> DataFrame:
    def trim_group(x: np.ndarray, y: np.ndarray):
        n = len(x)
        if len(np.unique(x)) < min_distinct_x:
            return
        for n_fits in range(1, config.max_fits + 1):
            series = Series.of(
                np.column_stack([x, np.ones(len(x)), y, np.zeros(len(x))])
            )
            residuals = y - series.fit(degree, smallest_norm=False)(x)
            mse = np.mean(residuals**2)
            is_inlier = np.abs(residuals) <= max(
                config.deviations * np.sqrt(mse), config.tolerance
            )
            if is_inlier.all() or n_fits == config.max_fits:
                yield n, len(x), n_fits, mse
                return
            x, y = x[is_inlier], y[is_inlier]

    groups = points.groupBy(*keys).agg(
        F.collect_list(F.struct("x", "y")).alias("points")
    )
    output_schema = "n bigint, n_kept bigint, n_fits int, mse double"
    return map_summaries(
        groups.select(*keys, "points.x", "points.y"),
        keys,
        ["x", "y"],
        trim_group,
        output_schema,
    )


def _trim_in_passes(
    points: DataFrame,
    keys: Sequence[str],
    degree: int,
    min_distinct_x: int,
    config: TrimmingConfig,
) -> DataFrame:
    inliers = materialize(
        points.groupBy(*keys, "x", "y").agg(F.count("*").alias("copies"))
    )
    fits = []
    while True:
        cells = merge_cells(
            inliers.selectExpr("*", "copies AS n", "y AS mean", "0D AS scatter"),
            "x",
            keys,
        )
        series = summarize_cells(cells, "x", keys).filter(
            F.col("n_x") >= (0 if fits else min_distinct_x)
        )
        curves = materialize_with_size(
            fit_curves(series, keys, degree, smallest_norm=False)
        )
        fits.append(curves.table)
        if len(fits) == config.max_fits:
            break
        is_outlier = config.far_off(
            F.col("y") - evaluate_curve("x", degree), "mse"
        ).alias("far_off")
        flagged = adaptive_join(inliers, curves, keys, null_safe=True).select(
            *inliers.columns, is_outlier
        )
        flagged, (n_outliers,) = materialize_with_totals(flagged, F.col("far_off"))
        if not n_outliers:
            break
        inliers = flagged.filter("NOT far_off").drop("far_off")
    # A converged group just repeats its final fit, so its number of fits is the number of distinct sample sizes.
    return (
        reduce(DataFrame.unionByName, fits)
        .groupBy(*keys)
        .agg(
            F.max("n").alias("n"),
            F.min("n").alias("n_kept"),
            F.size(F.collect_set("n")).alias("n_fits"),
            F.min_by("mse", "n").alias("mse"),
        )
    )
