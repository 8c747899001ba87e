"""Polynomial regression for each series of points, regardless of its x range or length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.functions.conditions import all_finite
from plumbline.functions.polynomials import evaluate_curve
from plumbline.operators.curves import fit_curves, holdout_errors, summarize_points
from plumbline.operators.joins import adaptive_join
from plumbline.operators.sampling import split_within_groups
from plumbline.sources.tables import read_table

# A higher degree must reduce the holdout MSE by more than this to be preferred.
MIN_GAIN = 1e-6


def read_usable_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the points with finite coordinates."""
    return read_table(spark, data_dir, "curve_points").filter(all_finite("x", "y"))


def smooth_series(spark: SparkSession, data_dir: str, degree: int = 5) -> DataFrame:
    """Fit a polynomial per series and evaluate it at each point. ``too_few`` flags series with ``n <= degree``."""
    points = read_usable_points(spark, data_dir)
    series = summarize_points(points, "x", "y", degree, ["curve_id"])
    curves = fit_curves(series, ["curve_id"], degree, smallest_norm=False)
    return adaptive_join(points, curves, ["curve_id"]).select(
        "point_id",
        "curve_id",
        evaluate_curve("x", degree).alias("fitted"),
        (F.col("n") <= degree).alias("too_few"),
    )


def select_degrees(
    spark: SparkSession, data_dir: str, degrees: Sequence[int] = range(1, 11)
) -> DataFrame:
    """For each series, select the lowest degree whose holdout MSE is within ``MIN_GAIN`` of the minimum."""
    split_df = split_within_groups(
        read_usable_points(spark, data_dir), "point_id", ["curve_id"]
    )
    series = summarize_points(split_df, "x", "y", max(degrees), ["curve_id", "side"])
    errors = holdout_errors(series, ["curve_id"], degrees)
    errors_with_min = errors.withColumn(
        "lowest", F.min("mse").over(Window.partitionBy("curve_id"))
    )
    best_degrees = errors_with_min.groupBy("curve_id").agg(
        F.expr("max(n_train + n_test) AS n"),
        F.expr("int(count(*)) AS n_candidates"),
        F.expr(f"min(if(mse <= lowest + {MIN_GAIN}, struct(k, mse), NULL)) AS best"),
    )
    return best_degrees.selectExpr(
        "curve_id", "n", "n_candidates", "best.k AS best_k", "best.mse"
    )
