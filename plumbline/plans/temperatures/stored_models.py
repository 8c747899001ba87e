"""Validation, prediction and evaluation for the stored seasonal models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.functions.conditions import all_finite
from plumbline.functions.polynomials import power_series
from plumbline.operators.joins import adaptive_join, cross_join_models
from plumbline.plans.temperatures.curves import aggregate_by_day
from plumbline.plans.temperatures.rules import (
    DAY_COLUMN,
    DAYS_IN_YEAR,
    read_clean_readings,
)
from plumbline.sources.reports import Reports
from plumbline.sources.tables import read_table

_REJECTION_REASON = f"""CASE
    WHEN coefs IS NULL THEN 'unfitted'
    WHEN size(coefs) < 2 THEN 'degree_below_one'
    WHEN forall(coefs, coef -> {all_finite("coef")}) IS NOT TRUE THEN 'non_finite_coefficient'
END"""


def write_rejected_models(models: DataFrame, reports: Reports) -> None:
    """Write invalid models to the ``refused_models`` report, each with its rejection ``reason``."""
    reports.write(
        "refused_models",
        models.selectExpr("*", f"{_REJECTION_REASON} AS reason").filter(
            "reason IS NOT NULL"
        ),
    )


def _build_prediction_lookup(models: DataFrame) -> DataFrame:
    """Precompute each valid model's value for every day of the year, so a prediction is a single array lookup."""
    daily_predictions = F.transform(
        F.expr(f"sequence(1, {DAYS_IN_YEAR})"),
        lambda day: power_series(F.col("coefs"), day),
    )
    return models.filter(f"{_REJECTION_REASON} IS NULL").select(
        "model_id", "country", daily_predictions.alias("by_day")
    )


def predict(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Join each reading to every valid model for its country, adding ``model_id`` and ``predicted``."""
    joined = adaptive_join(readings, _build_prediction_lookup(models), ["country"])
    return joined.withColumn("predicted", F.expr(f"by_day[{DAY_COLUMN} - 1]")).drop(
        "by_day"
    )


def predict_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each clean reading with its country's stored models, and write invalid models to ``refused_models``."""
    models = read_table(spark, data_dir, "temp_models")
    write_rejected_models(models, Reports.at(spark, out_dir, "predicted-readings"))
    return predict(read_clean_readings(spark, data_dir), models).select(
        "row_id", "model_id", "temp_c", "predicted"
    )


def evaluate_seasonal_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE and residual variance (the error due to curve shape) of every valid model in every country."""
    daily_stats = aggregate_by_day(read_clean_readings(spark, data_dir), ["country"])
    daily_stats = daily_stats.withColumn(
        "first_day", F.min(DAY_COLUMN).over(Window.partitionBy("country"))
    )
    prediction_lookup = _build_prediction_lookup(
        read_table(spark, data_dir, "temp_models")
    ).drop("country")
    # Offset residuals by the model's first-day prediction to keep the variance numerically stable under a large bias.
    residuals = cross_join_models(daily_stats, prediction_lookup).selectExpr(
        "*",
        "by_day[first_day - 1] AS level",
        f"mean - (by_day[{DAY_COLUMN} - 1] - by_day[first_day - 1]) AS miss",
    )
    moments = residuals.groupBy("model_id", "country").agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(n * miss) / sum(n) - max(level) AS bias"),
        F.expr(
            "sum(scatter) + greatest(0, sum(n * miss * miss) - pow(sum(n * miss), 2) / sum(n)) AS scatter"
        ),
    )
    return moments.selectExpr(
        "model_id",
        "country",
        "n",
        "scatter / n + bias * bias AS mse",
        "scatter / n AS residual_var",
    )
