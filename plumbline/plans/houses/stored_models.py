"""Validate, apply and compare the stored linear price models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.conditions import all_finite
from plumbline.functions.measures import error_metrics, quantiles
from plumbline.operators.joins import cross_join_models
from plumbline.plans.houses.rules import read_valid_sales
from plumbline.sources.reports import Reports
from plumbline.sources.tables import ATTRIBUTES, read_table

ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2_000

_ATTRIBUTE_NAMES = f"array({', '.join(repr(name) for name in ATTRIBUTES)})"
_REJECTION_REASON = f"""CASE
    WHEN coefs IS NULL OR feature_names IS NULL THEN 'unfitted'
    WHEN size(array_except(feature_names, {_ATTRIBUTE_NAMES})) > 0 THEN 'unknown_feature'
    WHEN size(coefs) != size(feature_names) + int(include_intercept) THEN 'wrong_number_of_coefficients'
    WHEN forall(coefs, coef -> {all_finite("coef")}) IS NOT TRUE THEN 'non_finite_coefficient'
END"""


def write_rejected_models(models: DataFrame, reports: Reports) -> None:
    """Write invalid models to ``refused_models``, each with its rejection ``reason``."""
    reports.write(
        "refused_models",
        models.selectExpr("*", f"{_REJECTION_REASON} AS reason").filter(
            "reason IS NOT NULL"
        ),
    )


def score(houses: DataFrame, models: DataFrame) -> DataFrame:
    """Score each house with each valid model, adding ``model_id`` and ``predicted`` (null if a model input is null)."""
    # Resolve feature names once per model into one weight per attribute; unused attributes get a null weight.
    weights_expr = f"""transform({_ATTRIBUTE_NAMES}, attribute -> aggregate(
        filter(coefs, (coef, i) -> get(feature_names, i - int(include_intercept)) = attribute),
        double(NULL),
        (total, coef) -> coalesce(total, 0D) + coef))"""
    valid_models = models.filter(f"{_REJECTION_REASON} IS NULL").selectExpr(
        "model_id",
        "if(include_intercept, coefs[0], 0D) AS _intercept",
        f"{weights_expr} AS _weights",
    )
    terms = (
        f"if(_weights[{i}] IS NULL, 0D, _weights[{i}] * {name})"
        for i, name in enumerate(ATTRIBUTES)
    )
    predictions = cross_join_models(houses, valid_models).withColumn(
        "predicted", F.expr(" + ".join(["_intercept", *terms]))
    )
    return predictions.drop("_intercept", "_weights")


def explode_model_terms(models: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each model into one row per ``term`` with its ``coef``, repeating ``extra_cols`` on every row."""
    term_names_expr = "if(include_intercept, array_prepend(feature_names, 'intercept'), feature_names)"
    return models.selectExpr(
        f"inline(arrays_zip({term_names_expr}, coefs)) AS (term, coef)", *extra_cols
    )


def _compute_residuals(
    spark: SparkSession, data_dir: str, models: DataFrame
) -> DataFrame:
    predictions = score(read_valid_sales(spark, data_dir), models)
    return predictions.selectExpr("model_id", "grade", "price - predicted AS residual")


def evaluate_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored models by mean squared error and residual variance on the valid sales."""
    models = read_table(spark, data_dir, "price_models")
    residuals_by_model = _compute_residuals(spark, data_dir, models).groupBy("model_id")
    metrics = residuals_by_model.agg(
        F.count("*").alias("n"), *error_metrics("residual")
    )
    validation_results = models.selectExpr(
        "model_id", f"{_REJECTION_REASON} IS NULL AS usable"
    )
    return validation_results.join(metrics, "model_id", "left").fillna({"n": 0})


def estimate_price_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate absolute error quantiles by stored model and house grade, to show tail errors that a mean would hide."""
    grouped_residuals = _compute_residuals(
        spark, data_dir, read_table(spark, data_dir, "price_models")
    ).groupBy("model_id", "grade")
    return grouped_residuals.agg(
        F.count("*").alias("n"),
        *quantiles(F.abs("residual"), ERROR_QUANTILES, QUANTILE_ACCURACY),
    )
