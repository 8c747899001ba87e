"""Linear models for every dataset of labelled samples. A problem is a group with the same dataset and feature count."""

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.conditions import all_finite, is_finite_array
from plumbline.functions.design import dot_product
from plumbline.functions.factor import Factor
from plumbline.operators.checks import checksum
from plumbline.operators.joins import adaptive_join
from plumbline.operators.least_squares import factorize, predict_by_group, solve_factors
from plumbline.operators.sampling import TRAIN_PERCENT, split_within_groups
from plumbline.operators.summaries import SUMMARY_COLUMNS, map_summaries, pivot_by_split
from plumbline.runtime import materialize
from plumbline.sources.reports import Reports
from plumbline.sources.tables import read_table
from plumbline.sources.versioned import VersionedTable

PROBLEM_KEYS = ("dataset_id", "width")
# Convergence tolerances for the gap between a model's MSE and the optimal MSE. The first is relative to the optimal
# MSE, the second to the mean squared label.
EXCESS_ERROR_TOLERANCE = 1e-4
LABEL_SCALE_TOLERANCE = 1e-9
# Relative to this fraction of a feature's magnitude, the feature's rounding noise falls below the rank cutoff.
NOISE_UNIT = 1e-3
# Refinement centres the features on ``origin``, one sample's feature vector. ``level`` is the prediction at that point.
_STATE_COLUMNS = ("checksum", "origin", "coefs", "level", "label_square", "mse")


def read_usable_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read samples with a finite label and a non-empty array of finite features, adding its length as ``width``."""
    samples = read_table(spark, data_dir, "fit_samples").withColumn(
        "width", F.array_size("features")
    )
    return samples.filter(f"{all_finite('y')} AND {is_finite_array('features')}")


def _explode_terms(models: DataFrame, *columns: str) -> DataFrame:
    """Explode models into one row per coefficient. ``term_no`` 0 is the intercept, and features start at 1."""
    return models.selectExpr("*", "posexplode(coefs) AS (term_no, coef)").select(
        *PROBLEM_KEYS, "term_no", *columns
    )


def fit_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a minimum-norm least-squares model to every problem, including collinear and underdetermined ones."""
    factors = factorize(
        read_usable_samples(spark, data_dir), F.col("features"), "y", PROBLEM_KEYS
    )
    return _explode_terms(solve_factors(factors, PROBLEM_KEYS), "coef", "n")


def fit_datasets_without_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every problem without an intercept, returning coefficients, training MSE and residual variance."""
    factors = factorize(
        read_usable_samples(spark, data_dir), F.col("features"), "y", PROBLEM_KEYS
    )
    return _explode_terms(
        solve_factors(factors, PROBLEM_KEYS, intercept=False),
        "coef",
        "mse",
        "residual_var",
    ).filter("term_no > 0")


def compute_holdout_losses(
    spark: SparkSession, data_dir: str, percent: float = TRAIN_PERCENT
) -> DataFrame:
    """Compute each problem's holdout loss, along with that of a baseline that always predicts the training mean."""

    def score(width, n_train, train_block, n_test, test_block):
        if not (n_train and n_test):
            return [(None, None, None)]
        train = Factor.of(n_train, width + 2, train_block)
        test = Factor.of(n_test, width + 2, test_block)
        return [
            (*test.errors(train.solve()), test.select([]).mse(train.select([]).solve()))
        ]

    split_df = split_within_groups(
        read_usable_samples(spark, data_dir), "sample_id", PROBLEM_KEYS, percent
    )
    return map_summaries(
        pivot_by_split(
            factorize(split_df, F.col("features"), "y", [*PROBLEM_KEYS, "side"]),
            PROBLEM_KEYS,
        ),
        [*PROBLEM_KEYS, "n_train", "n_test"],
        ["width", "n_train", "train", "n_test", "test"],
        score,
        "mse double, residual_var double, baseline_mse double",
    )


def predict_samples(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Add the status column ``verdict`` and, where it is ``ok``, the ``predicted`` value from the problem's model."""
    width = F.when(F.expr(is_finite_array("features")), F.array_size("features"))
    scored = predict_by_group(
        samples.withColumn("width", width), F.col("features"), models, PROBLEM_KEYS
    )
    status_expr = "CASE WHEN width IS NULL THEN 'bad_features' WHEN predicted IS NULL THEN 'no_model' ELSE 'ok' END"
    return scored.withColumn("verdict", F.expr(status_expr)).drop("width")


def predict_from_stored_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every problem's model to ``dataset_models``, then use that table to score all samples, labelled or not."""
    factors = factorize(
        read_usable_samples(spark, data_dir), F.col("features"), "y", PROBLEM_KEYS
    )
    models = Reports.at(spark, out_dir, "dataset-models").write(
        "dataset_models", solve_factors(factors, PROBLEM_KEYS)
    )
    return predict_samples(
        read_table(spark, data_dir, "fit_samples"), models
    ).selectExpr(
        "sample_id",
        "dataset_id",
        f"({all_finite('y')}) IS TRUE AS labelled",
        "verdict",
        "predicted",
    )


def refine_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_passes: int | None = None,
) -> DataFrame:
    """Iteratively refine every problem's model until its measured MSE is close to the optimum.

    Each pass fits a correction to the residuals of the unconverged models and checkpoints all models to the
    ``coefficients`` table. Two passes usually suffice: one to fit the coefficients and one to verify them against the
    samples. Raises ``RuntimeError`` if more than ``max_passes`` are needed. A later run with the same ``out_dir``
    resumes from the checkpoint, reinitializing any problems whose samples have changed.
    """
    samples = read_usable_samples(spark, data_dir)
    table = VersionedTable(
        spark, Reports.at(spark, out_dir, "refined-models").path("coefficients")
    )
    models = materialize(_initialize_models(samples, table))
    passes = 0
    while not models.filter("NOT done").isEmpty():
        if passes == max_passes:
            raise RuntimeError(
                f"Some models are unconfirmed after {passes} passes; run again to go on"
            )
        table.replace(_run_refinement_pass(samples, models))
        models, passes = table.read(), passes + 1
    return _explode_terms(models, "n", "coef", "mse")


def _initialize_models(samples: DataFrame, table: VersionedTable) -> DataFrame:
    """Load the stored models of problems whose samples are unchanged, and zero-initialize the rest."""
    problems = samples.groupBy(*PROBLEM_KEYS).agg(
        F.count("*").alias("n"),
        checksum(samples).alias("checksum"),
        F.min_by("features", "sample_id").alias("origin"),
    )
    init_exprs = [
        "array_repeat(0D, width + 1) AS coefs",
        "0D AS level",
        "false AS done",
    ]
    initial = problems.selectExpr(
        "*", *init_exprs, "double(NULL) AS label_square", "double('inf') AS mse"
    )
    if not table.versions():
        return initial
    initial = materialize(initial)
    stored = table.read()
    join_keys = [*PROBLEM_KEYS, "checksum"]
    return stored.join(initial, join_keys, "semi").unionByName(
        initial.join(stored, join_keys, "anti")
    )


def _run_refinement_pass(samples: DataFrame, models: DataFrame) -> DataFrame:
    unconverged = models.filter("NOT done").select(*PROBLEM_KEYS, *_STATE_COLUMNS)
    joined = adaptive_join(
        samples,
        unconverged.select(*PROBLEM_KEYS, "origin", "coefs", "level"),
        PROBLEM_KEYS,
    )
    centred = joined.withColumn(
        "offsets", F.expr("zip_with(features, origin, (value, base) -> value - base)")
    )
    residual = F.col("y") - dot_product(
        F.col("offsets"), F.col("coefs"), F.col("level")
    )
    factors = factorize(
        centred.withColumn("residual", residual),
        F.col("offsets"),
        "residual",
        PROBLEM_KEYS,
    )
    corrected = map_summaries(
        factors.join(unconverged, list(PROBLEM_KEYS)),
        [*PROBLEM_KEYS, "n", "checksum", "origin"],
        [*_STATE_COLUMNS[1:], *SUMMARY_COLUMNS],
        _apply_correction,
        "coefs array<double>, level double, label_square double, mse double, done boolean",
    )
    return corrected.unionByName(models.filter("done"))


def _apply_correction(
    origin, coefs, level, label_square, last_error, *summary
) -> list[tuple]:
    """Correct a model, or mark it done if it has converged or floating-point rounding undid its last correction."""
    residuals = Factor.of(*summary)
    correction = residuals.solve_unit_free(NOISE_UNIT * np.abs(origin))
    error = residuals.label_mean_square
    label_square = error if label_square is None else label_square
    threshold = (
        residuals.mse(correction) * (1 + EXCESS_ERROR_TOLERANCE)
        + label_square * LABEL_SCALE_TOLERANCE
    )
    if not threshold < error < last_error * (1 - LABEL_SCALE_TOLERANCE):
        return [(coefs, level, label_square, error, True)]
    slopes = coefs[1:] + correction[1:]
    # Sum as exact fractions to avoid catastrophic cancellation with the intercept when features are far from zero.
    linear_term = sum(Fraction(slope) * Fraction(x) for slope, x in zip(slopes, origin))
    intercept = float(Fraction(level) + Fraction(correction[0]) - linear_term)
    return [
        (
            np.append(intercept, slopes),
            float(Fraction(intercept) + linear_term),
            label_square,
            error,
            False,
        )
    ]
