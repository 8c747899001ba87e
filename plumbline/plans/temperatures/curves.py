"""Per-country seasonal curves: polynomial regressions of temperature on day of the year.

Readings are pre-aggregated into at most 366 cells per group, one per day. Fitting and scoring use only these cells.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.estimators import PolynomialLeastSquares
from plumbline.functions.design import check_degree
from plumbline.functions.measures import round_half_even
from plumbline.functions.polynomials import Series, evaluate_curve
from plumbline.operators.checks import InsufficientRowsError
from plumbline.operators.curves import (
    cell_mse,
    fit_curves,
    holdout_errors,
    merge_cells,
    aggregate_by_x,
    summarize_cells,
    warn_if_overfitted,
)
from plumbline.operators.joins import cross_join_models
from plumbline.operators.sampling import SEED, split, split_within_groups
from plumbline.plans.temperatures.rules import (
    DAY_COLUMN,
    DAYS_IN_YEAR,
    HOME_COUNTRY,
    MIN_DAYS,
    SEASONAL_DEGREE,
    CANDIDATE_DEGREES,
    filter_by_country,
    read_clean_readings,
)
from plumbline.runtime import materialize, create_small_df
from plumbline.sources.reports import Reports

# With fewer readings than this, a 10% sample is too small to estimate the curve reliably.
MIN_READINGS_TO_SAMPLE = 1_000


def aggregate_by_day(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate readings by ``keys`` and day of the year."""
    return aggregate_by_x(readings, DAY_COLUMN, "temp_c", keys)


def fit_seasonal_curves(
    cells: DataFrame, keys: Sequence[str], degree: int = SEASONAL_DEGREE
) -> DataFrame:
    """Fit a curve to each group that covers at least ``MIN_DAYS`` distinct days of the year."""
    return fit_curves(
        summarize_cells(cells, DAY_COLUMN, keys).filter(F.col("n_x") >= MIN_DAYS),
        keys,
        degree,
    )


def predict_by_day(
    curves: DataFrame, keys: Sequence[str], degree: int = SEASONAL_DEGREE
) -> DataFrame:
    """Return each curve's ``predicted`` temperature for every day of the year."""
    days = curves.withColumn(
        DAY_COLUMN, F.expr(f"explode(sequence(1, {DAYS_IN_YEAR}))")
    )
    return days.select(
        *keys, DAY_COLUMN, evaluate_curve(DAY_COLUMN, degree).alias("predicted"), "n"
    )


def _collect_series(cells: DataFrame, description: str) -> Series:
    summary = summarize_cells(cells, DAY_COLUMN).first()
    if summary is None:
        raise InsufficientRowsError(description, 0, 1)
    return Series.of(summary["block"])


def _collect_series_by_split(split_df: DataFrame) -> dict[str, Series]:
    summaries = summarize_cells(
        aggregate_by_day(split_df, ["side"]), DAY_COLUMN, ["side"]
    )
    return {row["side"]: Series.of(row["block"]) for row in summaries.collect()}


def write_degree_losses(
    readings: DataFrame, reports: Reports, degrees: Sequence[int] = CANDIDATE_DEGREES
) -> DataFrame:
    """Write and return ``loss_by_degree``, the MSE of each degree on a 25% holdout set."""
    check_degree(min(degrees))
    splits = _collect_series_by_split(split(readings, "row_id"))
    if "train" not in splits:
        raise InsufficientRowsError("training readings", 0, 1)
    train, test = splits["train"], splits["test"]
    warn_if_overfitted(max(degrees), train.n)
    rows = [(k, train.n, test.n, test.mse(train.fit(k))) for k in degrees]
    losses = create_small_df(
        reports.spark, rows, "k int, n_train bigint, n_test bigint, loss double"
    )
    return reports.write(
        "loss_by_degree", losses.withColumn("loss", round_half_even(F.col("loss")))
    )


def write_country_losses(
    readings: DataFrame,
    reports: Reports,
    home: str,
    degree: int = SEASONAL_DEGREE,
    home_only: bool = False,
) -> DataFrame:
    """Write and return ``loss_by_country``, the MSE of a single curve on each country except ``home``.

    The curve is fitted to all countries, or only to ``home`` if ``home_only`` is set.
    """
    check_degree(degree)
    cells = materialize(aggregate_by_day(readings, ["country"]))
    train_cells, description = (
        (filter_by_country(cells, home), f"clean readings of {home}")
        if home_only
        else (cells, "clean readings")
    )
    series = _collect_series(merge_cells(train_cells, DAY_COLUMN), description)
    warn_if_overfitted(degree, series.n)
    loss = round_half_even(cell_mse(series.fit(degree).column(DAY_COLUMN)))
    other_countries = cells.filter(F.col("country") != home).groupBy("country")
    return reports.write(
        "loss_by_country",
        other_countries.agg(F.sum("n").alias("n"), loss.alias("loss")),
    )


def degree_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Report the holdout MSE of one country's seasonal polynomials of degree 1 to 10."""
    readings = filter_by_country(read_clean_readings(spark, data_dir), country)
    return write_degree_losses(readings, Reports.at(spark, out_dir, "degree-sweep"))


def select_best_degrees(
    spark: SparkSession, data_dir: str, degrees: Sequence[int] = CANDIDATE_DEGREES
) -> DataFrame:
    """Select each country's degree by lowest holdout MSE, rounded to two decimals. Ties go to the lower degree."""
    keys = ["country", "side"]
    split_df = split_within_groups(
        read_clean_readings(spark, data_dir), "row_id", ["country"]
    )
    series = summarize_cells(aggregate_by_day(split_df, keys), DAY_COLUMN, keys).filter(
        f"side = 'test' OR n_x >= {MIN_DAYS}"
    )
    best_expr = F.min(F.struct(round_half_even(F.col("mse")).alias("loss"), "k")).alias(
        "best"
    )
    best_degrees = (
        holdout_errors(series, ["country"], degrees).groupBy("country").agg(best_expr)
    )
    return best_degrees.selectExpr("country", "best.k AS best_k", "best.loss")


def pooled_curve_losses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    home: str = HOME_COUNTRY,
) -> DataFrame:
    """Fit one curve to the readings of all countries, and report its MSE on each country except ``home``."""
    return write_country_losses(
        read_clean_readings(spark, data_dir),
        Reports.at(spark, out_dir, "pooled-curve"),
        home,
    )


def home_curve_losses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    home: str = HOME_COUNTRY,
) -> DataFrame:
    """Fit a curve to the home country only, and report its MSE on each of the other countries."""
    reports = Reports.at(spark, out_dir, "home-curve")
    return write_country_losses(
        read_clean_readings(spark, data_dir), reports, home, home_only=True
    )


def fit_country_polynomials(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: str = HOME_COUNTRY,
    degrees: Sequence[int] = CANDIDATE_DEGREES,
) -> DataFrame:
    """Fit one polynomial per degree for a country, and write ``seasonal_models`` in the model catalogue's schema."""
    check_degree(min(degrees))
    cells = aggregate_by_day(
        filter_by_country(read_clean_readings(spark, data_dir), country)
    )
    series = _collect_series(cells, f"clean readings of {country}")
    warn_if_overfitted(max(degrees), series.n)
    rows = [(k, country, series.power_coefs(k), series.n) for k in degrees]
    models = create_small_df(
        spark, rows, "model_id bigint, country string, coefs array<double>, n bigint"
    )
    stored = Reports.at(spark, out_dir, "seasonal-models").write(
        "seasonal_models", models
    )
    return stored.selectExpr(
        "size(coefs) - 1 AS k", "posexplode(coefs) AS (exponent, coef)", "n"
    )


def curve_from_sample(
    spark: SparkSession,
    data_dir: str,
    percent: float = 10,
    degree: int = SEASONAL_DEGREE,
    seed: int = SEED,
) -> DataFrame:
    """Fit the all-country curve to a random sample, and score it on all readings to show the effect of sampling."""
    check_degree(degree)
    splits = _collect_series_by_split(
        split(read_clean_readings(spark, data_dir), "row_id", percent, seed)
    )
    n = sum(series.n for series in splits.values())
    if n < MIN_READINGS_TO_SAMPLE:
        raise InsufficientRowsError("clean readings", n, MIN_READINGS_TO_SAMPLE)
    sample = splits["train"]
    mse = (
        sum(series.n * series.mse(sample.fit(degree)) for series in splits.values()) / n
    )
    rows = [
        (exponent, coef, n, sample.n, mse)
        for exponent, coef in enumerate(sample.power_coefs(degree))
    ]
    return create_small_df(
        spark, rows, "exponent int, coef double, n bigint, n_sample bigint, mse double"
    )


def backtest_latest_year(
    spark: SparkSession,
    data_dir: str,
    country: str = HOME_COUNTRY,
    degree: int = SEASONAL_DEGREE,
) -> DataFrame:
    """Fit a country's curve to its earlier years and score it on each month of its latest year.

    A random split puts test days next to training days. A temporal split measures performance on an unseen year.
    """
    readings = filter_by_country(
        read_clean_readings(spark, data_dir), country
    ).withColumn("year", F.year("obs_date"))
    is_latest_year = F.col("year") == readings.agg(F.max("year")).first()[0]
    model = PolynomialLeastSquares(
        inputCol=DAY_COLUMN, labelCol="temp_c", degree=degree
    ).fit(readings.filter(~is_latest_year))
    return model.errors(readings.filter(is_latest_year), ("year", "obs_month"))


def compute_transfer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every country's curve on every country, to see which climates can share a model."""
    cells = materialize(
        aggregate_by_day(read_clean_readings(spark, data_dir), ["country"])
    )
    curves = (
        fit_seasonal_curves(cells, ["country"])
        .withColumnRenamed("country", "train_country")
        .drop("n", "mse")
    )
    by_pair = cross_join_models(cells, curves).groupBy(
        "train_country", F.col("country").alias("test_country")
    )
    return by_pair.agg(
        F.sum("n").alias("n"),
        cell_mse(evaluate_curve(DAY_COLUMN, SEASONAL_DEGREE)).alias("mse"),
    )
