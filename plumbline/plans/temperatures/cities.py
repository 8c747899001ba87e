"""Per-city seasonal curves and residual analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.design import powers
from plumbline.functions.polynomials import evaluate_curve
from plumbline.operators.joins import adaptive_join
from plumbline.operators.least_squares import factorize, solve_factors
from plumbline.operators.trimming import TrimmingConfig, fit_trimmed_polynomials
from plumbline.plans.temperatures.curves import (
    aggregate_by_day,
    predict_by_day,
    fit_seasonal_curves,
)
from plumbline.plans.temperatures.rules import (
    DAY_COLUMN,
    DAYS_IN_YEAR,
    MIN_DAYS,
    SEASONAL_DEGREE,
    read_clean_readings,
)
from plumbline.runtime import get_parallelism
from plumbline.sources.reports import Reports

# The same city name may occur in several countries.
CITY_KEYS = ("country", "city")
# Readings must span at least two years to separate trend from seasonality.
MIN_TREND_DAYS = 730
DAYS_IN_DECADE = 3652.5


def with_city_residuals(readings: DataFrame) -> DataFrame:
    """Add each reading's ``residual`` and the ``mse`` of its city's curve, dropping cities without a curve."""
    curves = fit_seasonal_curves(aggregate_by_day(readings, CITY_KEYS), CITY_KEYS)
    residual = F.col("temp_c") - evaluate_curve(DAY_COLUMN, SEASONAL_DEGREE)
    return adaptive_join(readings, curves, CITY_KEYS).select(
        *readings.columns, residual.alias("residual"), "mse"
    )


def write_city_curves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each city's expected temperature for every day of the year to ``expected_temperatures``."""
    curves = fit_seasonal_curves(
        aggregate_by_day(read_clean_readings(spark, data_dir), CITY_KEYS), CITY_KEYS
    )
    return Reports.at(spark, out_dir, "city-curves").write(
        "expected_temperatures", predict_by_day(curves, CITY_KEYS)
    )


def fill_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``completed_series``, with a temperature for each day from a city's first clean reading to its last.

    Days with readings use their mean. Missing days are imputed from the city's curve, stored in ``city_curves``.
    """
    readings = read_clean_readings(spark, data_dir)
    reports = Reports.at(spark, out_dir, "completed-series")
    date_ranges = readings.groupBy(*CITY_KEYS).agg(
        F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date")
    )
    curves = reports.write(
        "city_curves",
        fit_seasonal_curves(aggregate_by_day(readings, CITY_KEYS), CITY_KEYS).join(
            date_ranges, list(CITY_KEYS)
        ),
    )
    # Each curve explodes into thousands of rows, so repartition first to spread the work across tasks.
    repartitioned = curves.repartition(get_parallelism(spark), *CITY_KEYS)
    days = repartitioned.withColumn(
        "obs_date", F.explode(F.sequence("first_date", "last_date"))
    )
    expected = days.withColumn(DAY_COLUMN, F.dayofyear("obs_date")).withColumn(
        "expected", evaluate_curve(DAY_COLUMN, SEASONAL_DEGREE)
    )
    observed = readings.groupBy(*CITY_KEYS, "obs_date").agg(
        F.count("*").alias("seen"), F.avg("temp_c").alias("mean")
    )
    imputed = expected.join(observed, [*CITY_KEYS, "obs_date"], "left").selectExpr(
        *CITY_KEYS,
        "obs_date",
        "coalesce(seen, 0) AS n_readings",
        "coalesce(mean, expected) AS temp_c",
    )
    return reports.write("completed_series", imputed)


def detect_curve_anomalies(
    spark: SparkSession, data_dir: str, thresholds: TrimmingConfig = TrimmingConfig()
) -> DataFrame:
    """Return readings that are within the fixed temperature limit but are outliers relative to their city's curve."""
    residuals = with_city_residuals(read_clean_readings(spark, data_dir))
    outliers = residuals.filter(thresholds.far_off(F.col("residual"), "mse"))
    return outliers.selectExpr(
        "row_id", *CITY_KEYS, "obs_date", "temp_c", "residual", "sqrt(mse) AS rmse"
    )


def compute_yearly_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature residual per country and year, after removing each city's seasonality."""
    by_year = with_city_residuals(read_clean_readings(spark, data_dir)).groupBy(
        "country", "obs_year"
    )
    return by_year.agg(
        F.count("*").alias("n"),
        F.count_distinct("city").alias("n_cities"),
        F.avg("residual").alias("mean_residual"),
        F.var_pop("residual").alias("residual_var"),
    )


def fit_city_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend for each city with enough history, returning degrees per decade and the MSE.

    The trend is fitted jointly with the seasonal curve, so a series that starts in winter and ends in summer does
    not show a spurious warming trend.
    """
    readings = read_clean_readings(spark, data_dir)
    has_coverage = f"datediff(max(obs_date), min(obs_date)) >= {MIN_TREND_DAYS} AND count(DISTINCT {DAY_COLUMN}) >= {MIN_DAYS}"
    eligible_cities = (
        readings.groupBy(*CITY_KEYS)
        .agg(F.expr(f"{has_coverage} AS enough"))
        .filter("enough")
    )
    features_df = adaptive_join(
        readings, eligible_cities, CITY_KEYS, "semi"
    ).selectExpr(
        *CITY_KEYS,
        "temp_c",
        f"unix_date(obs_date) / {DAYS_IN_DECADE}D AS decades",
        f"2 * {DAY_COLUMN} / {DAYS_IN_YEAR} - 1 AS season",
    )
    features = F.array("decades", *powers("season", SEASONAL_DEGREE)[1:])
    models = solve_factors(
        factorize(features_df, features, "temp_c", CITY_KEYS), CITY_KEYS
    )
    return models.selectExpr(*CITY_KEYS, "n", "coefs[1] AS degrees_per_decade", "mse")


def fit_trimmed_city_curves(
    spark: SparkSession, data_dir: str, trimming: TrimmingConfig = TrimmingConfig()
) -> DataFrame:
    """Fit a robust curve for each city by dropping outliers and refitting until none remain."""
    return fit_trimmed_polynomials(
        read_clean_readings(spark, data_dir),
        DAY_COLUMN,
        "temp_c",
        CITY_KEYS,
        SEASONAL_DEGREE,
        MIN_DAYS,
        trimming,
    )
