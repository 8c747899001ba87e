"""Monthly temperature statistics for a single country and across countries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.measures import error_band, quantiles
from plumbline.operators.statistics import pivot_to_matrix, compute_group_statistics
from plumbline.plans.temperatures.rules import (
    DAY_COLUMN,
    HOME_COUNTRY,
    filter_by_country,
    read_clean_readings,
)
from plumbline.runtime import materialize, run_concurrently
from plumbline.sources.reports import Reports

COUNTRY_MONTH_KEYS = ("country", "obs_month")
MONTH_COLUMNS = {month: f"m{month:02d}" for month in range(1, 13)}
BAND_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
QUANTILE_ACCURACY = 1_000


def compute_monthly_statistics(readings: DataFrame) -> DataFrame:
    """Compute ``n``, ``temp_mean`` and ``temp_std`` per country and month, across years. Supports streaming input."""
    statistics = compute_group_statistics(readings, COUNTRY_MONTH_KEYS, "temp_c")
    return statistics.withColumnsRenamed({"mean": "temp_mean", "std": "temp_std"})


def write_profile(
    readings: DataFrame, country: str, reports: Reports
) -> tuple[DataFrame, DataFrame]:
    """Write and return ``<country>_daily_temperatures`` and ``<country>_monthly_std``."""
    country_readings = filter_by_country(readings, country)
    daily_temps = country_readings.selectExpr(
        "row_id", "string(obs_year) AS year_label", "obs_month", DAY_COLUMN, "temp_c"
    )
    monthly_std = compute_group_statistics(
        country_readings, ["obs_month"], "temp_c"
    ).selectExpr("obs_month", "std AS month_std")
    return tuple(
        run_concurrently(
            reports.spark,
            partial(reports.write, f"{country}_daily_temperatures", daily_temps),
            partial(reports.write, f"{country}_monthly_std", monthly_std),
        )
    )


def write_monthly_statistics(readings: DataFrame, reports: Reports) -> DataFrame:
    """Write and return ``monthly_statistics``, with an error band of one standard deviation around each mean."""
    band = error_band("temp_mean", "temp_std", 1)
    return reports.write(
        "monthly_statistics", compute_monthly_statistics(readings).withColumns(band)
    )


def write_heatmaps(statistics: DataFrame, reports: Reports) -> DataFrame:
    """Write the country-by-month matrices ``heatmap_mean`` and ``heatmap_std``.

    Returns their union, with a ``stat`` column identifying each matrix.
    """

    def write_heatmap(stat: str) -> DataFrame:
        matrix = pivot_to_matrix(
            statistics, *COUNTRY_MONTH_KEYS, f"temp_{stat}", MONTH_COLUMNS
        )
        return reports.write(f"heatmap_{stat}", matrix).selectExpr(
            f"'{stat}' AS stat", "*"
        )

    mean_matrix, std_matrix = run_concurrently(
        reports.spark, partial(write_heatmap, "mean"), partial(write_heatmap, "std")
    )
    return mean_matrix.union(std_matrix)


def country_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Report one country's daily temperatures with the day of the year, year label and monthly standard deviation."""
    reports = Reports.at(spark, out_dir, "country-profile")
    daily_temps, monthly_std = write_profile(
        read_clean_readings(spark, data_dir), country, reports
    )
    return daily_temps.join(F.broadcast(monthly_std), "obs_month").select(
        *daily_temps.columns, "month_std"
    )


def seasonal_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare countries by monthly temperature mean and standard deviation."""
    return write_monthly_statistics(
        read_clean_readings(spark, data_dir), Reports.at(spark, out_dir, "seasons")
    )


def month_heatmaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the heatmap matrices of temperature mean and standard deviation, scanning the readings once."""
    statistics = materialize(
        compute_monthly_statistics(read_clean_readings(spark, data_dir))
    )
    return write_heatmaps(statistics, Reports.at(spark, out_dir, "heatmaps"))


def estimate_quantile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's monthly median and 5th and 95th percentiles, which are robust to outliers."""
    by_month = read_clean_readings(spark, data_dir).groupBy(*COUNTRY_MONTH_KEYS)
    return by_month.agg(
        F.count("*").alias("n"), *quantiles("temp_c", BAND_QUANTILES, QUANTILE_ACCURACY)
    )
