"""End-to-end temperature study: load raw CSV files and write the reports for its four analyses."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.csv_fields import ISO_DATES
from plumbline.operators.checks import require_rows
from plumbline.plans.temperatures.curves import (
    write_country_losses,
    write_degree_losses,
)
from plumbline.plans.temperatures.readings import load_readings
from plumbline.plans.temperatures.rules import (
    HOME_COUNTRY,
    SEASONAL_DEGREE,
    filter_by_country,
)
from plumbline.plans.temperatures.seasons import (
    write_heatmaps,
    write_monthly_statistics,
    write_profile,
)
from plumbline.runtime import run_concurrently
from plumbline.sources.deliveries import Renames
from plumbline.sources.reports import Reports
from plumbline.sources.tables import read_table

ANALYSES = ("profile", "seasons", "degrees", "countries")


def _to_report_metrics(
    df: DataFrame,
    report: str,
    country: Column | str,
    item: Column | str,
    value_col: str,
) -> DataFrame:
    return df.select(F.lit(report), country, item, value_col).toDF(
        "report", "country", "item", "amount"
    )


@dataclass(frozen=True)
class TemperatureStudyConfig:
    """Configuration for the temperature study.

    The analyses are ``profile`` (daily readings and monthly standard deviation for the home country), ``seasons``
    (monthly statistics and heatmaps for all countries), ``degrees`` (home country loss by polynomial degree) and
    ``countries`` (one model's loss on the other countries). ``home_only`` fits that model on the home country instead
    of on all countries. Dates are parsed with the first matching format in ``date_forms``.
    """

    analyses: Sequence[str] = ANALYSES
    home: str = HOME_COUNTRY
    degree: int = SEASONAL_DEGREE
    home_only: bool = False
    renames: Renames = None
    date_forms: Sequence[str] = ISO_DATES

    def __post_init__(self):
        if not self.analyses or set(self.analyses) - set(ANALYSES):
            raise ValueError(f"Choose one or more analyses from {', '.join(ANALYSES)}")

    def run(self, lines: DataFrame, reports: Reports) -> DataFrame:
        """Write the selected reports and return their metrics as ``report``, ``country``, ``item`` and ``amount``."""
        readings = load_readings(lines, reports, self.renames, self.date_forms)
        require_rows(readings, f"clean readings (see {reports.path('rejected_files')})")
        steps = dict(
            zip(
                ANALYSES, (self._profile, self._seasons, self._degrees, self._countries)
            )
        )
        selected_steps = [
            partial(step, readings, reports)
            for name, step in steps.items()
            if name in self.analyses
        ]
        return reduce(DataFrame.union, run_concurrently(reports.spark, *selected_steps))

    def _profile(self, readings: DataFrame, reports: Reports) -> DataFrame:
        _, monthly_std = write_profile(readings, self.home, reports)
        return _to_report_metrics(
            monthly_std, "home_std", F.lit(self.home), "obs_month", "month_std"
        )

    def _seasons(self, readings: DataFrame, reports: Reports) -> DataFrame:
        statistics = write_monthly_statistics(readings, reports)
        write_heatmaps(statistics, reports)
        means = _to_report_metrics(
            statistics, "month_mean", "country", "obs_month", "temp_mean"
        )
        return means.union(
            _to_report_metrics(
                statistics, "month_std", "country", "obs_month", "temp_std"
            )
        )

    def _degrees(self, readings: DataFrame, reports: Reports) -> DataFrame:
        losses = write_degree_losses(filter_by_country(readings, self.home), reports)
        return _to_report_metrics(losses, "degree_loss", F.lit(self.home), "k", "loss")

    def _countries(self, readings: DataFrame, reports: Reports) -> DataFrame:
        losses = write_country_losses(
            readings, reports, self.home, self.degree, self.home_only
        )
        return _to_report_metrics(
            losses, "country_loss", "country", F.lit(self.degree), "loss"
        )


def run_temperature_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: TemperatureStudyConfig = TemperatureStudyConfig(),
) -> DataFrame:
    """Run the study on the raw CSV lines in the ``temp_csv`` table."""
    return config.run(
        read_table(spark, data_dir, "temp_csv"),
        Reports.at(spark, out_dir, "temperature-study"),
    )
