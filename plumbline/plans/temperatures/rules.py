"""Validation rules for readings, and settings shared by all temperature analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.conditions import (
    is_complete,
    magnitude_below,
    null_or_in_range,
)
from plumbline.operators.checks import require_columns
from plumbline.operators.cleaning import Rules, filter_valid_rows
from plumbline.sources.tables import read_table

HOME_COUNTRY = "Israel"
# Exclusive upper bound on the absolute value of a plausible daily temperature, in degrees Celsius.
TEMPERATURE_LIMIT = 50
# Day and month are checked separately, so 31 February passes.
CALENDAR_RANGES = {"obs_day": (1, 31), "obs_month": (1, 12)}

DAY_COLUMN = "day_of_year"
DAYS_IN_YEAR = 366
SEASONAL_DEGREE = 5
CANDIDATE_DEGREES = range(1, 11)
# Minimum number of distinct days of the year required to fit a curve for a city or country.
MIN_DAYS = 30


def build_reading_rules(readings: DataFrame) -> Rules:
    """Build the validation rules for readings, keyed by failure reason."""
    require_columns(readings, ["obs_date", *CALENDAR_RANGES, "temp_c"])
    return {
        "bad_temp": magnitude_below("temp_c", TEMPERATURE_LIMIT),
        "bad_date": null_or_in_range(CALENDAR_RANGES),
        "incomplete": is_complete(readings),
    }


def clean_readings(readings: DataFrame) -> DataFrame:
    """Drop readings that fail validation and add the day of the year. Supports streaming DataFrames."""
    return filter_valid_rows(readings, build_reading_rules(readings)).withColumn(
        DAY_COLUMN, F.dayofyear("obs_date")
    )


def read_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the ``city_temps`` table."""
    return clean_readings(read_table(spark, data_dir, "city_temps"))


def filter_by_country(readings: DataFrame, country: str) -> DataFrame:
    """Return the rows whose country name exactly matches ``country``."""
    return readings.filter(F.col("country") == country)
