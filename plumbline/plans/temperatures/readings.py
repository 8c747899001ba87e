"""Loading, storing, profiling and splitting daily readings."""

import warnings
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.conditions import all_of
from plumbline.functions.csv_fields import ISO_DATES
from plumbline.functions.design import powers
from plumbline.operators.cleaning import first_failed_rule
from plumbline.operators.sampling import (
    SEED,
    TRAIN_PERCENT,
    split,
    split_by_hash,
    with_shuffle_rank,
)
from plumbline.plans.temperatures.rules import (
    DAY_COLUMN,
    DAYS_IN_YEAR,
    filter_by_country,
    read_clean_readings,
    build_reading_rules,
)
from plumbline.runtime import run_concurrently
from plumbline.sources.csv_files import read_csv, write_csv
from plumbline.sources.deliveries import Renames, parse_lines, find_rejected_files
from plumbline.sources.reports import Reports
from plumbline.sources.tables import READING_SCHEMA, read_table

BY_COUNTRY_TABLE = "readings_by_country"


def judge_readings(
    lines: DataFrame, renames: Renames = None, date_forms: Sequence[str] = ISO_DATES
) -> DataFrame:
    """Parse and validate lines from accepted files, adding the day of the year and ``problem`` (null if valid)."""
    parsed = parse_lines(lines, READING_SCHEMA, renames, date_forms)
    rules = {"gaps": "NOT has_gaps", "unreadable_date": "obs_date IS NOT NULL"}
    failed_rule = first_failed_rule(
        rules | build_reading_rules(parsed.drop("problem", "has_gaps", *lines.columns))
    )
    return parsed.withColumns(
        {
            "problem": F.coalesce("problem", failed_rule),
            DAY_COLUMN: F.dayofyear("obs_date"),
        }
    ).drop("has_gaps")


def load_readings(
    lines: DataFrame,
    reports: Reports,
    renames: Renames = None,
    date_forms: Sequence[str] = ISO_DATES,
) -> DataFrame:
    """Parse and clean raw CSV lines, writing the ``readings`` table and the ``rejected_files`` report.

    Warns with the number of lines dropped because their date cannot be parsed with any format in ``date_forms``.
    """
    observation = Observation()
    validated = judge_readings(lines, renames, date_forms)
    observed = validated.observe(
        observation, F.expr("count_if(problem = 'unreadable_date') AS n")
    )
    clean = observed.filter("problem IS NULL").drop(
        "problem", *(name for name in lines.columns if name != "row_id")
    )
    readings, _ = run_concurrently(
        reports.spark,
        lambda: reports.write("readings", clean),
        lambda: reports.write(
            "rejected_files", find_rejected_files(lines, READING_SCHEMA, renames)
        ),
    )
    if n_dropped := observation.get.get("n"):
        warnings.warn(
            f"Dropped {n_dropped} lines without a real date as {' or '.join(date_forms)}",
            stacklevel=2,
        )
    return readings


def load_raw_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the raw CSV files and store the readings that pass validation."""
    return load_readings(
        read_table(spark, data_dir, "temp_csv"),
        Reports.at(spark, out_dir, "loaded-readings"),
    )


def _country_partition_key(country: Column) -> Column:
    """Build a path-safe partition key. Empty, long or non-ASCII country names do not round-trip as directory names."""
    return F.concat_ws(
        "-", F.regexp_extract(country, "[A-Za-z]{1,24}", 0), F.hex(F.crc32(country))
    )


def store_clean_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean readings partitioned by country, so that `read_country` can use partition pruning."""
    keyed_readings = read_clean_readings(spark, data_dir).withColumn(
        "country_key", _country_partition_key(F.col("country"))
    )
    return (
        Reports.at(spark, out_dir, "clean-readings")
        .write(BY_COUNTRY_TABLE, keyed_readings, "country_key")
        .drop("country_key")
    )


def read_country(spark: SparkSession, out_dir: str, country: str) -> DataFrame:
    """Read one country's readings from the table written by `store_clean_readings`."""
    stored = (
        Reports(spark, out_dir)
        .read(BY_COUNTRY_TABLE)
        .filter(F.col("country_key") == _country_partition_key(F.lit(country)))
    )
    return filter_by_country(stored, country).drop("country_key")


def export_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the raw readings as CSV to the ``readings_csv`` directory, then read them back and return them."""
    readings = read_table(spark, data_dir, "city_temps")
    csv_dir = Reports.at(spark, out_dir, "exported-readings").publish(
        "readings_csv", partial(write_csv, readings)
    )
    return read_csv(spark, csv_dir, readings.schema)


def country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile data coverage for each distinct country value, to help find misspelt names and inactive stations."""
    readings = read_table(spark, data_dir, "city_temps").filter("country IS NOT NULL")
    is_clean = all_of(build_reading_rules(readings).values())
    city_dates = readings.selectExpr(
        "country", "city", f"if({is_clean}, obs_date, NULL) AS date"
    )
    # Aggregate days of the year into a bitmap, so the distinct city and day counts both come from one row per city.
    word_indices = range(DAYS_IN_YEAR // 64 + 1)
    city_stats = (
        city_dates.withColumn("day", F.dayofyear("date"))
        .groupBy("country", "city")
        .agg(
            *map(
                F.expr,
                [
                    "count(*) AS n_rows",
                    "count(date) AS n_clean",
                    "min(date) AS first",
                    "max(date) AS last",
                ],
            ),
            *(
                F.expr(
                    f"bit_or(if(day div 64 = {word}, shiftleft(1L, day % 64), 0)) AS days{word}"
                )
                for word in word_indices
            ),
        )
    )
    return city_stats.groupBy("country").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(n_clean) AS n_clean"),
        F.expr("count_if(n_clean > 0) AS n_cities"),
        F.expr(
            f"bigint({' + '.join(f'bit_count(bit_or(days{word}))' for word in word_indices)}) AS n_days"
        ),
        F.expr("min(first) AS first_date"),
        F.expr("max(last) AS last_date"),
    )


def shuffle_readings(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each raw reading a reproducible random rank, ``shuffle_no``."""
    ids = read_table(spark, data_dir, "city_temps").select("row_id")
    return with_shuffle_rank(ids, "row_id", "shuffle_no", seed)


def split_readings(
    spark: SparkSession, data_dir: str, percent: float = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Split the clean readings into reproducible training and test sets of exact size."""
    return split(read_clean_readings(spark, data_dir), "row_id", percent, seed).select(
        "row_id", "side", DAY_COLUMN, "temp_c"
    )


def split_readings_by_hash(
    spark: SparkSession, data_dir: str, percent: float = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Split the clean readings by hash. Split sizes are approximate, but assignments are stable as the table grows."""
    split_df = split_by_hash(
        read_clean_readings(spark, data_dir), "row_id", percent, seed
    )
    return split_df.select("row_id", "country", "obs_month", "side")


def day_powers(spark: SparkSession, data_dir: str, degree: int = 10) -> DataFrame:
    """Build the seasonal design matrix: each clean reading's day of the year raised to the powers 0 to ``degree``."""
    columns = [
        power.alias(f"x{exponent}")
        for exponent, power in enumerate(powers(DAY_COLUMN, degree))
    ]
    return read_clean_readings(spark, data_dir).select("row_id", "temp_c", *columns)
