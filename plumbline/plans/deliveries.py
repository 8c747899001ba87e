"""Validate and profile raw CSV files before ingestion."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.sources.deliveries import (
    validate_files,
    infer_types,
    parse_dates,
    scan_lines,
)
from plumbline.sources.reports import Reports
from plumbline.sources.tables import READING_SCHEMA, SALE_SCHEMA, read_table

DATE_COLUMNS = {"temp_csv": "obs_date", "house_csv": "sale_date"}
# Accepted date formats. For ambiguous values such as 03/04/2021, the first matching format takes precedence.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "yyyyMMdd", "MM/dd/yyyy", "dd/MM/yyyy")


def validate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw file's header against the expected schema, and flag files with no data."""
    houses, temperatures = (
        validate_files(
            read_table(spark, data_dir, table), StructType.fromDDL(schema_ddl).names
        ).select(F.lit(table).alias("origin"), "*")
        for table, schema_ddl in (
            ("house_csv", SALE_SCHEMA),
            ("temp_csv", READING_SCHEMA),
        )
    )
    return houses.unionByName(temperatures)


def infer_raw_types(
    spark: SparkSession, data_dir: str, table: str = "house_csv"
) -> DataFrame:
    """Infer each raw column's type from all its values. Null markers such as NA do not force a column to string."""
    return infer_types(read_table(spark, data_dir, table))


def scan_raw_files(
    spark: SparkSession, data_dir: str, table: str = "house_csv"
) -> DataFrame:
    """Read every file losslessly with inferred types, to explore raw data whose schema is not yet known."""
    return scan_lines(read_table(spark, data_dir, table))


def parse_raw_dates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    columns: Mapping[str, str] = DATE_COLUMNS,
    formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Write each line's parsed date or failure reason to ``dates``, and per-file status counts to ``date_verdicts``."""
    reports = Reports.at(spark, out_dir, "delivered-dates")
    parsed_tables = (
        parse_dates(read_table(spark, data_dir, table), column, formats).select(
            F.lit(table).alias("origin"), "*"
        )
        for table, column in columns.items()
    )
    parsed = reduce(DataFrame.union, parsed_tables)
    dates = reports.write(
        "dates", parsed.withColumn("day_of_year", F.dayofyear("parsed_date"))
    )
    reports.write(
        "date_verdicts",
        dates.groupBy("origin", "file_id", "verdict").agg(
            F.count("*").alias("n_lines")
        ),
    )
    return dates
