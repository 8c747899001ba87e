"""Load, audit and filter sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators.checks import require_same_features
from plumbline.operators.cleaning import first_failed_rule, rule_funnel
from plumbline.operators.keys import find_duplicates, semi_join_keys, anti_join_keys
from plumbline.operators.ordering import sort_with_row_number
from plumbline.plans.houses.rules import (
    merge_sales_by_house,
    repaired,
    build_validation_rules,
)
from plumbline.runtime import run_concurrently
from plumbline.sources.deliveries import (
    Renames,
    parse_lines,
    find_rejected_files,
    find_malformed_lines,
)
from plumbline.sources.reports import Reports
from plumbline.sources.tables import SALE_SCHEMA, read_table


def load_sales(
    lines: DataFrame,
    reports: Reports,
    schema: str = SALE_SCHEMA,
    renames: Renames = None,
) -> DataFrame:
    """Parse raw CSV lines into the ``sales`` table, and write ``rejected_files`` and ``quarantined_lines``."""
    parsed_df = parse_lines(lines, schema, renames).drop("has_gaps")
    provenance_cols = [name for name in lines.columns if name != "row_id"]
    sales, *_ = run_concurrently(
        reports.spark,
        lambda: reports.write(
            "sales",
            parsed_df.filter("problem IS NULL").drop(*provenance_cols, "problem"),
        ),
        lambda: reports.write(
            "quarantined_lines", find_malformed_lines(lines, schema, renames)
        ),
        lambda: reports.write(
            "rejected_files", find_rejected_files(lines, schema, renames)
        ),
    )
    return sales


def load_raw_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the raw CSV files into one typed table, quarantining files and lines that cannot be parsed."""
    return load_sales(
        read_table(spark, data_dir, "house_csv"),
        Reports.at(spark, out_dir, "loaded-sales"),
    )


def audit_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the sales that each validation rule drops, and write them to ``quarantine`` with the first failed rule."""
    sales = read_table(spark, data_dir, "house_sales")
    rules = build_validation_rules(sales)
    invalid_df = sales.withColumn("rule_name", first_failed_rule(rules)).filter(
        "rule_name IS NOT NULL"
    )
    Reports.at(spark, out_dir, "rule-audit").write("quarantine", invalid_df)
    return rule_funnel(sales, rules)


def repair_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid values for scoring, without dropping any sales."""
    return repaired(read_table(spark, data_dir, "house_sales"))


def repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales with a duplicate ``house_id``, along with the sale count per house."""
    sales = read_table(spark, data_dir, "house_sales").select(
        "row_id", "house_id", "sale_date", "price"
    )
    return find_duplicates(sales, "house_id", "n_sales")


def collapse_repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales to one row per house, so that frequently sold houses are not overweighted in a model."""
    return merge_sales_by_house(read_table(spark, data_dir, "house_sales"))


def sales_of_listed_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full sale history of every listed house."""
    sales, listings = (
        read_table(spark, data_dir, name) for name in ("house_sales", "house_listings")
    )
    return semi_join_keys(sales, listings, "house_id")


def sales_of_unlisted_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales of unlisted houses, so that a listed house's own sales cannot leak into its valuation."""
    sales, listings = (
        read_table(spark, data_dir, name) for name in ("house_sales", "house_listings")
    )
    return anti_join_keys(sales, listings, "house_id")


def export_register(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the union of sales and listings to ``register``, sorted and numbered by house, sales before listings."""
    sales, listings = (
        read_table(spark, data_dir, name) for name in ("house_sales", "house_listings")
    )
    attribute_cols = sales.drop("row_id", "house_id", "sale_date", "price").columns
    require_same_features(
        attribute_cols, listings.drop("listing_id", "listed_at", "house_id").columns
    )
    sale_records = sales.selectExpr(
        "'sale' AS origin", "row_id AS record_id", "house_id", "price", *attribute_cols
    )
    listing_records = listings.selectExpr(
        "'listing' AS origin", "listing_id AS record_id", "house_id", *attribute_cols
    )
    sort_keys = [
        F.asc_nulls_last("house_id"),
        F.col("origin") == "listing",
        "record_id",
    ]
    register = sort_with_row_number(
        sale_records.unionByName(listing_records, allowMissingColumns=True),
        sort_keys,
        "sort_no",
    )
    return Reports.at(spark, out_dir, "register").write(
        "register", register.select("sort_no", *sale_records.columns)
    )
