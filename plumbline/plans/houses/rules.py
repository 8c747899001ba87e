"""Validation rules for sales, and repairs for invalid rows that must still be scored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.conditions import is_complete, all_positive
from plumbline.operators.checks import require_columns
from plumbline.operators.cleaning import (
    Rules,
    filter_valid_rows,
    negative_value_conditions,
    non_finite_to_null,
    zero_where,
)
from plumbline.operators.keys import merge_duplicates
from plumbline.sources.tables import read_table

# Measurements that must be positive for any real house.
MEASURE_COLUMNS = ("bedrooms", "bathrooms", "floors", "sqft_living", "sqft_lot15")
# Minimum plausible areas: kitchen and living room combined, per bathroom, and per bedroom.
COMMON_AREA = 30
BATHROOM_AREA = 5
BEDROOM_AREA = 5

RULE_CONF_KEY = "spark.plumbline.saleRule"


def build_validation_rules(sales: DataFrame) -> Rules:
    """Build the rules that a sale must pass to be used for training. A null ``house_id`` is allowed.

    The renovation rule keeps houses that were never renovated (year 0) and drops those renovated after they were
    built. The Spark config ``spark.plumbline.saleRule.<name>`` overrides a rule's condition for all jobs.
    """
    require_columns(sales, ["price", *MEASURE_COLUMNS, "yr_built", "yr_renovated"])
    bedroom_area_expr = f"sqft_living - {BATHROOM_AREA} * bathrooms - {COMMON_AREA}"
    rules = {
        "complete": is_complete(sales, ignore=["house_id"]),
        "lot": all_positive("sqft_lot15"),
        "renovation": "yr_renovated <= yr_built",
        "rooms": all_positive("bedrooms", "bathrooms"),
        "floors": all_positive("floors"),
        "living": all_positive("sqft_living"),
        "room_area": f"try_divide({bedroom_area_expr}, bedrooms) >= {BEDROOM_AREA}",
    }
    return {
        name: sales.sparkSession.conf.get(f"{RULE_CONF_KEY}.{name}", rule)
        for name, rule in rules.items()
    }


def valid_sales(sales: DataFrame) -> DataFrame:
    """Return the sales that pass all validation rules."""
    return filter_valid_rows(sales, build_validation_rules(sales))


def read_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``house_sales`` rows that pass all validation rules, without modifying or deduplicating them."""
    return valid_sales(read_table(spark, data_dir, "house_sales"))


def merge_sales_by_house(sales: DataFrame, without: Sequence[str] = ()) -> DataFrame:
    """Deduplicate valid sales to the first per non-null ``house_id``, with the mean ``price`` and count ``n_sales``."""
    return merge_duplicates(
        valid_sales(sales).drop(*without), "house_id", "row_id", "price", "n_sales"
    )


def repaired(houses: DataFrame) -> DataFrame:
    """Set non-finite values to null, and negative measurements and renovation years after ``yr_built`` to 0."""
    require_columns(houses, [*MEASURE_COLUMNS, "yr_built", "yr_renovated"])
    return zero_where(
        non_finite_to_null(houses),
        {
            **negative_value_conditions(MEASURE_COLUMNS),
            "yr_renovated": "yr_renovated > yr_built",
        },
    )
