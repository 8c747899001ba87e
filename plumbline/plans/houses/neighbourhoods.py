"""Nearest-neighbour search and neighbourhood features for house sales."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators.checks import require_columns
from plumbline.operators.neighbours import (
    COORDINATES,
    NEIGHBOURS,
    nearest_neighbours,
    with_neighbour_means,
)
from plumbline.plans.houses.preparation import NEIGHBOURHOOD_FEATURES
from plumbline.sources.tables import read_table


def nearest_sales(spark: SparkSession, data_dir: str, k: int = NEIGHBOURS) -> DataFrame:
    """Return the exact k nearest neighbours of each sale with coordinates (itself first), with distances in degrees."""
    return nearest_neighbours(read_table(spark, data_dir, "house_sales"), "row_id", k)


def find_approx_nearest_sales(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Approximate `nearest_sales` with a single shuffle. A few sales may get slightly more distant neighbours."""
    return nearest_neighbours(
        read_table(spark, data_dir, "house_sales"), "row_id", k, exact=False
    )


def neighbourhood_means(
    spark: SparkSession,
    data_dir: str,
    features: tuple[str, ...] = NEIGHBOURHOOD_FEATURES,
) -> DataFrame:
    """Compute the mean of each feature over every sale's 15 nearest sales."""
    required_cols = ["row_id", "house_id", *dict.fromkeys([*COORDINATES, *features])]
    sales = require_columns(
        read_table(spark, data_dir, "house_sales"), required_cols
    ).select(*required_cols)
    return with_neighbour_means(sales, features, "row_id").drop(*COORDINATES, *features)
