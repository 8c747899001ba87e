"""Prepare the price model's training and test sets from raw sales."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.conditions import all_finite
from plumbline.operators.checks import require_columns, require_same_features
from plumbline.operators.neighbours import (
    NEIGHBOURS,
    mean_column_name,
    with_neighbour_means,
)
from plumbline.operators.sampling import (
    SEED,
    TRAIN_PERCENT,
    sample_with_key_expansion,
    split,
)
from plumbline.plans.houses.rules import merge_sales_by_house, repaired
from plumbline.sources.tables import ATTRIBUTES, read_table

LABEL = "price"
# Attributes that are also averaged over a house's nearest neighbours.
NEIGHBOURHOOD_FEATURES = ("grade", "view_score", "waterfront")
# Columns dropped because they are weak predictors of price.
DROPPED_COLUMNS = ("sale_date", "yr_renovated")
ID_COLUMNS = ("row_id", "listing_id", "listed_at", "house_id")


class TrainTestSplit(NamedTuple):
    """Raw sales split into training and test sets."""

    train: DataFrame
    test: DataFrame


def get_feature_columns(houses: DataFrame) -> list[str]:
    """Return all column names except the identifiers, the label and ``DROPPED_COLUMNS``."""
    return [
        name
        for name in houses.columns
        if name not in (*ID_COLUMNS, LABEL, *DROPPED_COLUMNS)
    ]


def get_model_features(sales: DataFrame) -> list[str]:
    """Return the feature names that the raw sales will have after preparation."""
    return get_feature_columns(sales) + [
        mean_column_name(feature) for feature in NEIGHBOURHOOD_FEATURES
    ]


def is_untestable() -> Column:
    """Flag sales ineligible for the test set: null ``house_id``, null or non-finite price, or negative lot size."""
    return F.expr(
        f"(house_id IS NULL OR ({all_finite(LABEL)}) IS NOT TRUE OR sqft_lot15 < 0) IS TRUE"
    )


def split_sales(
    sales: DataFrame, percent: float = TRAIN_PERCENT, seed: int = SEED
) -> TrainTestSplit:
    """Split test-eligible sales by an exact percentage; the rest go to the training set, which is cleaned later."""
    require_columns(sales, ["row_id", "house_id", LABEL, *ATTRIBUTES])
    split_df = split(sales, "row_id", percent, seed, always_train=is_untestable())
    return TrainTestSplit(
        *(
            split_df.filter(F.col("side") == split_name).drop("side")
            for split_name in TrainTestSplit._fields
        )
    )


def prepare_training_set(sales: DataFrame) -> DataFrame:
    """Return one row per house with a valid sale, keeping only identifiers, the label and features."""
    require_columns(sales, ["row_id", "house_id", LABEL, *ATTRIBUTES])
    return merge_sales_by_house(sales, without=DROPPED_COLUMNS).drop("n_sales")


def prepare_for_training(
    sales: DataFrame, counts: Sequence[int] = (NEIGHBOURS,)
) -> DataFrame:
    """Drop invalid sales, merge repeat sales and add neighbourhood means computed over the merged houses."""
    return with_neighbour_means(
        prepare_training_set(sales), NEIGHBOURHOOD_FEATURES, "row_id", counts
    )


def prepare_for_scoring(
    houses: DataFrame, id_col: str = "row_id", counts: Sequence[int] = (NEIGHBOURS,)
) -> DataFrame:
    """Repair invalid values and add neighbourhood means computed over ``houses``. No rows are dropped or merged."""
    require_columns(houses, ATTRIBUTES)
    return with_neighbour_means(
        repaired(houses).drop(*DROPPED_COLUMNS), NEIGHBOURHOOD_FEATURES, id_col, counts
    )


def prepare_test_set(splits: TrainTestSplit) -> DataFrame:
    """Check that the test set has the same features as the training set, then prepare it for scoring."""
    require_same_features(
        get_model_features(splits.train), get_model_features(splits.test)
    )
    return prepare_for_scoring(splits.test)


def assign_sides(
    spark: SparkSession, data_dir: str, percent: float = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Return each sale's deterministic train/test assignment (``side``) and whether it was ``forced`` into training."""
    split_df = split(
        read_table(spark, data_dir, "house_sales"),
        "row_id",
        percent,
        seed,
        always_train=is_untestable(),
    )
    return split_df.select(
        "row_id", "house_id", is_untestable().alias("forced"), "side"
    )


def sample_sales(
    spark: SparkSession, data_dir: str, pct: int = 29, rep: int = 0, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``pct`` percent of the sales, then add all other sales of the sampled houses."""
    sales = read_table(spark, data_dir, "house_sales").select(
        "row_id", "house_id", LABEL
    )
    return sample_with_key_expansion(sales, "row_id", "house_id", pct, rep, seed)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all of ``house_sales`` and prepare it for training."""
    return prepare_for_training(read_table(spark, data_dir, "house_sales"))


def held_out_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25% holdout set, prepared for scoring."""
    return prepare_test_set(split_sales(read_table(spark, data_dir, "house_sales")))
