"""Predict prices for house listings."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators.checks import require_same_features
from plumbline.operators.neighbours import NEIGHBOURS, summarize_nearest
from plumbline.plans.houses.models import write_price_model, train_price_model
from plumbline.plans.houses.preparation import (
    LABEL,
    get_model_features,
    prepare_for_scoring,
)
from plumbline.plans.houses.rules import read_valid_sales, repaired
from plumbline.plans.houses.stored_models import write_rejected_models, score
from plumbline.runtime import run_concurrently
from plumbline.sources.reports import Reports
from plumbline.sources.tables import read_table


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the house listings, deduplicated by ``listing_id``."""
    return (
        read_table(spark, data_dir, "house_listings")
        .drop("listed_at")
        .dropDuplicates(["listing_id"])
    )


def score_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every listing with each valid stored model, and write the rejected models to ``refused_models``."""
    models = read_table(spark, data_dir, "price_models")
    write_rejected_models(models, Reports.at(spark, out_dir, "listing-scores"))
    return score(repaired(read_listings(spark, data_dir)), models).select(
        "listing_id", "model_id", "predicted"
    )


def predict_listing_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on all sales, then write the model to ``price_model`` and its listing predictions to ``valuations``."""
    sales = read_table(spark, data_dir, "house_sales")
    listings = read_listings(spark, data_dir)
    require_same_features(get_model_features(sales), get_model_features(listings))
    model, prepared_listings = run_concurrently(
        spark,
        lambda: train_price_model(sales),
        lambda: prepare_for_scoring(listings, "listing_id"),
    )
    reports = Reports.at(spark, out_dir, "valuations")
    valuations = model.transform(prepared_listings).select(
        "listing_id", "house_id", "predicted"
    )
    saved_valuations, _ = run_concurrently(
        spark,
        lambda: reports.write("valuations", valuations),
        lambda: write_price_model(model, reports),
    )
    return saved_valuations


def estimate_from_comparable_sales(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Estimate each listing's price as the mean price of its k nearest valid sales, without fitting a model."""
    listings = read_listings(spark, data_dir)
    sales = read_valid_sales(spark, data_dir)
    return summarize_nearest(
        listings, "listing_id", sales, "row_id", LABEL, k
    ).withColumnsRenamed(
        {
            "n_nearest": "n_comparables",
            "nearest_id": "nearest_row_id",
            "mean_value": "mean_price",
        }
    )
