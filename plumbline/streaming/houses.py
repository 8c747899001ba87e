"""Streaming jobs for sales and listings. Rerunning with the same ``out_dir`` resumes from the checkpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.design import complex_literal
from plumbline.operators.keys import get_latest_rows
from plumbline.operators.least_squares import (
    rows_to_factors,
    merge_factors,
    solve_factors,
)
from plumbline.operators.summaries import SUMMARY_COLUMNS
from plumbline.plans.houses.rules import merge_sales_by_house, repaired, valid_sales
from plumbline.plans.houses.stored_models import (
    explode_model_terms,
    write_rejected_models,
    score,
)
from plumbline.sources.reports import Reports
from plumbline.sources.tables import ATTRIBUTES, read_table
from plumbline.sources.versioned import VersionedTable
from plumbline.streaming.runner import (
    Pace,
    upsert_stream,
    read_stream,
    run_stream,
    get_upsert_table,
)


def track_listing_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Score each house's latest listing with every valid stored model and upsert the prices into ``estimates``."""
    reports = Reports.at(spark, out_dir, "listing-estimates")
    models_df = read_table(spark, data_dir, "price_models")
    write_rejected_models(models_df, reports)
    listings_df = read_stream(spark, data_dir, "house_listings", pace).filter(
        "house_id IS NOT NULL"
    )
    keys = ("house_id", "model_id")
    return upsert_stream(
        get_latest_rows(listings_df, ["house_id"], ["listed_at", "listing_id"]),
        get_upsert_table(reports, "estimates", keys),
        pace,
        lambda latest_df: score(repaired(latest_df), models_df).select(
            *keys, "listing_id", "predicted"
        ),
    )


def track_houses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain one row per house in the ``houses`` table, averaging the price over repeat sales."""
    table = get_upsert_table(
        Reports.at(spark, out_dir, "running-houses"), "houses", ["house_id"]
    )
    return upsert_stream(
        merge_sales_by_house(read_stream(spark, data_dir, "house_sales", pace)),
        table,
        pace,
    )


def track_price_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally regress price on house attributes over all valid sales, writing to ``running_price_model``.

    Each version stores its matrix factor with the coefficients, so a micro-batch only has to merge in its own sales.
    """
    table = VersionedTable(
        spark,
        Reports.at(spark, out_dir, "running-price-model").path("running_price_model"),
    )
    metadata_cols = {
        "model_id": F.expr("1L"),
        "include_intercept": F.lit(True),
        "feature_names": complex_literal(list(ATTRIBUTES), "array<string>"),
    }

    def refit_model(sales_df: DataFrame, batch_id: int) -> None:
        factors_df = rows_to_factors(sales_df, ATTRIBUTES, "price")
        if table.versions():
            factors_df = factors_df.unionByName(table.read().select(*SUMMARY_COLUMNS))
        table.replace(
            solve_factors(merge_factors(factors_df), ["stride", "block"]).withColumns(
                metadata_cols
            ),
            batch_id,
        )

    run_stream(
        valid_sales(read_stream(spark, data_dir, "house_sales", pace)),
        refit_model,
        table,
        pace,
        "append",
    )
    return explode_model_terms(table.read(), "n", "mse")
