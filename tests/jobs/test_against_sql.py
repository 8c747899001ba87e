"""Compare job outputs with their reference SQL queries."""

import pytest

from plumbline.plans.houses import (
    listings,
    neighbourhoods,
    preparation,
    rules,
    sales,
    screening,
    trials,
)
from plumbline.plans.houses import sql as house_sql
from plumbline.plans.houses.stored_models import evaluate_price_models
from plumbline.plans.temperatures import history, readings, seasons
from plumbline.plans.temperatures import sql as temperature_sql
from plumbline.plans.temperatures.stored_models import (
    evaluate_seasonal_models,
    predict_readings,
)
from plumbline.streaming import houses as house_streams
from plumbline.streaming import sql as stream_sql
from plumbline.streaming import temperatures as temperature_streams
from tests.support.compare import assert_rows_equal

CASES = [
    (rules.read_valid_sales, house_sql.VALID_SALES, "row_id"),
    (sales.repair_sales, house_sql.REPAIRED_SALES, "row_id"),
    (sales.audit_rules, house_sql.RULE_FUNNEL, "rule_no"),
    (sales.repeat_sales, house_sql.REPEAT_SALES, "row_id"),
    (sales.collapse_repeat_sales, house_sql.MERGED_HOUSES, "house_id"),
    (sales.sales_of_listed_houses, house_sql.SALES_OF_LISTED_HOUSES, "row_id"),
    (sales.sales_of_unlisted_houses, house_sql.SALES_OF_UNLISTED_HOUSES, "row_id"),
    (sales.export_register, house_sql.REGISTER, "sort_no"),
    (neighbourhoods.nearest_sales, house_sql.NEAREST_SALES, "row_id neighbour_rank"),
    (neighbourhoods.neighbourhood_means, house_sql.NEIGHBOURHOOD_MEANS, "row_id"),
    (preparation.assign_sides, house_sql.SALE_SPLITS, "row_id"),
    (preparation.sample_sales, house_sql.SAMPLED_SALES, "row_id"),
    (preparation.training_table, house_sql.TRAINING_TABLE, "house_id"),
    (preparation.held_out_table, house_sql.HOLDOUT_TABLE, "row_id"),
    (trials.profile_samples, house_sql.SAMPLE_PROFILES, "pct rep"),
    (screening.screen_features, house_sql.FEATURE_SCREENING, "feature"),
    (screening.feature_points, house_sql.FEATURE_POINTS, "feature house_id"),
    (screening.attribute_correlations, house_sql.ATTRIBUTE_CORRELATIONS, "feature"),
    (
        screening.attribute_correlation_matrix,
        house_sql.CORRELATION_MATRIX,
        "column_a column_b",
    ),
    (
        screening.price_scatter_density,
        house_sql.SCATTER_DENSITY,
        "feature feature_bin price_bin",
    ),
    (listings.score_listings, house_sql.LISTING_SCORES, "listing_id model_id"),
    (evaluate_price_models, house_sql.PRICE_MODEL_ERRORS, "model_id"),
    (readings.store_clean_readings, temperature_sql.CLEAN_READINGS, "row_id"),
    (readings.export_readings, temperature_sql.EXPORTED_READINGS, "row_id"),
    (readings.country_coverage, temperature_sql.COUNTRY_COVERAGE, "country"),
    (readings.shuffle_readings, temperature_sql.SHUFFLE_RANKS, "row_id"),
    (readings.split_readings, temperature_sql.READING_SPLITS, "row_id"),
    (readings.day_powers, temperature_sql.DAY_POWERS, "row_id"),
    (seasons.country_profile, temperature_sql.HOME_PROFILE, "row_id"),
    (
        seasons.seasonal_comparison,
        temperature_sql.MONTHLY_STATISTICS,
        "country obs_month",
    ),
    (seasons.month_heatmaps, temperature_sql.MONTH_HEATMAPS, "stat country"),
    (predict_readings, temperature_sql.PREDICTED_READINGS, "row_id model_id"),
    (
        evaluate_seasonal_models,
        temperature_sql.SEASONAL_MODEL_ERRORS,
        "model_id country",
    ),
    (history.merge_feed, temperature_sql.MERGED_HISTORY, "country city obs_date"),
    (
        history.refresh_monthly_statistics,
        temperature_sql.REFRESHED_STATISTICS,
        "country obs_month",
    ),
    (temperature_streams.validate_feed, stream_sql.MESSAGE_STATUSES, "message_id"),
    (
        temperature_streams.track_monthly_statistics,
        stream_sql.FEED_STATISTICS,
        "country obs_month",
    ),
    (
        temperature_streams.track_model_errors,
        stream_sql.WEEKLY_ERRORS,
        "model_id week_start",
    ),
    (
        house_streams.track_listing_estimates,
        stream_sql.LATEST_ESTIMATES,
        "house_id model_id",
    ),
    (house_streams.track_houses, house_sql.MERGED_HOUSES, "house_id"),
]


@pytest.mark.parametrize(
    ("job", "statement", "key"), CASES, ids=[job.__name__ for job, _, _ in CASES]
)
def test_job_matches_reference_sql(spark, data_dir, duck, job, statement, key):
    expected = duck(statement)
    assert expected
    assert_rows_equal(job(spark, data_dir), expected, key)
