"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

ATTRIBUTE_TYPES = {
    "bedrooms": "bigint",
    "bathrooms": "double",
    "sqft_living": "bigint",
    "sqft_above": "bigint",
    "sqft_basement": "bigint",
    "floors": "double",
    "waterfront": "bigint",
    "view_score": "bigint",
    "grade": "bigint",
    "yr_built": "bigint",
    "yr_renovated": "bigint",
    "lat": "double",
    "lon": "double",
    "sqft_lot15": "bigint",
}
ATTRIBUTES = tuple(ATTRIBUTE_TYPES)
_ATTRIBUTE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ATTRIBUTE_TYPES.items()
)

# Schemas for the raw CSV deliveries.
SALE_SCHEMA = f"house_id bigint, sale_date string, price double, {_ATTRIBUTE_SCHEMA}"
READING_SCHEMA = "country string, city string, obs_date date, obs_year int, obs_month int, obs_day int, temp_c double"
LINE_SCHEMA = "row_id bigint, file_id bigint, line_no int, line_text string"

SCHEMAS = {
    "house_sales": f"row_id bigint, {SALE_SCHEMA}",
    "house_listings": f"listing_id bigint, listed_at timestamp, house_id bigint, {_ATTRIBUTE_SCHEMA}",
    "house_csv": LINE_SCHEMA,
    "price_models": "model_id bigint, include_intercept boolean, feature_names array<string>, coefs array<double>",
    "city_temps": f"row_id bigint, {READING_SCHEMA}",
    "temp_feed": f"message_id bigint, received_at timestamp, {READING_SCHEMA}",
    "temp_csv": LINE_SCHEMA,
    "temp_models": "model_id bigint, country string, coefs array<double>",
    "fit_samples": "sample_id bigint, dataset_id bigint, features array<double>, y double",
    "curve_points": "point_id bigint, curve_id bigint, x double, y double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet`` without enforcing the declared schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
