"""DuckDB reference queries that the tests use to verify the final results of the streaming jobs."""

from plumbline.plans.houses.sql import stored_model_predictions_sql
from plumbline.plans.temperatures.sql import CLEAN_MESSAGES, CURVE_VALUE, USABLE_CURVES

MESSAGE_STATUSES = """
SELECT DISTINCT message_id,
       CASE WHEN temp_c IS NULL OR isnan(temp_c) OR abs(temp_c) >= 50 THEN 'bad_temp'
            WHEN obs_day NOT BETWEEN 1 AND 31 OR obs_month NOT BETWEEN 1 AND 12 THEN 'bad_date'
            WHEN country IS NULL OR city IS NULL OR obs_date IS NULL
                 OR obs_year IS NULL OR obs_month IS NULL OR obs_day IS NULL THEN 'incomplete'
            ELSE 'ok' END AS verdict,
       country, city, obs_date,
       if(verdict = 'ok', dayofyear(obs_date), NULL)::INT AS day_of_year, if(verdict = 'ok', temp_c, NULL) AS temp_c
FROM temp_feed"""

FEED_STATISTICS = f"""
SELECT country, obs_month, count(*) AS n, avg(temp_c) AS temp_mean, stddev_samp(temp_c) AS temp_std
FROM ({CLEAN_MESSAGES}) GROUP BY ALL"""

WEEKLY_ERRORS = f"""
SELECT model_id, date_trunc('week', obs_date)::DATE AS week_start, count(*) AS n,
       avg(temp_c - {CURVE_VALUE}) AS bias, avg((temp_c - {CURVE_VALUE}) ** 2) AS mse
FROM ({CLEAN_MESSAGES}) JOIN ({USABLE_CURVES}) USING (country) GROUP BY ALL"""

_LATEST_LISTINGS = """
FROM house_listings WHERE house_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY listed_at DESC, listing_id DESC) = 1"""

LATEST_ESTIMATES = f"""
SELECT house_id, model_id, listing_id, predicted FROM ({stored_model_predictions_sql(_LATEST_LISTINGS)})"""
