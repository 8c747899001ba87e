"""DuckDB reference queries for the temperature jobs, run against views named after the input tables.

The queries favour clarity over speed. The tests compare job output with their results.
"""

_IS_CLEAN = """country IS NOT NULL AND city IS NOT NULL AND obs_date IS NOT NULL AND obs_year IS NOT NULL
    AND isfinite(temp_c) AND abs(temp_c) < 50 AND obs_day BETWEEN 1 AND 31 AND obs_month BETWEEN 1 AND 12"""

CLEAN_READINGS = f"SELECT *, dayofyear(obs_date)::INT AS day_of_year FROM city_temps WHERE {_IS_CLEAN}"

CLEAN_MESSAGES = f"SELECT DISTINCT *, dayofyear(obs_date)::INT AS day_of_year FROM temp_feed WHERE {_IS_CLEAN}"

_NULL_MARKERS = "('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None')"
EXPORTED_READINGS = f"""
SELECT * REPLACE (if(country IN {_NULL_MARKERS}, NULL, country) AS country, if(city IN {_NULL_MARKERS}, NULL, city) AS city,
                  if(isnan(temp_c), NULL, temp_c) AS temp_c)
FROM city_temps"""

COUNTRY_COVERAGE = f"""
SELECT country, count(*) AS n_rows, count(*) FILTER (clean) AS n_clean, count(DISTINCT city) FILTER (clean) AS n_cities,
       count(DISTINCT dayofyear(obs_date)) FILTER (clean) AS n_days,
       min(obs_date) FILTER (clean) AS first_date, max(obs_date) FILTER (clean) AS last_date
FROM (SELECT *, {_IS_CLEAN} AS clean FROM city_temps) WHERE country IS NOT NULL GROUP BY country"""

SHUFFLE_RANKS = """
SELECT row_id, row_number() OVER (ORDER BY md5('42:' || row_id), row_id) AS shuffle_no FROM city_temps"""

READING_SPLITS = f"""
SELECT row_id,
       if(row_number() OVER (ORDER BY md5('42:' || row_id)) <= floor(0.75 * count(*) OVER ()), 'train', 'test') AS side,
       day_of_year, temp_c
FROM ({CLEAN_READINGS})"""

DAY_POWERS = f"""
SELECT row_id, temp_c, {", ".join(f"pow(day_of_year, {exponent}) AS x{exponent}" for exponent in range(11))}
FROM ({CLEAN_READINGS})"""

HOME_PROFILE = f"""
SELECT row_id, obs_year::VARCHAR AS year_label, obs_month, day_of_year, temp_c,
       stddev_samp(temp_c) OVER (PARTITION BY obs_month) AS month_std
FROM ({CLEAN_READINGS}) WHERE country = 'Israel'"""

MONTHLY_STATISTICS = f"""
SELECT country, obs_month, count(*) AS n, avg(temp_c) AS temp_mean, stddev_samp(temp_c) AS temp_std,
       temp_mean - temp_std AS band_low, temp_mean + temp_std AS band_high
FROM ({CLEAN_READINGS}) GROUP BY country, obs_month"""

MONTH_HEATMAPS = " UNION ALL ".join(
    f"""
    SELECT '{stat}' AS stat, country,
           {", ".join(f"{aggregate}(temp_c) FILTER (obs_month = {month}) AS m{month:02d}" for month in range(1, 13))}
    FROM ({CLEAN_READINGS}) GROUP BY country"""
    for stat, aggregate in (("mean", "avg"), ("std", "stddev_samp"))
)

USABLE_CURVES = """
SELECT * FROM temp_models WHERE len(coefs) >= 2 AND len(list_filter(coefs, lambda coef: isfinite(coef))) = len(coefs)"""

CURVE_VALUE = (
    "list_sum(list_transform(coefs, lambda coef, i: coef * pow(day_of_year, i - 1)))"
)

PREDICTED_READINGS = f"""
SELECT row_id, model_id, temp_c, {CURVE_VALUE} AS predicted
FROM ({CLEAN_READINGS}) JOIN ({USABLE_CURVES}) USING (country)"""

SEASONAL_MODEL_ERRORS = f"""
SELECT model_id, country, count(*) AS n, avg(residual ** 2) AS mse, var_pop(residual) AS residual_var
FROM (SELECT model_id, reading.country, temp_c - {CURVE_VALUE} AS residual
      FROM ({CLEAN_READINGS}) reading, ({USABLE_CURVES}))
GROUP BY ALL"""

_HISTORY_CTE = f"""
WITH archive AS (
    SELECT country, city, obs_date, obs_month, temp_c, row_id AS source_id, false AS fed FROM ({CLEAN_READINGS})
    QUALIFY row_number() OVER (PARTITION BY country, city, obs_date ORDER BY row_id DESC) = 1),
feed AS (
    SELECT country, city, obs_date, obs_month, temp_c, message_id, true FROM ({CLEAN_MESSAGES})
    QUALIFY row_number() OVER (PARTITION BY country, city, obs_date ORDER BY received_at DESC, message_id DESC) = 1),
merged AS (
    SELECT *, CASE WHEN count(*) OVER city_day = 2 THEN 'updated' WHEN fed THEN 'inserted' ELSE 'kept' END AS outcome
    FROM (FROM archive UNION ALL FROM feed)
    WINDOW city_day AS (PARTITION BY country, city, obs_date) QUALIFY fed = max(fed) OVER city_day)"""

MERGED_HISTORY = f"{_HISTORY_CTE} SELECT country, city, obs_date, temp_c, source_id, outcome FROM merged"

REFRESHED_STATISTICS = f"""{_HISTORY_CTE}
SELECT country, obs_month, coalesce(n_before, 0) AS n_before, coalesce(n, 0) AS n, temp_mean, temp_std
FROM (SELECT country, obs_month, count(*) AS n_before FROM archive GROUP BY ALL)
FULL JOIN (SELECT country, obs_month, count(*) AS n, avg(temp_c) AS temp_mean, stddev_samp(temp_c) AS temp_std
           FROM merged GROUP BY ALL) USING (country, obs_month)"""
