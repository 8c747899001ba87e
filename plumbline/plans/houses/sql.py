"""DuckDB reference queries for the house jobs, run against views named after the tables.

The queries favour clarity over speed, and the tests compare job output with their results.
"""

from plumbline.sources.tables import ATTRIBUTES

_ATTRIBUTES = ", ".join(ATTRIBUTES)
_AS_DOUBLES = ", ".join(f"{name}::DOUBLE AS {name}" for name in ATTRIBUTES)
_IS_COMPLETE = " AND ".join(
    [
        "sale_date IS NOT NULL",
        *(f"isfinite({name}::DOUBLE)" for name in ("price", *ATTRIBUTES)),
    ]
)


def _repair_sql(query: str) -> str:
    double_cols = ("bathrooms", "floors", "lat", "lon")
    finite_exprs = ", ".join(
        f"if(isfinite({name}), {name}, NULL) AS {name}" for name in double_cols
    )
    measure_cols = ("bedrooms", "bathrooms", "floors", "sqft_living", "sqft_lot15")
    non_negative_exprs = ", ".join(
        f"if({name} < 0, 0, {name}) AS {name}" for name in measure_cols
    )
    return f"""
    SELECT * REPLACE ({non_negative_exprs}, if(yr_renovated > yr_built, 0, yr_renovated) AS yr_renovated)
    FROM (SELECT * REPLACE ({finite_exprs}) FROM ({query}))"""


def _neighbours_sql(query: str) -> str:
    return f"""
    WITH located AS (SELECT row_id, lat, lon FROM ({query}) WHERE isfinite(lat) AND isfinite(lon)),
    pairs AS (
        SELECT a.row_id, b.row_id AS neighbour_row_id,
               (a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon) AS squared
        FROM located a, located b)
    SELECT row_id,
           (row_number() OVER (PARTITION BY row_id ORDER BY row_id != neighbour_row_id, squared, neighbour_row_id))::INT
               AS neighbour_rank,
           neighbour_row_id, sqrt(squared) AS distance
    FROM pairs QUALIFY neighbour_rank <= 15"""


def _neighbour_means_sql(query: str) -> str:
    feature_cols = ("grade", "view_score", "waterfront")
    mean_exprs = ", ".join(
        f"if(count({name}) = 15, avg({name}), NULL) AS {name}_closest15"
        for name in feature_cols
    )
    return f"""
    WITH houses AS ({query}),
    means AS (
        SELECT near.row_id, {mean_exprs}
        FROM ({_neighbours_sql("FROM houses")}) near JOIN houses ON houses.row_id = neighbour_row_id GROUP BY ALL)
    SELECT * FROM houses LEFT JOIN means USING (row_id)"""


def _valid_sales_sql(query: str) -> str:
    return f"""
    SELECT * FROM ({query})
    WHERE {_IS_COMPLETE} AND bedrooms > 0 AND bathrooms > 0 AND floors > 0 AND sqft_living > 0 AND sqft_lot15 > 0
      AND yr_renovated <= yr_built AND (sqft_living - 5 * bathrooms - 30) / bedrooms >= 5"""


def _merge_sales_sql(query: str) -> str:
    return f"""
    SELECT * REPLACE (avg(price) OVER house AS price), count(*) OVER house AS n_sales
    FROM ({_valid_sales_sql(query)}) WHERE house_id IS NOT NULL
    WINDOW house AS (PARTITION BY house_id) QUALIFY row_id = min(row_id) OVER house"""


def _training_set_sql(query: str) -> str:
    return _neighbour_means_sql(
        f"SELECT * EXCLUDE (sale_date, yr_renovated, n_sales) FROM ({_merge_sales_sql(query)})"
    )


def _unpivot_attributes_sql(query: str, *id_cols: str) -> str:
    return f"""
    FROM (SELECT {", ".join(id_cols)}, {_AS_DOUBLES} FROM ({query}))
    UNPIVOT INCLUDE NULLS (amount FOR feature IN ({_ATTRIBUTES}))"""


_IS_USABLE_MODEL = f"""coalesce(
    len(list_filter(feature_names, lambda name: name IN {ATTRIBUTES})) = len(feature_names)
    AND len(coefs) = len(feature_names) + include_intercept::INT
    AND len(list_filter(coefs, lambda coef: isfinite(coef))) = len(coefs), false)"""


def stored_model_predictions_sql(query: str) -> str:
    """Build SQL that repairs ``query``'s rows and adds ``model_id`` and ``predicted`` for each usable stored model."""
    value_expr = (
        f"CASE name {' '.join(f'WHEN {name!r} THEN {name}' for name in ATTRIBUTES)} END"
    )
    return f"""
    SELECT house.*, model_id,
           list_reduce(
               list_transform(feature_names, lambda name, i: coefs[i + include_intercept::INT] * {value_expr}),
               lambda total, term: total + term,
               if(include_intercept, coefs[1], 0)) AS predicted
    FROM ({_repair_sql(query)}) house, price_models WHERE {_IS_USABLE_MODEL}"""


VALID_SALES = _valid_sales_sql("FROM house_sales")

REPAIRED_SALES = _repair_sql(
    "SELECT * REPLACE (if(isfinite(price), price, NULL) AS price) FROM house_sales"
)

RULE_FUNNEL = f"""
WITH rules AS (
    SELECT unnest(range(1, 8))::INT AS rule_no,
           unnest(['complete', 'lot', 'renovation', 'rooms', 'floors', 'living', 'room_area']) AS rule_name),
verdicts AS (
    SELECT CASE WHEN ({_IS_COMPLETE}) IS NOT TRUE THEN 1 WHEN sqft_lot15 <= 0 THEN 2 WHEN yr_renovated > yr_built THEN 3
                WHEN bedrooms <= 0 OR bathrooms <= 0 THEN 4 WHEN floors <= 0 THEN 5 WHEN sqft_living <= 0 THEN 6
                WHEN (sqft_living - 5 * bathrooms - 30) / bedrooms < 5 THEN 7 ELSE 8 END AS broken
    FROM house_sales)
SELECT rule_no, rule_name, count(broken) AS n_in, count(*) FILTER (broken = rule_no) AS n_dropped,
       count(*) FILTER (broken > rule_no) AS n_out
FROM rules LEFT JOIN verdicts ON broken >= rule_no GROUP BY ALL"""

REPEAT_SALES = """
SELECT row_id, house_id, sale_date, price, count(*) OVER (PARTITION BY house_id) AS n_sales
FROM house_sales QUALIFY n_sales > 1"""

MERGED_HOUSES = _merge_sales_sql("FROM house_sales")

_IS_LISTED = "EXISTS (FROM house_listings listing WHERE listing.house_id IS NOT DISTINCT FROM sale.house_id)"
SALES_OF_LISTED_HOUSES = f"SELECT * FROM house_sales sale WHERE {_IS_LISTED}"
SALES_OF_UNLISTED_HOUSES = f"SELECT * FROM house_sales sale WHERE NOT {_IS_LISTED}"

REGISTER = f"""
SELECT row_number() OVER (ORDER BY house_id NULLS LAST, origin = 'listing', record_id) AS sort_no, *
FROM (SELECT 'sale' AS origin, row_id AS record_id, house_id, price, {_ATTRIBUTES} FROM house_sales
      UNION ALL SELECT 'listing', listing_id, house_id, NULL, {_ATTRIBUTES} FROM house_listings)"""

NEAREST_SALES = _neighbours_sql("FROM house_sales")

NEIGHBOURHOOD_MEANS = f"SELECT row_id, house_id, COLUMNS('_closest15') FROM ({_neighbour_means_sql('FROM house_sales')})"

SALE_SPLITS = """
SELECT row_id, house_id, forced,
       if(forced OR row_number() OVER (PARTITION BY forced ORDER BY md5('42:' || row_id))
                    <= floor(0.75 * count(*) OVER (PARTITION BY forced)), 'train', 'test') AS side
FROM (SELECT *, (house_id IS NULL OR price IS NULL OR NOT isfinite(price) OR sqft_lot15 < 0) IS TRUE AS forced
      FROM house_sales)"""

_TRAINING_SALES = f"FROM house_sales WHERE row_id IN (SELECT row_id FROM ({SALE_SPLITS}) WHERE side = 'train')"

SAMPLED_SALES = """
SELECT * FROM (
    SELECT row_id, house_id, price,
           row_number() OVER (ORDER BY md5('42:29:0:' || row_id)) <= floor(29 / 100e0 * count(*) OVER ()) AS drawn
    FROM house_sales)
QUALIFY bool_or(drawn) OVER (PARTITION BY house_id)"""

SAMPLE_PROFILES = f"""
WITH training AS ({_TRAINING_SALES}),
trials AS (
    SELECT pct::INT AS pct, rep::INT AS rep, floor(pct / 100e0 * (SELECT count(*) FROM training))::BIGINT AS n_drawn
    FROM range(10, 101) percents(pct), range(10) repeats(rep)),
draws AS (
    SELECT pct, rep, row_id, house_id, price,
           row_number() OVER (PARTITION BY pct, rep ORDER BY md5(concat_ws(':', 42, pct, rep, row_id))) <= n_drawn
               AS drawn
    FROM trials, training),
samples AS (FROM draws QUALIFY bool_or(drawn) OVER (PARTITION BY pct, rep, house_id))
SELECT pct, rep, n_drawn, count(row_id) AS n_rows, count(DISTINCT house_id) AS n_houses,
       avg(price) FILTER (isfinite(price)) AS mean_price
FROM trials LEFT JOIN samples USING (pct, rep) GROUP BY ALL"""

TRAINING_TABLE = _training_set_sql("FROM house_sales")

HOLDOUT_TABLE = _neighbour_means_sql(f"""
    SELECT * EXCLUDE (sale_date, yr_renovated) FROM ({REPAIRED_SALES})
    WHERE row_id IN (SELECT row_id FROM ({SALE_SPLITS}) WHERE side = 'test')""")

_FEATURE_VALUES = f"""
UNPIVOT (SELECT house_id, COLUMNS(* EXCLUDE (row_id, house_id))::DOUBLE FROM ({_training_set_sql(_TRAINING_SALES)}))
ON COLUMNS(* EXCLUDE (house_id, price)) INTO NAME feature VALUE amount"""
_CORRELATION = (
    "if(min(amount) = max(amount) OR min(price) = max(price), 0, corr(amount, price))"
)

FEATURE_SCREENING = f"""
SELECT feature, count(*) AS n_houses, {_CORRELATION} AS corr FROM ({_FEATURE_VALUES}) GROUP BY ALL"""

FEATURE_POINTS = f"""
WITH points AS ({_FEATURE_VALUES}), correlations AS (SELECT feature, {_CORRELATION} AS r FROM points GROUP BY ALL)
SELECT feature, house_id, amount AS feature_value, price,
       printf('Feature: %s, Correlation: %.4f', feature, r) AS caption
FROM points JOIN correlations USING (feature)"""

ATTRIBUTE_CORRELATIONS = f"""
SELECT feature, count(amount) AS n, covar_pop(amount, price) AS covariance, stddev_pop(amount) AS feature_std,
       stddev_pop(price) AS price_std, {_CORRELATION} AS corr
FROM (SELECT unnest({list(ATTRIBUTES)}) AS feature)
LEFT JOIN ({_unpivot_attributes_sql(VALID_SALES, "price")}) USING (feature)
GROUP BY ALL"""

CORRELATION_MATRIX = f"""
WITH cells AS (
    SELECT row_id, feature, amount FROM ({_unpivot_attributes_sql("FROM house_sales", "row_id")})
    UNION ALL SELECT row_id, 'price', price FROM house_sales),
pairs AS (
    SELECT a.feature AS column_a, b.feature AS column_b, isfinite(a.amount) AND isfinite(b.amount) AS usable,
           if(usable, a.amount, NULL) AS amount, if(usable, b.amount, NULL) AS price
    FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.feature < b.feature)
SELECT column_a, column_b, count(amount) AS n, {_CORRELATION} AS corr FROM pairs GROUP BY ALL"""

_BIN = """if(max({0}) OVER w = min({0}) OVER w, 0,
    least(49, floor(50 * ({0} - min({0}) OVER w) / (max({0}) OVER w - min({0}) OVER w))))"""
SCATTER_DENSITY = f"""
SELECT *, count(*) AS n FROM (
    SELECT feature, {_BIN.format("amount")}::INT AS feature_bin, {_BIN.format("price")}::INT AS price_bin
    FROM ({_unpivot_attributes_sql(VALID_SALES, "price")}) WINDOW w AS (PARTITION BY feature))
GROUP BY ALL"""

LISTING_SCORES = f"""
SELECT listing_id, model_id, predicted FROM ({stored_model_predictions_sql("SELECT DISTINCT * FROM house_listings")})"""

PRICE_MODEL_ERRORS = f"""
SELECT model_id, {_IS_USABLE_MODEL} AS usable, count(price) AS n, avg((price - predicted) ** 2) AS mse,
       var_pop(price - predicted) AS residual_var
FROM price_models LEFT JOIN ({stored_model_predictions_sql(VALID_SALES)}) USING (model_id) GROUP BY ALL"""
