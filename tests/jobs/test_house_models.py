import random

import numpy as np
import pytest

from plumbline.operators.checks import InsufficientRowsError
from plumbline.plans.houses import listings, models, neighbourhoods, screening, sql
from plumbline.plans.houses.stored_models import estimate_price_error_quantiles
from tests.support import awkward, brute
from tests.support.compare import assert_rows_equal, to_records, collect_rows
from tests.support.files import load_table, save


@pytest.fixture(scope="session")
def sales(data_dir):
    return load_table(data_dir, "house_sales")


@pytest.fixture(scope="session")
def valid(sales):
    return list(filter(brute.is_valid, sales))


@pytest.fixture(scope="session")
def prepared(sales):
    train, test = brute.split_sales(sales)
    return brute.prepare_training(train), brute.prepare_scoring(test)


@pytest.fixture(scope="session")
def offers(data_dir):
    return [
        duplicates[0]
        for duplicates in brute.group_rows(
            load_table(data_dir, "house_listings"), "listing_id"
        ).values()
    ]


def mse(train, test, features=brute.FEATURE_COLUMNS):
    return np.mean(
        brute.price_residuals(test, brute.fit_price_model(train, features), features)
        ** 2
    )


def expected_predictions(train, rows):
    predictions = brute.build_design_matrix(
        rows, brute.FEATURE_COLUMNS
    ) @ brute.fit_price_model(train)
    return [None if np.isnan(value) else value for value in predictions]


def test_attribute_model_matches_minimum_norm_solution(
    spark, data_dir, valid, tmp_path
):
    terms = zip(
        ["intercept", *brute.ATTRIBUTE_COLUMNS],
        brute.fit_price_model(valid, brute.ATTRIBUTE_COLUMNS),
    )
    expected = to_records(
        "term coef n", [(term, coef, len(valid)) for term, coef in terms]
    )
    assert_rows_equal(
        models.fit_attribute_model(spark, data_dir, tmp_path),
        expected,
        "term",
        absolute=1e-5,
    )
    assert (
        spark.read.parquet(f"{tmp_path}/price_model").first()["feature_names"]
        == brute.ATTRIBUTE_COLUMNS
    )


def test_holdout_predictions(spark, data_dir, prepared):
    train, test = prepared
    rows = [
        (row["row_id"], row["house_id"], row["price"], value)
        for row, value in zip(test, expected_predictions(train, test))
    ]
    expected = to_records("row_id house_id price predicted", rows)
    assert_rows_equal(
        models.predict_holdout_sales(spark, data_dir), expected, "row_id", absolute=1e-3
    )


def test_split_leakage(spark, data_dir, prepared):
    train, test = prepared
    train_by_house = brute.group_rows(train, "house_id")
    expected = []
    for seen in (False, True):
        subset = [
            row
            for row in brute.filter_scorable_rows(test)
            if (row["house_id"] in train_by_house) == seen
        ]
        expected.append(
            (
                seen,
                len(subset),
                mse(train, subset),
                brute.price_residuals(subset, brute.fit_price_model(train)).var(),
            )
        )
    assert_rows_equal(
        models.measure_split_leakage(spark, data_dir),
        to_records("seen n mse residual_var", expected),
        "seen",
    )


def test_variance_inflation(spark, data_dir, valid):
    expected = []
    for name in brute.ATTRIBUTE_COLUMNS:
        target = brute.column(valid, name)
        predictors = brute.build_design_matrix(
            valid, sorted(set(brute.ATTRIBUTE_COLUMNS) - {name})
        )
        unexplained_ratio = (
            np.mean(
                (target - predictors @ brute.solve_least_squares(predictors, target))
                ** 2
            )
            / target.var()
        )
        expected.append(
            (
                name,
                len(valid),
                1 - unexplained_ratio,
                1 / unexplained_ratio if unexplained_ratio > 1e-12 else None,
            )
        )
    assert_rows_equal(
        screening.compute_variance_inflation(spark, data_dir),
        to_records("feature n r_squared vif", expected),
        "feature",
    )


def test_feature_ablation(spark, data_dir, prepared):
    train, test = prepared
    feature_sets = {
        name: [other for other in brute.FEATURE_COLUMNS if other != name]
        for name in [*brute.FEATURE_COLUMNS, "none"]
    }
    feature_sets["closest15"] = brute.FEATURE_COLUMNS[:-3]
    expected = [
        (name, len(features), mse(train, brute.filter_scorable_rows(test), features))
        for name, features in feature_sets.items()
    ]
    assert_rows_equal(
        models.run_feature_ablation(spark, data_dir),
        to_records("left_out n_features mse", expected),
        "left_out",
    )


def test_neighbour_count_sweep(spark, data_dir, sales):
    train, test = brute.split_sales(sales)
    expected = []
    for k in (5, 10, 15, 25, 50):
        scorable = brute.filter_scorable_rows(brute.prepare_scoring(test, k=k))
        expected.append(
            (
                k,
                len(scorable),
                mse(brute.prepare_training(train, k), scorable) if scorable else None,
            )
        )
    assert_rows_equal(
        models.sweep_neighbour_counts(spark, data_dir),
        to_records("k n_scored mse", expected),
        "k",
    )


def test_no_rows_are_scored_when_neighbour_count_exceeds_split_size(spark, tmp_path):
    input_dir = save(
        tmp_path,
        "house_sales",
        [awkward.generate_sale(random.Random(i), i) for i in range(48)],
    )
    sweep_rows = collect_rows(models.sweep_neighbour_counts(spark, input_dir))
    results_by_k = {
        row["k"]: (row["n_scored"], row["mse"] is None) for row in sweep_rows
    }
    assert results_by_k == {
        5: (12, False),
        10: (12, False),
        15: (0, True),
        25: (0, True),
        50: (0, True),
    }


def test_cross_validation(spark, data_dir, valid):
    shuffled, expected = brute.shuffle_rows(valid), []
    for fold in range(4):
        test, train = shuffled[fold::4], [
            sale for position, sale in enumerate(shuffled) if position % 4 != fold
        ]
        errors = [mse(train, rows, brute.ATTRIBUTE_COLUMNS) for rows in (train, test)]
        expected.append((fold, len(train), len(test), *errors))
    columns = "fold n_train n_test train_mse test_mse"
    assert_rows_equal(
        models.cross_validate(spark, data_dir), to_records(columns, expected), "fold"
    )


def test_forward_selection(spark, data_dir, valid):
    selected, expected = [], []
    baseline_mse = current_mse = mse(valid, valid, [])
    while candidate_mses := {
        name: mse(valid, valid, [*selected, name])
        for name in brute.ATTRIBUTE_COLUMNS
        if name not in selected
    }:
        best_feature = min(
            name
            for name in candidate_mses
            if candidate_mses[name] <= min(candidate_mses.values()) * (1 + 1e-9)
        )
        if current_mse - candidate_mses[best_feature] <= 1e-4 * baseline_mse:
            break
        selected, current_mse = [*selected, best_feature], candidate_mses[best_feature]
        expected.append((len(selected), best_feature, current_mse))
    assert_rows_equal(
        models.run_forward_selection(spark, data_dir),
        to_records("step_no feature mse", expected),
        "step_no",
    )


def test_forward_selection_is_empty_for_constant_price(spark, tmp_path):
    input_dir = save(
        tmp_path,
        "house_sales",
        [awkward.generate_sale(random.Random(i), i, price=333333.3) for i in range(60)],
    )
    assert models.run_forward_selection(spark, input_dir).isEmpty()


@pytest.mark.parametrize(
    ("job", "size"), [(models.fit_attribute_model, 0), (models.cross_validate, 3)]
)
def test_raises_on_insufficient_sales(spark, tmp_path, job, size):
    with pytest.raises(InsufficientRowsError):
        job(
            spark,
            save(
                tmp_path,
                "house_sales",
                [awkward.generate_sale(random.Random(i), i) for i in range(size)],
            ),
        )


def test_listing_price_predictions(spark, data_dir, sales, offers):
    rows = brute.prepare_scoring(offers, "listing_id")
    predictions = expected_predictions(brute.prepare_training(sales), rows)
    prediction_rows = [
        (row["listing_id"], row["house_id"], value)
        for row, value in zip(rows, predictions)
    ]
    expected = to_records("listing_id house_id predicted", prediction_rows)
    assert_rows_equal(
        listings.predict_listing_prices(spark, data_dir),
        expected,
        "listing_id",
        absolute=1e-3,
    )


def test_comparable_sales(spark, data_dir, valid, offers):
    candidates = brute.filter_geolocated_rows(valid)
    queries = brute.filter_geolocated_rows(offers, "listing_id")
    prices = brute.column(candidates, "price")
    expected = {row["listing_id"]: (0, None, None, None) for row in offers}
    for query, (indices, distances) in zip(
        queries, brute.find_nearest_neighbours(queries, candidates, 15, own_first=False)
    ):
        expected[query["listing_id"]] = (
            15,
            candidates[indices[0]]["row_id"],
            prices[indices].mean(),
            distances[-1],
        )
    columns = "listing_id n_comparables nearest_row_id mean_price max_distance"
    expected_rows = to_records(
        columns, [(listing_id, *stats) for listing_id, stats in expected.items()]
    )
    assert_rows_equal(
        listings.estimate_from_comparable_sales(spark, data_dir),
        expected_rows,
        "listing_id",
    )


def test_approx_nearest_sales_are_within_error_bounds(spark, data_dir, sales):
    points = brute.filter_geolocated_rows(sales)
    coords = {point["row_id"]: complex(point["lat"], point["lon"]) for point in points}
    neighbours_by_id = brute.group_rows(
        collect_rows(neighbourhoods.find_approx_nearest_sales(spark, data_dir)),
        "row_id",
    )
    assert neighbours_by_id.keys() == coords.keys()
    n_within_radius = n_within_double_radius = 0
    for row_id, (_, true_distances) in zip(
        coords, brute.find_nearest_neighbours(points, points, 15)
    ):
        pairs = sorted(
            neighbours_by_id[row_id], key=lambda pair: pair["neighbour_rank"]
        )
        neighbour_ids, distances = [
            pair["neighbour_row_id"] for pair in pairs
        ], brute.column(pairs, "distance")
        assert [pair["neighbour_rank"] for pair in pairs] == list(range(1, 16))
        assert (
            neighbour_ids[0] == row_id
            and len(set(neighbour_ids)) == 15
            and (np.diff(distances) >= 0).all()
        )
        assert np.allclose(
            distances,
            [
                abs(coords[neighbour_id] - coords[row_id])
                for neighbour_id in neighbour_ids
            ],
            rtol=1e-9,
            atol=0,
        )
        n_within_radius += (distances <= true_distances[-1]).sum()
        n_within_double_radius += (distances <= 2 * true_distances[-1]).sum()
    assert n_within_radius >= 0.9 * 15 * len(
        coords
    ) and n_within_double_radius >= 0.99 * 15 * len(coords)


def test_error_quantiles_are_within_rank_tolerance(spark, data_dir, duck):
    predictions_sql = sql.stored_model_predictions_sql(sql.VALID_SALES)
    error_rows = duck(
        f"SELECT model_id, grade, abs(price - predicted) AS error FROM ({predictions_sql})"
    )
    errors_by_group = brute.group_rows(error_rows, "model_id", "grade")
    rows = collect_rows(estimate_price_error_quantiles(spark, data_dir))
    assert len(rows) == len(errors_by_group)
    for row in rows:
        errors = brute.column(errors_by_group[row["model_id"], row["grade"]], "error")
        assert row["n"] == len(errors) and row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert (errors < row[name] * (1 - 1e-9)).sum() <= (quantile + 0.005) * len(
                errors
            ) + 1
            assert (errors <= row[name] * (1 + 1e-9)).sum() >= (quantile - 0.005) * len(
                errors
            ) - 1


def test_rejected_models_are_reported_with_reason(spark, awkward_dir, tmp_path):
    listings.score_listings(spark, awkward_dir, tmp_path)
    rejected_df = spark.read.parquet(f"{tmp_path}/refused_models").orderBy("model_id")
    reasons = (
        "unknown_feature",
        "unfitted",
        "wrong_number_of_coefficients",
        "non_finite_coefficient",
    )
    assert [row["reason"] for row in rejected_df.collect()] == [
        reason for reason in reasons for _ in range(2)
    ]


def test_influence_matches_hat_matrix_reference(spark, data_dir, valid):
    u, singular_values, _ = np.linalg.svd(
        brute.build_design_matrix(valid, brute.ATTRIBUTE_COLUMNS), full_matrices=False
    )
    basis = u[:, singular_values > 1e-12 * singular_values[0]]
    prices = brute.column(valid, "price")
    residuals = prices - basis @ (prices @ basis)
    leverages = np.square(basis).sum(axis=1)
    rank = basis.shape[1]
    variance = residuals @ residuals / (len(valid) - rank)
    expected = [
        (
            sale["row_id"],
            sale["house_id"],
            r,
            h,
            r * r * h / (rank * variance * (1 - h) ** 2) if h < 1 - 1e-6 else None,
        )
        for sale, r, h in zip(valid, residuals, leverages)
    ]
    rows = collect_rows(models.compute_sale_influence(spark, data_dir))
    columns = "row_id house_id residual leverage cooks_distance"
    assert_rows_equal(
        rows, to_records(columns, expected), "row_id", rel=1e-6, absolute=1e-10
    )
    assert brute.column(rows, "leverage").sum() == pytest.approx(rank)


def test_cooks_distance_is_undefined_for_an_exact_fit(spark, tmp_path):
    small_sample = list(
        filter(
            brute.is_valid,
            (awkward.generate_sale(random.Random(i), i) for i in range(8)),
        )
    )
    rows = models.compute_sale_influence(
        spark, save(tmp_path, "house_sales", small_sample)
    ).collect()
    assert [(round(row.leverage, 6), row.cooks_distance) for row in rows] == [
        (1, None)
    ] * len(small_sample)
    with pytest.raises(InsufficientRowsError):
        models.compute_sale_influence(
            spark, save(tmp_path / "none", "house_sales", [{"row_id": 1}])
        )
