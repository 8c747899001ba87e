from fractions import Fraction

import numpy as np
import pytest

from plumbline.estimators import PolynomialLeastSquares
from plumbline.plans.problems import datasets, series
from plumbline.sources.versioned import VersionedTable
from tests.support import brute
from tests.support.compare import assert_rows_equal, to_records, collect_rows
from tests.support.files import load_table, save

TERM_KEYS = "dataset_id width term_no"


def load_problems(data_dir):
    valid_samples = [
        sample | {"width": len(sample["features"])}
        for sample in load_table(data_dir, "fit_samples")
        if sample["features"]
        and all(map(brute.present, [sample["y"], *sample["features"]]))
    ]
    return brute.group_rows(valid_samples, "dataset_id", "width")


def load_curves(data_dir):
    points = load_table(data_dir, "curve_points")
    valid_points = [
        point
        for point in points
        if brute.present(point["x"]) and brute.present(point["y"])
    ]
    return brute.group_rows(valid_points, "curve_id")


def to_design_matrix_and_labels(samples):
    return np.array([[1.0, *sample["features"]] for sample in samples]), brute.column(
        samples, "y"
    )


def to_xy_arrays(points):
    return brute.column(points, "x"), brute.column(points, "y")


def assert_refined(result_df, data_dir):
    models = brute.group_rows(
        collect_rows(result_df.orderBy("term_no")), "dataset_id", "width"
    )
    problems = load_problems(data_dir)
    assert models.keys() == problems.keys()
    for key, samples in problems.items():
        x, y = to_design_matrix_and_labels(samples)
        x_scaled = x / np.maximum(np.abs(x).max(axis=0), 1e-300)
        optimal_mse = np.mean(
            (y - x_scaled @ brute.solve_least_squares(x_scaled, y)) ** 2
        )
        mse = np.mean((y - x @ brute.column(models[key], "coef")) ** 2)
        assert mse <= 1.001 * optimal_mse + 1e-6 * np.mean(y**2)
        assert (models[key][0]["n"], models[key][0]["mse"]) == (
            len(y),
            pytest.approx(mse, rel=1e-6, abs=1e-9),
        )


def test_fit_datasets_matches_minimum_norm_solutions(spark, data_dir):
    expected = [
        (*key, *term, len(samples))
        for key, samples in load_problems(data_dir).items()
        for term in enumerate(
            brute.solve_least_squares(*to_design_matrix_and_labels(samples))
        )
    ]
    assert_rows_equal(
        datasets.fit_datasets(spark, data_dir),
        to_records(f"{TERM_KEYS} coef n", expected),
        TERM_KEYS,
        absolute=1e-7,
    )


def test_fit_datasets_without_intercept(spark, data_dir):
    expected = []
    for key, samples in load_problems(data_dir).items():
        x, y = to_design_matrix_and_labels(samples)
        coefs = brute.solve_least_squares(x[:, 1:], y)
        residuals = y - x[:, 1:] @ coefs
        expected += [
            (*key, *term, np.mean(residuals**2), residuals.var())
            for term in enumerate(coefs, 1)
        ]
    models_df = datasets.fit_datasets_without_intercept(spark, data_dir)
    assert_rows_equal(
        models_df,
        to_records(f"{TERM_KEYS} coef mse residual_var", expected),
        TERM_KEYS,
        absolute=1e-7,
    )


def test_holdout_losses(spark, data_dir):
    expected = []
    for key, samples in load_problems(data_dir).items():
        train, test = brute.split(samples, "sample_id")
        metrics = (None, None, None)
        if train:
            x, y = to_design_matrix_and_labels(test)
            residuals = y - x @ brute.solve_least_squares(
                *to_design_matrix_and_labels(train)
            )
            metrics = (
                np.mean(residuals**2),
                residuals.var(),
                np.mean((y - brute.column(train, "y").mean()) ** 2),
            )
        expected.append((*key, len(train), len(test), *metrics))
    columns = "dataset_id width n_train n_test mse residual_var baseline_mse"
    assert_rows_equal(
        datasets.compute_holdout_losses(spark, data_dir),
        to_records(columns, expected),
        "dataset_id width",
    )


def test_refined_models_are_near_optimal(spark, data_dir):
    assert_refined(datasets.refine_models(spark, data_dir), data_dir)


def test_refinement_handles_badly_scaled_features(spark, tmp_path):
    values = np.random.default_rng(0).normal(size=(50, 3))
    samples = [
        {
            "sample_id": i,
            "dataset_id": 1,
            "features": [a * 1e9, b * 1e-9],
            "y": a + b + noise / 100,
        }
        for i, (a, b, noise) in enumerate(values)
    ]
    input_dir = save(tmp_path, "fit_samples", samples)
    assert_refined(datasets.refine_models(spark, input_dir), input_dir)


def test_refinement_resumes_from_stored_coefficients(spark, awkward_dir, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/coefficients")
    with pytest.raises(RuntimeError, match="unconfirmed"):
        datasets.refine_models(spark, awkward_dir, tmp_path, max_passes=1)
    assert table.versions() == [0]
    for _ in range(2):
        assert_refined(
            datasets.refine_models(spark, awkward_dir, tmp_path), awkward_dir
        )
        assert table.versions() == [0, 1]


def test_refinement_handles_large_feature_offsets(spark, tmp_path):
    offsets = [2e13, 1e14, -1.7e15]
    samples = [
        (100 * dataset_id + i, dataset_id, [offset + i], float(i))
        for dataset_id, offset in enumerate(offsets)
        for i in range(100)
    ]
    input_dir = save(
        tmp_path, "fit_samples", to_records("sample_id dataset_id features y", samples)
    )
    for dataset_id, terms in brute.group_rows(
        collect_rows(datasets.refine_models(spark, input_dir)), "dataset_id"
    ).items():
        intercept, slope = (Fraction(term["coef"]) for term in terms)
        mse = float(
            sum(
                (i - intercept - slope * Fraction(offsets[dataset_id] + i)) ** 2
                for i in range(100)
            )
            / 100
        )
        assert mse <= 1e-6 * np.mean(np.arange(100) ** 2) and terms[0][
            "mse"
        ] == pytest.approx(mse, abs=1e-9)


def test_resumed_refinement_detects_changed_samples(spark, tiny_dir, tmp_path):
    samples = load_table(tiny_dir, "fit_samples")
    datasets.refine_models(
        spark, save(tmp_path / "old", "fit_samples", samples[:200]), tmp_path / "out"
    )
    input_dir = save(
        tmp_path / "new",
        "fit_samples",
        [sample for sample in samples if sample["dataset_id"] != 1],
    )
    assert_refined(
        datasets.refine_models(spark, input_dir, tmp_path / "out"), input_dir
    )


def test_samples_are_scored_with_matching_stored_model(spark, data_dir):
    models = {
        key: brute.solve_least_squares(*to_design_matrix_and_labels(samples))
        for key, samples in load_problems(data_dir).items()
    }
    expected = []
    for sample in load_table(data_dir, "fit_samples"):
        features = sample["features"]
        outcome = ("bad_features", None)
        if features and all(map(brute.present, features)):
            coefs = models.get((sample["dataset_id"], len(features)))
            outcome = (
                ("no_model", None) if coefs is None else ("ok", coefs @ [1, *features])
            )
        expected.append(
            (
                sample["sample_id"],
                sample["dataset_id"],
                brute.present(sample["y"]),
                *outcome,
            )
        )
    expected = to_records("sample_id dataset_id labelled verdict predicted", expected)
    assert_rows_equal(
        datasets.predict_from_stored_models(spark, data_dir),
        expected,
        "sample_id",
        absolute=1e-6,
    )


def test_stored_models_score_unseen_samples(spark, tmp_path):
    columns = "sample_id dataset_id features y"
    input_dir = save(
        tmp_path,
        "fit_samples",
        to_records(columns, [(i, 1, [2.0], 4.0 + i) for i in range(3)]),
    )
    datasets.predict_from_stored_models(spark, input_dir, tmp_path)
    unseen_df = spark.createDataFrame(
        [(1, [3.0]), (1, [3.0, 1.0]), (2, [])],
        "dataset_id bigint, features array<double>",
    )
    predictions = sorted(
        datasets.predict_samples(
            unseen_df, spark.read.parquet(f"{tmp_path}/dataset_models")
        ).collect()
    )
    assert [row.verdict for row in predictions] == ["ok", "no_model", "bad_features"]
    assert [row.predicted for row in predictions] == [pytest.approx(7), None, None]


def test_long_series_fits_are_accurate_across_x_offsets_and_scales(
    spark, tmp_path, settings
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "3000")
    x_transforms = [
        lambda i: 1950 + i / 700,
        lambda i: 2024 + i / 31557600,
        lambda i: 1.7e12 + i,
        lambda i: 1.7e15 + i,
    ]
    x_transforms.append(lambda i: (1.7e15 + i) * (i > 0))
    index_arrays = [np.arange(size) for size in (512, 513, 50_000)]
    curves = [
        (x_transform(i), 100 * np.sin(i / 60))
        for i in index_arrays
        for x_transform in x_transforms
    ]
    points = [
        (curve_id, *point)
        for curve_id, curve in enumerate(curves)
        for point in zip(*curve)
    ]
    rows = to_records(
        "point_id curve_id x y", [(i, *point) for i, point in enumerate(points)]
    )
    for part in range(3):
        input_dir = save(tmp_path, "curve_points", rows[part::3], part)
    expected = [brute.PolynomialFit(x, y, 5)(x) for x, y in curves]
    smoothed = brute.column(
        collect_rows(series.smooth_series(spark, input_dir).orderBy("point_id")),
        "fitted",
    )
    assert np.abs(smoothed - np.concatenate(expected)).max() < 1e-6
    curve_df = series.read_usable_points(spark, input_dir).filter(
        f"curve_id = {len(curves) - 2}"
    )
    model = PolynomialLeastSquares(inputCol="x", labelCol="y", degree=5).fit(curve_df)
    assert (
        np.abs(
            brute.column(
                collect_rows(model.transform(curve_df).orderBy("x")), "prediction"
            )
            - expected[-2]
        ).max()
        < 1e-6
    )


def test_degree_selection_is_shift_invariant(spark, tmp_path):
    noise = np.random.default_rng(0).normal(size=4000)

    def select_degree_at_offset(offset):
        points = to_records(
            "point_id curve_id x y",
            [(i, 1, offset + i, np.sin(i / 600) + noise[i]) for i in range(4000)],
        )
        return series.select_degrees(
            spark, save(tmp_path / str(offset), "curve_points", points)
        )

    assert_rows_equal(
        select_degree_at_offset(1.7e15),
        select_degree_at_offset(0.0),
        "curve_id",
        rel=1e-9,
    )


def test_smoothing(spark, data_dir):
    expected = [
        (point["point_id"], curve_id, value, len(points) <= 5)
        for curve_id, points in load_curves(data_dir).items()
        for point, value in zip(
            points,
            brute.PolynomialFit(*to_xy_arrays(points), 5)(to_xy_arrays(points)[0]),
        )
    ]
    columns = "point_id curve_id fitted too_few"
    assert_rows_equal(
        series.smooth_series(spark, data_dir), to_records(columns, expected), "point_id"
    )


def test_degree_selection(spark, data_dir):
    expected = []
    for curve_id, points in load_curves(data_dir).items():
        train, (x, y) = (
            to_xy_arrays(subset) for subset in brute.split(points, "point_id")
        )
        mse_by_degree = {
            k: np.mean((y - brute.PolynomialFit(*train, k)(x)) ** 2)
            for k in range(1, 11)
            if k < len(set(train[0]))
        }
        if mse_by_degree:
            best_degree = min(
                k
                for k in mse_by_degree
                if mse_by_degree[k] <= min(mse_by_degree.values()) + 1e-6
            )
            expected.append(
                (
                    curve_id,
                    len(points),
                    len(mse_by_degree),
                    best_degree,
                    mse_by_degree[best_degree],
                )
            )
    columns = "curve_id n n_candidates best_k mse"
    assert_rows_equal(
        series.select_degrees(spark, data_dir),
        to_records(columns, expected),
        "curve_id",
    )
