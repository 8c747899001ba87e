import random
from datetime import date, timedelta

import numpy as np
import pytest

from plumbline.operators import trimming
from plumbline.operators.checks import InsufficientRowsError
from plumbline.plans.temperatures import cities, curves
from tests.support import awkward, brute
from tests.support.compare import assert_rows_equal, to_records, collect_rows
from tests.support.files import load_table, save

DEGREES = range(1, 11)


@pytest.fixture(scope="session")
def readings(data_dir):
    return brute.clean_readings(load_table(data_dir, "city_temps"))


@pytest.fixture(scope="session")
def countries(readings):
    return brute.group_rows(readings, "country")


@pytest.fixture(scope="session")
def city_fits(readings):
    eligible_cities = brute.get_groups_with_min_coverage(readings, "country", "city")
    return [
        (key, city_rows, brute.fit_seasonal_curve(city_rows))
        for key, city_rows in eligible_cities.items()
    ]


def expected_degree_losses(readings):
    train, test = brute.split(readings)
    losses = {
        k: brute.seasonal_mse(test, brute.fit_seasonal_curve(train, k)) for k in DEGREES
    }
    return [(k, len(train), len(test), round(loss, 2)) for k, loss in losses.items()]


def expected_polynomial_terms(readings):
    terms = [
        (k, *term, len(readings))
        for k in DEGREES
        for term in enumerate(brute.fit_seasonal_curve(readings, k).coefs)
    ]
    return to_records("k exponent coef n", terms)


def test_degree_sweep(spark, data_dir, countries):
    assert_rows_equal(
        curves.degree_sweep(spark, data_dir),
        to_records(
            "k n_train n_test loss", expected_degree_losses(countries["Israel"])
        ),
        "k",
    )


def test_best_degrees(spark, data_dir, countries):
    expected = []
    for country, country_rows in countries.items():
        if brute.get_groups_with_min_coverage(brute.split(country_rows)[0], "country"):
            loss, k = min(
                (loss, k) for k, _, _, loss in expected_degree_losses(country_rows)
            )
            expected.append((country, k, loss))
    assert_rows_equal(
        curves.select_best_degrees(spark, data_dir),
        to_records("country best_k loss", expected),
        "country",
    )


@pytest.mark.parametrize("job", [curves.pooled_curve_losses, curves.home_curve_losses])
def test_losses_on_other_countries(spark, data_dir, readings, countries, job):
    curve = brute.fit_seasonal_curve(
        readings if job is curves.pooled_curve_losses else countries["Israel"]
    )
    other_countries = {
        country: rows for country, rows in countries.items() if country != "Israel"
    }
    expected = [
        (country, len(rows), round(brute.seasonal_mse(rows, curve), 2))
        for country, rows in other_countries.items()
    ]
    assert_rows_equal(
        job(spark, data_dir), to_records("country n loss", expected), "country"
    )


def test_stored_polynomials_use_unscaled_day_of_year(spark, data_dir, countries):
    stored = curves.fit_country_polynomials(spark, data_dir)
    assert_rows_equal(
        stored, expected_polynomial_terms(countries["Israel"]), "k exponent", absolute=0
    )


def test_underdetermined_fit_warns_and_returns_minimum_norm_coefficients(
    spark, tmp_path
):
    days = [date(2020, 1, 1), date(2020, 6, 9), date(2020, 12, 31)] * 2 + [
        date(2020, 3, 3)
    ]
    rng = random.Random(0)
    rows = [
        awkward.generate_reading(rng, day, 1) | {"row_id": i, "country": "Israel"}
        for i, day in enumerate(days)
    ]
    input_dir = save(tmp_path, "city_temps", rows)
    readings = brute.clean_readings(rows)
    with pytest.warns(UserWarning, match="Degree 10"):
        assert_rows_equal(
            curves.fit_country_polynomials(spark, input_dir),
            expected_polynomial_terms(readings),
            "k exponent",
            absolute=0,
        )
    with pytest.warns(UserWarning, match="Degree 10"):
        assert_rows_equal(
            curves.degree_sweep(spark, input_dir),
            to_records("k n_train n_test loss", expected_degree_losses(readings)),
            "k",
        )


@pytest.mark.parametrize(
    "job",
    [
        curves.degree_sweep,
        curves.home_curve_losses,
        curves.fit_country_polynomials,
        curves.curve_from_sample,
    ],
)
def test_raises_on_insufficient_readings(spark, tmp_path, job):
    other_country_rows = [
        awkward.generate_reading(random.Random(i))
        | {"row_id": i, "country": "Elsewhere"}
        for i in range(20)
    ]
    with pytest.raises(InsufficientRowsError):
        job(spark, save(tmp_path, "city_temps", other_country_rows))


def test_ten_percent_sample_mse_is_close_to_full_fit(spark, data_dir, readings):
    rows = sorted(
        collect_rows(curves.curve_from_sample(spark, data_dir)),
        key=lambda row: row["exponent"],
    )
    mse = brute.seasonal_mse(
        readings, np.polynomial.Polynomial(brute.column(rows, "coef"))
    )
    n = len(readings)
    assert [(row["exponent"], row["n"], row["n_sample"]) for row in rows] == [
        (i, n, n // 10) for i in range(6)
    ]
    assert rows[0]["mse"] == pytest.approx(mse, rel=1e-9)
    assert mse <= (1 + 1000 / n) * brute.seasonal_mse(
        readings, brute.fit_seasonal_curve(readings)
    )


def test_latest_year_backtest(spark, data_dir, countries):
    latest_year = max(row["obs_date"].year for row in countries["Israel"])
    curve = brute.fit_seasonal_curve(
        [row for row in countries["Israel"] if row["obs_date"].year < latest_year]
    )
    expected = []
    holdout_rows = [
        row for row in countries["Israel"] if row["obs_date"].year == latest_year
    ]
    for month, month_rows in brute.group_rows(holdout_rows, "obs_month").items():
        residuals = brute.seasonal_residuals(month_rows, curve)
        expected.append(
            (
                latest_year,
                month,
                len(month_rows),
                np.mean(residuals**2),
                residuals.var(),
            )
        )
    backtest = curves.backtest_latest_year(spark, data_dir)
    assert_rows_equal(
        backtest, to_records("year obs_month n mse residual_var", expected), "obs_month"
    )


def test_city_trends(spark, data_dir, readings):
    expected = []
    for key, city_rows in brute.get_groups_with_min_coverage(
        readings, "country", "city"
    ).items():
        days = np.array([row["obs_date"].toordinal() for row in city_rows])
        temps = brute.column(city_rows, "temp_c")
        if np.ptp(days) >= 730:
            design_matrix = np.column_stack(
                [
                    (days - days[0]) / 3652.5,
                    np.vander(brute.column(city_rows, "day_of_year") / 366, 6),
                ]
            )
            coefs = brute.solve_least_squares(design_matrix, temps)
            expected.append(
                (
                    *key,
                    len(city_rows),
                    coefs[0],
                    np.mean((temps - design_matrix @ coefs) ** 2),
                )
            )
    trends = cities.fit_city_trends(spark, data_dir)
    assert_rows_equal(
        trends,
        to_records("country city n degrees_per_decade mse", expected),
        "country city",
    )


def test_transfer_matrix(spark, data_dir, readings, countries):
    country_curves = {
        country: brute.fit_seasonal_curve(rows)
        for country, rows in brute.get_groups_with_min_coverage(
            readings, "country"
        ).items()
    }
    expected = [
        (source, target, len(rows), brute.seasonal_mse(rows, curve))
        for source, curve in country_curves.items()
        for target, rows in countries.items()
    ]
    key = "train_country test_country"
    assert_rows_equal(
        curves.compute_transfer_matrix(spark, data_dir),
        to_records(f"{key} n mse", expected),
        key,
    )


def test_city_curves(spark, data_dir, city_fits):
    days = range(1, 367)
    expected = [
        (*key, day, value, len(city_rows))
        for key, city_rows, curve in city_fits
        for day, value in zip(days, curve(days))
    ]
    key = "country city day_of_year"
    assert_rows_equal(
        cities.write_city_curves(spark, data_dir),
        to_records(f"{key} predicted n", expected),
        key,
    )


def test_anomalies(spark, data_dir, city_fits):
    expected = []
    for key, city_rows, curve in city_fits:
        rmse = np.sqrt(brute.seasonal_mse(city_rows, curve))
        for row, residual in zip(city_rows, brute.seasonal_residuals(city_rows, curve)):
            if abs(residual) > max(3 * rmse, 1e-6):
                expected.append(
                    (
                        row["row_id"],
                        *key,
                        row["obs_date"],
                        row["temp_c"],
                        residual,
                        rmse,
                    )
                )
    columns = "row_id country city obs_date temp_c residual rmse"
    assert_rows_equal(
        cities.detect_curve_anomalies(spark, data_dir),
        to_records(columns, expected),
        "row_id",
    )


def test_yearly_offsets(spark, data_dir, city_fits):
    rows = [
        row | {"residual": residual}
        for _, city_rows, curve in city_fits
        for row, residual in zip(city_rows, brute.seasonal_residuals(city_rows, curve))
    ]
    expected = []
    for key, group in brute.group_rows(rows, "country", "obs_year").items():
        residuals = brute.column(group, "residual")
        expected.append(
            (
                *key,
                len(group),
                len(brute.group_rows(group, "city")),
                residuals.mean(),
                residuals.var(),
            )
        )
    columns = "country obs_year n n_cities mean_residual residual_var"
    assert_rows_equal(
        cities.compute_yearly_offsets(spark, data_dir),
        to_records(columns, expected),
        "country obs_year",
    )


@pytest.mark.parametrize("in_task_limit", [trimming.MAX_POINTS_IN_TASK, 300])
def test_in_task_and_multi_pass_trimmed_fits_match_reference(
    spark, data_dir, city_fits, monkeypatch, in_task_limit
):
    monkeypatch.setattr(trimming, "MAX_POINTS_IN_TASK", in_task_limit)
    expected = []
    for key, city_rows, _ in city_fits:
        fit_rows = city_rows
        for n_fits in range(1, 11):
            residuals = brute.seasonal_residuals(
                fit_rows, brute.fit_seasonal_curve(fit_rows)
            )
            mse = np.mean(residuals**2)
            inliers = [
                row
                for row, residual in zip(fit_rows, residuals)
                if abs(residual) <= max(3 * np.sqrt(mse), 1e-6)
            ]
            if n_fits == 10 or len(inliers) == len(fit_rows):
                break
            fit_rows = inliers
        expected.append((*key, len(city_rows), len(fit_rows), n_fits, mse))
    columns = "country city n n_kept n_fits mse"
    assert_rows_equal(
        cities.fit_trimmed_city_curves(spark, data_dir),
        to_records(columns, expected),
        "country city",
    )


def test_missing_days_are_imputed_from_city_curve(spark, data_dir):
    expected = []
    for city, city_rows in brute.get_groups_with_min_coverage(
        brute.clean_readings(load_table(data_dir, "city_temps")), "country", "city"
    ).items():
        rows_by_date = brute.group_rows(city_rows, "obs_date")
        predictions = brute.fit_seasonal_curve(city_rows)(range(367))
        first_date, last_date = min(rows_by_date), max(rows_by_date)
        for day in (
            first_date + timedelta(days)
            for days in range((last_date - first_date).days + 1)
        ):
            value = (
                brute.column(rows_by_date[day], "temp_c").mean()
                if day in rows_by_date
                else predictions[day.timetuple().tm_yday]
            )
            expected.append((*city, day, len(rows_by_date.get(day, [])), value))
    key = "country city obs_date"
    assert_rows_equal(
        cities.fill_gaps(spark, data_dir),
        to_records(f"{key} n_readings temp_c", expected),
        key,
        absolute=1e-6,
    )
