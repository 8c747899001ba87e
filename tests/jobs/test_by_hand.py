"""Job tests with small inputs and manually computed expected results."""

import math
import random
from datetime import date

from plumbline.plans.houses import sales, screening
from plumbline.plans.houses.stored_models import evaluate_price_models
from plumbline.plans.temperatures.readings import country_coverage
from plumbline.plans.temperatures.stored_models import evaluate_seasonal_models
from tests.support import awkward
from tests.support.compare import to_records
from tests.support.files import save


def make_sale(row_id, **overrides):
    return awkward.generate_sale(random.Random(0), row_id, **overrides)


def make_reading(row_id, country, city, obs_date, temp_c):
    return awkward.generate_reading(random.Random(0), obs_date, 1) | dict(
        row_id=row_id, country=country, city=city, temp_c=temp_c
    )


def test_scatter_bins_cover_range_of_valid_sales(spark, tmp_path):
    cases = [(1, 100.0), (6, 102.0), (11, 200.0), (11, 199.0), (50, math.nan)]
    input_dir = save(
        tmp_path,
        "house_sales",
        [
            make_sale(i, grade=grade, price=price)
            for i, (grade, price) in enumerate(cases)
        ],
    )
    bin_counts = sorted(screening.price_scatter_density(spark, input_dir).collect())
    assert [row[1:] for row in bin_counts if row.feature == "grade"] == [
        (0, 0, 1),
        (25, 1, 1),
        (49, 49, 2),
    ]
    assert [row[1:] for row in bin_counts if row.feature == "floors"] == [
        (0, 0, 1),
        (0, 1, 1),
        (0, 49, 2),
    ]


def test_listed_and_unlisted_sales_treat_null_and_zero_as_distinct_join_keys(
    spark, tmp_path
):
    save(
        tmp_path,
        "house_sales",
        [
            make_sale(i, house_id=house_id)
            for i, house_id in enumerate([7, 7, 0, None, 8, 8])
        ],
    )
    for listed_house_ids, expected_row_ids in [
        ([7, 7, None, 99], [0, 1, 3]),
        ([0], [2]),
    ]:
        input_dir = save(
            tmp_path,
            "house_listings",
            to_records("listing_id house_id", enumerate(listed_house_ids)),
        )
        assert (
            sorted(
                row.row_id
                for row in sales.sales_of_listed_houses(spark, input_dir).collect()
            )
            == expected_row_ids
        )
        unlisted_row_ids = sorted(
            row.row_id
            for row in sales.sales_of_unlisted_houses(spark, input_dir).collect()
        )
        assert unlisted_row_ids == [
            row_id for row_id in range(6) if row_id not in expected_row_ids
        ]


def test_coverage_counts_only_clean_readings(spark, tmp_path):
    first_date = date(2020, 1, 5)
    last_date = date(2021, 1, 5)
    rows = [
        ("A", "x", first_date, 1.0),
        ("A", "y", last_date, 2.0),
        ("A", "z", date(2022, 6, 1), 50.0),
    ]
    rows += [("A ", "x", first_date, -99.0), (None, "x", first_date, 1.0)]
    input_dir = save(
        tmp_path, "city_temps", [make_reading(i, *row) for i, row in enumerate(rows)]
    )
    coverage = sorted(country_coverage(spark, input_dir).collect())
    assert coverage == [
        ("A", 3, 2, 2, 1, first_date, last_date),
        ("A ", 1, 0, 0, 0, None, None),
    ]


def test_seasonal_models_are_evaluated_for_every_country(spark, tmp_path):
    rows = [
        ("A", "x", date(2020, 1, 1), 4.0),
        ("A", "x", date(2021, 1, 3), 10.0),
        ("B", "x", date(2020, 1, 2), 0.0),
    ]
    save(tmp_path, "city_temps", [make_reading(i, *row) for i, row in enumerate(rows)])
    models = [
        (1, "B", [1.0, 2.0]),
        (2, None, [0.0, 0.0, 1.0]),
        (3, "A", [5.0]),
        (4, "A", [1.0, None]),
    ]
    input_dir = save(
        tmp_path, "temp_models", to_records("model_id country coefs", models)
    )
    errors = sorted(evaluate_seasonal_models(spark, input_dir).collect())
    assert errors == [
        (1, "A", 2, 5, 1),
        (1, "B", 1, 25, 0),
        (2, "A", 2, 5, 1),
        (2, "B", 1, 16, 0),
    ]


def test_price_models_resolve_features_by_name(spark, tmp_path):
    rows = [
        make_sale(1, grade=2, floors=1.0, price=30.0),
        make_sale(2, grade=3, floors=2.0, price=45.0),
        make_sale(3, bedrooms=0),
    ]
    save(tmp_path, "house_sales", rows)
    models = [
        (1, True, ["grade"], [9.0, 10.0]),
        (2, False, ["grade", "floors"], [10.0, 5.0]),
    ]
    models += [(3, True, ["grade"], [1.0]), (4, False, ["Grade"], [1.0])]
    input_dir = save(
        tmp_path,
        "price_models",
        to_records("model_id include_intercept feature_names coefs", models),
    )
    assert sorted(evaluate_price_models(spark, input_dir).collect()) == [
        (1, True, 2, 18.5, 6.25),
        (2, True, 2, 25, 0),
        (3, False, 0, None, None),
        (4, False, 0, None, None),
    ]
