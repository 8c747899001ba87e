import math
import random

import pyarrow.parquet as pq
import pytest

from plumbline.operators.checks import InsufficientRowsError
from plumbline.plans.houses import neighbourhoods, preparation, rules, sales, screening
from plumbline.sources.tables import SCHEMAS, read_table
from tests.support import awkward
from tests.support.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.support.files import save


def make_sales_df(spark, row_overrides):
    rows = [
        awkward.generate_sale(random.Random(row_id), row_id, **overrides)
        for row_id, overrides in enumerate(row_overrides)
    ]
    return spark.createDataFrame(rows, SCHEMAS["house_sales"])


def test_validation_rule_edge_cases(spark):
    cases = [
        ({"bedrooms": 2, "bathrooms": 1.0, "sqft_living": 45}, True),
        ({"bedrooms": 2, "bathrooms": 1.0, "sqft_living": 44}, False),
        ({"yr_built": 1990, "yr_renovated": 1990}, True),
        ({"yr_built": 1990, "yr_renovated": 1991}, False),
        ({"house_id": None, "price": -1.0, "sale_date": "junk"}, True),
        ({"sale_date": None}, False),
        ({"bedrooms": 0}, False),
        ({"floors": math.nan}, False),
        ({"lat": -math.inf}, False),
    ]
    valid_ids = {
        row["row_id"]
        for row in rules.valid_sales(
            make_sales_df(spark, [overrides for overrides, _ in cases])
        ).collect()
    }
    assert valid_ids == {
        row_id for row_id, (_, is_valid) in enumerate(cases) if is_valid
    }


def test_rule_can_be_overridden_by_config(spark, settings):
    settings(
        f"{rules.RULE_CONF_KEY}.renovation",
        "yr_renovated = 0 OR yr_renovated >= yr_built",
    )
    sales_df = make_sales_df(
        spark, [{"yr_built": 1990, "yr_renovated": year} for year in (0, 1980, 2005)]
    )
    assert {row["yr_renovated"] for row in rules.valid_sales(sales_df).collect()} == {
        0,
        2005,
    }


@pytest.mark.parametrize("step", [rules.valid_sales, rules.repaired])
def test_cleaning_is_idempotent_and_does_not_shuffle(spark, awkward_dir, step):
    cleaned_df = step(read_table(spark, awkward_dir, "house_sales"))
    assert_rows_equal(step(cleaned_df), cleaned_df, "row_id")
    assert "Exchange" not in get_physical_plan(cleaned_df)


@pytest.mark.parametrize(
    ("step", "column"),
    [
        (rules.valid_sales, "floors"),
        (preparation.prepare_for_training, "sqft_above"),
        (preparation.prepare_for_scoring, "grade"),
    ],
)
def test_missing_column_error_includes_column_name(spark, step, column):
    with pytest.raises(ValueError, match=column):
        step(make_sales_df(spark, [{}]).drop(column))


def test_preparation_raises_on_insufficient_houses(spark):
    with pytest.raises(InsufficientRowsError, match="found 14"):
        preparation.prepare_for_training(
            make_sales_df(spark, [{}] * 14 + [{"house_id": 0}])
        )
    with pytest.raises(InsufficientRowsError, match="found 14"):
        preparation.prepare_for_scoring(
            make_sales_df(spark, [{}] * 14 + [{"lon": None}])
        )


def test_train_and_test_features_must_match(spark):
    sales_df = make_sales_df(spark, [{}] * 15)
    with pytest.raises(ValueError, match="pool_area"):
        preparation.prepare_test_set(
            preparation.TrainTestSplit(
                sales_df, sales_df.selectExpr("*", "1 AS pool_area")
            )
        )


def test_neighbourhood_means_reject_unknown_features_and_empty_input(
    spark, tiny_dir, tmp_path
):
    with pytest.raises(ValueError, match="pool_area"):
        neighbourhoods.neighbourhood_means(spark, tiny_dir, ("pool_area",))
    with pytest.raises(InsufficientRowsError):
        neighbourhoods.neighbourhood_means(spark, save(tmp_path, "house_sales", []))


def test_audit_counts_match_quarantined_rows(spark, awkward_dir, tmp_path):
    dropped_counts = {
        row["rule_name"]: row["n_dropped"]
        for row in sales.audit_rules(spark, awkward_dir, tmp_path).collect()
    }
    quarantined_counts = dict(
        spark.read.parquet(f"{tmp_path}/quarantine")
        .groupBy("rule_name")
        .count()
        .collect()
    )
    assert quarantined_counts == {
        name: count for name, count in dropped_counts.items() if count
    }


def test_register_export_is_sorted_across_files(spark, awkward_dir, tmp_path, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row_count = sales.export_register(spark, awkward_dir, tmp_path).count()
    files = sorted((tmp_path / "register").glob("*.parquet"))
    assert len(files) > 1
    sort_numbers = [
        sort_no
        for file in files
        for sort_no in pq.read_table(file)["sort_no"].to_pylist()
    ]
    assert sort_numbers == list(range(1, row_count + 1))


def test_reports_handle_empty_input(spark, tmp_path):
    input_dir = save(tmp_path, "house_sales", [])
    assert [row[2:] for row in sales.audit_rules(spark, input_dir).collect()] == [
        (0, 0, 0)
    ] * 7
    assert [
        row[1:] for row in screening.attribute_correlations(spark, input_dir).collect()
    ] == [(0, *[None] * 4)] * 14
    assert [
        row[2:]
        for row in screening.attribute_correlation_matrix(spark, input_dir).collect()
    ] == [(0, None)] * 105
    jobs = (
        screening.price_scatter_density,
        preparation.assign_sides,
        preparation.sample_sales,
        sales.repeat_sales,
    )
    for job in jobs:
        assert collect_rows(job(spark, input_dir)) == []
