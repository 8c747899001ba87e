import numpy as np
import pytest
from pyspark.sql import functions as F

from plumbline.functions.measures import round_half_even
from plumbline.operators import summaries
from plumbline.operators.least_squares import collect_factors, factorize
from plumbline.operators.statistics import (
    compute_group_statistics,
    compute_label_correlations,
)
from tests.support import brute
from tests.support.compare import collect_rows


def test_single_row_group_has_null_stddev_and_null_keys_are_dropped(spark):
    df = spark.createDataFrame(
        [("a", 10), ("a", 12), ("a", 14), ("b", 5), (None, 1)], "key string, value int"
    )
    stats_df = compute_group_statistics(df, ["key"], "value")
    assert sorted(map(tuple, stats_df.collect())) == [
        ("a", 3, 12, 2),
        ("b", 1, 5, None),
    ]


def test_correlation_is_zero_for_constant_and_invariant_to_large_offset(spark):
    rows = [(x, 0.1, x + 1e12, y) for x, y in enumerate([1, 3, 2, 5])]
    df = spark.createDataFrame(rows, ["x", "flat", "far", "y"])
    stats = {
        row["feature"]: row
        for row in compute_label_correlations(df, ["x", "flat", "far"], "y").collect()
    }
    assert (
        stats["x"]["corr"] == pytest.approx(0.831522, abs=1e-6) == stats["far"]["corr"]
    )
    assert (
        stats["flat"]["corr"],
        stats["flat"]["covariance"],
        stats["flat"]["feature_std"],
    ) == (0, 0, 0)


def test_round_half_even_uses_binary_float_value(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1.015,)], "value double")
    assert [row[0] for row in df.select(round_half_even(F.col("value"))).collect()] == [
        0.12,
        2.68,
        1.01,
    ]


@pytest.mark.parametrize("tasks_per_lane", [summaries.TASKS_PER_LANE, 1])
def test_factors_are_independent_of_batching_partitioning_and_merge_fan_in(
    spark, settings, monkeypatch, tasks_per_lane
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(summaries, "TASKS_PER_LANE", tasks_per_lane)
    df = spark.range(0, 900, numPartitions=13).selectExpr(
        "if(id % 3 = 0, NULL, string(id % 50)) AS key",
        "sin(id) AS a",
        "id AS b",
        "cos(id) AS y",
    )
    factors = collect_factors(factorize(df, ["a", "b"], "y", ["key"]), ["key"])
    groups = brute.group_rows(collect_rows(df), "key")
    assert len(factors) == len(groups)
    for key, group in groups.items():
        design_matrix = brute.build_design_matrix(group, ["a", "b", "y"])
        factor = factors[(key,)]
        assert factor.n == len(group) and factor.matrix.shape == (4, 4)
        np.testing.assert_allclose(
            factor.matrix.T @ factor.matrix, design_matrix.T @ design_matrix, atol=1e-8
        )
