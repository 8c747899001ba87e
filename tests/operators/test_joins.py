import pytest

from plumbline.operators import joins
from plumbline.operators.keys import merge_duplicates
from tests.support.compare import assert_rows_equal, get_physical_plan


@pytest.fixture
def rows(spark):
    skewed_key_expr = (
        "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN id div 6 ELSE id % 2 END"
    )
    return spark.range(3000).selectExpr("id", f"{skewed_key_expr} AS key")


@pytest.fixture
def per_key(spark):
    return spark.range(0, 400, 2).selectExpr(
        "nullif(id, 2) AS key", "array(struct(string(id) AS text)) AS value"
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.DEFAULT_BROADCAST_BYTES, 1000])
@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_adaptive_join_matches_plain_join(
    rows, per_key, settings, how, null_safe, broadcast_bytes
):
    settings(joins.BROADCAST_CONFIG_KEY, broadcast_bytes)
    lookup_df = per_key.withColumnRenamed("key", "other")
    expected_df = rows.join(
        lookup_df,
        (
            rows.key.eqNullSafe(lookup_df.other)
            if null_safe
            else rows.key == lookup_df.other
        ),
        how,
    )
    joined_df = joins.adaptive_join(rows, per_key, ["key"], how, null_safe)
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (
        broadcast_bytes == 1000
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == (broadcast_bytes != 1000)
    assert_rows_equal(joined_df, expected_df.drop("other"), "id")


def test_adaptive_join_spreads_hot_key_across_partitions(spark, per_key, settings):
    settings(joins.BROADCAST_CONFIG_KEY, 1000)
    settings("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "int(if(id % 4 = 0, id % 400, 0)) AS key", "1 AS salt"
    )
    joined_df = joins.adaptive_join(skewed_df, per_key, ["key"])
    assert joined_df.columns == ["key", "salt", "value"]
    partition_counts = (
        joined_df.selectExpr("key", "spark_partition_id() AS task")
        .filter("key = 0")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        len(partition_counts) > 3
        and sum(count for _, count in partition_counts) == 30_100
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.DEFAULT_BROADCAST_BYTES, 100])
def test_cross_join_returns_each_row_model_pair_once(spark, settings, broadcast_bytes):
    settings(joins.BROADCAST_CONFIG_KEY, broadcast_bytes)
    pairs_df = joins.cross_join_models(spark.range(5), spark.range(12).toDF("model_id"))
    assert sorted(map(tuple, pairs_df.collect())) == [
        (row_id, model_id) for row_id in range(5) for model_id in range(12)
    ]


def test_cross_join_without_models_is_empty(spark):
    assert joins.cross_join_models(
        spark.range(5), spark.range(0).toDF("model_id")
    ).isEmpty()


def test_merge_duplicates_keeps_first_row_and_mean_label(spark):
    sales_df = spark.createDataFrame(
        [(2, 7, 9, 300.0), (1, 7, None, 100.0), (3, 8, 6, 50.0), (4, None, 6, 70.0)],
        "row_id int, id int, grade int, price double",
    )
    merged_df = merge_duplicates(sales_df, "id", "row_id", "price", "n")
    assert sorted(map(tuple, merged_df.collect())) == [
        (1, 7, None, 200.0, 2),
        (3, 8, 6, 50.0, 1),
    ]
