import pytest
from pyspark.sql import functions as F

from plumbline.operators import resampling, sampling
from plumbline.operators.ordering import sort_with_row_number
from tests.support import brute
from tests.support.compare import get_physical_plan, collect_rows


def ids(spark, size):
    return spark.range(size).selectExpr(
        "id AS row_id", "if(id % 3 = 0, NULL, id % 40 + id div 900 * id) AS key"
    )


def get_training_ids(split_df):
    return {row["row_id"] for row in split_df.filter("side = 'train'").collect()}


@pytest.mark.parametrize(
    ("n", "percent", "size"),
    [(10, 75, 7), (10, 0, 0), (10, 100, 10), (100, 29, 28), (1, 75, 0), (0, 75, 0)],
)
def test_split_has_exact_size(spark, n, percent, size):
    train_ids = get_training_ids(sampling.split(ids(spark, n), "row_id", percent))
    assert len(train_ids) == size
    assert train_ids == {
        row["row_id"]
        for row in brute.split(collect_rows(ids(spark, n)), percent=percent)[0]
    }


def test_split_does_not_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        sampling.split(ids(spark, 100), "row_id")
    )


def test_split_rejects_percent_above_100(spark):
    with pytest.raises(ValueError, match="between 0 and 100"):
        sampling.split(ids(spark, 10), "row_id", 101)


def test_oversized_digest_buckets_are_searched_in_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(sampling, "PASS_DIGITS", 1)
    monkeypatch.setattr(sampling, "SORTED_DIGESTS", 3)
    df = ids(spark, 1000)
    rows = collect_rows(df)
    expected = {row["row_id"] for row in brute.split(rows)[0]}
    assert get_training_ids(sampling.split(df.repartition(5), "row_id")) == expected
    expected = {
        row["row_id"]
        for group in brute.group_rows(rows, "key").values()
        for row in brute.split(group, percent=29)[0]
    }
    assert (
        get_training_ids(sampling.split_within_groups(df, "row_id", ["key"], 29))
        == expected
    )


def test_hash_split_depends_on_seed_but_not_on_other_rows(spark):
    small_train_ids, large_train_ids = (
        get_training_ids(sampling.split_by_hash(ids(spark, size), "row_id"))
        for size in (500, 900)
    )
    assert small_train_ids == {row_id for row_id in large_train_ids if row_id < 500}
    assert small_train_ids != get_training_ids(
        sampling.split_by_hash(ids(spark, 500), "row_id", seed=1)
    )


@pytest.mark.parametrize("margin", [resampling.CUT_MARGIN, 0.5])
def test_packed_samples_match_individual_draws(spark, settings, monkeypatch, margin):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(resampling, "CUT_MARGIN", margin)
    df = ids(spark, 1000)
    trials = resampling.trial_grid([0, 1, 2, 29, 50, 99, 100], 19)
    rows = collect_rows(df)
    expected = {
        (row["key"], index)
        for index, (pct, rep) in enumerate(trials)
        for row in brute.split(rows, percent=pct, seed=f"42:{pct}:{rep}")[0]
    }
    samples_df = resampling.explode_samples(
        resampling.draw_samples(df, len(rows), "row_id", "key", trials)
    )
    assert set(map(tuple, samples_df.select("key", "trial").collect())) == expected


def test_row_numbering_spreads_duplicates_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 2001) AS value"
    )
    numbered_rows = (
        sort_with_row_number(df, ["value"], "number")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [row["number"] for row in numbered_rows] == list(range(1, 4001))
    assert [row["value"] for row in numbered_rows] == sorted(
        row["value"] for row in df.collect()
    )
    assert len({row["task"] for row in numbered_rows if row["value"] == 2001}) > 3
