"""Streaming jobs produce the same final result regardless of batching, arrival order and failures."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from plumbline.operators.joins import BROADCAST_CONFIG_KEY
from plumbline.plans.temperatures.stored_models import predict_readings
from plumbline.sources.versioned import VersionedTable
from plumbline.streaming import houses, temperatures
from plumbline.streaming.runner import STATE_STORE_CONF, Pace
from tests.support import brute
from tests.support.compare import (
    assert_rows_equal,
    get_physical_plan,
    to_records,
    collect_rows,
)
from tests.support.files import load_table, save

STREAM_CASES = [
    (temperatures.validate_feed, "temp_feed", "message_id"),
    (temperatures.track_monthly_statistics, "temp_feed", "country obs_month"),
    (temperatures.track_model_errors, "temp_feed", "model_id week_start"),
    (temperatures.track_seasonal_curves, "temp_feed", "country day_of_year"),
    (houses.track_listing_estimates, "house_listings", "house_id model_id"),
    (houses.track_houses, "house_sales", "house_id"),
    (houses.track_price_model, "house_sales", "term"),
]


@pytest.mark.parametrize(
    ("job", "table", "key"),
    STREAM_CASES,
    ids=[job.__name__ for job, _, _ in STREAM_CASES],
)
def test_stream_recovers_from_restarts_and_write_failures(
    spark, awkward_dir, tmp_path, monkeypatch, job, table, key
):
    rows = load_table(awkward_dir, table)
    source_dir = str(tmp_path / "in")
    out_dir = tmp_path / "out"
    random.Random(1).shuffle(rows)
    for model_table in ("price_models", "temp_models"):
        save(source_dir, model_table, load_table(awkward_dir, model_table))
    save(source_dir, table, rows[0::3], part=0)
    job(spark, source_dir, out_dir)
    for part in (1, 2):
        save(source_dir, table, rows[part::3], part=part)

    original_write = VersionedTable._write

    def fail_before_writing(*_):
        raise OSError("stopped")

    def fail_after_writing(*args):
        original_write(*args)
        raise OSError("stopped")

    for failing_write in (fail_before_writing, fail_after_writing):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(VersionedTable, "_write", failing_write)
            job(spark, source_dir, out_dir, Pace(files_per_batch=1))
    assert_rows_equal(
        job(spark, source_dir, out_dir, Pace(files_per_batch=1)),
        job(spark, awkward_dir),
        key,
        absolute=1e-5,
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, tiny_dir, tmp_path):
    sales = load_table(tiny_dir, "house_sales")
    source_dir = save(tmp_path / "in", "house_sales", sales[200:], part=0)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            houses.track_houses,
            spark,
            source_dir,
            tmp_path / "out",
            Pace(interval="200 milliseconds"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            staging_dir = Path(save(tmp_path / "staged", "house_sales", sales[:200]))
            (staging_dir / "house_sales.parquet").rename(
                f"{source_dir}/house_sales.parquet/part-1.parquet"
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows_equal(future.result(), houses.track_houses(spark, tiny_dir), "house_id")


def test_processes_file_with_old_modification_time(spark, tiny_dir, tmp_path):
    sales = load_table(tiny_dir, "house_sales")
    source_dir = tmp_path / "in"
    houses.track_houses(
        spark, save(source_dir, "house_sales", sales[200:], part=0), tmp_path / "out"
    )
    save(source_dir, "house_sales", sales[:200], part=1)
    os.utime(source_dir / "house_sales.parquet" / "part-1.parquet", (0, 0))
    resumed_df = houses.track_houses(spark, str(source_dir), tmp_path / "out")
    assert_rows_equal(resumed_df, houses.track_houses(spark, tiny_dir), "house_id")


def test_rejects_table_version_ahead_of_stream(spark, tiny_dir, tmp_path):
    VersionedTable(spark, f"{tmp_path}/running_price_model").replace(
        spark.range(1), version=7
    )
    with pytest.raises(StreamingQueryException, match="expects batch 8"):
        houses.track_price_model(spark, tiny_dir, tmp_path)


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, tiny_dir, tmp_path
):
    houses.track_houses(spark, tiny_dir, tmp_path)
    checkpoint_dir = tmp_path / "houses" / "_progress"
    assert "RocksDBStateStoreProvider" in (checkpoint_dir / "offsets" / "0").read_text()
    assert list(checkpoint_dir.glob("state/0/0/*.changelog"))
    assert [spark.conf.get(key, None) for key in STATE_STORE_CONF] == [None] * len(
        STATE_STORE_CONF
    )


def test_streaming_seasonal_curves_match_batch_fit(spark, data_dir):
    messages = [
        deliveries[0]
        for deliveries in brute.group_rows(
            load_table(data_dir, "temp_feed"), "message_id"
        ).values()
    ]
    expected = [
        (country, day, value, len(readings))
        for country, readings in brute.get_groups_with_min_coverage(
            brute.clean_readings(messages), "country"
        ).items()
        for day, value in enumerate(
            brute.fit_seasonal_curve(readings)(range(1, 367)), 1
        )
    ]
    curves_df = temperatures.track_seasonal_curves(spark, data_dir)
    assert_rows_equal(
        curves_df,
        to_records("country day_of_year predicted n", expected),
        "country day_of_year",
    )


def test_streaming_price_model_matches_batch_fit(spark, data_dir):
    valid_sales = list(filter(brute.is_valid, load_table(data_dir, "house_sales")))
    coefs = brute.fit_price_model(valid_sales, brute.ATTRIBUTE_COLUMNS)
    mse = np.mean(
        brute.price_residuals(valid_sales, coefs, brute.ATTRIBUTE_COLUMNS) ** 2
    )
    expected = [
        (term, coef, len(valid_sales), mse)
        for term, coef in zip(["intercept", *brute.ATTRIBUTE_COLUMNS], coefs)
    ]
    assert_rows_equal(
        houses.track_price_model(spark, data_dir),
        to_records("term coef n mse", expected),
        "term",
        absolute=1e-5,
    )


def test_price_model_is_empty_without_valid_sales(spark, tmp_path):
    assert houses.track_price_model(
        spark, save(tmp_path, "house_sales", [{"row_id": 1}])
    ).isEmpty()


def test_results_unchanged_when_curves_exceed_broadcast_threshold(
    spark, awkward_dir, settings
):
    keys_by_job = {
        temperatures.track_model_errors: "model_id week_start",
        predict_readings: "row_id model_id",
    }
    expected = [collect_rows(job(spark, awkward_dir)) for job in keys_by_job]
    settings(BROADCAST_CONFIG_KEY, 10)
    for (job, key), rows in zip(keys_by_job.items(), expected):
        result_df = job(spark, awkward_dir)
        assert "Broadcast" not in get_physical_plan(result_df)
        assert_rows_equal(result_df, rows, key)
