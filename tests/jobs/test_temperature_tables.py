import math
import random
from datetime import UTC, date, datetime

import pytest

from plumbline.plans.temperatures import (
    history,
    readings,
    rules,
    seasons,
    stored_models,
)
from plumbline.sources.reports import Reports
from plumbline.sources.tables import read_table
from tests.support import awkward, brute
from tests.support.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.support.files import load_table, save


@pytest.mark.parametrize("column", ["obs_date", "obs_day", "obs_month", "temp_c"])
def test_missing_column_is_named_in_error(spark, tiny_dir, column):
    with pytest.raises(ValueError, match=column):
        rules.clean_readings(read_table(spark, tiny_dir, "city_temps").drop(column))


def test_temperature_filter_is_pushed_down(spark, tiny_dir, settings):
    settings("spark.sql.maxMetadataStringLength", "2000")
    assert "LessThan(temp_c,50.0)" in get_physical_plan(
        rules.read_clean_readings(spark, tiny_dir)
    )


def test_read_country_prunes_partitions_and_returns_latest_run(
    spark, tiny_dir, awkward_dir, tmp_path
):
    readings.store_clean_readings(spark, tiny_dir, tmp_path)
    readings.store_clean_readings(spark, awkward_dir, tmp_path)
    rows_by_country = brute.group_rows(
        brute.clean_readings(load_table(awkward_dir, "city_temps")), "country"
    )
    assert len(
        list((tmp_path / readings.BY_COUNTRY_TABLE).glob("country_key=*"))
    ) == len(rows_by_country)
    for country, expected_rows in rows_by_country.items():
        country_df = readings.read_country(spark, str(tmp_path), country)
        assert_rows_equal(country_df, expected_rows, "row_id", rel=0)
        assert "PartitionFilters: [isnotnull(country_key" in get_physical_plan(
            country_df
        )


def test_export_overwrites_previous_output(spark, tiny_dir, awkward_dir, tmp_path):
    readings.export_readings(spark, tiny_dir, tmp_path)
    exported = {
        row["row_id"]: row["temp_c"]
        for row in collect_rows(readings.export_readings(spark, awkward_dir, tmp_path))
    }
    source = {
        row["row_id"]: row["temp_c"] for row in load_table(awkward_dir, "city_temps")
    }
    assert exported == {
        row_id: None if math.isnan(temp or 0) else temp
        for row_id, temp in source.items()
    }


def test_day_powers_rejects_degree_below_one(spark, tiny_dir):
    with pytest.raises(ValueError, match="at least 1"):
        readings.day_powers(spark, tiny_dir, degree=0)


def test_hash_split_preserves_train_ratio_in_every_group(spark, data_dir):
    clean_rows = brute.clean_readings(load_table(data_dir, "city_temps"))
    split_by_row_id = {
        row["row_id"]: row["side"]
        for row in collect_rows(readings.split_readings_by_hash(spark, data_dir))
    }
    assert split_by_row_id.keys() == {row["row_id"] for row in clean_rows}
    groups = [
        group
        for key in ("country", "obs_month", "obs_year")
        for group in brute.group_rows(clean_rows, key).values()
    ]
    for group in [clean_rows, *groups]:
        assert abs(
            sum(split_by_row_id[row["row_id"]] == "train" for row in group)
            - 0.75 * len(group)
        ) <= 3 * math.sqrt(len(group))


def test_quantile_bands_are_within_rank_error(spark, data_dir):
    rows_by_country_month = brute.group_rows(
        brute.clean_readings(load_table(data_dir, "city_temps")), "country", "obs_month"
    )
    rows = collect_rows(seasons.estimate_quantile_bands(spark, data_dir))
    assert len(rows) == len(rows_by_country_month)
    for row in rows:
        temps = brute.column(
            rows_by_country_month[row["country"], row["obs_month"]], "temp_c"
        )
        assert (
            row["n"] == len(temps)
            and temps.min() <= row["p05"] <= row["p50"] <= row["p95"] <= temps.max()
        )
        for column, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert (temps < row[column]).sum() <= (quantile + 0.01) * len(temps) + 1
            assert (temps <= row[column]).sum() >= (quantile - 0.01) * len(temps) - 1


def test_invalid_models_are_reported_with_rejection_reason(
    spark, awkward_dir, tmp_path
):
    stored_models.predict_readings(spark, awkward_dir, tmp_path)
    reason_counts = dict(
        spark.read.parquet(f"{tmp_path}/refused_models")
        .groupBy("reason")
        .count()
        .collect()
    )
    assert reason_counts == {
        "unfitted": 1,
        "degree_below_one": 2,
        "non_finite_coefficient": 3,
    }


def test_feed_upsert_is_idempotent_and_independent_of_batching(
    spark, awkward_dir, tmp_path
):
    feed_df = read_table(spark, awkward_dir, "temp_feed")
    reading_history = history.ReadingHistory(Reports(spark, str(tmp_path)))
    reading_history.start(read_table(spark, awkward_dir, "city_temps"))
    reading_history.upsert(feed_df.filter("message_id >= 700"))
    reading_history.refresh_statistics()
    reading_history.upsert(feed_df.filter("message_id < 300"))
    keys_by_job = {
        history.refresh_monthly_statistics: "country obs_month",
        history.merge_feed: "country city obs_date",
    }
    for job, key in keys_by_job.items():
        assert_rows_equal(
            job(spark, awkward_dir, tmp_path),
            job(spark, awkward_dir),
            key,
            rel=0,
            absolute=0,
        )
    rerun_df = history.refresh_monthly_statistics(spark, awkward_dir, tmp_path)
    assert_rows_equal(
        rerun_df,
        history.refresh_monthly_statistics(spark, awkward_dir),
        "country obs_month",
        rel=0,
        absolute=0,
    )


def test_monthly_statistics_exclude_overwritten_readings(spark, tmp_path):
    def reading(day, temp, **overrides):
        base_fields = {"country": "A", "city": "B", "temp_c": temp}
        return (
            awkward.generate_reading(random.Random(0), date(2024, 1, day), 1)
            | base_fields
            | overrides
        )

    received_at = datetime(2024, 2, 1, tzinfo=UTC)
    save(
        tmp_path,
        "city_temps",
        [reading(1, 40.1, row_id=1), reading(2, -49.7, row_id=2, obs_month=7)],
    )
    input_dir = save(
        tmp_path, "temp_feed", [reading(2, 40.1, message_id=1, received_at=received_at)]
    )
    rows = sorted(
        map(tuple, history.refresh_monthly_statistics(spark, input_dir).collect())
    )
    assert rows == [("A", 1, 1, 2, 40.1, 0.0), ("A", 7, 1, 0, None, None)]
