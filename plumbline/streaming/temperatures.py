"""Streaming jobs for the temperature feed.

Messages can be redelivered or arrive arbitrarily late and must be counted exactly once, so these jobs set no
watermark and keep every message ID in state. Rerunning with the same ``out_dir`` resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators.cleaning import first_failed_rule
from plumbline.plans.temperatures.curves import (
    aggregate_by_day,
    predict_by_day,
    fit_seasonal_curves,
)
from plumbline.plans.temperatures.rules import (
    DAY_COLUMN,
    clean_readings,
    build_reading_rules,
)
from plumbline.plans.temperatures.seasons import (
    COUNTRY_MONTH_KEYS,
    compute_monthly_statistics,
)
from plumbline.plans.temperatures.stored_models import predict
from plumbline.sources.reports import Reports
from plumbline.sources.tables import read_table
from plumbline.sources.versioned import VersionedTable
from plumbline.streaming.runner import (
    Pace,
    deduplicate_stream,
    upsert_stream,
    read_stream,
    run_stream,
    get_upsert_table,
)


def _read_clean_messages(
    spark: SparkSession, data_dir: str, pace: Pace, *extra_cols: str
) -> DataFrame:
    """Read valid, deduplicated messages, selecting only the columns that the job needs."""
    messages_df = clean_readings(read_stream(spark, data_dir, "temp_feed", pace))
    return deduplicate_stream(
        messages_df.select("message_id", "country", "temp_c", *extra_cols), "message_id"
    )


def validate_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Deduplicate messages and write valid ones to ``accepted`` and the rest to ``quarantine`` with the failed rule."""
    reports = Reports.at(spark, out_dir, "validated-feed")
    accepted_table, quarantine_table = (
        VersionedTable(spark, reports.path(name)) for name in ("accepted", "quarantine")
    )
    messages_df = deduplicate_stream(
        read_stream(spark, data_dir, "temp_feed", pace), "message_id"
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            quarantine_table.commit(batch_df.filter("verdict IS NOT NULL"), batch_id)
            valid_df = batch_df.filter("verdict IS NULL").drop("verdict")
            accepted_table.commit(
                valid_df.withColumn(DAY_COLUMN, F.dayofyear("obs_date")), batch_id
            )
        finally:
            batch_df.unpersist()

    validated_df = messages_df.withColumn(
        "verdict", first_failed_rule(build_reading_rules(messages_df))
    )
    run_stream(validated_df, route_batch, accepted_table, pace, "append")
    reading_keys = ("country", "city", "obs_date")
    accepted_df = accepted_table.read().selectExpr(
        "message_id", "'ok' AS verdict", *reading_keys, DAY_COLUMN, "temp_c"
    )
    return accepted_df.unionByName(
        quarantine_table.read().select("message_id", "verdict", *reading_keys),
        allowMissingColumns=True,
    )


def track_monthly_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each country's monthly mean and standard deviation in the ``running_monthly_statistics`` table."""
    table = get_upsert_table(
        Reports.at(spark, out_dir, "running-statistics"),
        "running_monthly_statistics",
        COUNTRY_MONTH_KEYS,
    )
    return upsert_stream(
        compute_monthly_statistics(
            _read_clean_messages(spark, data_dir, pace, "obs_month")
        ),
        table,
        pace,
    )


def track_model_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each stored model's bias and MSE by observation week in ``weekly_errors`` to monitor drift."""
    messages_df = _read_clean_messages(spark, data_dir, pace, "obs_date", DAY_COLUMN)
    residuals_df = predict(
        messages_df, read_table(spark, data_dir, "temp_models")
    ).selectExpr(
        "model_id",
        "trunc(obs_date, 'week') AS week_start",
        "temp_c - predicted AS residual",
    )
    keys = ("model_id", "week_start")
    errors_df = residuals_df.groupBy(*keys).agg(
        F.expr("count(*) AS n"),
        F.expr("avg(residual) AS bias"),
        F.expr("avg(residual * residual) AS mse"),
    )
    return upsert_stream(
        errors_df,
        get_upsert_table(
            Reports.at(spark, out_dir, "weekly-errors"), "weekly_errors", keys
        ),
        pace,
    )


def track_seasonal_curves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each country's seasonal curve, fitted to all readings so far, in the ``country_curves`` table.

    The state holds 366 day-of-year aggregates per country, from which each micro-batch refits the curves.
    Returns the predictions for each day of the year.
    """
    curves_table = VersionedTable(
        spark, Reports.at(spark, out_dir, "running-curves").path("country_curves")
    )

    def refit_curves(daily_stats_df: DataFrame, batch_id: int) -> None:
        curves_table.replace(fit_seasonal_curves(daily_stats_df, ["country"]), batch_id)

    run_stream(
        aggregate_by_day(
            _read_clean_messages(spark, data_dir, pace, DAY_COLUMN), ["country"]
        ),
        refit_curves,
        curves_table,
        pace,
        "complete",
    )
    return predict_by_day(curves_table.read(), ["country"])
