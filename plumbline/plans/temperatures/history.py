"""Versioned history with one reading per city and day, and incrementally maintained monthly statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.plans.temperatures.rules import clean_readings
from plumbline.plans.temperatures.seasons import COUNTRY_MONTH_KEYS
from plumbline.sources.reports import Reports
from plumbline.sources.tables import read_table
from plumbline.sources.versioned import VersionedTable

CITY_DAY_KEYS = ("country", "city", "obs_date")
# Deduplication keeps the max struct per key. Archived rows have a null ``received_at``, so feed rows take precedence.
_READING_STRUCT = "struct(received_at, source_id, obs_month, temp_c)"
# Sums are stored in fixed point (billionths of a degree), so retracting a value leaves no rounding error.
UNITS_PER_DEGREE = 10**9


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    latest = readings.groupBy(*CITY_DAY_KEYS).agg(
        F.expr(f"max({_READING_STRUCT}) AS winner"), F.expr("max(archived) AS archived")
    )
    return latest.select(*CITY_DAY_KEYS, "winner.*", "archived")


def _merge_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*COUNTRY_MONTH_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares"))
    )


def _compute_monthly_sums(readings: DataFrame, sign: str = "1") -> DataFrame:
    scaled = readings.withColumn(
        "units",
        F.expr(f"cast(bigint(rint(temp_c * {UNITS_PER_DEGREE})) AS decimal(12))"),
    )
    return _merge_sums(
        scaled.selectExpr(
            *COUNTRY_MONTH_KEYS,
            f"{sign} AS n",
            f"cast({sign} * units AS decimal(28)) AS total",
            f"cast({sign} * units * units AS decimal(28)) AS squares",
        )
    )


class ReadingHistory:
    """Manages the versioned ``history`` and ``monthly_sums`` tables in one directory.

    Deduplication depends only on the readings themselves, so upserts are idempotent and independent of batching and
    order. The history is partitioned by year and sorted by date, so a correction scans only the affected dates.
    Each version of the sums corresponds to the history version with the same number.
    """

    def __init__(self, reports: Reports):
        self.readings = VersionedTable(
            reports.spark,
            reports.path("history"),
            _deduplicate_readings,
            "obs_date",
            F.year,
        )
        self.sums = VersionedTable(
            reports.spark, reports.path("monthly_sums"), _merge_sums
        )

    def start(self, archive: DataFrame) -> None:
        """Initialize the history with the last clean archived reading per key, unless it already exists."""
        if self.readings.versions():
            return
        latest = (
            clean_readings(archive)
            .groupBy(*CITY_DAY_KEYS)
            .agg(
                F.expr("timestamp(NULL) AS received_at"),
                F.expr("max(row_id) AS source_id"),
                F.expr("max_by(obs_month, row_id) AS obs_month"),
                F.expr("max_by(temp_c, row_id) AS temp_c"),
                F.expr("true AS archived"),
            )
        )
        self.readings.replace(latest, version=0)

    def upsert(self, feed: DataFrame) -> None:
        """Upsert the feed's clean messages into the history, writing only the keys present in the feed."""
        messages = clean_readings(feed).selectExpr(
            "*", "message_id AS source_id", "false AS archived"
        )
        messages = messages.withColumn(
            "received_at", F.col("received_at").cast("timestamp")
        )
        self.readings.commit(_deduplicate_readings(messages))

    def refresh_statistics(self) -> None:
        """Incrementally update the sums to the latest history version, reading only the rows each version changed."""
        for version in range(self.sums.next_version(), self.readings.next_version()):
            if version == 0:
                self.sums.replace(_compute_monthly_sums(self.readings.read(0)), 0)
            else:
                self.sums.commit(
                    _compute_monthly_sums(self._replacements(version), "sign"), version
                )

    def _replacements(self, version: int) -> DataFrame:
        """Return a version's changelog: each affected key's previous (``sign`` -1) and current (``sign`` 1) reading."""
        previous = self.readings.read_touched(version)
        changes = self.readings.read_change(version)
        candidates = previous.withColumn("earlier", F.lit(True)).unionByName(
            changes.withColumn("earlier", F.lit(False))
        )
        before_after = candidates.groupBy(*CITY_DAY_KEYS).agg(
            F.expr(f"max(if(earlier, {_READING_STRUCT}, NULL)) AS before"),
            F.expr(f"max({_READING_STRUCT}) AS after"),
        )
        changelog = before_after.selectExpr(
            "country", "stack(2, -1, before, 1, after) AS (sign, reading)"
        )
        return changelog.filter("reading IS NOT NULL").select(
            "country", "sign", "reading.*"
        )

    def statistics(self, version: int | None = None) -> DataFrame:
        """Return ``n``, ``temp_mean`` and the sample standard deviation ``temp_std`` per country and month."""
        # For numerical stability, centre the sum of squares on an integer in exact arithmetic before casting to double.
        centred = (
            self.sums.read(version)
            .withColumn(
                "centre", F.expr("cast(try_divide(double(total), n) AS decimal(12))")
            )
            .withColumn("excess", F.expr("total - n * centre"))
            .withColumn(
                "centred_squares", F.expr("squares - centre * (total + excess)")
            )
            .withColumn(
                "scatter",
                F.expr("double(centred_squares) - try_divide(pow(excess, 2), n)"),
            )
        )
        return centred.selectExpr(
            *COUNTRY_MONTH_KEYS,
            "n",
            f"try_divide(double(total), n) / {UNITS_PER_DEGREE} AS temp_mean",
            f"if(n > 1, sqrt(scatter / (n - 1)), NULL) / {UNITS_PER_DEGREE} AS temp_std",
        )


def _build_merged_history(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> ReadingHistory:
    history = ReadingHistory(Reports.at(spark, out_dir, "history"))
    history.start(read_table(spark, data_dir, "city_temps"))
    history.upsert(read_table(spark, data_dir, "temp_feed"))
    return history


def merge_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored history, and return the history with each row's merge ``outcome``."""
    outcome_expr = "CASE WHEN received_at IS NULL THEN 'kept' WHEN archived THEN 'updated' ELSE 'inserted' END AS outcome"
    readings = _build_merged_history(spark, data_dir, out_dir).readings.read()
    return readings.selectExpr(*CITY_DAY_KEYS, "temp_c", "source_id", outcome_expr)


def refresh_monthly_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored monthly statistics from the feed. ``n_before`` counts the readings loaded from the archive."""
    history = _build_merged_history(spark, data_dir, out_dir)
    history.refresh_statistics()
    initial_counts = history.sums.read(0).selectExpr(
        *COUNTRY_MONTH_KEYS, "n AS n_before"
    )
    joined = initial_counts.join(
        history.statistics(), list(COUNTRY_MONTH_KEYS), "right"
    ).fillna({"n_before": 0})
    return joined.filter("n_before > 0 OR n > 0")
