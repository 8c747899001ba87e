"""Exactly-once streaming ingestion of CSV files, with an audit ledger that accounts for every line.

Each micro-batch's files are split across tasks like any text scan and then parsed using their own headers, so one
large file loads as fast as many small ones. Rerunning with the same ``out_dir`` loads only new files.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.operators.joins import adaptive_join
from plumbline.plans.temperatures.readings import judge_readings
from plumbline.runtime import materialize, run_concurrently, create_small_df
from plumbline.sources.deliveries import (
    TEXT_COLUMNS,
    validate_files,
    filter_data_lines,
    number_lines,
    parse_lines,
)
from plumbline.sources.reports import Reports
from plumbline.sources.tables import READING_SCHEMA, SALE_SCHEMA
from plumbline.sources.versioned import VersionedTable
from plumbline.streaming.runner import Pace, build_stream_reader, run_stream

LEDGER_SCHEMA = """origin string, file_path string, accepted boolean, n_lines bigint, n_loaded bigint,
    n_set_aside bigint, label_mean double"""


class IngestSource(NamedTuple):
    """Ingestion config for a landing directory. ``judge`` parses lines and records validation errors in ``problem``."""

    folder: str
    table: str
    columns: str
    label: str
    judge: Callable[[DataFrame], DataFrame]


INGEST_SOURCES = (
    IngestSource(
        "house_csv",
        "sales",
        SALE_SCHEMA,
        "price",
        lambda lines_df: parse_lines(lines_df, SALE_SCHEMA),
    ),
    IngestSource("temp_csv", "readings", READING_SCHEMA, "temp_c", judge_readings),
)


def ingest_raw_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Ingest the files under ``house_csv`` and ``temp_csv`` in ``data_dir`` and return the cumulative ``ledger``.

    Valid rows go to the ``sales`` and ``readings`` tables and all other data lines to ``quarantine``, each with its
    source file and line number. Files must be complete when they appear. Zero-byte files are not detected.
    """
    reports = Reports.at(spark, out_dir, "ingested-deliveries")
    table_names = ("ledger", "quarantine", *(origin.table for origin in INGEST_SOURCES))
    tables = {name: VersionedTable(spark, reports.path(name)) for name in table_names}

    def read_source_stream(origin: IngestSource) -> DataFrame:
        # Use a glob pattern so the directory does not have to exist yet.
        text_df = build_stream_reader(spark, pace).text(
            f"{data_dir}/{{{origin.folder}}}", recursiveFileLookup=True
        )
        return text_df.selectExpr(f"'{origin.folder}' AS origin", *TEXT_COLUMNS)

    def load_batch(batch: DataFrame, number: int) -> None:
        loaders = (
            partial(_load_source_batch, origin, batch, tables[origin.table], number)
            for origin in INGEST_SOURCES
        )
        quarantine_dfs, ledger_dfs = zip(
            *run_concurrently(batch.sparkSession, *loaders)
        )
        tables["quarantine"].commit(reduce(DataFrame.union, quarantine_dfs), number)
        tables["ledger"].commit(reduce(DataFrame.union, ledger_dfs), number)

    run_stream(
        reduce(DataFrame.union, map(read_source_stream, INGEST_SOURCES)),
        load_batch,
        tables["ledger"],
        pace,
        "append",
    )
    return (
        tables["ledger"].read()
        if tables["ledger"].versions()
        else create_small_df(spark, [], LEDGER_SCHEMA)
    )


def _load_source_batch(
    origin: IngestSource, batch: DataFrame, table: VersionedTable, number: int
) -> tuple[DataFrame, DataFrame]:
    """Commit one source's valid rows from a micro-batch and return its quarantined lines and ledger entries."""
    lines_df = number_lines(
        batch.filter(F.col("origin") == origin.folder).drop("origin")
    )
    parsed_df = materialize(
        origin.judge(lines_df).withColumn(
            "line_text", F.expr("if(problem IS NULL, NULL, line_text)")
        )
    )
    table.commit(
        parsed_df.filter("problem IS NULL").drop(
            "row_id", "file_id", "line_text", "problem", "has_gaps"
        ),
        number,
    )

    file_checks_df = validate_files(lines_df, StructType.fromDDL(origin.columns).names)
    files_df = materialize(
        file_checks_df.withColumn("accepted", F.expr("verdict != 'missing_columns'"))
    )
    rejected_files_df = files_df.filter("NOT accepted").selectExpr(
        "file_id", "verdict AS problem"
    )
    source_cols = [f"'{origin.folder}' AS origin", "file_path"]
    invalid_dfs = (
        parsed_df.filter("problem IS NOT NULL"),
        adaptive_join(filter_data_lines(lines_df), rejected_files_df, ["file_id"]),
    )
    quarantine_dfs = (
        df.selectExpr(*source_cols, "line_no", "line_text", "problem AS reason")
        for df in invalid_dfs
    )
    loaded_by_file = parsed_df.filter("problem IS NULL").groupBy("file_id")
    file_stats_df = loaded_by_file.agg(
        F.count("*").alias("n_loaded"), F.avg(origin.label).alias("label_mean")
    )
    ledger_df = files_df.join(file_stats_df, "file_id", "left").fillna({"n_loaded": 0})
    metric_cols = [
        "accepted",
        "n_lines",
        "n_loaded",
        "n_lines - n_loaded AS n_set_aside",
        "label_mean",
    ]
    return reduce(DataFrame.union, quarantine_dfs), ledger_df.selectExpr(
        *source_cols, *metric_cols
    )
