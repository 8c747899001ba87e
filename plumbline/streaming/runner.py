"""Helpers for reading tables as streams and writing streams to versioned tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from plumbline.operators.keys import get_latest_rows
from plumbline.runtime import is_local
from plumbline.sources.reports import Reports
from plumbline.sources.tables import SCHEMAS
from plumbline.sources.versioned import VersionedTable

# Message and house state never expires, so store it on disk in RocksDB rather than on the executor heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
BATCH_BYTES_PER_CORE = 128 << 20
# By default, Spark skips files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "100000d"


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without an ``interval`` (e.g. ``'1 minute'``), a stream processes available data and stops."""

    interval: str | None = None
    files_per_batch: int | None = None


def build_stream_reader(spark: SparkSession, trigger_config: Pace) -> DataStreamReader:
    """Build a file stream reader that limits each micro-batch by file count or total bytes."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if trigger_config.files_per_batch:
        return reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, trigger_config: Pace
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return (
        build_stream_reader(spark, trigger_config)
        .schema(SCHEMAS[table_name])
        .parquet(f"{data_dir}/{{{table_name}.parquet}}")
    )


def deduplicate_stream(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Keep the first row for each ID, regardless of how late its duplicates arrive.

    Spark shuffles every duplicate to the task that holds the ID's state, so each Arrow batch is deduplicated first
    to limit skew from heavily repeated IDs.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_col]
    )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults while a stream starts, without overriding session settings."""
    defaults = dict(STATE_STORE_CONF)
    if is_local(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table: VersionedTable,
    trigger_config: Pace,
    output_mode: str = "update",
) -> None:
    """Call ``write_batch(batch_df, batch_id)`` per micro-batch until the stream stops, resuming from the checkpoint.

    ``write_batch`` must commit version ``batch_id`` of ``table`` as its final step. This makes writes idempotent:
    a batch that Spark replays after a failure is detected by its version and not written again.
    """

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        expected_batch_id = table.next_version()
        if batch_id == expected_batch_id:
            write_batch(batch_df, batch_id)
        elif batch_id == expected_batch_id - 1:
            # A replayed batch must still be evaluated so that Spark commits the streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{table.folder} expects batch {expected_batch_id}, but the stream's progress is at {batch_id}"
            )

    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch_idempotently)
        .trigger(**trigger_options)
    )
    with _use_state_store_defaults(stream_df.sparkSession):
        query = writer.option("checkpointLocation", f"{table.folder}/_progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_upsert_table(
    reports: Reports, table_name: str, keys: Sequence[str]
) -> VersionedTable:
    """Return a versioned table that keeps the row with the latest ``batch`` for each key."""
    return VersionedTable(
        reports.spark,
        reports.path(table_name),
        lambda df: get_latest_rows(df, keys, ["batch"]),
    )


def upsert_stream(
    updates_df: DataFrame,
    table: VersionedTable,
    trigger_config: Pace,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Transform and upsert a streaming aggregation's updated rows, and return the table when the stream stops."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(
            transform(batch_df).withColumn("batch", F.lit(batch_id).cast("bigint")),
            batch_id,
        )

    run_stream(updates_df, upsert_batch, table, trigger_config)
    return table.read().drop("batch")
