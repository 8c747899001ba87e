"""Spark runtime helpers for checkpointing, parallelism, concurrent actions and Arrow conversion."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_TASKS = 200_000
MAX_CONCURRENT_ACTIONS = 8
SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which must be accessible to all executors."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="plumbline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if set, otherwise a unique path for this job run under the checkpoint directory."""
    return (
        str(out_dir)
        if out_dir
        else f"{get_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_totals(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize ``df`` and sum each integer or boolean metric in the same pass."""
    observation = Observation()
    sums = [
        F.sum(metric.cast("bigint")).alias(f"total{i}")
        for i, metric in enumerate(metrics)
    ]
    checkpointed = materialize(df.observe(observation, *sums))
    return checkpointed, [
        observation.get.get(f"total{i}") or 0 for i in range(len(metrics))
    ]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action finishes instead of waiting for garbage collection.

    This applies to DataFrames created inside the block, so run only one action on each, such as `materialize`.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_CONF_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF_KEY, previous_value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target tasks per stage: at least the shuffle partition count, as executors may not be up yet."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def task_count(
    spark: SparkSession, n_rows: int, fewest_rows: int, most_rows: int
) -> int:
    """Return a task count: one per core while each gets ``fewest_rows`` rows, more to cap each at ``most_rows``."""
    usable_cores = min(spark.sparkContext.defaultParallelism, n_rows // fewest_rows)
    return min(MAX_TASKS, max(1, usable_cores, math.ceil(n_rows / most_rows)))


def ensure_min_partitions(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition ``df`` across all cores if it would use at most half of them. Call before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, id_col) if 2 * df.rdd.getNumPartitions() <= cores else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions as concurrent Spark jobs and return their results in order.

    If an action fails, the remaining jobs are cancelled and its exception is re-raised.
    """
    tag = f"plumbline-{uuid.uuid4().hex}"

    def run_with_job_tag(action: Callable[[], object]) -> object:
        spark.sparkContext.addJobTag(tag)
        return action()

    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_job_tag), action)
            for action in actions
        ]
        finished, unfinished = wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(wait=False, cancel_futures=True)
        while unfinished := [future for future in unfinished if not future.done()]:
            spark.sparkContext.cancelJobsWithTag(tag)
            wait(unfinished, timeout=0.5)
    for future in finished:
        future.result()
    return [future.result() for future in futures]


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string such as ``'k int, loss double'`` to an Arrow schema with UTC timestamps."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_arrow_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to a single Arrow record batch."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as model coefficients, so it is written as one file."""
    return spark.createDataFrame(
        pa.Table.from_batches([to_arrow_batch(rows, arrow_schema(schema_ddl))])
    ).coalesce(1)
