"""Tables of mergeable per-group summaries.

A summary table has key columns plus ``n``, the source row count; ``block``, a row-major matrix stored as
``array<double>``; and ``stride``, the matrix's column count. A source row is a summary with ``n = 1``. Summaries are
merged by stacking their matrices and compressing the result, so a group of any size reduces to one small row.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.runtime import to_arrow_batch, arrow_schema, get_parallelism

SUMMARY_COLUMNS = ("n", "stride", "block")
SUMMARY_TYPES = "n bigint, stride int, block array<double>"
TASKS_PER_LANE = 32
OUTPUT_BATCH_ROWS = 10_000

CompressFn = Callable[[np.ndarray], np.ndarray]


def to_row_summaries(df: DataFrame, keys: Sequence[str], values: Column) -> DataFrame:
    """Convert each row to a summary with ``n = 1`` and the ``values`` array as its matrix."""
    blocks_df = df.select(*keys, values.alias("block"))
    return blocks_df.select(
        *keys, F.expr("1L AS n"), F.size("block").alias("stride"), "block"
    )


def merge_summaries(
    summaries_df: DataFrame, keys: Sequence[str], compress: CompressFn
) -> DataFrame:
    """Merge summaries into one row per key.

    Each task pre-aggregates its partition, so a hot key shuffles only one small matrix per task. Large clusters add
    an intermediate tree aggregation stage before the final merge. No task holds more than one Arrow batch at a time.
    """
    spark, keys = summaries_df.sparkSession, list(keys)
    summaries_df = summaries_df.select(
        *keys, "n", "stride", F.col("block").cast("array<double>")
    )

    def merge_within_partitions(df: DataFrame) -> DataFrame:
        sorted_df = df.sortWithinPartitions(*keys) if keys else df
        return sorted_df.mapInArrow(
            lambda batches: _merge_sorted_batches(batches, keys, compress),
            summaries_df.schema,
        )

    merged_df = merge_within_partitions(summaries_df)
    n_salt_buckets = get_parallelism(spark) // TASKS_PER_LANE
    if n_salt_buckets > 1:
        salted_df = merged_df.withColumn(
            "_lane", F.spark_partition_id() % n_salt_buckets
        ).repartition(*keys, "_lane")
        merged_df = merge_within_partitions(salted_df.drop("_lane"))
    # For each key, the final shuffle moves one small matrix per salt bucket or task, never the source rows.
    return merge_within_partitions(
        merged_df.repartition(*keys) if keys else merged_df.repartition(1)
    )


def _merge_sorted_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str], compress: CompressFn
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive rows with equal keys. Each batch's last group is buffered, as it may continue in the next."""
    pending = None
    for batch in batches:
        if batch.num_rows:
            merged = _merge_batch(
                batch if pending is None else pa.concat_batches([pending, batch]),
                keys,
                compress,
            )
            pending = merged.slice(merged.num_rows - 1)
            if merged.num_rows > 1:
                yield merged.slice(0, merged.num_rows - 1)
    if pending is not None:
        yield pending


def _merge_batch(
    batch: pa.RecordBatch, keys: list[str], compress: CompressFn
) -> pa.RecordBatch:
    is_group_start = np.arange(batch.num_rows) == 0
    for key in keys:
        codes = batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_group_start[1:] |= codes[1:] != codes[:-1]
    starts = np.flatnonzero(is_group_start)
    values = batch["block"].values.to_numpy(zero_copy_only=False)
    offsets = batch["block"].offsets.to_numpy()[np.append(starts, batch.num_rows)]
    strides = batch["stride"].take(starts)
    blocks = [
        compress(values[start:end].reshape(-1, stride)).ravel()
        for start, end, stride in zip(offsets, offsets[1:], strides.to_numpy())
    ]
    counts = np.add.reduceat(batch["n"].to_numpy(), starts)
    return pa.record_batch(
        [*(batch[key].take(starts) for key in keys), counts, strides, blocks],
        schema=batch.schema,
    )


def pivot_by_split(summaries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot summaries on ``side`` into one row per key, with ``n_train``, ``n_test``, ``train`` and ``test``."""
    return summaries_df.groupBy(*keys).agg(
        *(
            F.expr(f"sum(if(side = '{side}', n, 0)) AS n_{side}")
            for side in ("train", "test")
        ),
        *(
            F.expr(f"any_value(if(side = '{side}', block, NULL), true) AS {side}")
            for side in ("train", "test")
        ),
    )


def map_summaries(
    summaries_df: DataFrame,
    passthrough_cols: Sequence[str],
    input_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    columns: str,
) -> DataFrame:
    """Apply ``func`` to the ``input_cols`` of each summary row, passing array columns as NumPy arrays.

    Each tuple it yields becomes an output row: ``passthrough_cols`` followed by the fields of the DDL schema
    ``columns``.
    """
    passthrough_cols, input_cols, result_schema = (
        list(passthrough_cols),
        list(input_cols),
        arrow_schema(columns),
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows = [], []
            for row_index, args in enumerate(
                zip(*(_column_values(batch[name]) for name in input_cols))
            ):
                rows.extend(func(*args))
                source_indices += [row_index] * (len(rows) - len(source_indices))
                if len(rows) >= OUTPUT_BATCH_ROWS or (
                    rows and row_index == batch.num_rows - 1
                ):
                    passthrough_arrays = [
                        batch[name].take(source_indices) for name in passthrough_cols
                    ]
                    yield pa.record_batch(
                        passthrough_arrays
                        + to_arrow_batch(rows, result_schema).columns,
                        names=passthrough_cols + result_schema.names,
                    )
                    source_indices, rows = [], []

    output_ddl = ", ".join(
        filter(None, [summaries_df.select(*passthrough_cols).schema.toDDL(), columns])
    )
    return summaries_df.select(
        *dict.fromkeys(passthrough_cols + input_cols)
    ).mapInArrow(map_batches, output_ddl)


def _column_values(column: pa.Array) -> Sequence:
    return (
        column.to_numpy(zero_copy_only=False)
        if pa.types.is_list(column.type)
        else column.to_pylist()
    )
