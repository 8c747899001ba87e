"""Joins of large DataFrames to lookup tables and model catalogues that handle skewed keys and any table size."""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from plumbline.functions.conditions import all_of, quoted
from plumbline.functions.design import complex_literal
from plumbline.functions.names import unique_column_name
from plumbline.runtime import materialize_with_totals, get_parallelism

BROADCAST_CONFIG_KEY = "spark.plumbline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
HOT_KEY_SAMPLE_FRACTION = 0.01
SLOTS_PER_TASK = 8
STREAM_SALTS = 32


class SizedTable(NamedTuple):
    """A materialized table and its estimated in-memory size in bytes."""

    table: DataFrame
    size: int

    @property
    def portions(self) -> int:
        """The number of chunks needed to broadcast the table within the size limit."""
        return max(1, math.ceil(self.size / broadcast_limit(self.table.sparkSession)))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold, in bytes, for tables that grow with the input."""
    return int(spark.conf.get(BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)))


def materialize_with_size(df: DataFrame) -> SizedTable:
    """Materialize a DataFrame and estimate its size in bytes."""
    row_bytes = " + ".join(
        [
            "16",
            *(
                _estimate_bytes_sql(quoted(field.name), field.dataType)
                for field in df.schema
            ),
        ]
    )
    df, (size,) = materialize_with_totals(df, F.expr(row_bytes))
    return SizedTable(df, size)


def adaptive_join(
    df: DataFrame,
    lookup: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup with one or a few rows per key; ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.

    The lookup table is sized first and broadcast if it is small. Otherwise a salted sort-merge join is used: a hot
    key's rows are spread over tasks in proportion to its frequency, and its lookup rows are replicated for each salt.
    Frequencies come from a sample, so materialize ``df`` first if it is expensive to compute. A stream cannot be
    sampled, so each of its keys is salted across up to `STREAM_SALTS` tasks.
    """
    sized_lookup = (
        lookup if isinstance(lookup, SizedTable) else materialize_with_size(lookup)
    )
    aliases = {
        key: unique_column_name(f"key{position}", df, sized_lookup.table)
        for position, key in enumerate(keys)
    }
    lookup_df = sized_lookup.table.withColumnsRenamed(aliases)
    equality_op = "<=>" if null_safe else "="
    join_condition = F.expr(
        all_of(f"{quoted(key)} {equality_op} {alias}" for key, alias in aliases.items())
    )
    if sized_lookup.portions == 1:
        return df.join(F.broadcast(lookup_df), join_condition, how).drop(
            *aliases.values()
        )

    left_keys = [F.col(quoted(key)) for key in keys]
    right_keys = [
        F.col(alias).try_cast(df.schema[key].dataType) for key, alias in aliases.items()
    ]
    salt_count = _salt_counts(df, left_keys)
    left_salt, right_salt = (
        unique_column_name(name, df, lookup_df) for name in ("salt", "entry_salt")
    )
    salted = df.withColumn(left_salt, F.spark_partition_id() % salt_count(left_keys))
    replicated = lookup_df.withColumn(
        right_salt, F.explode(F.sequence(F.lit(0), salt_count(right_keys) - 1))
    )
    joined = salted.join(
        replicated.hint("merge"),
        join_condition & (F.col(left_salt) == F.col(right_salt)),
        how,
    )
    return joined.drop(left_salt, right_salt, *aliases.values())


def _salt_counts(
    df: DataFrame, join_keys: Sequence[Column]
) -> Callable[[Sequence[Column]], Column]:
    """Return a function giving a key's salt count. Keys hash to a fixed number of buckets, few of which can be hot."""
    n_tasks = get_parallelism(df.sparkSession)
    if df.isStreaming:
        return lambda key_cols: F.lit(min(n_tasks, STREAM_SALTS))

    def hash_to_bucket(key_cols: Sequence[Column]) -> Column:
        return F.pmod(F.xxhash64(*key_cols), n_tasks * SLOTS_PER_TASK).cast("int")

    bucket_sizes = dict(
        df.select(hash_to_bucket(join_keys).alias("slot"))
        .sample(HOT_KEY_SAMPLE_FRACTION, 0)
        .groupBy("slot")
        .count()
        .collect()
    )
    rows_per_task = max(1, sum(bucket_sizes.values())) / n_tasks
    salt_counts = [
        max(1, math.ceil(bucket_sizes.get(bucket, 0) / rows_per_task))
        for bucket in range(n_tasks * SLOTS_PER_TASK)
    ]
    return lambda key_cols: F.get(
        complex_literal(salt_counts, "array<int>"), hash_to_bucket(key_cols)
    )


def cross_join_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Cross join ``df`` with a model catalogue, for jobs that score each row with every model.

    The catalogue is sent to the tasks as one array, so ``df`` is never shuffled. A catalogue over the broadcast
    limit is split into chunks, with one pass over ``df`` per chunk.
    """
    catalogue = materialize_with_size(models)
    model_struct = F.struct(*models.columns)
    chunk_id = F.pmod(F.xxhash64(model_struct), catalogue.portions)
    chunks = (catalogue.table.filter(chunk_id == i) for i in range(catalogue.portions))
    arrays = (chunk.agg(F.collect_list(model_struct)).scalar() for chunk in chunks)
    return reduce(
        DataFrame.unionByName, (df.select("*", F.inline(array)) for array in arrays)
    )


def _estimate_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    match data_type:
        case StringType() | BinaryType():
            return f"16 + coalesce(octet_length({expr}), 0)"
        case ArrayType(elementType=NumericType()):
            return f"24 + 8L * coalesce(array_size({expr}), 0)"
        case ArrayType(elementType=element_type):
            return f"coalesce(aggregate({expr}, 24L, (total, item) -> total + {_estimate_bytes_sql('item', element_type)}), 8)"
        case StructType(fields=fields):
            return " + ".join(
                [
                    "16",
                    *(
                        _estimate_bytes_sql(
                            f"{expr}.{quoted(field.name)}", field.dataType
                        )
                        for field in fields
                    ),
                ]
            )
    return "8"
