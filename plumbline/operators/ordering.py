"""Global ranking and row numbering without the single-partition bottleneck of an unpartitioned window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.design import complex_literal
from plumbline.runtime import materialize

# ``monotonically_increasing_id`` stores the row index in the lower 33 bits and the partition ID in the upper bits.
ROW_BITS = 33


def with_count_below(
    df: DataFrame,
    output_col: str,
    value_col: str,
    sorted_array: Column,
    max_length: int,
) -> DataFrame:
    """Add the number of elements in ``sorted_array`` that are less than ``value_col``.

    The array must be in ascending order and have at most ``max_length`` elements. The binary search is unrolled into
    one projection per step because projections support codegen, whereas a lambda would be interpreted.
    """
    df = df.withColumn(output_col, F.lit(0))
    count_below = F.col(output_col)
    for bit in reversed(range(max_length.bit_length())):
        probe = count_below + (1 << bit)
        df = df.withColumn(
            output_col,
            F.when(F.get(sorted_array, probe - 1) < F.col(value_col), probe).otherwise(
                count_below
            ),
        )
    return df


def add_row_number_by_bucket(
    df: DataFrame, bucket: Column, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number, ordered by ``bucket`` and then ``order_by``.

    Bucket IDs must be small non-negative integers, and buckets should be evenly sized.
    """
    bucketed_df = df.withColumn("_bucket", bucket)
    local_row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*order_by)
    )
    return bucketed_df.withColumn(
        output_col, _bucket_row_offset(bucketed_df, F.col("_bucket")) + local_row_number
    ).drop("_bucket")


def sort_with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort globally and add a 1-based row number. Writing the result directly produces files in sort order.

    Ties are broken by input partition ID, so that even heavily duplicated sort keys are spread across tasks.
    """
    partitioned_df = (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .drop("_source")
    )
    indexed_df = materialize(
        partitioned_df.sortWithinPartitions(*order_by).withColumn(
            "_place", F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright("_place", ROW_BITS).cast("int")
    local_index = F.col("_place") % (1 << ROW_BITS)
    return indexed_df.withColumn(
        output_col, _bucket_row_offset(indexed_df, partition_id) + local_index + 1
    ).drop("_place")


def _bucket_row_offset(df: DataFrame, bucket: Column) -> Column:
    """Return an expression for the total row count of all preceding buckets."""
    counts = dict(df.groupBy(bucket).count().collect())
    sizes = (counts.get(index, 0) for index in range(max(counts, default=0)))
    return F.get(
        complex_literal(list(accumulate(sizes, initial=0)), "array<bigint>"), bucket
    )
