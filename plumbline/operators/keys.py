"""Deduplication and filtering by key. Null is treated as a regular key value, except in `merge_duplicates`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from plumbline.functions.conditions import quoted
from plumbline.operators.joins import adaptive_join, materialize_with_size


def semi_join_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``. Repeated keys in ``keys_df`` do not duplicate rows."""
    return adaptive_join(
        df, keys_df.select(key).distinct(), [key], "semi", null_safe=True
    )


def anti_join_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key does not occur in ``keys_df``."""
    return adaptive_join(
        df, keys_df.select(key).distinct(), [key], "anti", null_safe=True
    )


def find_duplicates(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return every row whose key occurs more than once, with the number of occurrences in ``count_col``."""
    counts = df.groupBy(key).agg(F.count("*").alias(count_col))
    return adaptive_join(df, counts.filter(F.col(count_col) > 1), [key], null_safe=True)


def merge_duplicates(
    df: DataFrame, key: str, order_col: str, label: str, count_col: str
) -> DataFrame:
    """Return one row per non-null key: the first by the unique ``order_col``, with the mean label and the row count.

    This is a plain aggregation, so hot keys are partially aggregated before the shuffle, and ``df`` may be a stream.
    """
    value_cols = [name for name in df.columns if name not in (key, label)]
    if all(isinstance(df.schema[name].dataType, NumericType) for name in value_cols):
        first_values = {
            name: f"min_by({quoted(name)}, {quoted(order_col)})" for name in value_cols
        }
    else:
        # String columns rule out hash aggregation, and in a sort aggregate one struct is cheaper than many aggregates.
        first_row = (
            f"min_by(struct({', '.join(map(quoted, value_cols))}), {quoted(order_col)})"
        )
        first_values = {name: f"{first_row}.{quoted(name)}" for name in value_cols}
    aggregates = first_values | {label: f"avg({quoted(label)})", count_col: "count(*)"}
    grouped = df.filter(F.col(key).isNotNull()).groupBy(key)
    merged = grouped.agg(
        *(
            F.expr(f"{aggregate} AS {quoted(name)}")
            for name, aggregate in aggregates.items()
        )
    )
    return merged.selectExpr(*map(quoted, [*df.columns, count_col]))


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_cols``. ``df`` may be a stream."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_latest")
    )
    return latest.selectExpr(
        *(
            quoted(name) if name in keys else f"_latest.{quoted(name)}"
            for name in df.columns
        )
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in one task (up to ``max_rows``) and larger groups (None if there are none)."""
    hot_keys = materialize_with_size(
        df.groupBy(*keys).count().filter(F.col("count") > max_rows).drop("count")
    )
    if not hot_keys.size:
        return df, None
    return adaptive_join(df, hot_keys, keys, "anti", null_safe=True), adaptive_join(
        df, hot_keys, keys, "semi", null_safe=True
    )
