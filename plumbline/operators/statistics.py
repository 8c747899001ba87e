"""Grouped statistics, correlations and plot data, all computed with partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.conditions import all_of, all_finite, quoted
from plumbline.functions.design import complex_literal, number, vector
from plumbline.runtime import create_small_df


def compute_group_statistics(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``n``, ``mean`` and sample standard deviation ``std`` per group, excluding rows with a null key."""
    valid_df = df.filter(all_of(f"{quoted(key)} IS NOT NULL" for key in keys))
    return valid_df.groupBy(*keys).agg(
        F.count(value_col).alias("n"),
        F.avg(value_col).alias("mean"),
        F.stddev_samp(value_col).alias("std"),
    )


def pivot_to_matrix(
    df: DataFrame,
    row_key: str,
    column_key: str,
    value_col: str,
    column_names: Mapping[object, str],
) -> DataFrame:
    """Pivot a long-format table with one row per cell into a matrix.

    ``column_names`` maps pivot values to output column names. Every listed column is created, even if it has no data.
    """
    pivoted_df = (
        df.groupBy(row_key).pivot(column_key, list(column_names)).agg(F.max(value_col))
    )
    return pivoted_df.toDF(row_key, *column_names.values())


def compute_pairwise_statistics(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the population covariance, standard deviations and Pearson correlation for each column pair.

    Each pair uses only the rows where both values are finite. A constant column has a standard deviation, covariance
    and correlation of 0. A pair with no valid rows has ``n = 0`` and null statistics.
    """
    columns = sorted({name for pair in pairs for name in pair})
    pair_indices = [
        {"pair": i, "left": columns.index(a), "right": columns.index(b)}
        for i, (a, b) in enumerate(pairs)
    ]
    # One row per pair keeps the aggregate narrow enough for codegen. A single wide aggregate takes over twice as long.
    moments_df = (
        df.select(vector(columns).alias("row"))
        .select(
            "row",
            F.inline(
                complex_literal(
                    pair_indices, "array<struct<pair:int,left:int,right:int>>"
                )
            ),
        )
        .selectExpr("pair", "row[left] AS a", "row[right] AS b")
        .filter(all_finite("a", "b"))
        .groupBy("pair")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                "if(min(a) = max(a) OR min(b) = max(b), 0D, covar_pop(a, b)) AS covariance"
            ),
            F.expr("if(min(a) = max(a), 0D, stddev_pop(a)) AS std_a"),
            F.expr("if(min(b) = max(b), 0D, stddev_pop(b)) AS std_b"),
        )
    )
    pair_rows = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = create_small_df(
        df.sparkSession, pair_rows, "pair int, column_a string, column_b string"
    )
    return pairs_df.join(F.broadcast(moments_df), "pair", "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n, 0) AS n",
        "covariance",
        "std_a",
        "std_b",
        """CASE WHEN std_a = 0 OR std_b = 0 THEN 0D
                WHEN n > 0 THEN greatest(-1D, least(1D, covariance / std_a / std_b)) END AS corr""",
    )


def compute_label_correlations(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Run `compute_pairwise_statistics` for each ``feature`` against the label."""
    stats_df = compute_pairwise_statistics(
        df, [(feature, label) for feature in features]
    ).drop("column_b")
    return stats_df.withColumnsRenamed(
        {"column_a": "feature", "std_a": "feature_std", "std_b": f"{label}_std"}
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of every column pair, with the names in each pair in ascending order."""
    return compute_pairwise_statistics(
        df, list(combinations(sorted(columns), 2))
    ).select("column_a", "column_b", "n", "corr")


def compute_scatter_density(
    df: DataFrame, features: Sequence[str], label: str, bins: int
) -> DataFrame:
    """Compute a 2D histogram of each feature against the label, on a grid spanning both columns' finite values."""
    columns = [*features, label]
    min_max_df = df.selectExpr(
        *(
            f"array(min(double({quoted(name)})), max(double({quoted(name)})))"
            for name in columns
        )
    )
    *feature_bins, label_bin = (
        (
            "0"
            if low == high
            else f"int(least({bins - 1}, floor({bins} * ({quoted(name)} - {number(low)}) / {number(high - low)})))"
        )
        for name, (low, high) in zip(columns, min_max_df.first())
    )
    binned_df = df.selectExpr(
        f"posexplode(array({', '.join(feature_bins)})) AS (pos, feature_bin)",
        f"{label_bin} AS bin",
    )
    return (
        binned_df.groupBy("pos", "feature_bin", "bin")
        .agg(F.count("*").alias("n"))
        .select(
            F.get(complex_literal(list(features), "array<string>"), "pos").alias(
                "feature"
            ),
            "feature_bin",
            F.col("bin").alias(f"{label}_bin"),
            "n",
        )
    )
