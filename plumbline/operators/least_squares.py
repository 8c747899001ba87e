"""Linear least squares over any number of rows and groups, in one pass.

Rows are reduced to a `Factor` per group by tall-skinny QR (Demmel, Grigori, Hoemmen and Langou, 2012). Fits, errors,
refits on fewer features and incremental merges all operate on the factors and never rescan the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.design import dot_product, vector, with_intercept
from plumbline.functions.factor import RANK_CUTOFF, Factor, shrink
from plumbline.operators.joins import adaptive_join
from plumbline.operators.summaries import (
    SUMMARY_COLUMNS,
    map_summaries,
    merge_summaries,
    to_row_summaries,
)

# Column names, or one ``array<double>`` column whose length is constant within each group.
Features = Sequence[str] | Column


def rows_to_factors(
    df: DataFrame, features: Features, label: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Convert each row to a single-row factor."""
    feature_vector = features if isinstance(features, Column) else vector(features)
    return to_row_summaries(
        df, keys, F.concat(with_intercept(feature_vector), vector([label]))
    )


def merge_factors(factors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge each key's factors into one factor that represents all their rows."""
    return merge_summaries(factors, keys, shrink)


def factorize(
    df: DataFrame, features: Features, label: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return a summary table with one factor per group."""
    return merge_factors(rows_to_factors(df, features, label, keys), keys)


def collect_factors(factors: DataFrame, keys: Sequence[str]) -> dict[tuple, Factor]:
    """Collect factors by key. Use only when the key count depends on parameters (folds, trials), not on the data."""
    table = factors.toArrow()
    blocks = table["block"].to_numpy()
    return {
        tuple(row[key] for key in keys): Factor.of(row["n"], row["stride"], block)
        for row, block in zip(table.drop_columns("block").to_pylist(), blocks)
    }


def compute_global_factor(
    df: DataFrame, features: Features, label: str
) -> Factor | None:
    """Return a single factor for all rows, or None if ``df`` is empty."""
    return collect_factors(factorize(df, features, label), []).get(())


def solve_factors(
    factors: DataFrame,
    keys: Sequence[str] = (),
    intercept: bool = True,
    cutoff: float = RANK_CUTOFF,
) -> DataFrame:
    """Return each group's ``n``, ``coefs`` (intercept first, 0 if disabled), training ``mse`` and ``residual_var``."""

    def solve_group(*summary):
        factor = Factor.of(*summary)
        coefs = factor.solve(intercept, cutoff)
        yield coefs, *factor.errors(coefs)

    return map_summaries(
        factors,
        [*keys, "n"],
        SUMMARY_COLUMNS,
        solve_group,
        "coefs array<double>, mse double, residual_var double",
    )


def predict_by_group(
    df: DataFrame, features: Features, models: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``predicted`` using each group's model from `solve_factors`. It is null for groups without a model."""
    feature_vector = features if isinstance(features, Column) else vector(features)
    coefs = F.col("_coefs")
    joined = adaptive_join(
        df, models.select(*keys, F.col("coefs").alias("_coefs")), keys, "left"
    )
    return joined.withColumn(
        "predicted", dot_product(feature_vector, coefs, coefs[0])
    ).drop("_coefs")
