"""Feature screening: correlation with price and multicollinearity."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.conditions import quoted
from plumbline.operators.least_squares import compute_global_factor
from plumbline.operators.statistics import (
    compute_correlation_matrix,
    compute_label_correlations,
    compute_scatter_density,
)
from plumbline.plans.houses.preparation import (
    LABEL,
    get_feature_columns,
    prepare_for_training,
    split_sales,
)
from plumbline.plans.houses.rules import read_valid_sales
from plumbline.runtime import run_concurrently, create_small_df, ensure_min_partitions
from plumbline.sources.reports import Reports
from plumbline.sources.tables import ATTRIBUTES, read_table

CAPTION_TEMPLATE = "Feature: {feature}, Correlation: {corr:.4f}"


def compute_price_correlations(houses: DataFrame) -> DataFrame:
    """Compute each feature's correlation with price over the prepared houses."""
    return compute_label_correlations(
        houses, get_feature_columns(houses), LABEL
    ).selectExpr("feature", "n AS n_houses", "corr")


def write_screening(sales: DataFrame, reports: Reports) -> DataFrame:
    """Prepare the sales, then write and return the ``screening`` report of feature correlations with price."""
    return reports.write(
        "screening", compute_price_correlations(prepare_for_training(sales))
    )


def write_screening_with_points(
    sales: DataFrame, reports: Reports
) -> tuple[DataFrame, DataFrame]:
    """Like `write_screening`, but also write and return each feature's scatter points and caption.

    Points are written to ``feature_evaluation/<feature>_correlation``. The prepared ``training_houses`` table is
    written first, so that each feature report reads only the columns it needs.
    """
    houses = reports.write(
        "training_houses", prepare_for_training(sales).hint("rebalance")
    )
    correlations = reports.write("screening", compute_price_correlations(houses))
    feature_reports = reports.under("feature_evaluation")

    def write_feature_report(feature: str, corr: float) -> DataFrame:
        points = houses.select(
            F.lit(feature).alias("feature"),
            "house_id",
            F.expr(f"double({quoted(feature)}) AS feature_value"),
            LABEL,
            F.lit(CAPTION_TEMPLATE.format(feature=feature, corr=corr)).alias("caption"),
        )
        return feature_reports.write(f"{feature}_correlation", points)

    write_tasks = [
        partial(write_feature_report, row["feature"], row["corr"])
        for row in correlations.collect()
    ]
    return correlations, reduce(
        DataFrame.union, run_concurrently(reports.spark, *write_tasks)
    )


def screen_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each feature's correlation with price on the prepared training set."""
    splits = split_sales(read_table(spark, data_dir, "house_sales"))
    return write_screening(splits.train, Reports.at(spark, out_dir, "screening"))


def feature_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write scatter plot data for each prepared training feature against price, one report per feature."""
    splits = split_sales(read_table(spark, data_dir, "house_sales"))
    _, points = write_screening_with_points(
        splits.train, Reports.at(spark, out_dir, "feature-points")
    )
    return points


def attribute_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw attribute's covariance and correlation with price over the valid sales."""
    return compute_label_correlations(
        read_valid_sales(spark, data_dir), ATTRIBUTES, LABEL
    )


def attribute_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of price and all attributes on uncleaned sales, to find redundant features."""
    return compute_correlation_matrix(
        ensure_min_partitions(read_table(spark, data_dir, "house_sales"), "row_id"),
        [LABEL, *ATTRIBUTES],
    )


def compute_variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure multicollinearity among the attributes of the valid sales, which pairwise correlations can miss.

    ``vif`` is the attribute's variance inflation factor. It is null for an attribute that is perfectly collinear
    with the others, and ``r_squared`` is null for a constant attribute.
    """
    factor = compute_global_factor(read_valid_sales(spark, data_dir), ATTRIBUTES, LABEL)
    rows = []
    for target_index, feature in enumerate(ATTRIBUTES if factor else ()):
        other_indices = [i for i in range(len(ATTRIBUTES)) if i != target_index]
        rows.append(
            (
                feature,
                factor.n,
                *(
                    factor.select(predictors, target_index).least_error()
                    for predictors in ([], other_indices)
                ),
            )
        )
    return create_small_df(
        spark, rows, "feature string, n bigint, variance double, unexplained double"
    ).selectExpr(
        "feature",
        "n",
        "1 - try_divide(unexplained, variance) AS r_squared",
        "try_divide(variance, unexplained) AS vif",
    )


def price_scatter_density(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute a 2D histogram of each attribute against price, which can be plotted regardless of data size."""
    return compute_scatter_density(
        read_valid_sales(spark, data_dir), ATTRIBUTES, LABEL, bins
    )
