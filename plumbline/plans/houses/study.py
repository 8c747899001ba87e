"""End-to-end house price study: CSV ingestion, feature screening and the learning curve."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.conditions import quoted
from plumbline.operators.checks import require_rows
from plumbline.operators.resampling import Trial
from plumbline.plans.houses.learning_curves import DEFAULT_TITLE, write_learning_curve
from plumbline.plans.houses.preparation import split_sales
from plumbline.plans.houses.sales import load_sales
from plumbline.plans.houses.screening import (
    write_screening,
    write_screening_with_points,
)
from plumbline.plans.houses.trials import FULL_GRID
from plumbline.runtime import run_concurrently
from plumbline.sources.deliveries import Renames, find_extra_numeric_columns
from plumbline.sources.reports import Reports
from plumbline.sources.tables import SALE_SCHEMA, read_table

_OTHER_REPORTS = (
    "sales",
    "rejected_files",
    "quarantined_lines",
    "training_houses",
    "screening",
    "feature_evaluation",
)


@dataclass(frozen=True)
class HouseStudyConfig:
    """Configuration for the house price study.

    ``extra_features`` lists additional numeric input columns to use as features. ``all_numeric_features`` also
    includes every other column that is numeric in all files.
    """

    screening: bool = True
    feature_reports: bool = True
    learning_curve: bool = True
    title: str = DEFAULT_TITLE
    trials: Sequence[Trial] = FULL_GRID
    renames: Renames = None
    extra_features: Sequence[str] = ()
    all_numeric_features: bool = False

    def __post_init__(self):
        if not (self.screening or self.learning_curve):
            raise ValueError("Choose the screening, the learning curve or both")
        if not self.title or self.title in _OTHER_REPORTS:
            raise ValueError(
                f"The title must not be empty or any of {', '.join(_OTHER_REPORTS)}"
            )

    def run(self, lines: DataFrame, reports: Reports) -> DataFrame:
        """Write the enabled reports, and return their metrics as ``report``, ``item``, ``metric`` and ``amount``."""
        inferred_cols = (
            find_extra_numeric_columns(lines, SALE_SCHEMA, self.renames)
            if self.all_numeric_features
            else []
        )
        extra_cols = dict.fromkeys([*self.extra_features, *inferred_cols])
        schema = ", ".join(
            [SALE_SCHEMA, *(f"{quoted(name)} double" for name in extra_cols)]
        )
        sales = load_sales(lines, reports, schema, self.renames)
        splits = split_sales(
            require_rows(
                sales, f"readable sales (see {reports.path('rejected_files')})"
            )
        )

        def run_screening() -> DataFrame:
            if self.feature_reports:
                correlations, _ = write_screening_with_points(splits.train, reports)
            else:
                correlations = write_screening(splits.train, reports)
            metrics = correlations.unpivot("feature", ["corr"], "metric", "amount")
            return metrics.selectExpr(
                "'screening' AS report", "feature AS item", "metric", "amount"
            )

        def run_learning_curve() -> DataFrame:
            curve = write_learning_curve(splits, reports, self.title, self.trials)
            metrics = curve.unpivot(
                "pct",
                ["loss_mean", "loss_std", "var_mean", "var_std"],
                "metric",
                "amount",
            )
            return metrics.selectExpr(
                "'learning_curve' AS report", "string(pct) AS item", "metric", "amount"
            )

        analyses = [
            task
            for task, enabled in (
                (run_screening, self.screening),
                (run_learning_curve, self.learning_curve),
            )
            if enabled
        ]
        return reduce(DataFrame.union, run_concurrently(reports.spark, *analyses))


def run_house_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: HouseStudyConfig = HouseStudyConfig(),
) -> DataFrame:
    """Run the study on the raw CSV files in the ``house_csv`` table."""
    return study.run(
        read_table(spark, data_dir, "house_csv"),
        Reports.at(spark, out_dir, "house-study"),
    )
