"""Learning curves for the price model: test error as a function of training set size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.design import complex_literal
from plumbline.functions.factor import Factor
from plumbline.functions.measures import error_band, mean_and_stddev
from plumbline.operators.least_squares import collect_factors, factorize
from plumbline.operators.ordering import with_count_below
from plumbline.operators.resampling import Trial
from plumbline.operators.sampling import SEED, get_hash_cutoffs_by_group, shuffle_digest
from plumbline.plans.houses.models import held_out_factor
from plumbline.plans.houses.preparation import (
    LABEL,
    TrainTestSplit,
    get_feature_columns,
    prepare_for_training,
    split_sales,
)
from plumbline.plans.houses.trials import FULL_GRID, run_trials
from plumbline.runtime import materialize, run_concurrently, create_small_df
from plumbline.sources.reports import Reports
from plumbline.sources.tables import read_table

DEFAULT_TITLE = "Average Loss"
ERROR_BAND_STDDEVS = 2


def summarize_trials(results: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of loss and residual variance per percentage, plus the error band."""
    stats = results.groupBy("pct").agg(
        *mean_and_stddev("mse"), *mean_and_stddev("residual_var")
    )
    curve = stats.toDF("pct", "loss_mean", "loss_std", "var_mean", "var_std")
    return curve.withColumns(error_band("loss_mean", "loss_std", ERROR_BAND_STDDEVS))


def write_learning_curve(
    split: TrainTestSplit, reports: Reports, title: str, trials: Sequence[Trial]
) -> DataFrame:
    """Run the trials and write their summary to the report named ``title``."""
    return reports.write(
        title, summarize_trials(reduce(DataFrame.union, run_trials(split, trials)))
    )


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    title: str = DEFAULT_TITLE,
    trials: Sequence[Trial] = FULL_GRID,
) -> DataFrame:
    """Compute the learning curve from separately preprocessed trials, by default ten per percentage from 10 to 100."""
    split = split_sales(read_table(spark, data_dir, "house_sales"))
    return write_learning_curve(
        split,
        Reports.at(spark, out_dir, "learning-curve"),
        title or DEFAULT_TITLE,
        trials,
    )


def compute_nested_learning_curve(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = range(10, 101),
    n_repeats: int = 10,
) -> DataFrame:
    """Compute a cheaper learning curve: preprocess the training set once and fit on growing prefixes of each permutation."""
    split, percents = split_sales(read_table(spark, data_dir, "house_sales")), sorted(
        percents
    )
    increments, test_factor = run_concurrently(
        spark,
        lambda: _compute_incremental_factors(
            materialize(prepare_for_training(split.train)), percents, n_repeats
        ),
        lambda: held_out_factor(split),
    )
    rows = []
    for rep in range(n_repeats):
        train_factor = None
        for step, pct in enumerate(percents):
            if increment := increments.get((rep, step)):
                train_factor = train_factor + increment if train_factor else increment
            rows.append(
                (
                    pct,
                    train_factor.n if train_factor else 0,
                    (
                        test_factor.mse(train_factor.solve())
                        if train_factor and test_factor
                        else None
                    ),
                )
            )
    losses = create_small_df(spark, rows, "pct int, n_train bigint, mse double")
    mean, stddev = mean_and_stddev("mse")
    return losses.groupBy("pct", "n_train").agg(
        mean.alias("loss_mean"), stddev.alias("loss_std")
    )


def _compute_incremental_factors(
    houses: DataFrame, percents: Sequence[int], n_repeats: int
) -> dict[tuple, Factor]:
    """Return the factor of the rows that each percentage adds to the previous one, keyed by (repeat, step)."""
    replicated = houses.withColumn(
        "rep", F.expr(f"explode(sequence(0, {n_repeats - 1}))")
    )
    digest = shuffle_digest("row_id", SEED, F.col("rep"))
    cutoff_lookup = {
        (rep, percent): cutoff
        for rep, percent, cutoff in get_hash_cutoffs_by_group(
            replicated, digest, percents, ["rep"]
        ).collect()
    }
    cutoffs = [
        [cutoff_lookup.get((rep, percent), "") for percent in percents]
        for rep in range(n_repeats)
    ]
    rep_cutoffs = F.get(complex_literal(cutoffs, "array<array<string>>"), "rep")
    keys = ["rep", "step"]
    bucketed = with_count_below(
        replicated.withColumn("digest", digest),
        "step",
        "digest",
        rep_cutoffs,
        len(percents),
    )
    return collect_factors(
        factorize(bucketed, get_feature_columns(houses), LABEL, keys), keys
    )
