"""Trials that fit the price model on a sample of the training set and evaluate it on the test set."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.conditions import all_finite
from plumbline.functions.factor import Factor
from plumbline.operators.checks import InsufficientRowsError, checksum
from plumbline.operators.joins import SizedTable, adaptive_join, materialize_with_size
from plumbline.operators.least_squares import compute_global_factor
from plumbline.operators.neighbours import NEIGHBOURS, as_points
from plumbline.operators.resampling import (
    Trial,
    draw_samples,
    explode_samples,
    trial_grid,
)
from plumbline.operators.sample_fits import sample_factors, search_depth
from plumbline.operators.sampling import (
    sample_with_key_expansion,
    sample_size_from_percent,
)
from plumbline.operators.tiling import Tiles, build_tiles
from plumbline.plans.houses.models import held_out_factor
from plumbline.plans.houses.preparation import (
    LABEL,
    NEIGHBOURHOOD_FEATURES,
    TrainTestSplit,
    get_feature_columns,
    get_model_features,
    prepare_for_training,
    split_sales,
    prepare_training_set,
)
from plumbline.runtime import (
    materialize,
    materialize_with_totals,
    run_concurrently,
    create_small_df,
)
from plumbline.sources.reports import Reports
from plumbline.sources.tables import read_table
from plumbline.sources.versioned import VersionedTable

FULL_GRID = tuple(trial_grid())
RESULT_SCHEMA = "pct int, rep int, n_train bigint, mse double, residual_var double"
# Number of trials that share one pass over the houses. Smaller batches lose less work if a job is interrupted.
TRIALS_PER_PASS = 1024
TRIALS_PER_COMMIT = 320


def _compute_test_errors(
    train_factor: Factor | None, test_factor: Factor | None
) -> tuple[float | None, float | None]:
    return (
        test_factor.errors(train_factor.solve())
        if train_factor and test_factor
        else (None, None)
    )


def run_one_trial(splits: TrainTestSplit, trial: Trial) -> DataFrame:
    """Sample, prepare, fit and evaluate a single trial. Error metrics are null if the sample has too few houses."""
    spark = splits.train.sparkSession

    def train_on_sample() -> tuple[int, Factor | None]:
        sample = sample_with_key_expansion(
            splits.train, "row_id", "house_id", *trial
        ).drop("drawn")
        try:
            factor = compute_global_factor(
                prepare_for_training(sample), get_model_features(sample), LABEL
            )
        except InsufficientRowsError as exc:
            return exc.found, None
        return factor.n, factor

    (n_train, train_factor), test_factor, n_test = run_concurrently(
        spark, train_on_sample, partial(held_out_factor, splits), splits.test.count
    )
    n_scored = test_factor.n if test_factor else 0
    return create_small_df(
        spark,
        [
            (
                *trial,
                n_train,
                n_scored,
                n_test - n_scored,
                *_compute_test_errors(train_factor, test_factor),
            )
        ],
        "pct int, rep int, n_train bigint, n_scored bigint, n_unscored bigint, mse double, residual_var double",
    )


class _SharedTrialData:
    """Deduplicated training houses and nearest-neighbour search tiles, shared across trials.

    A sample contains either all of a house's sales or none, so cleaning and merging give the same row in each.
    """

    def __init__(self, sales: DataFrame, trials: Sequence[Trial]):
        houses = prepare_training_set(sales)
        self.features = get_feature_columns(houses)
        points = as_points(houses, "row_id", ["house_id", LABEL, *self.features])
        self.points, (self.n,) = materialize_with_totals(points, F.lit(1))
        self.tiles = self._search(self._depth(trials)) if self.n else None

    def _depth(self, trials: Sequence[Trial]) -> int:
        return search_depth(self.n, [trial.pct / 100 for trial in trials], NEIGHBOURS)

    def _search(self, depth: int) -> Tiles:
        tiles = build_tiles(self.points, self.n, self.n, depth)
        return replace(tiles, rows=materialize(tiles.rows))

    def fit(
        self, trials: Sequence[Trial], samples: SizedTable
    ) -> list[tuple[int, Factor | None]]:
        """Return each trial's house count and factor (None if there are too few houses for neighbourhood means)."""
        if not self.n:
            return [(0, None)] * len(trials)
        depth = self._depth(trials)
        while True:
            if depth > self.tiles.k:
                self.tiles = self._search(depth)
            tiles = replace(
                self.tiles,
                rows=adaptive_join(self.tiles.rows, samples, ["house_id"]),
                k=depth,
            )
            factors, incomplete_sample_sizes = sample_factors(
                tiles,
                len(trials),
                self.features,
                NEIGHBOURHOOD_FEATURES,
                LABEL,
                NEIGHBOURS,
            )
            if all(
                sample_id not in factors and size < NEIGHBOURS
                for sample_id, size in incomplete_sample_sizes.items()
            ):
                sample_sizes = incomplete_sample_sizes | {
                    sample_id: factor.n for sample_id, factor in factors.items()
                }
                return [
                    (sample_sizes.get(sample_id, 0), factors.get(sample_id))
                    for sample_id in range(len(trials))
                ]
            depth = min(2 * depth, self.n)


def run_trials(
    splits: TrainTestSplit, trials: Sequence[Trial], batch_size: int = TRIALS_PER_PASS
) -> Iterator[DataFrame]:
    """Yield the error metrics of `run_one_trial` for many trials in batches, with one pass over the houses per batch."""
    spark = splits.train.sparkSession
    trials = sorted(set(trials))
    if not trials:
        return
    batches = list(batched(trials, batch_size))
    n_sales = splits.train.count()

    def draw_batch_samples(batch: Sequence[Trial]) -> SizedTable:
        return materialize_with_size(
            draw_samples(splits.train, n_sales, "row_id", "house_id", batch)
        )

    test_factor, shared_data, first_batch_samples = run_concurrently(
        spark,
        partial(held_out_factor, splits),
        partial(_SharedTrialData, splits.train, trials),
        partial(draw_batch_samples, batches[0]),
    )
    for batch in batches:
        fits = shared_data.fit(
            batch,
            first_batch_samples if batch is batches[0] else draw_batch_samples(batch),
        )
        rows = [
            (*trial, n_train, *_compute_test_errors(train_factor, test_factor))
            for trial, (n_train, train_factor) in zip(batch, fits)
        ]
        yield create_small_df(spark, rows, RESULT_SCHEMA)


def run_regression_trial(
    spark: SparkSession, data_dir: str, pct: int = 50, rep: int = 0
) -> DataFrame:
    """Run one trial: fit the price model on ``pct`` percent of the training sales and evaluate it on the test set."""
    return run_one_trial(
        split_sales(read_table(spark, data_dir, "house_sales")), Trial(pct, rep)
    )


def write_trial_losses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trials: Sequence[Trial] = FULL_GRID,
    batch_size: int = TRIALS_PER_COMMIT,
) -> DataFrame:
    """Run the trials and write their results to ``trial_losses``; a rerun on the same sales skips completed trials.

    Each result is stored with a ``checksum`` of the input sales, and results with a different checksum are ignored.
    """
    sales = read_table(spark, data_dir, "house_sales")
    (sales_checksum,) = sales.agg(checksum(sales)).first()
    table = VersionedTable(
        spark, Reports.at(spark, out_dir, "trial-losses").path("trial_losses")
    )

    def read_results() -> DataFrame:
        return table.read().filter(F.col("checksum") == sales_checksum).drop("checksum")

    completed_trials = (
        {Trial(*row) for row in read_results().select("pct", "rep").collect()}
        if table.versions()
        else set()
    )
    if pending_trials := [trial for trial in trials if trial not in completed_trials]:
        for batch_df in run_trials(split_sales(sales), pending_trials, batch_size):
            table.commit(batch_df.withColumn("checksum", F.lit(sales_checksum)))
    return read_results()


def profile_samples(
    spark: SparkSession, data_dir: str, trials: Sequence[Trial] = FULL_GRID
) -> DataFrame:
    """Compute the size and mean price of each trial's raw training sample."""
    sales = split_sales(read_table(spark, data_dir, "house_sales")).train
    n_sales = sales.count()
    price_expr = f"if({all_finite(LABEL)}, {LABEL}, NULL)"
    house_totals = sales.groupBy("house_id").agg(
        F.count("*").alias("n_rows"),
        F.expr(f"count({price_expr}) AS n_prices"),
        F.expr(f"sum({price_expr}) AS total"),
    )
    samples = draw_samples(
        sales, n_sales, "row_id", "house_id", trials
    ).withColumnRenamed("house_id", "drawn_id")
    profiles = (
        explode_samples(
            house_totals.join(samples.hint("merge"), F.expr("house_id <=> drawn_id"))
        )
        .groupBy("trial")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(house_id) AS n_houses"),
            F.expr("try_divide(sum(total), sum(n_prices)) AS mean_price"),
        )
    )
    grid_rows = [
        (index, *trial, sample_size_from_percent(trial.pct, n_sales))
        for index, trial in enumerate(trials)
    ]
    grid_df = create_small_df(
        spark, grid_rows, "trial int, pct int, rep int, n_drawn bigint"
    )
    return (
        grid_df.join(F.broadcast(profiles), "trial", "left")
        .drop("trial")
        .fillna({"n_rows": 0, "n_houses": 0})
    )
