import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumbline.operators import sample_fits
from plumbline.operators.checks import InsufficientRowsError
from plumbline.operators.resampling import Trial, trial_grid
from plumbline.plans.houses import learning_curves, models, trials
from plumbline.plans.houses.preparation import held_out_table, split_sales
from plumbline.sources.tables import read_table
from plumbline.sources.versioned import VersionedTable
from tests.support import awkward, brute
from tests.support.compare import assert_rows_equal, to_records, collect_rows
from tests.support.files import load_table, save

RESULT_COLUMNS = "pct rep n_train mse residual_var"


def expected_losses(data_dir, grid):
    train, test = brute.split_sales(load_table(data_dir, "house_sales"))
    scorable = brute.filter_scorable_rows(brute.prepare_scoring(test))
    return to_records(
        RESULT_COLUMNS,
        [(*trial, *brute.run_trial(train, scorable, *trial)) for trial in grid],
    )


def mean_and_std(values):
    if None in values:
        return None, None
    return np.mean(values), (
        np.std(values) if np.std(values) >= 1e-7 * np.mean(values) else 0.0
    )


def test_single_trial_matches_reference(spark, data_dir):
    train, test = brute.split_sales(load_table(data_dir, "house_sales"))
    scorable = brute.filter_scorable_rows(brute.prepare_scoring(test))
    n_train, *metrics = brute.run_trial(train, scorable, 50, 0)
    expected = [(50, 0, n_train, len(scorable), len(test) - len(scorable), *metrics)]
    columns = "pct rep n_train n_scored n_unscored mse residual_var"
    assert_rows_equal(
        trials.run_regression_trial(spark, data_dir),
        to_records(columns, expected),
        "pct",
    )


def test_trial_with_insufficient_houses_has_null_metrics(spark, tiny_dir):
    row = trials.run_regression_trial(spark, tiny_dir, pct=2).first()
    assert (
        0 < row["n_train"] < 15
        and row["n_scored"] > 0
        and row["mse"] is None
        and row["residual_var"] is None
    )


def test_labels_stay_aligned_with_features(spark, tmp_path):
    sales = [
        awkward.generate_sale(random.Random(i), i, house_id=1000 - i)
        for i in range(200)
    ]
    linear_sales = [
        sale | {"price": 100.0 * sale["sqft_living"] + 5000 * sale["grade"]}
        for sale in sales
    ]
    assert (
        trials.run_regression_trial(
            spark, save(tmp_path, "house_sales", linear_sales)
        ).first()["mse"]
        < 1e-6
    )


def test_full_grid_matches_single_trials(spark, data_dir):
    rows = collect_rows(trials.write_trial_losses(spark, data_dir))
    assert sorted((row["pct"], row["rep"]) for row in rows) == trial_grid()
    assert all(row["mse"] is None or row["residual_var"] <= row["mse"] for row in rows)
    sampled_trials = [*trial_grid()[:3], *trial_grid()[63::47]]
    results = [row for row in rows if (row["pct"], row["rep"]) in sampled_trials]
    assert_rows_equal(results, expected_losses(data_dir, sampled_trials), "pct rep")


def test_learning_curve_aggregates_all_trials(spark, awkward_dir, tmp_path):
    expected = []
    for pct, trial_rows in brute.group_rows(
        expected_losses(awkward_dir, trial_grid()), "pct"
    ).items():
        loss, variance = (
            mean_and_std([row[name] for row in trial_rows])
            for name in ("mse", "residual_var")
        )
        expected.append(
            (pct, *loss, *variance, loss[0] - 2 * loss[1], loss[0] + 2 * loss[1])
        )
    learning_curves.learning_curve(spark, awkward_dir, tmp_path)
    columns = "pct loss_mean loss_std var_mean var_std band_low band_high"
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/Average Loss"),
        to_records(columns, expected),
        "pct",
        rel=1e-6,
    )


def test_percentage_summary_is_null_if_any_trial_fails(spark):
    results_df = spark.createDataFrame(
        [(1, 1.0, 1.0), (1, 3.0, 1.0), (2, 1.0, 1.0), (2, None, None)],
        "pct int, mse double, residual_var double",
    )
    rows = sorted(map(tuple, learning_curves.summarize_trials(results_df).collect()))
    assert rows == [(1, 2.0, 1.0, 1.0, 0.0, 0.0, 4.0), (2, *[None] * 6)]


def test_trials_with_tiny_samples_still_produce_result_rows(spark, tiny_dir):
    grid = trial_grid([0, 1, 5, 6, 7], 3)
    assert_rows_equal(
        trials.write_trial_losses(spark, tiny_dir, trials=grid),
        expected_losses(tiny_dir, grid),
        "pct rep",
        rel=1e-5,
    )


def test_preserves_precision_of_fractional_neighbour_values(spark, tiny_dir):
    split = split_sales(
        read_table(spark, tiny_dir, "house_sales").withColumn(
            "grade", F.col("grade") / 7 + 1000
        )
    )
    (batch_df,) = trials.run_trials(split, [Trial(80, 0)])
    assert_rows_equal(
        batch_df,
        trials.run_one_trial(split, Trial(80, 0)).select(*batch_df.columns),
        "pct",
    )


def test_shallow_neighbour_search_retries_at_greater_depth(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(sample_fits, "RETRY_CHANCE", 1e9)
    grid = trial_grid([30, 100], 2)
    assert_rows_equal(
        trials.write_trial_losses(spark, awkward_dir, trials=grid),
        expected_losses(awkward_dir, grid),
        "pct rep",
    )


def test_restart_runs_only_missing_trials(spark, tiny_dir, tmp_path, monkeypatch):
    grid = trial_grid([40, 70, 100], 2)
    original_commit = VersionedTable.commit
    commit_sizes = []

    def fail_second_commit(table, changes_df):
        commit_sizes.append(changes_df.count())
        if len(commit_sizes) == 2:
            raise OSError("stopped")
        original_commit(table, changes_df)

    monkeypatch.setattr(VersionedTable, "commit", fail_second_commit)
    with pytest.raises(OSError, match="stopped"):
        trials.write_trial_losses(spark, tiny_dir, tmp_path, grid, batch_size=2)
    for _ in range(2):
        assert_rows_equal(
            trials.write_trial_losses(spark, tiny_dir, tmp_path, grid),
            expected_losses(tiny_dir, grid),
            "pct rep",
        )
    assert commit_sizes == [2, 2, 4]


def test_nested_learning_curve(spark, data_dir):
    train, test = brute.split_sales(load_table(data_dir, "house_sales"))
    train_rows = brute.prepare_training(train)
    scorable = brute.filter_scorable_rows(brute.prepare_scoring(test))
    permutations = [
        brute.shuffle_rows(train_rows, seed=f"42:{rep}") for rep in range(10)
    ]
    train_sets = [
        (
            brute.build_design_matrix(rows, brute.FEATURE_COLUMNS),
            brute.column(rows, "price"),
        )
        for rows in permutations
    ]
    x_test = brute.build_design_matrix(scorable, brute.FEATURE_COLUMNS)
    y_test = brute.column(scorable, "price")
    expected = []
    for pct in range(10, 101):
        n_train = int(pct / 100 * len(train_rows))
        losses = [
            np.mean(
                (y_test - x_test @ brute.fit_design_matrix(x[:n_train], y[:n_train]))
                ** 2
            )
            for x, y in train_sets
        ]
        expected.append((pct, n_train, *mean_and_std(losses)))
    curve_df = learning_curves.compute_nested_learning_curve(spark, data_dir)
    assert_rows_equal(
        curve_df,
        to_records("pct n_train loss_mean loss_std", expected),
        "pct",
        rel=1e-6,
    )


def test_restart_reruns_all_trials_when_input_changes(
    spark, tiny_dir, awkward_dir, tmp_path
):
    grid = trial_grid([80], 2)
    trials.write_trial_losses(spark, awkward_dir, tmp_path, grid)
    assert_rows_equal(
        trials.write_trial_losses(spark, tiny_dir, tmp_path, grid),
        expected_losses(tiny_dir, grid),
        "pct rep",
    )


def test_no_rows_are_scored_when_test_set_has_too_few_neighbours(spark, tmp_path):
    input_dir = save(
        tmp_path,
        "house_sales",
        [awkward.generate_sale(random.Random(i), i, house_id=i) for i in range(48)],
    )
    grid = trial_grid([90, 100], 2)
    assert trials.run_regression_trial(spark, input_dir, pct=100).first()[3:] == (
        0,
        12,
        None,
        None,
    )
    assert [
        row[3:]
        for row in trials.write_trial_losses(spark, input_dir, trials=grid).collect()
    ] == [(None, None)] * 4
    curve_df = learning_curves.learning_curve(spark, input_dir, trials=grid)
    assert [row[1:] for row in curve_df.collect()] == [(None,) * 6] * 2
    assert [
        row.mse for row in models.run_feature_ablation(spark, input_dir).collect()
    ] == [None] * 18
    assert [
        row[2:]
        for row in learning_curves.compute_nested_learning_curve(
            spark, input_dir
        ).collect()
    ] == [(None, None)] * 91
    with pytest.raises(InsufficientRowsError):
        held_out_table(spark, input_dir)
    split = split_sales(read_table(spark, input_dir, "house_sales"))
    with pytest.raises(ValueError, match="Features differ"):
        models.held_out_factor(
            split._replace(test=split.test.withColumn("pool", F.lit(1)))
        )
