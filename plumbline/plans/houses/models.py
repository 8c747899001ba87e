"""Training, evaluation and feature selection for the linear price model.

Each job aggregates the sales into least-squares factors once and derives all its fits and errors from them.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.estimators import LeastSquares, LeastSquaresModel
from plumbline.functions.factor import Factor
from plumbline.functions.measures import error_metrics
from plumbline.operators.checks import InsufficientRowsError
from plumbline.operators.influence import with_influence
from plumbline.operators.joins import adaptive_join
from plumbline.operators.least_squares import (
    collect_factors,
    compute_global_factor,
    factorize,
)
from plumbline.operators.neighbours import NEIGHBOURS, mean_column_name
from plumbline.operators.sampling import with_shuffle_rank
from plumbline.plans.houses.preparation import (
    LABEL,
    NEIGHBOURHOOD_FEATURES,
    TrainTestSplit,
    get_feature_columns,
    get_model_features,
    prepare_for_scoring,
    prepare_for_training,
    prepare_test_set,
    split_sales,
    prepare_training_set,
)
from plumbline.plans.houses.rules import read_valid_sales
from plumbline.plans.houses.stored_models import explode_model_terms
from plumbline.runtime import materialize, run_concurrently, create_small_df
from plumbline.sources.reports import Reports
from plumbline.sources.tables import ATTRIBUTES, SCHEMAS, read_table

# Forward selection: the relative tolerance for ties, and the fraction of the baseline error a step's gain must exceed.
SELECTION_TIE_TOLERANCE = 1e-9
SELECTION_MIN_GAIN = 1e-4


def train_price_model(sales: DataFrame) -> LeastSquaresModel:
    """Preprocess raw sales and regress price on all features."""
    estimator = LeastSquares(
        inputCols=get_model_features(sales), labelCol=LABEL, predictionCol="predicted"
    )
    return estimator.fit(prepare_for_training(sales))


def held_out_factor(sides: TrainTestSplit) -> Factor | None:
    """Compute the factor of the preprocessed test rows with no missing features, for evaluating any model on them.

    Returns None if there are no such rows, e.g. when too few have coordinates to form a neighbourhood.
    """
    features = get_model_features(sides.train)
    try:
        test_df = prepare_test_set(sides)
    except InsufficientRowsError:
        return None
    return compute_global_factor(test_df.dropna(subset=features), features, LABEL)


def write_price_model(model: LeastSquaresModel, reports: Reports) -> DataFrame:
    """Write the model to ``price_model`` using the model catalogue schema, and return the table as read back."""
    row = (1, True, model.getInputCols(), model.coefficients, model.n)
    return reports.write(
        "price_model",
        create_small_df(reports.spark, [row], f"{SCHEMAS['price_models']}, n bigint"),
    )


def fit_attribute_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Regress price on the raw attributes and write the model to ``price_model``."""
    model = LeastSquares(inputCols=ATTRIBUTES, labelCol=LABEL).fit(
        read_valid_sales(spark, data_dir)
    )
    return explode_model_terms(
        write_price_model(model, Reports.at(spark, out_dir, "price-model")), "n"
    )


def compute_sale_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid sale's influence on the attribute model, to detect data entry errors that pass validation."""
    influence = with_influence(read_valid_sales(spark, data_dir), ATTRIBUTES, LABEL)
    return influence.select(
        "row_id", "house_id", "residual", "leverage", "cooks_distance"
    )


def _predict_test_set(sides: TrainTestSplit) -> DataFrame:
    spark = sides.train.sparkSession
    model, test_df = run_concurrently(
        spark, lambda: train_price_model(sides.train), lambda: prepare_test_set(sides)
    )
    return model.transform(test_df).select("row_id", "house_id", LABEL, "predicted")


def predict_holdout_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual price of every sale in the test set, for error analysis."""
    return _predict_test_set(split_sales(read_table(spark, data_dir, "house_sales")))


def measure_split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test error separately for houses ``seen`` in training and for unseen houses.

    The split is by sale, so a house sold twice can leak into both sets and make the overall error optimistic.
    """
    split = split_sales(read_table(spark, data_dir, "house_sales"))
    seen_houses = prepare_training_set(split.train).selectExpr(
        "house_id", "true AS seen"
    )
    predictions = adaptive_join(
        materialize(_predict_test_set(split).dropna(subset=["predicted"])),
        seen_houses,
        ["house_id"],
        "left",
    )
    grouped = predictions.fillna({"seen": False}).groupBy("seen")
    return grouped.agg(
        F.count("*").alias("n"), *error_metrics(F.col(LABEL) - F.col("predicted"))
    )


def run_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test error with each feature removed in turn, with all neighbour means removed, and with none removed."""
    split = split_sales(read_table(spark, data_dir, "house_sales"))
    features = get_model_features(split.train)
    train_factor, test_factor = run_concurrently(
        spark,
        lambda: compute_global_factor(
            prepare_for_training(split.train), features, LABEL
        ),
        lambda: held_out_factor(split),
    )
    ablations = {feature: [feature] for feature in features}
    ablations |= {
        f"closest{NEIGHBOURS}": [
            mean_column_name(feature) for feature in NEIGHBOURHOOD_FEATURES
        ],
        "none": [],
    }
    rows = []
    for ablation_name, excluded in ablations.items():
        feature_idx = [
            i for i, feature in enumerate(features) if feature not in excluded
        ]
        rows.append(
            (
                ablation_name,
                len(feature_idx),
                test_factor
                and test_factor.select(feature_idx).mse(
                    train_factor.select(feature_idx).solve()
                ),
            )
        )
    return create_small_df(spark, rows, "left_out string, n_features int, mse double")


def sweep_neighbour_counts(
    spark: SparkSession, data_dir: str, k_values: Sequence[int] = (5, 10, 15, 25, 50)
) -> DataFrame:
    """Compute the test error for each neighbourhood size, with one neighbour search each for the train and test sets."""
    split = split_sales(read_table(spark, data_dir, "house_sales"))
    mean_cols = [f"_{feature}" for feature in NEIGHBOURHOOD_FEATURES]
    features = get_feature_columns(split.train) + mean_cols
    stack_args = ", ".join(
        f"{k}, {', '.join(mean_column_name(name, k) for name in NEIGHBOURHOOD_FEATURES)}"
        for k in k_values
    )

    def compute_factors_by_k(
        prepare: Callable[..., DataFrame], sales: DataFrame
    ) -> dict[tuple, Factor]:
        try:
            houses = prepare(sales, counts=k_values)
        except InsufficientRowsError:
            return {}
        unpivoted = houses.selectExpr(
            "*", f"stack({len(k_values)}, {stack_args}) AS (k, {', '.join(mean_cols)})"
        )
        return collect_factors(
            factorize(unpivoted.dropna(subset=features), features, LABEL, ["k"]), ["k"]
        )

    train_factors, test_factors = run_concurrently(
        spark,
        lambda: compute_factors_by_k(prepare_for_training, split.train),
        lambda: compute_factors_by_k(prepare_for_scoring, split.test),
    )
    scores = {
        key: (test_factors[key].n, test_factors[key].mse(train_factors[key].solve()))
        for key in train_factors.keys() & test_factors.keys()
    }
    return create_small_df(
        spark,
        [(k, *scores.get((k,), (0, None))) for k in k_values],
        "k int, n_scored bigint, mse double",
    )


def cross_validate(spark: SparkSession, data_dir: str, folds: int = 4) -> DataFrame:
    """Run shuffled k-fold cross-validation of the raw attribute model on the valid sales."""
    sales = read_valid_sales(spark, data_dir).select("row_id", LABEL, *ATTRIBUTES)
    sales_with_fold = with_shuffle_rank(sales, "row_id", "position").withColumn(
        "fold", (F.col("position") - 1) % folds
    )
    factors = collect_factors(
        factorize(sales_with_fold, ATTRIBUTES, LABEL, ["fold"]), ["fold"]
    )
    if len(factors) < folds:
        raise InsufficientRowsError("valid sales", len(factors), folds)
    rows = []
    for (fold,), test_factor in sorted(factors.items()):
        train_factor = reduce(
            add, (factor for factor in factors.values() if factor is not test_factor)
        )
        coefs = train_factor.solve()
        rows.append(
            (
                fold,
                train_factor.n,
                test_factor.n,
                train_factor.mse(coefs),
                test_factor.mse(coefs),
            )
        )
    return create_small_df(
        spark,
        rows,
        "fold int, n_train bigint, n_test bigint, train_mse double, test_mse double",
    )


def run_forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a small price model by greedily adding the attribute that most reduces the training error."""
    factor = compute_global_factor(read_valid_sales(spark, data_dir), ATTRIBUTES, LABEL)
    steps = _select_forward(factor, ATTRIBUTES) if factor else []
    rows = [(step_no, *step) for step_no, step in enumerate(steps, 1)]
    return create_small_df(spark, rows, "step_no int, feature string, mse double")


def _select_forward(factor: Factor, features: Sequence[str]) -> list[tuple[str, float]]:
    def compute_train_mse(names: list[str]) -> float:
        return factor.select([features.index(name) for name in names]).least_error()

    selected, current_mse = {}, compute_train_mse([])
    min_gain = SELECTION_MIN_GAIN * current_mse
    while candidates := {
        name: compute_train_mse([*selected, name])
        for name in features
        if name not in selected
    }:
        min_mse = min(candidates.values())
        best_feature = min(
            name
            for name, mse in candidates.items()
            if mse <= min_mse * (1 + SELECTION_TIE_TOLERANCE)
        )
        if current_mse - candidates[best_feature] <= min_gain:
            break
        selected[best_feature] = current_mse = candidates[best_feature]
    return list(selected.items())
