import pytest
from pyspark.ml import Pipeline, PipelineModel

from plumbline.estimators import LeastSquares, PolynomialLeastSquares
from plumbline.operators.checks import InsufficientRowsError

LINE_POINTS = [(0, 1), (1, 3), (2, 2), (3, 5)]
PARABOLA_POINTS = [(-2, 9), (-1, 2), (0, 1), (1, 6), (2, 17)]


def table(spark, rows, schema="x int, label int"):
    return spark.createDataFrame(rows, schema).coalesce(2)


@pytest.mark.parametrize(
    ("intercept", "coefs", "mse", "variance"),
    [(True, [1.1, 1.1], 0.675, 0.675), (False, [0, 11 / 7], 31 / 28, 747 / 784)],
)
def test_linear_fit_with_and_without_intercept(spark, intercept, coefs, mse, variance):
    df = table(spark, LINE_POINTS)
    model = LeastSquares(inputCols=["x"], fitIntercept=intercept).fit(df)
    assert (model.n, model.coefficients) == (4, pytest.approx(coefs))
    assert (model.loss(df), model.residual_variance(df)) == pytest.approx(
        (mse, variance)
    )


@pytest.mark.parametrize(
    ("rows", "intercept", "coefs"),
    [
        ([(1, 2, 5), (2, 4, 10), (3, 6, 15)], False, [0, 1, 2]),
        ([(3, 4, 25)], False, [0, 3, 4]),
        ([(2, 0, 4), (2, 0, 5), (2, 0, 6)], True, [1, 2, 0]),
    ],
    ids=["collinear", "underdetermined", "constant"],
)
def test_rank_deficient_fit_returns_minimum_norm_solution(
    spark, rows, intercept, coefs
):
    estimator = LeastSquares(inputCols=["a", "b"], fitIntercept=intercept)
    model = estimator.fit(table(spark, rows, "a int, b int, label int"))
    assert model.coefficients == pytest.approx(coefs)


def test_error_metrics_are_null_for_empty_or_incomplete_input(spark):
    model = LeastSquares(inputCols=["x"]).fit(table(spark, LINE_POINTS))
    assert model.loss(table(spark, [*LINE_POINTS, (None, 1)])) is None
    assert model.residual_variance(table(spark, [])) is None


@pytest.mark.parametrize(
    "estimator",
    [LeastSquares(inputCols=["x"]), PolynomialLeastSquares(inputCol="x", degree=9)],
)
def test_fit_rejects_empty_or_incomplete_input(spark, estimator):
    with pytest.raises(InsufficientRowsError):
        estimator.fit(table(spark, []))
    with pytest.raises(Exception, match="null, NaN or infinite"):
        estimator.fit(table(spark, [*LINE_POINTS * 3, (None, 1)]))


def test_polynomial_fit_recovers_quadratic_coefficients(spark):
    df = table(spark, PARABOLA_POINTS)
    model = PolynomialLeastSquares(inputCol="x", degree=2).fit(df)
    assert model.coefficients == pytest.approx([1, 2, 3])
    assert model.transform(table(spark, [(3, 0)])).first()[
        "prediction"
    ] == pytest.approx(34)
    assert (model.loss(df), model.residual_variance(df)) == pytest.approx((0, 0))


def test_validates_polynomial_degree(spark):
    with pytest.raises(ValueError, match="at least 1"):
        PolynomialLeastSquares(inputCol="x", degree=0)
    with pytest.warns(UserWarning, match="Degree 4"):
        model = PolynomialLeastSquares(inputCol="x", degree=4).fit(
            table(spark, LINE_POINTS)
        )
    assert model.loss(table(spark, LINE_POINTS)) == pytest.approx(0)


def test_pipeline_model_save_load_round_trip(spark, tmp_path):
    stages = [
        PolynomialLeastSquares(inputCol="x", degree=2, predictionCol="curve"),
        LeastSquares(inputCols=["curve"]),
    ]
    Pipeline(stages=stages).fit(table(spark, PARABOLA_POINTS)).save(
        str(tmp_path / "model")
    )
    predictions_df = PipelineModel.load(str(tmp_path / "model")).transform(
        table(spark, [(3, 0)])
    )
    assert predictions_df.first()["prediction"] == pytest.approx(34)
