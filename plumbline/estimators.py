"""Linear and polynomial least-squares ``pyspark.ml`` estimators that support pipelines, ``save`` and ``load``.

Unlike MLlib's ``LinearRegression``, they take scalar columns and return the minimum-norm solution when features are
collinear or the system is underdetermined.
"""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFitIntercept,
    HasInputCol,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.design import check_degree, linear_prediction
from plumbline.functions.factor import RANK_CUTOFF
from plumbline.functions.measures import error_metrics
from plumbline.functions.polynomials import Polynomial, Series
from plumbline.operators.checks import InsufficientRowsError, require_columns
from plumbline.operators.curves import summarize_points, warn_if_overfitted
from plumbline.operators.least_squares import compute_global_factor


def _make_param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(
    HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class _RegressionModel(_Stage, Model):
    coefs = _make_param(
        "coefs",
        "the constant term, then one coefficient per feature or power",
        TypeConverters.toListFloat,
    )
    trainingRows = _make_param(
        "trainingRows",
        "the number of rows that the model was fitted to",
        TypeConverters.toInt,
    )

    @property
    def coefficients(self) -> list[float]:
        """The intercept (0 if not fitted), followed by one coefficient per feature or power of x."""
        return self.getOrDefault(self.coefs)

    @property
    def n(self) -> int:
        """The number of training rows."""
        return self.getOrDefault(self.trainingRows)

    def errors(self, df: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
        """Compute ``n``, ``mse`` and ``residual_var`` per group. Error metrics are null if any row cannot be scored."""
        residual = F.col(self.getLabelCol()) - self._prediction(df)
        return df.groupBy(*group_cols).agg(
            F.count("*").alias("n"), *error_metrics(residual)
        )

    def loss(self, df: DataFrame) -> float | None:
        """Return the mean squared error on ``df``."""
        return self.errors(df).first()["mse"]

    def residual_variance(self, df: DataFrame) -> float | None:
        """Return the population variance of the residuals on ``df``."""
        return self.errors(df).first()["residual_var"]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getPredictionCol(), self._prediction(df))

    def _prediction(self, df: DataFrame) -> Column:
        raise NotImplementedError


class LeastSquaresModel(_RegressionModel, HasInputCols):
    """A fitted linear model. Features are resolved by name, and a null feature gives a null prediction."""

    def _prediction(self, df: DataFrame) -> Column:
        require_columns(df, self.getInputCols())
        return linear_prediction(self.getInputCols(), self.coefficients)


class LeastSquares(_Stage, Estimator, HasInputCols, HasFitIntercept):
    """Unweighted, unregularised least squares: ``LeastSquares(inputCols=[...], labelCol=...).fit(df)``."""

    rankCutoff = _make_param(
        "rankCutoff",
        "singular values under this share of the largest are 0",
        TypeConverters.toFloat,
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(rankCutoff=RANK_CUTOFF)

    def _fit(self, df: DataFrame) -> LeastSquaresModel:
        feature_cols = self.getInputCols()
        label_col = self.getLabelCol()
        factor = compute_global_factor(
            require_columns(df, [*feature_cols, label_col]), feature_cols, label_col
        )
        if factor is None:
            raise InsufficientRowsError("rows to fit", 0, 1)
        coefs = factor.solve(self.getFitIntercept(), self.getOrDefault(self.rankCutoff))
        return self._copyValues(LeastSquaresModel(coefs=coefs, trainingRows=factor.n))


class PolynomialModel(_RegressionModel, HasInputCol):
    """A fitted polynomial, evaluated in nested Newton form to avoid cancellation errors in the power basis."""

    nested = _make_param(
        "nested",
        "the nodes, scales and coefficients of the nested form",
        TypeConverters.toListListFloat,
    )

    def _prediction(self, df: DataFrame) -> Column:
        require_columns(df, [self.getInputCol()])
        return Polynomial(*self.getOrDefault(self.nested)).column(self.getInputCol())


class PolynomialLeastSquares(_Stage, Estimator, HasInputCol):
    """Univariate polynomial regression: ``PolynomialLeastSquares(inputCol=..., labelCol=..., degree=5).fit(df)``."""

    degree = _make_param(
        "degree", "the highest power, at least 1", TypeConverters.toInt
    )

    def __init__(self, **params):
        super().__init__(**params)
        check_degree(params.get("degree", 1))

    def _fit(self, df: DataFrame) -> PolynomialModel:
        input_col = self.getInputCol()
        label_col = self.getLabelCol()
        degree = self.getOrDefault(self.degree)
        summary = summarize_points(
            require_columns(df, [input_col, label_col]), input_col, label_col, degree
        ).first()
        if summary is None:
            raise InsufficientRowsError("rows to fit", 0, 1)
        warn_if_overfitted(degree, summary["n"])
        series = Series.of(summary["block"])
        polynomial = series.fit(degree)
        nested = [
            part.tolist()
            for part in (polynomial.nodes, polynomial.scales, polynomial.coefs)
        ]
        model = PolynomialModel(
            coefs=series.power_coefs(degree), nested=nested, trainingRows=summary["n"]
        )
        return self._copyValues(model)
