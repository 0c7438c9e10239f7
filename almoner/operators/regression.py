"""Linear and logistic regression. Models are fitted on the cluster with MLlib and returned as column expressions."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weights are rounded so that predictions do not vary with the order in which partitions were summed.
_WEIGHT_DECIMALS = 6


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Return the predicted probability of a boolean ``label``. The label and features are non-null SQL expressions.

    If all labels are equal or there are no examples, the result is a constant from Laplace's rule of succession.
    """
    score, n, constant_label = _fit_glm(examples, features, label, "binomial")
    return (
        F.lit((n * constant_label + 1) / (n + 2))
        if score is None
        else 1 / (1 + F.exp(-score))
    )


def fit_linear_regression(
    examples: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Return the least-squares prediction of a numeric ``label``, or 0 if there are no examples."""
    score, _, constant_label = _fit_glm(examples, features, label, "gaussian")
    return F.lit(constant_label) if score is None else score


def _fit_glm(
    examples: DataFrame, features: Sequence[str], label: str, family: str
) -> tuple[Column | None, int, float]:
    """Return the linear predictor (``None`` if the label is constant), the example count and the minimum label."""
    feature_cols = [f"x{index}" for index in range(len(features))]
    feature_values = [F.expr(feature).cast("double") for feature in features]
    numeric_df = examples.select(F.expr(label).cast("double"), *feature_values).toDF(
        "label", *feature_cols
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    training_df = assembler.transform(numeric_df).select("label", "features").persist()
    try:
        n, min_label, max_label = training_df.selectExpr(
            "count(*)", "min(label)", "max(label)"
        ).first()
        if min_label == max_label:
            return None, n, min_label or 0.0
        # An L2 penalty of 1/n keeps the fit well defined for constant features and separable classes.
        model = GeneralizedLinearRegression(
            family=family, regParam=1 / n, tol=1e-4
        ).fit(training_df)
    finally:
        training_df.unpersist()
    intercept, *weights = (
        round(float(w), _WEIGHT_DECIMALS)
        for w in (model.intercept, *model.coefficients)
    )
    return (
        sum(
            (value * weight for value, weight in zip(feature_values, weights)),
            F.lit(intercept),
        ),
        n,
        min_label,
    )
