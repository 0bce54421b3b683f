"""Apply fitted linear models as plain expressions."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import expr


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: str
) -> Column:
    """The intercept plus the weighted elements of an array column.

    Unlike ``model.transform`` this stays in generated code and ships no model to the executors.
    """
    terms = (
        f"{weight}D * {features}[{index}]"
        for index, weight in enumerate(model.coefficients)
    )
    return expr(" + ".join(terms)) + model.intercept
