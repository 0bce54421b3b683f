"""Impute missing movie revenue from the other catalogue columns."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, least, lit, ln

from tablewash.models.linear import linear_score
from tablewash.plans.catalogue import load_catalogue
from tablewash.workspace import materialize

# Predictors are null when unknown. Spark returns null for the log of a zero or negative number.
PREDICTORS = (
    "ln(budget)",
    "ln(runtime)",
    "log1p(popularity)",
    "log1p(vote_count)",
    "if(vote_average BETWEEN 0 AND 10, vote_average, NULL)",
    "year(release_date) - 2000",
    "if(belongs_to_collection IS NULL, 0, 1)",
)


def feature_terms() -> list[str]:
    """Return SQL for the predictors, missing-value indicators and missing-budget interactions.

    Budget is the strongest predictor of revenue, so the others get more weight when it is missing.
    """
    values = [f"double(coalesce({predictor}, 0))" for predictor in PREDICTORS]
    missing_indicators = [
        f"if(({predictor}) IS NULL, 1D, 0D)" for predictor in PREDICTORS
    ]
    interaction_terms = [f"if(budget > 0, 0D, {value})" for value in values]
    return values + missing_indicators + interaction_terms


def with_revenue_estimate(movies: DataFrame, is_training: str) -> DataFrame:
    """Add ``estimate`` using a ridge regression of log revenue on ``features``.

    The model is fitted on rows matching ``is_training``. Estimates are clipped to the training
    revenue range and default to 1 if the training set is empty.
    """
    train_df = movies.filter(is_training).select(
        array_to_vector("features").alias("features"), ln("revenue").alias("label")
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return movies.withColumn("estimate", exp(lit(min_label or 0.0)))
    model = LinearRegression(solver="normal", regParam=0.001).fit(train_df)
    clipped = least(
        greatest(linear_score(model, "features"), lit(min_label)), lit(max_label)
    )
    return movies.withColumn("estimate", exp(clipped))


def estimate_missing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue of every catalogue row.

    ``split`` is 'unknown' where revenue is missing or 0. Of the remaining rows, those at every
    fifth source position are held out as 'test' for evaluation. Only 'train' is used for fitting.
    """
    movies = load_catalogue(spark, data_dir).selectExpr(
        "src_pos",
        "id",
        "revenue",
        "if(revenue > 0, if(src_pos % 5 = 0, 'test', 'train'), 'unknown') AS split",
        f"array({', '.join(feature_terms())}) AS features",
    )
    estimated = with_revenue_estimate(
        materialize(movies), is_training="split = 'train'"
    )
    return estimated.select("src_pos", "id", "revenue", "split", "estimate")


JOBS = (estimate_missing_revenue,)
