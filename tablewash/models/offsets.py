"""Model ratings as a global mean plus a viewer offset and a movie offset (bias terms).

The offsets minimize squared error with L2 regularization of strength ``penalty``. Viewer offsets
have a closed form given the movie offsets, which leaves one linear system over the movies. It is
solved with the preconditioned conjugate gradient method. The matrix has an entry for every pair of
movies with a common viewer and is never built: a matrix-vector product is one pass over the ratings.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit

from tablewash.errors import NotConvergedError
from tablewash.models.viewer_graph import viewer_graph
from tablewash.operators.joins import as_lookup, left_enrich
from tablewash.operators.spreading import summarise_by_key, task_count
from tablewash.plans.fields import RATING_SCALE
from tablewash.plans.ratings import filter_in_range, load_feed, load_ratings
from tablewash.workspace import materialize, release, materialize_and_release

LOWEST = min(RATING_SCALE)
HIGHEST = max(RATING_SCALE)


class BiasModel(NamedTuple):
    """A fitted rating bias model.

    ``movies`` has ``movie_id``, ``n_ratings``, ``raw_mean`` and ``movie_offset``. ``viewers`` has
    ``user_id`` and ``viewer_offset``.
    """

    mean: float
    movies: DataFrame
    viewers: DataFrame


def fit_bias_model(
    ratings: DataFrame, penalty: float, tolerance: float, max_steps: int = 500
) -> BiasModel:
    """Fit the model until every movie offset is within ``tolerance`` of its optimum.

    ``ratings`` must not contain nulls.
    """
    keys = ["user_id", "movie_id"]
    aggs = [count("*").alias("n"), F.sum("rating").alias("stars")]
    pair_totals = materialize(
        summarise_by_key(ratings, keys, lambda df: df.groupBy(keys).agg(*aggs))
    )
    mean = (
        pair_totals.selectExpr("sum(stars) / sum(n)").first()[0]
        or (LOWEST + HIGHEST) / 2
    )
    pairs = pair_totals.withColumn("excess", col("stars") - col("n") * mean).drop(
        "stars"
    )

    # Weight of each viewer-movie pair in the viewer's regularized offset.
    weight = col("n") / (col("viewer_n") + penalty)

    with viewer_graph(pairs) as graph:

        def apply_matrix(state: DataFrame) -> DataFrame:
            """Add ``product``, the system matrix multiplied by the ``direction`` vector."""
            sum_exprs = {"viewer_n": "n", "pull": "n * direction"}
            with_sums = graph.with_viewer_sums(
                sum_exprs, state.select("movie_id", "direction")
            )
            totals = with_sums.groupBy("movie_id").agg(
                F.sum(weight * col("pull")).alias("product")
            )
            product = expr("diagonal * direction - product")
            return (
                state.drop("product")
                .join(totals, "movie_id")
                .withColumn("product", product)
            )

        system = (
            graph.with_viewer_sums({"viewer_n": "n", "viewer_excess": "excess"})
            .groupBy("movie_id")
            .agg(
                F.sum("n").alias("n_ratings"),
                (F.sum("excess") / F.sum("n") + mean).alias("raw_mean"),
                (F.sum("n") + penalty).alias("diagonal"),
                ((F.sum(weight) + 1) * penalty).alias("row_sum"),
                F.sum(col("excess") - weight * col("viewer_excess")).alias("residual"),
            )
        )
        solved = _solve_conjugate_gradient(
            materialize(system), apply_matrix, tolerance, max_steps
        )

        movies = solved.selectExpr(
            "movie_id", "n_ratings", "raw_mean", "solution AS movie_offset"
        )
        sum_exprs = {"viewer_n": "n", "unexplained": "excess - n * movie_offset"}
        viewers = graph.viewer_sums(
            sum_exprs, movies.select("movie_id", "movie_offset")
        )
        viewer_offset = col("unexplained") / (col("viewer_n") + penalty)
        viewers = materialize(
            viewers.select("user_id", viewer_offset.alias("viewer_offset"))
        )

    release(pair_totals)
    return BiasModel(mean, movies, viewers)


def predict(model: BiasModel, pairs: DataFrame) -> DataFrame:
    """Add ``predicted``, clipped to the rating scale. Unseen viewers and movies get offset 0."""
    movie_offsets = as_lookup(model.movies.select("movie_id", "movie_offset"))
    n_partitions = task_count(pairs.sparkSession, pairs.count() + model.viewers.count())
    enriched = left_enrich(pairs, movie_offsets, ["movie_id"]).repartition(
        n_partitions, "user_id"
    )
    enriched = enriched.join(
        model.viewers.repartition(n_partitions, "user_id"), "user_id", "left"
    )
    estimate = (
        expr("coalesce(movie_offset, 0) + coalesce(viewer_offset, 0)") + model.mean
    )
    clipped = least(greatest(estimate, lit(LOWEST)), lit(HIGHEST))
    return enriched.select(*pairs.columns, clipped.alias("predicted"))


def adjusted_movie_scores(
    spark: SparkSession, data_dir: str, penalty: float = 10.0
) -> DataFrame:
    """Score each movie, adjusting its mean rating for viewer bias and small sample size."""
    history = filter_in_range(load_ratings(spark, data_dir), "user_id", "movie_id")
    model = fit_bias_model(history, penalty, tolerance=1e-7)
    score = col("movie_offset") + model.mean
    return model.movies.select(
        "movie_id", "n_ratings", "raw_mean", score.alias("score")
    )


def predict_feed_ratings(
    spark: SparkSession, data_dir: str, penalty: float = 3.0
) -> DataFrame:
    """Predict each valid feed rating with a model trained only on historical ratings."""
    history = filter_in_range(load_ratings(spark, data_dir), "user_id", "movie_id")
    feed = filter_in_range(load_feed(spark, data_dir), "user_id", "movie_id")
    model = fit_bias_model(history, penalty, tolerance=0.1)
    return predict(model, feed.select("feed_id", "user_id", "movie_id", "rating"))


def _solve_conjugate_gradient(
    system: DataFrame,
    apply_matrix: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Solve a linear system with preconditioned conjugate gradients, adding ``solution``.

    ``system`` has one row per unknown, with ``diagonal``, ``row_sum`` and ``residual``. The matrix
    has positive row sums and no positive off-diagonal entries, so the largest ratio of absolute
    residual to row sum bounds the error of every unknown.
    """
    state = system.selectExpr("*", "0D AS solution", "0D AS direction")
    direction = col("direction")
    prev_norm_sq = math.inf
    for _ in range(max_steps):
        error_bound, norm_sq = state.selectExpr(
            "max(abs(residual) / row_sum)", "sum(residual * residual / diagonal)"
        ).first()
        if error_bound is None or error_bound <= tolerance:
            return state
        next_direction = expr("residual / diagonal") + direction * (
            norm_sq / prev_norm_sq
        )
        state = system = materialize_and_release(
            system, apply_matrix(state.withColumn("direction", next_direction))
        )
        step_size = norm_sq / state.selectExpr("sum(direction * product)").first()[0]
        updates = {
            "solution": col("solution") + direction * step_size,
            "residual": col("residual") - col("product") * step_size,
        }
        state = state.withColumns(updates)
        prev_norm_sq = norm_sq
    raise NotConvergedError(
        f"the offsets are not within {tolerance} after {max_steps} steps"
    )


JOBS = (adjusted_movie_scores, predict_feed_ratings)
