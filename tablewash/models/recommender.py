"""Recommend the movies that a viewer is most likely to rate next.

Viewers are clustered by the movies they rated, using a multinomial mixture fitted with hard EM.
The ``taste`` column holds the cluster ID. Movies are ranked once per cluster, and each viewer gets
the highest-ranked movies they have not rated. This yields the model's exact top N without a cross
join of viewers and movies.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    posexplode,
)

from tablewash.models.viewer_graph import viewer_graph
from tablewash.operators.spreading import distinct_rows, summarise_by_key, task_count
from tablewash.operators.windows import number_rows, top_per_group
from tablewash.plans.ratings import load_feed, load_ratings
from tablewash.workspace import materialize, release

# Smoothing prior: at this many viewers, a movie's cluster and global popularity have equal weight.
_PRIOR_VIEWERS = 10

# The ranks of a viewer's rated movies are stored in 64-bit bitmaps, indexed by ``page``.
_RANKS_PER_BITMAP = 64
_RANK_BIT = f"shiftleft(1L, int((rank - 1) % {_RANKS_PER_BITMAP}))"

# Broadcast this many top ranks per cluster, since nearly all viewers look them up.
_HEAD_RANKS = 1024


def distinct_interactions(ratings: DataFrame) -> DataFrame:
    """Return the distinct non-null viewer-movie pairs, ignoring the rating value."""
    return distinct_rows(ratings.select("user_id", "movie_id").dropna())


def fit_viewer_clusters(
    history: DataFrame, n_tastes: int, steps: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster viewers from materialized viewer-movie pairs, using random initialization.

    Returns the pairs with their viewer's cluster (``taste``) and ``n_rated``, and the movies with
    their affinity to each cluster (``appeal``).
    """
    clusters = range(n_tastes)
    assignments = history.selectExpr(
        "*", f"int(pmod(xxhash64(user_id), {n_tastes})) AS taste"
    )
    with viewer_graph(history) as graph:
        for _ in range(steps):
            # Counts are small and mostly 0, so they are much cheaper to transfer than affinities.
            counts, priors = _count_viewers_by_cluster(assignments, clusters)
            affinities = [_expected_viewers_sql(k, priors[k]) for k in clusters]
            sum_exprs = {
                "n_rated": "1",
                **{f"fit_{k}": f"ln({affinities[k]})" for k in clusters},
            }
            log_scores = f"array({', '.join(f'fit_{k} + {math.log(priors[k])}D' for k in clusters)})"
            assignments = graph.with_viewer_sums(sum_exprs, counts).selectExpr(
                "user_id",
                "movie_id",
                f"int(array_position({log_scores}, array_max({log_scores}))) - 1 AS taste",
                "n_rated",
            )
        movies = counts.selectExpr(
            "movie_id", f"array({', '.join(affinities)}) AS appeal"
        )
        return materialize(assignments), movies


def recommend(history: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` unrated movies for each viewer.

    The inputs come from ``fit_viewer_clusters``. The output has ``user_id``, ``place``,
    ``movie_id`` and ``score``, the probability that the viewer rates that movie next out of those
    they have not rated.
    """
    spark = history.sparkSession
    # For a viewer with r rated movies, the top r + n ranks contain at least n unrated ones.
    history = history.selectExpr(
        "user_id", "movie_id", "taste", f"n_rated + {n} AS depth"
    )
    n_pairs, max_depth = history.agg(count("*"), F.max("depth")).first()
    ranking, unranked = _rank_films(movies, max_depth or 0)
    head = broadcast(ranking.filter(col("rank") <= _HEAD_RANKS))

    # The most popular movies are in the broadcast head, so the shuffle join has no hot keys.
    tail = ranking.filter(col("rank") > _HEAD_RANKS).unionByName(unranked)
    keys = ["taste", "movie_id"]
    n_partitions = task_count(spark, n_pairs)
    tail_pairs = history.join(head, keys, "left_anti").repartition(n_partitions, *keys)
    rated = history.join(head, keys).unionByName(
        tail_pairs.join(tail.repartition(n_partitions, *keys), keys)
    )
    viewers = materialize(
        summarise_by_key(rated, ["user_id"], _mark_rated, measured_on=history)
    )

    # Repartition by viewer before exploding candidates, so the candidates need no shuffle.
    n_partitions = task_count(spark, n_pairs + n * viewers.count())
    in_head = col("depth") <= _HEAD_RANKS
    head_recs = _recommend_unrated(
        viewers.filter(in_head).repartition(n_partitions, "user_id"), head, n
    )
    full_ranking_recs = _recommend_unrated(viewers.filter(~in_head), ranking, n)
    return head_recs.union(full_ranking_recs.repartition(n_partitions, "user_id"))


def recommend_movies(
    spark: SparkSession, data_dir: str, n: int = 10, n_tastes: int = 16, steps: int = 4
) -> DataFrame:
    """Recommend ``n`` movies to each viewer in the rating history.

    ``hit`` is true if the viewer rated the recommended movie in the feed.
    """
    history = materialize(distinct_interactions(load_ratings(spark, data_dir)))
    assignments, movies = fit_viewer_clusters(history, n_tastes, steps)
    recs = recommend(assignments, movies, n)
    release(history, assignments)
    # Use user_id as the only join key to avoid shuffling the recommendations.
    feed_by_viewer = distinct_interactions(load_feed(spark, data_dir)).groupBy(
        "user_id"
    )
    feed_by_viewer = materialize(
        feed_by_viewer.agg(collect_list("movie_id").alias("later"))
    )
    hit_sql = "coalesce(array_contains(later, movie_id), false) AS hit"
    return recs.join(feed_by_viewer, "user_id", "left").selectExpr(
        *recs.columns, hit_sql
    )


def _count_viewers_by_cluster(
    assignments: DataFrame, clusters: range
) -> tuple[DataFrame, list[float]]:
    """Return per-movie viewer counts (total and by cluster) and each cluster's share of pairs."""
    cluster_counts = (expr(f"count_if(taste = {k}) AS fans_{k}") for k in clusters)
    counts = materialize(
        assignments.groupBy("movie_id").agg(*cluster_counts, count("*").alias("n"))
    )
    totals = counts.selectExpr(
        *(f"1 + coalesce(sum(fans_{k}), 0)" for k in clusters)
    ).first()
    return counts, [total / sum(totals) for total in totals]


def _expected_viewers_sql(cluster: int, share: float) -> str:
    """Build SQL for a movie's smoothed expected viewer count if everyone were in this cluster."""
    return (
        f"(fans_{cluster} / {share}D + {_PRIOR_VIEWERS}) / (1 + {_PRIOR_VIEWERS} / n)"
    )


def _rank_films(movies: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
    """Return each cluster's top movies with their ``rank``, and the remaining movies unranked.

    Both include the movie's probability within the cluster (``chance``). At least ``depth`` movies
    per cluster are ranked. The cutoff comes from an affinity histogram, to avoid sorting the rest.
    """
    affinities = movies.select(
        "movie_id", posexplode("appeal").alias("taste", "appeal")
    )
    histogram = affinities.groupBy("taste", expr("floor(8 * log2(appeal))")).agg(
        count("*").alias("n"),
        F.sum("appeal").alias("total"),
        F.min("appeal").alias("lowest"),
    )
    n_preceding = expr("sum(n) OVER (PARTITION BY taste ORDER BY lowest DESC) - n")
    cluster_stats = (
        histogram.withColumn("ahead", n_preceding)
        .groupBy("taste")
        .agg(
            F.sum("total").alias("total"),
            expr(f"min(if(ahead <= {depth}, lowest, NULL)) AS lowest"),
        )
    )
    with_stats = affinities.join(broadcast(materialize(cluster_stats)), "taste")
    meets_cutoff = expr("appeal >= lowest")
    order_by = [desc("appeal"), "movie_id"]
    ranked = number_rows(with_stats.filter(meets_cutoff), ["taste"], order_by, "rank")
    unranked = with_stats.filter(~meets_cutoff).withColumn("rank", lit(None))
    columns = ("taste", "rank", "movie_id", "appeal / total AS chance")
    return materialize(ranked.selectExpr(*columns)), unranked.selectExpr(*columns)


def _mark_rated(rated: DataFrame) -> DataFrame:
    """Aggregate rated movies per viewer: total probability (``spent``), rank bitmaps (``taken``)."""
    bitmap_index = expr(f"(least(rank, depth) - 1) DIV {_RANKS_PER_BITMAP} AS page")
    bitmaps = rated.groupBy("user_id", "taste", "depth", bitmap_index).agg(
        expr(f"bit_or(if(rank <= depth, {_RANK_BIT}, 0)) AS taken"),
        F.sum("chance").alias("spent"),
    )
    return bitmaps.groupBy("user_id", "taste", "depth").agg(
        F.sum("spent").alias("spent"),
        expr("map_from_entries(collect_list(struct(page, taken))) AS taken"),
    )


def _recommend_unrated(viewers: DataFrame, ranking: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` unrated movies for viewers aggregated by ``_mark_rated``.

    ``ranking`` must cover all ranks up to each viewer's ``depth``.
    """
    pages = viewers.selectExpr(
        "*", f"explode(sequence(0, (depth - 1) DIV {_RANKS_PER_BITMAP})) AS page"
    )
    ranks_sql = f"sequence(page * {_RANKS_PER_BITMAP} + 1, least((page + 1) * {_RANKS_PER_BITMAP}, depth))"
    unrated = (
        pages.withColumn("taken", expr("coalesce(try_element_at(taken, page), 0)"))
        .selectExpr(
            "user_id", "taste", "spent", "taken", f"explode({ranks_sql}) AS rank"
        )
        .filter(f"taken & {_RANK_BIT} = 0")
    )
    score_sql = "chance / greatest(1 - spent, chance) AS score"
    scored = unrated.join(ranking, ["taste", "rank"]).selectExpr(
        "user_id", "movie_id", score_sql
    )
    top_n = top_per_group(scored, ["user_id"], [desc("score"), "movie_id"], n)
    return top_n.select("user_id", "place", "movie_id", "score")


JOBS = (recommend_movies,)
