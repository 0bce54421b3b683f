"""Jobs for user ratings, by far the largest source.

The data can be heavily skewed towards one movie, so every job aggregates within partitions before
shuffling or joining. Duplicate rows and re-ratings are included unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from tablewash.functions.basics import holds, is_finite, quoted
from tablewash.functions.epochs import epoch_month
from tablewash.operators import pivots
from tablewash.operators.distributions import describe_numeric, histogram
from tablewash.operators.normalize import epoch_to_timestamp
from tablewash.operators.overlaps import top_overlaps
from tablewash.operators.picking import sample_n
from tablewash.operators.sketches import distinct_sketch, find_heavy_hitters
from tablewash.plans.fields import COUNT_COLUMNS, RATING_SCALE
from tablewash.sinks.loading import write_replace_rows
from tablewash.sinks.targets import Target, open_table
from tablewash.sources.tables import load_table


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating history: ``user_id``, ``movie_id``, ``rating`` and ``rated_at``."""
    return load_table(spark, data_dir, "ratings")


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incremental rating feed, which includes ``feed_id`` and ``received_at``."""
    return load_table(spark, data_dir, "rating_feed")


def filter_in_range(ratings: DataFrame, *required: str) -> DataFrame:
    """Keep ratings between 0.5 and 5 whose ``required`` columns are non-null."""
    in_range = col("rating").between(min(RATING_SCALE), max(RATING_SCALE))
    return ratings.filter(in_range).dropna(subset=required)


def is_countable() -> Column:
    """Check that the user and movie IDs are non-null and the rating is a valid scale value."""
    has_ids = expr("user_id IS NOT NULL AND movie_id IS NOT NULL")
    return has_ids & holds(col("rating").isin(*RATING_SCALE))


def rating_counts(ratings: DataFrame, total: str | None = None) -> DataFrame:
    """Count non-null user IDs per ``movie_id``, pivoted by scale value; empty cells are null.

    ``total`` names an extra column that counts all rows, even those with a null movie or rating.
    """
    return pivots.pivot_counts(
        ratings, "movie_id", "rating", "user_id", RATING_SCALE, total
    )


def rating_totals(ratings: DataFrame) -> DataFrame:
    """Return the count (``n_ratings``) and sum (``stars``) of in-range ratings per ``movie_id``."""
    return (
        filter_in_range(ratings, "movie_id")
        .groupBy("movie_id")
        .agg(count("*").alias("n_ratings"), F.sum("rating").alias("stars"))
    )


def convert_rating_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``rated_time``, a UTC timestamp converted from each rating's epoch seconds."""
    return epoch_to_timestamp(load_ratings(spark, data_dir), "rated_at", "rated_time")


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the ratings, including off-scale values."""
    return describe_numeric(load_ratings(spark, data_dir), "rating")


def rating_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Count ratings in equal-width bins between the minimum and maximum value."""
    counts = histogram(load_ratings(spark, data_dir), "rating", bins)
    return counts.withColumnRenamed("n_rows", "n_ratings")


def sample_ratings(
    spark: SparkSession,
    data_dir: str,
    n: int = 5,
    seed: int = 0,
    table: str = "ratings",
) -> DataFrame:
    """Sample exactly ``n`` random rows from ``table``, deterministically for a given seed."""
    return sample_n(load_table(spark, data_dir, table), n, seed)


def rating_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null user IDs and timestamps per movie and rating value."""
    ratings = load_ratings(spark, data_dir)
    return pivots.group_count(ratings, ["movie_id", "rating"], ["user_id", "rated_at"])


def pivot_found_ratings(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write ``rating_pivot`` with a column per observed rating value and return column statistics.

    Unlike the ten fixed columns of ``rating_counts``, this includes off-scale values.
    """
    ratings = load_ratings(spark, data_dir).filter(is_finite(col("rating")))
    table = open_table(spark, target, "rating_pivot")
    write_replace_rows(
        pivots.pivot_counts(ratings, "movie_id", "rating", "user_id"), table
    )

    pivot_df = table.read().drop("movie_id")
    cells = f"CAST(array({', '.join(map(quoted, pivot_df.columns))}) AS array<bigint>)"
    column_names = lit(pivot_df.columns).cast("array<string>")
    stats = (
        pivot_df.selectExpr(f"posexplode({cells}) AS (index, cell)")
        .groupBy("index")
        .agg(
            column_names[col("index")].alias("column_name"),
            expr("index + 1L AS place"),
            count("*").alias("n_movies"),
            count("cell").alias("n_filled"),
            F.sum("cell").alias("total"),
            F.max("cell").alias("largest"),
        )
    )
    return stats.drop("index")


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics and distinct user counts for each movie's in-range ratings."""
    ratings = filter_in_range(load_ratings(spark, data_dir), "movie_id")
    user_counts = ratings.groupBy("movie_id").agg(
        count_distinct("user_id").alias("n_users")
    )
    summary = describe_numeric(ratings, "rating", by=["movie_id"]).join(
        user_counts, "movie_id"
    )
    return summary.selectExpr(
        "movie_id", "n AS n_ratings", "n_users", "mean", "std", "q1", "median", "q3"
    )


def similar_movies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most similar movies for each rated movie.

    ``similarity`` is the Jaccard index of the two movies' sets of users with an in-range rating.
    Ties are broken by most shared users, then by lowest ID.
    """
    top_n = top_overlaps(
        filter_in_range(load_ratings(spark, data_dir)), "movie_id", "user_id", n
    )
    return top_n.withColumnsRenamed({"set_id": "movie_id", "other_id": "similar_id"})


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per UTC month and scale value (others in ``n_other``), with a running total.

    Ratings without a valid timestamp get a null month and are excluded from the running total.
    """
    month = epoch_month(col("rated_at")).alias("month")
    scale_aggs = (
        count_if(col("rating") == v).alias(name) for v, name in RATING_SCALE.items()
    )
    ratings = load_ratings(spark, data_dir)
    monthly_counts = ratings.groupBy(month).agg(*scale_aggs, count("*").alias("n_rows"))
    # With one row per month, the supported date range limits this window to 120,000 rows.
    has_month = col("month").isNotNull()
    running_total = F.sum("n_rows").over(Window.partitionBy(has_month).orderBy("month"))
    return monthly_counts.select(
        "month",
        *COUNT_COLUMNS,
        expr(f"n_rows - ({' + '.join(COUNT_COLUMNS)}) AS n_other"),
        "n_rows",
        when(has_month, running_total).alias("running_rows"),
    )


def approx_monthly_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users per month, per year and overall, alongside exact rating counts.

    HyperLogLog sketches are built once per month, then merged for the longer periods.
    """
    ratings = load_ratings(spark, data_dir).withColumn(
        "month", epoch_month(col("rated_at"))
    )
    monthly_sketches = (
        ratings.dropna(subset=["user_id", "month"])
        .groupBy("month")
        .agg(
            count("*").alias("n_ratings"),
            distinct_sketch(col("user_id")).alias("viewers"),
        )
    )
    month_str = col("month").cast("string")
    periods = array(month_str.substr(1, 7), month_str.substr(1, 4), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            hll_sketch_estimate(hll_union_agg("viewers")).alias("approx_users"),
        )
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find hot keys that skew joins: movies and users with at least ``share`` of the ratings."""
    return find_heavy_hitters(
        load_ratings(spark, data_dir), ["movie_id", "user_id"], share
    )


JOBS = (
    convert_rating_times,
    describe_ratings,
    rating_histogram,
    sample_ratings,
    rating_group_counts,
    pivot_found_ratings,
    movie_rating_summary,
    similar_movies,
    monthly_rating_counts,
    approx_monthly_raters,
    approx_heavy_keys,
)
