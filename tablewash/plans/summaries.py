"""Analytics summary tables by person, genre, year and user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    transform,
    year,
)

from tablewash.functions.patterns import trim_space
from tablewash.operators.distributions import describe_numeric
from tablewash.operators.filters import filter_nulls
from tablewash.operators.joins import as_lookup, left_enrich
from tablewash.operators.spreading import summarise_by_key
from tablewash.operators.windows import top_per_group
from tablewash.plans import catalogue, movies, wiki
from tablewash.plans.ratings import filter_in_range, load_ratings, rating_totals
from tablewash.sinks.loading import write_replace_rows
from tablewash.sinks.targets import Target, open_table
from tablewash.workspace import materialize

ROLES = (
    "director",
    "producers",
    "writers",
    "starring",
    "cinematography",
    "editors",
    "composers",
)

# Captures each name in the catalogue's list literals, such as [{'id': 301, 'name': 'Drama'}].
NAME_PATTERN = r"'name': '([^']*)'"


def movie_credits(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write the ``credits`` table: one row per film, role and person, with the billing order."""
    films = filter_nulls(
        wiki.build_film_table(wiki.load_records(spark, data_dir), ROLES), "imdb_id"
    )
    names = films.unpivot("imdb_id", list(ROLES), "role", "names").select(
        "imdb_id", "role", posexplode("names").alias("index", "name")
    )
    credits = (
        names.withColumn("person", trim_space(col("name")))
        .filter("person <> ''")
        .groupBy("imdb_id", "role", "person")
        .agg((F.min("index") + 1).alias("billing"))
    )
    table = open_table(spark, target, "credits")
    write_replace_rows(credits, table)
    return table.read()


def director_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film count, budget, revenue and ratings per director.

    A film counts in full for each co-director. A film with multiple movie rows is counted once,
    using its maximum budget and revenue.
    """
    movies_df = filter_nulls(movies.build_movies(spark, data_dir), "kaggle_id")
    films = (
        movies_df.withColumn("director", explode(transform("director", trim_space)))
        .filter("director <> ''")
        .groupBy("director", "kaggle_id")
        .agg(F.max("budget").alias("budget"), F.max("revenue").alias("revenue"))
    )
    totals = rating_totals(load_ratings(spark, data_dir))
    return (
        left_enrich(films, totals, ["kaggle_id"], ["movie_id"])
        .groupBy("director")
        .agg(
            count("*").alias("n_films"),
            F.sum("budget").alias("total_budget"),
            F.sum("revenue").alias("total_revenue"),
            *_pooled_rating_aggs(),
        )
    )


def genre_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film count, median positive budget and ratings per genre and release year.

    A film counts in full for each of its genres, or under '(none)' if it has no genre.
    """
    films = catalogue.deduplicate_by_id(catalogue.load_catalogue(spark, data_dir))
    genres = array_distinct(regexp_extract_all("genres", lit(NAME_PATTERN)))
    film_genres = filter_nulls(films, "release_date").select(
        "id",
        "budget",
        year("release_date").alias("release_year"),
        explode_outer(genres).alias("genre"),
    )
    film_genres = materialize(film_genres.fillna("(none)", ["genre"]))

    group_cols = ["genre", "release_year"]
    medians = describe_numeric(
        film_genres.filter("budget > 0"), "budget", by=group_cols
    )
    totals = (
        left_enrich(
            film_genres,
            rating_totals(load_ratings(spark, data_dir)),
            ["id"],
            ["movie_id"],
        )
        .groupBy(*group_cols)
        .agg(count("*").alias("n_films"), *_pooled_rating_aggs())
    )
    return totals.join(medians, group_cols, "left").selectExpr(
        *group_cols, "n_films", "median AS median_budget", "n_ratings", "mean_rating"
    )


def top_movies_per_year(
    spark: SparkSession, data_dir: str, n: int = 10, min_ratings: int = 50
) -> DataFrame:
    """Return the top ``n`` movies by mean rating for each release year.

    Movies with fewer than ``min_ratings`` ratings are excluded.
    """
    films = (
        movies.load_valid_pairs(spark, data_dir)
        .selectExpr(
            "year(release_date_kaggle) AS release_year", "id AS kaggle_id", "title"
        )
        .dropna(subset=["release_year", "kaggle_id"])
        .groupBy("release_year", "kaggle_id")
        .agg(F.min("title").alias("title"))
    )
    totals = rating_totals(load_ratings(spark, data_dir)).filter(
        col("n_ratings") >= min_ratings
    )
    means = totals.selectExpr(
        "movie_id AS kaggle_id", "n_ratings", "stars / n_ratings AS mean_rating"
    )
    order_by = [desc("mean_rating"), desc("n_ratings"), "kaggle_id"]
    ranked = top_per_group(
        films.join(means, "kaggle_id"), ["release_year"], order_by, n
    )
    return ranked.select(
        "release_year", "place", "kaggle_id", "title", "n_ratings", "mean_rating"
    )


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per user.

    ``n_known`` counts the user's ratings that have a match in the movies table.
    ``usual_rating`` is the mode, with ties resolved to the higher rating.
    """
    ratings = filter_in_range(load_ratings(spark, data_dir), "user_id", "movie_id")
    known = movies.load_valid_pairs(spark, data_dir).selectExpr(
        "id AS movie_id", "true AS known"
    )
    enriched = left_enrich(
        ratings, as_lookup(materialize(known.distinct())), ["movie_id"]
    )
    return summarise_by_key(
        enriched, ["user_id"], _build_user_profiles, measured_on=ratings
    )


def _build_user_profiles(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings per user. Expects ``known`` to be non-null only for matched films."""
    rating_counts = ratings.groupBy("user_id", "movie_id", "rating").agg(
        count("*").alias("n"), count("known").alias("n_known")
    )
    is_first_row = expr(
        "row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating) = 1"
    )
    histogram = (
        rating_counts.withColumn("opens_film", is_first_row)
        .groupBy("user_id", "rating")
        .agg(
            F.sum("n").alias("n"),
            count_if("opens_film").alias("n_movies"),
            F.sum("n_known").alias("n_known"),
        )
    )
    return histogram.groupBy("user_id").agg(
        F.sum("n").alias("n_ratings"),
        F.sum("n_movies").alias("n_movies"),
        expr("sum(n * rating) / sum(n) AS mean_rating"),
        expr("max(struct(n, rating)).rating AS usual_rating"),
        F.sum("n_known").alias("n_known"),
    )


def _pooled_rating_aggs() -> list[Column]:
    return [
        expr("coalesce(sum(n_ratings), 0) AS n_ratings"),
        expr("sum(stars) / sum(n_ratings) AS mean_rating"),
    ]


JOBS = (
    movie_credits,
    director_summary,
    genre_year_summary,
    top_movies_per_year,
    user_rating_profile,
)
