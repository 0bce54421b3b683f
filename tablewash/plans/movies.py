"""Reconcile the scraped films and the catalogue into the movies table, and add rating counts."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewash.operators.columns import (
    fill_nulls,
    fill_zero_from,
    rename_columns,
    select_columns,
)
from tablewash.operators.filters import drop_where
from tablewash.operators.joins import join_with_suffixes, left_enrich
from tablewash.plans import wiki
from tablewash.plans.catalogue import load_catalogue
from tablewash.plans.fields import COUNT_COLUMNS, MOVIE_COLUMNS, WIKI_FIELDS
from tablewash.plans.ratings import load_ratings, rating_counts

# A recent wiki release that joins to an old catalogue release indicates an incorrect IMDb link.
RECENT_WIKI_RELEASE_AFTER = date(1996, 1, 1)
OLD_CATALOGUE_RELEASE_BEFORE = date(1965, 1, 1)

# Measures present in both sources, mapped to their (catalogue, wiki) columns after the join.
MEASURES = {
    "runtime": ("runtime", "running_time"),
    "budget": ("budget_kaggle", "budget_wiki"),
    "revenue": ("revenue", "box_office"),
}

# Joined columns mapped to their names in the movies table.
OUTPUT_RENAMES = {
    "id": "kaggle_id",
    "title_kaggle": "title",
    "url": "wikipedia_url",
    "budget_kaggle": "budget",
    "release_date_kaggle": "release_date",
    "production_companies_kaggle": "production_companies",
}


def join_sources(
    films: DataFrame, catalogue: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the catalogue to the scraped films on ``imdb_id``, using null-safe equality.

    Overlapping columns end in ``_wiki`` and ``_kaggle``. A left join keeps all catalogue rows.
    """
    return join_with_suffixes(
        catalogue.withColumnRenamed("src_pos", "metadata_pos"),
        films.withColumnRenamed("src_pos", "wiki_pos"),
        on=["imdb_id"],
        suffixes=("_kaggle", "_wiki"),
        how=how,
    )


def is_recent_wiki_release(date_column: str = "release_date_wiki") -> Column:
    """Check whether the wiki release date is after its ``is_bad_match`` cutoff."""
    return col(date_column) > RECENT_WIKI_RELEASE_AFTER.isoformat()


def is_old_catalogue_release(date_column: str = "release_date_kaggle") -> Column:
    """Check whether the catalogue release date is before its ``is_bad_match`` cutoff."""
    return col(date_column) < OLD_CATALOGUE_RELEASE_BEFORE.isoformat()


def is_bad_match() -> Column:
    """Flag pairs whose dates indicate different films. Null if a missing date makes it unknown."""
    return is_recent_wiki_release() & is_old_catalogue_release()


def build_movie_table(
    films: DataFrame, catalogue: DataFrame, also: Collection[str] = ()
) -> DataFrame:
    """Build the 31-column movies table, with one row per matched pair, excluding bad matches.

    The catalogue takes precedence for fields in both sources, but a zero runtime, budget or
    revenue falls back to the scraped value. Credits come from the scraped film. ``also`` lists
    additional joined columns to keep.
    """
    pairs = drop_where(join_sources(films, catalogue), is_bad_match())
    filled = fill_zero_from(pairs, dict(MEASURES.values()))
    return select_columns(
        rename_columns(filled, OUTPUT_RENAMES), [*MOVIE_COLUMNS, *also]
    )


def with_rating_counts(
    movies: DataFrame,
    ratings: DataFrame,
    zero_fill: bool = True,
    per_film: bool = False,
) -> DataFrame:
    """Add the ten rating count columns, aggregating ratings to one row per film before the join.

    Set ``per_film`` if ``ratings`` is already the output of ``rating_counts``.
    """
    counts = ratings if per_film else rating_counts(ratings)
    enriched = left_enrich(movies, counts, ["kaggle_id"], ["movie_id"])
    return fill_nulls(enriched, COUNT_COLUMNS) if zero_fill else enriched


def load_matched_pairs(
    spark: SparkSession,
    data_dir: str,
    wiki_columns: Collection[str] = WIKI_FIELDS,
    how: str = "inner",
) -> DataFrame:
    """Load and join both sources, including ``wiki_columns`` from the scraped films."""
    films = wiki.build_film_table(wiki.load_records(spark, data_dir), wiki_columns)
    return join_sources(films, load_catalogue(spark, data_dir), how)


def load_valid_pairs(
    spark: SparkSession, data_dir: str, wiki_columns: Collection[str] = ()
) -> DataFrame:
    """Load the matched pairs and drop bad matches, for jobs that need only a few wiki columns."""
    return drop_where(
        load_matched_pairs(spark, data_dir, ["release_date", *wiki_columns]),
        is_bad_match(),
    )


def match_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matched pairs, including bad matches, with overlapping columns side by side."""
    overlapping = [
        "title",
        "running_time",
        "budget",
        "box_office",
        "release_date",
        "language",
    ]
    return load_matched_pairs(
        spark, data_dir, [*overlapping, "production_companies"]
    ).select(
        "metadata_pos",
        "wiki_pos",
        "imdb_id",
        "id",
        "title_wiki",
        "title_kaggle",
        "running_time",
        "runtime",
        "budget_wiki",
        "budget_kaggle",
        "box_office",
        "revenue",
        "release_date_wiki",
        "release_date_kaggle",
        "language",
        "original_language",
        "production_companies_wiki",
        "production_companies_kaggle",
    )


def build_movies(
    spark: SparkSession, data_dir: str, skip_citations: bool = False
) -> DataFrame:
    """Build the movies table from the raw scraped records and the raw catalogue."""
    films = wiki.build_film_table(
        wiki.load_records(spark, data_dir), skip_citations=skip_citations
    )
    return build_movie_table(films, load_catalogue(spark, data_dir))


def movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every movie with a count for each rating value. Unrated movies get zeros."""
    return with_rating_counts(
        build_movies(spark, data_dir), load_ratings(spark, data_dir)
    )


def exploration_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a variant of ``movies_with_ratings`` for exploratory analysis.

    Citation markers are ignored when parsing budgets, and missing rating counts stay null.
    """
    movies = build_movies(spark, data_dir, skip_citations=True)
    return with_rating_counts(movies, load_ratings(spark, data_dir), zero_fill=False)


JOBS = (match_sources, build_movies, movies_with_ratings, exploration_dataset)
