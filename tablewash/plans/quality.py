"""Data quality reports that span the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.operators import profiling, sketches
from tablewash.operators.filters import drop_where
from tablewash.operators.unions import labelled_union
from tablewash.plans import catalogue, movies, wiki
from tablewash.plans.ratings import load_ratings
from tablewash.sources.tables import load_table
from tablewash.workspace import materialize


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null and exact distinct counts for every key and column in the three raw sources."""
    n_records = load_table(spark, data_dir, "wiki_records").count()
    profiles = {
        "wiki": profiling.record_cardinality_profile(
            wiki.load_records(spark, data_dir), n_records
        ),
        "metadata": profiling.cardinality_profile(
            _load_catalogue_text(spark, data_dir)
        ),
        "ratings": profiling.cardinality_profile(load_ratings(spark, data_dir)),
    }
    return labelled_union(profiles, "source").select(
        "source",
        "field",
        "n_rows",
        "n_null",
        "n_filled",
        "n_distinct",
        "all_null",
        "is_constant",
    )


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of ``profile_sources`` without shuffling the values."""
    profiles = {
        "wiki": sketches.approx_record_cardinality(wiki.load_records(spark, data_dir)),
        "metadata": sketches.approx_cardinality(_load_catalogue_text(spark, data_dir)),
        "ratings": sketches.approx_cardinality(load_ratings(spark, data_dir)),
    }
    return labelled_union(profiles, "source")


def approx_quartile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and approximate quartiles of numeric rating and catalogue columns."""
    measures = ["budget", "revenue", "runtime", "popularity"]
    catalogue_stats = sketches.approx_quartiles(
        catalogue.load_catalogue(spark, data_dir), measures
    )
    rating_stats = sketches.approx_quartiles(
        load_ratings(spark, data_dir), ["rating", "rated_at"]
    )
    return rating_stats.unionByName(catalogue_stats)


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cardinality of each column in the movies table to find constant columns."""
    # Round off floating-point error: "8.2 million" parses to a double just short of 8,200,000.
    rounded_measures = {measure: F.round(measure, 3) for measure in movies.MEASURES}
    profile = profiling.cardinality_profile(
        movies.build_movies(spark, data_dir).withColumns(rounded_measures)
    )
    return profile.select("field", "n_values", "top_count", "is_constant")


def matched_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the overlapping columns of matched films to compare source completeness."""
    return profiling.null_profile(movies.match_sources(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows after each filter, deduplication and join stage to show where rows are dropped."""
    records = wiki.with_imdb_id(wiki.load_records(spark, data_dir))
    classified = records.withColumn("rejection", wiki.rejection())
    classified = materialize(wiki.with_typed_fields(classified, ["release_date"]))
    films = classified.filter("rejection IS NULL")
    deduplicated = wiki.deduplicate_films(films)
    raw = catalogue.load_raw(spark, data_dir)
    typed = materialize(
        catalogue.cast_catalogue(raw).select("src_pos", "imdb_id", "release_date")
    )
    pairs = movies.join_sources(deduplicated, typed)
    return profiling.stage_counts(
        spark,
        {
            "wiki_raw": classified,
            "wiki_linked": classified.filter(
                "rejection IS NULL OR rejection = 'series'"
            ),
            "wiki_films": films,
            "wiki_unique": deduplicated,
        },
        {
            "metadata_raw": raw,
            "metadata_not_adult": catalogue.filter_non_adult(raw),
            "metadata_typed": typed,
        },
        {"matched": pairs, "movies": drop_where(pairs, movies.is_bad_match())},
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates in each candidate key, which would cause fan-out in a join."""
    films = wiki.filter_film_records(wiki.load_records(spark, data_dir))
    raw = catalogue.load_raw(spark, data_dir)
    keys = {
        "wiki_imdb_id": (films, ["imdb_id"]),
        "metadata_imdb_id": (raw, ["imdb_id"]),
        "metadata_id": (raw, ["id"]),
        "ratings_user_movie": (load_ratings(spark, data_dir), ["user_id", "movie_id"]),
    }
    reports = {
        name: profiling.key_uniqueness(df, key) for name, (df, key) in keys.items()
    }
    return labelled_union(reports, "key_name")


def _load_catalogue_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.load_raw(spark, data_dir).drop("src_pos")


JOBS = (
    profile_sources,
    approx_cardinality_profile,
    approx_quartile_profile,
    constant_columns,
    matched_null_profile,
    stage_counts,
    repeated_keys,
)
