"""Catalogue version history (SCD Type 2) for point-in-time analysis without look-ahead bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tablewash.operators.dedupe import dedupe_keep_last
from tablewash.operators.normalize import epoch_to_timestamp
from tablewash.operators.versions import join_as_of, version_history
from tablewash.plans import catalogue
from tablewash.plans.fields import CATALOGUE_COLUMNS
from tablewash.plans.ratings import load_feed
from tablewash.sinks.loading import write_replace_rows
from tablewash.sinks.targets import Target, open_table
from tablewash.workspace import materialize

# The columns whose changes create a new version, and the columns joined onto each rating.
VERSIONED_COLUMNS = tuple(
    name for name in CATALOGUE_COLUMNS if name not in ("adult", "id")
)
RATED_FILM_COLUMNS = (
    "version",
    "valid_from",
    "imdb_id",
    "title",
    "release_date",
    "runtime",
    "budget",
    "revenue",
    "popularity",
    "vote_average",
    "vote_count",
)


def catalogue_versions(raw: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """Return one row per catalogue ID and version, with its validity period and ``update_id``.

    A film's first row in the export is its initial version and has no start time. Among updates
    with the same ID and timestamp, the highest ``update_id`` is kept. An update that changes no
    typed value creates no version. Adult, invalid and null-ID records are ignored.
    """
    initial = catalogue.deduplicate_by_id(catalogue.cast_catalogue(raw)).drop("src_pos")
    updates = catalogue.cast_updates(raw_updates)
    updates = dedupe_keep_last(updates, ["id", "received_at"], ["update_id"])
    snapshots = initial.unionByName(updates, allowMissingColumns=True)
    return version_history(snapshots, "id", "received_at", VERSIONED_COLUMNS)


def catalogue_history(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write every version of each film, with its validity period, to ``catalogue_history``."""
    table = open_table(spark, target, "catalogue_history")
    write_replace_rows(_load_versions(spark, data_dir), table)
    return table.read()


def ratings_as_of_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating in the feed to the catalogue version that was valid at its rating time.

    ``status`` is the first applicable value of 'unknown_movie', 'no_time', 'not_yet_listed' and
    'matched'. The film columns are null unless the status is 'matched'.
    """
    films = _load_versions(spark, data_dir).selectExpr(
        "id AS movie_id", *RATED_FILM_COLUMNS
    )
    feed = epoch_to_timestamp(load_feed(spark, data_dir), "rated_at", "rated_time")
    ratings = feed.select("feed_id", "user_id", "movie_id", "rating", "rated_time")
    status = (
        when(col("n_versions") == 0, "unknown_movie")
        .when(col("rated_time").isNull(), "no_time")
        .when(col("version").isNull(), "not_yet_listed")
        .otherwise("matched")
    )
    joined = join_as_of(
        ratings, materialize(films), "movie_id", "rated_time", unique="feed_id"
    )
    return joined.select(*ratings.columns, status.alias("status"), *RATED_FILM_COLUMNS)


def _load_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = catalogue.load_raw(spark, data_dir)
    updates = catalogue.load_updates(spark, data_dir)
    return catalogue_versions(raw, updates)


JOBS = (catalogue_history, ratings_as_of_catalogue)
