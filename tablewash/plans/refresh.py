"""Full refresh jobs for the movie database."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tablewash.operators.columns import nested_to_json, rename_columns
from tablewash.operators.joins import left_enrich
from tablewash.operators.unions import labelled_union
from tablewash.plans import catalogue, movies, wiki
from tablewash.plans.deliveries import folder_delivery
from tablewash.plans.fields import CATALOGUE_COLUMNS, RATING_FILE_SCHEMA, RATING_RENAMES
from tablewash.plans.ratings import load_ratings, rating_counts
from tablewash.session import run_concurrently
from tablewash.sinks.databases import JdbcTable
from tablewash.sinks.loading import LoadReport, bulk_load, write_replace_rows
from tablewash.sinks.table import Table
from tablewash.sinks.tallied import SummarisedTable
from tablewash.sinks.targets import Target, open_table
from tablewash.workspace import (
    new_unique_path,
    materialize,
    release,
    create_small_dataframe,
)


class RefreshResult(NamedTuple):
    """Load reports, rejected files and quarantined rows from a refresh."""

    loads: dict[str, LoadReport]
    rejected_files: DataFrame
    quarantined_rows: DataFrame


def refresh_tables(
    wiki_records: DataFrame,
    raw_catalogue: DataFrame,
    ratings: DataFrame,
    target: Target,
    with_rating_counts: bool = False,
    strict: bool = False,
    on_loaded: Callable[[str, Table], None] | None = None,
) -> dict[str, LoadReport]:
    """Overwrite ``movies``, ``ratings`` and, optionally, ``movies_with_ratings``.

    Nothing is written until the target is confirmed reachable and the movies are materialized.
    Each table's rows are counted after loading. The refresh is idempotent, even after an
    interrupted run. Existing tables keep their schema, and target-only columns are set to null.
    After all loads, ``on_loaded`` is called with each name and table; the table can reuse counts
    computed during its load.
    """
    table_names = [
        "movies",
        "ratings",
        *(["movies_with_ratings"] if with_rating_counts else []),
    ]
    tables = {
        name: open_table(ratings.sparkSession, target, name) for name in table_names
    }
    for table in tables.values():
        table.check_reachable()
    # File-based targets are faster to scan than the source, which may be text. JDBC tables are not.
    summarised = None
    if with_rating_counts and not isinstance(tables["ratings"], JdbcTable):
        count_ratings = partial(rating_counts, total="n_rows")
        tables["ratings"] = summarised = SummarisedTable(
            tables["ratings"], "movie_id", count_ratings
        )
    catalogue_df = catalogue.cast_catalogue(raw_catalogue, strict)
    movies_df = materialize(
        movies.build_movie_table(wiki.build_film_table(wiki_records), catalogue_df)
    )

    source_dfs = {"movies": movies_df, "ratings": ratings}
    aligned_dfs = {name: tables[name].fitted(df) for name, df in source_dfs.items()}
    reports = {
        name: write_replace_rows(df, tables[name]) for name, df in aligned_dfs.items()
    }
    if with_rating_counts:
        if summarised:
            enriched_df = movies.with_rating_counts(
                movies_df, summarised.summary(), per_film=True
            )
        else:
            enriched_df = movies.with_rating_counts(movies_df, ratings)
        table = tables["movies_with_ratings"]
        reports["movies_with_ratings"] = write_replace_rows(
            table.fitted(enriched_df), table
        )
    release(movies_df)
    if on_loaded:
        for name, table in tables.items():
            on_loaded(name, table)
    if summarised:
        summarised.release()
    return reports


def run_etl(
    spark: SparkSession,
    wiki_path: str,
    metadata_path: str,
    ratings_path: str,
    target: Target,
    with_rating_counts: bool = False,
    strict: bool = False,
) -> RefreshResult:
    """Run the full pipeline: read the three sources from raw files and refresh the target.

    Each path is a file, a directory (read recursively) or a glob. A path with no files fails the
    job before any write. Malformed files and catalogue rows are skipped and returned, or fail the
    job if ``strict``. Duplicate wiki films are resolved by keeping the first record, ordered by
    file path and position.
    """
    paths = {"wiki": wiki_path, "metadata": metadata_path, "ratings": ratings_path}
    list_tasks = [
        partial(folder_delivery, spark, path, source) for source, path in paths.items()
    ]
    deliveries = dict(zip(paths, run_concurrently(spark, list_tasks), strict=True))
    read_tasks = [partial(delivery.records, strict) for delivery in deliveries.values()]
    wiki_df, catalogue_df, ratings_df = run_concurrently(spark, read_tasks)
    raw_catalogue = _with_source_position(catalogue_df)
    reports = refresh_tables(
        _with_source_position(wiki_df),
        raw_catalogue,
        rename_columns(ratings_df.drop("file_id"), RATING_RENAMES),
        target,
        with_rating_counts,
        strict,
    )
    rejected = {source: delivery.rejected for source, delivery in deliveries.items()}
    return RefreshResult(
        reports,
        labelled_union(rejected, "source"),
        catalogue.quarantined_rows(raw_catalogue),
    )


def stored_movies(spark: SparkSession, target: Target) -> DataFrame:
    """Read each movie's main columns and rating count from the target."""
    table, ratings = (open_table(spark, target, name) for name in ("movies", "ratings"))
    joined = left_enrich(
        table.read(), ratings.count_by("movie_id"), ["kaggle_id"], ["movie_id"]
    )
    return joined.selectExpr(
        "imdb_id",
        "kaggle_id",
        "title",
        "wikipedia_url",
        "runtime",
        "budget",
        "revenue",
        "release_date",
        "director",
        "coalesce(count, 0) AS stored_ratings",
    )


def load_rating_files(path: str, table: Table, **options) -> LoadReport:
    """Overwrite a table from ratings CSV files, passing ``options`` to ``bulk_load``."""
    return bulk_load(path, RATING_FILE_SCHEMA, table, RATING_RENAMES, **options)


def refresh_database(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Refresh all three tables from the parsed sources and report row and distinct film counts."""
    target = target or Target(new_unique_path(spark, "target"))
    film_counts = {}

    def count_films(name: str, table: Table) -> None:
        film_counts[name] = table.count_distinct(
            "movie_id" if name == "ratings" else "kaggle_id"
        )

    reports = refresh_tables(
        wiki.load_records(spark, data_dir),
        catalogue.load_raw(spark, data_dir),
        load_ratings(spark, data_dir),
        target,
        with_rating_counts=True,
        on_loaded=count_films,
    )

    def to_row(name: str, report: LoadReport) -> tuple[str, int, int, int]:
        return name, report.written_rows, report.stored_rows, film_counts[name]

    schema = "table_name string, expected_rows long, stored_rows long, n_films long"
    return create_small_dataframe(
        spark, [to_row(name, report) for name, report in reports.items()], schema
    )


def load_movies_relational(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write ``movies`` with arrays serialized as JSON strings and read back the main columns."""
    table = open_table(spark, target, "movies")
    write_replace_rows(nested_to_json(movies.build_movies(spark, data_dir)), table)
    return table.read().select(
        "imdb_id",
        "kaggle_id",
        "title",
        "runtime",
        "budget",
        "revenue",
        "release_date",
        "overview",
        "country",
        "director",
        "starring",
        "writers",
    )


def replace_catalogue_rows(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Overwrite ``catalogue_staging`` with the raw catalogue, then twice with the update batch.

    The result contains exactly one copy of the update batch and no earlier rows.
    """
    table = open_table(spark, target, "catalogue_staging")
    updates = catalogue.load_updates(spark, data_dir)
    for batch in (catalogue.load_raw(spark, data_dir), updates, updates):
        write_replace_rows(batch.select(*CATALOGUE_COLUMNS), table)
    return table.read()


def _with_source_position(records: DataFrame) -> DataFrame:
    return records.withColumn("src_pos", struct("file_id", "pos")).drop(
        "file_id", "pos"
    )


JOBS = (refresh_database, load_movies_relational, replace_catalogue_rows)
