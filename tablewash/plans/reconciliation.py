"""Source reconciliation: conflicting values, records dropped by the ID join, and record linkage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    lit,
    sequence,
    struct,
    unix_date,
    when,
    year,
)

from tablewash.functions.basics import differs, holds, is_blank
from tablewash.functions.patterns import trim_space
from tablewash.functions.titles import title_key
from tablewash.operators import distributions
from tablewash.operators.clusters import cluster_by_shared_keys
from tablewash.operators.columns import fill_nulls, with_pushdown_barrier
from tablewash.operators.filters import filter_nulls
from tablewash.operators.joins import join_null_safe, left_enrich
from tablewash.operators.records import filter_by_keys
from tablewash.plans import fields, movies, wiki
from tablewash.plans.catalogue import load_catalogue
from tablewash.plans.ratings import load_ratings
from tablewash.workspace import materialize


def title_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched pairs whose titles are not identical or whose catalogue title is blank."""
    catalogue_title = col("title_kaggle")
    flagged = movies.load_matched_pairs(spark, data_dir, ["title"]).select(
        "metadata_pos",
        "imdb_id",
        "title_wiki",
        catalogue_title,
        differs(col("title_wiki"), catalogue_title).alias("differs"),
        is_blank(catalogue_title).alias("kaggle_blank"),
    )
    return flagged.filter("differs OR kaggle_blank")


def release_date_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs dropped by the date check ('bad_match') or unverifiable ('no_wiki_date')."""
    no_wiki_date = col("release_date_wiki").isNull()
    reason = when(movies.is_bad_match(), "bad_match").when(no_wiki_date, "no_wiki_date")
    flagged = movies.load_matched_pairs(
        spark, data_dir, ["title", "release_date"]
    ).select(
        "metadata_pos",
        "wiki_pos",
        "imdb_id",
        "title_wiki",
        "title_kaggle",
        "release_date_wiki",
        "release_date_kaggle",
        reason.alias("reason"),
    )
    return filter_nulls(flagged, "reason")


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare wiki values (x) with catalogue values (y) using 2D histograms.

    Null amounts and runtimes are treated as 0 so they appear along the axes. Revenue is also
    compared without billion-dollar outliers, which would compress the other values into a few bins.
    """

    def round_or_zero(name: str) -> Column:
        return F.round(coalesce(name, lit(0)))

    comparisons = {
        measure: (round_or_zero(wiki_col), round_or_zero(catalogue_col))
        for measure, (catalogue_col, wiki_col) in movies.MEASURES.items()
    }
    box_office_below_billion = when(
        col("box_office") < 1e9, round_or_zero("box_office")
    )
    comparisons["revenue_below_billion"] = (
        box_office_below_billion,
        round_or_zero("revenue"),
    )
    epoch_days = (unix_date("release_date_wiki"), unix_date("release_date_kaggle"))
    comparisons["release_date"] = epoch_days
    pairs = movies.load_matched_pairs(spark, data_dir, fields.PARSED_FIELDS)
    return distributions.compare_sources(pairs, comparisons)


def fill_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source of each movie's runtime, budget and revenue.

    ``origin`` is 'catalogue', 'wiki' (catalogue value is 0), 'unknown' (catalogue value is 0 and
    wiki value is null) or 'catalogue_null' (catalogue value is null, which is never filled).
    """
    stack_args = ", ".join(
        f"'{measure}', double({catalogue_col}), {wiki_col}"
        for measure, (catalogue_col, wiki_col) in movies.MEASURES.items()
    )
    unpivoted = movies.load_valid_pairs(
        spark, data_dir, fields.PARSED_FIELDS
    ).selectExpr(
        "metadata_pos",
        "imdb_id",
        f"stack({len(movies.MEASURES)}, {stack_args}) AS (measure, catalogue_value, wiki_value)",
    )
    catalogue_col = col("catalogue_value")
    wiki_col = col("wiki_value")
    origin = when(catalogue_col.isNull(), "catalogue_null").when(
        catalogue_col != 0, "catalogue"
    )
    return unpivoted.select(
        "metadata_pos",
        "measure",
        "imdb_id",
        catalogue_col,
        wiki_col,
        when(catalogue_col == 0, wiki_col)
        .otherwise(catalogue_col)
        .alias("final_value"),
        origin.when(wiki_col.isNull(), "unknown").otherwise("wiki").alias("origin"),
    )


def language_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each catalogue language code to the language most often listed first on its wiki pages.

    ``n_agreeing`` of the code's ``n_pairs`` have that language. Ties are broken alphabetically.
    """
    pairs = movies.load_valid_pairs(spark, data_dir, ["language"])
    languages = pairs.select(
        "original_language", trim_space(get("language", 0)).alias("language")
    )
    valid_languages = languages.filter(
        "original_language IS NOT NULL AND language <> ''"
    )
    return (
        valid_languages.groupBy("original_language", "language")
        .agg(count("*").alias("n"))
        .groupBy("original_language")
        .agg(
            expr("min(struct(-n, language)).language AS language"),
            F.sum("n").alias("n_pairs"),
            F.max("n").alias("n_agreeing"),
        )
    )


def duplicate_page_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data lost in deduplication by comparing duplicates with each film's first record.

    ``conflicts`` lists columns with different non-null values, and ``additions`` lists columns
    populated only in the duplicate. Records without an IMDb ID are not compared.
    """
    columns = list(fields.WIKI_FIELDS)
    films = filter_nulls(
        wiki.filter_film_records(wiki.load_records(spark, data_dir)), "imdb_id"
    )
    films = materialize(wiki.with_typed_fields(films, columns))
    deduplicated = wiki.deduplicate_films(films).select(
        "imdb_id", col("src_pos").alias("kept_pos"), struct(*columns).alias("kept")
    )

    def matching_columns_sql(predicate: str, alias: str) -> str:
        name_exprs = ", ".join(
            f"if({predicate.format(name)}, '{name}', NULL)" for name in columns
        )
        return f"array_compact(array({name_exprs})) AS {alias}"

    duplicates = left_enrich(films, deduplicated, ["imdb_id"]).filter(
        "src_pos <> kept_pos"
    )
    differences = duplicates.selectExpr(
        "src_pos",
        "kept_pos",
        "imdb_id",
        matching_columns_sql("{0} <> kept.{0}", "conflicts"),
        matching_columns_sql("{0} IS NOT NULL AND kept.{0} IS NULL", "additions"),
    )
    return differences.filter("size(conflicts) + size(additions) > 0")


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each IMDb ID's presence in the wiki and its catalogue, movie and rating row counts."""
    catalogue = filter_nulls(load_catalogue(spark, data_dir), "imdb_id")
    row_counts = catalogue.groupBy("imdb_id", "id").agg(
        count("*").alias("n_catalogue_rows"),
        count_if(movies.is_old_catalogue_release("release_date")).alias("n_old_rows"),
    )
    rating_counts = (
        load_ratings(spark, data_dir)
        .groupBy("movie_id")
        .agg(count("*").alias("n_ratings"))
    )
    count_cols = ["n_catalogue_rows", "n_old_rows", "n_ratings"]
    catalogue_counts = (
        left_enrich(row_counts, rating_counts, ["id"], ["movie_id"])
        .groupBy("imdb_id")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    films = wiki.build_film_table(wiki.load_records(spark, data_dir), ["release_date"])
    wiki_flags = filter_nulls(films, "imdb_id").select(
        "imdb_id", holds(movies.is_recent_wiki_release("release_date")).alias("recent")
    )
    return fill_nulls(
        catalogue_counts.join(wiki_flags, "imdb_id", "full"), count_cols
    ).selectExpr(
        "imdb_id",
        "recent IS NOT NULL AS in_wiki",
        "n_catalogue_rows",
        "if(recent IS NULL, 0, n_catalogue_rows - if(recent, n_old_rows, 0)) AS n_movie_rows",
        "n_ratings",
    )


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated IDs missing from the movie table, with the reason and rating and user counts."""
    is_matched = col("wiki_pos").isNotNull()
    match_status = (
        movies.load_matched_pairs(spark, data_dir, ["release_date"], how="left")
        .groupBy("id")
        .agg(
            F.max(is_matched).alias("matched"),
            F.max(is_matched & ~holds(movies.is_bad_match())).alias("is_movie"),
        )
    )
    rating_counts = (
        load_ratings(spark, data_dir)
        .groupBy("movie_id")
        .agg(count("*").alias("n_ratings"), count_distinct("user_id").alias("n_users"))
    )
    reason = (
        when(col("movie_id").isNull(), "no_id")
        .when(col("matched").isNull(), "not_in_catalogue")
        .when(~col("matched"), "no_wiki_match")
        .when(~col("is_movie"), "bad_match")
    )
    joined = left_enrich(rating_counts, match_status, ["movie_id"], ["id"])
    flagged = joined.select("movie_id", reason.alias("reason"), "n_ratings", "n_users")
    return filter_nulls(flagged, "reason")


def link_by_title_year(
    spark: SparkSession, data_dir: str, max_gap: int = 1
) -> DataFrame:
    """Find the best catalogue match by title and release year for wiki films with no ID match.

    The catalogue is aggregated to one row per title and year before the join, so common titles
    do not cause join fan-out.
    """

    def select_join_keys(df: DataFrame, id_col: str) -> DataFrame:
        with_year = df.select(id_col, "title", year("release_date").alias("year"))
        return with_pushdown_barrier(with_year, "title_key", title_key(col("title")))

    catalogue = load_catalogue(spark, data_dir)
    offsets = explode(sequence(lit(-max_gap), lit(max_gap)))
    candidates = select_join_keys(filter_nulls(catalogue, "id"), "id").withColumn(
        "shift", offsets
    )
    best_matches = candidates.groupBy("title_key", expr("year + shift AS year")).agg(
        count_distinct("id").alias("n_candidates"),
        expr("min(struct(abs(shift) AS year_gap, id)) AS best"),
    )

    records = wiki.load_records(spark, data_dir)
    films = filter_by_keys(
        records, any_of=fields.DIRECTOR_KEYS, none_of=[fields.SERIES_KEY]
    )
    films = wiki.with_typed_fields(wiki.with_imdb_id(films), ["title", "release_date"])
    catalogue_ids = filter_nulls(catalogue, "imdb_id").select("imdb_id").distinct()
    unmatched = select_join_keys(
        join_null_safe(films, catalogue_ids, ["imdb_id"], "left_anti"), "src_pos"
    )
    return left_enrich(unmatched, best_matches, ["title_key", "year"]).selectExpr(
        "src_pos",
        "coalesce(n_candidates, 0) AS n_candidates",
        "best.id AS kaggle_id",
        "best.year_gap",
    )


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wiki film records and catalogue rows that share an IMDb ID, URL or catalogue ID.

    Each cluster is identified by its minimum (``source``, ``src_pos``). ``n_imdb_ids`` above 1
    indicates an incorrect link.
    """
    films = wiki.with_typed_fields(
        wiki.filter_film_records(wiki.load_records(spark, data_dir)), ["url"]
    )
    catalogue = load_catalogue(spark, data_dir).select("src_pos", "imdb_id", "id")
    members = films.withColumn("source", lit("wiki")).unionByName(
        catalogue.withColumn("source", lit("metadata")), allowMissingColumns=True
    )
    clustered = cluster_by_shared_keys(
        materialize(members), ["imdb_id", "url", "id"], row_id=["source", "src_pos"]
    )
    cluster_stats = clustered.groupBy("cluster").agg(
        F.min(struct("source", "src_pos")).alias("least"),
        count("*").alias("n_members"),
        count_distinct("imdb_id").alias("n_imdb_ids"),
    )
    return left_enrich(clustered, cluster_stats, ["cluster"]).selectExpr(
        "source",
        "src_pos",
        "least.source AS cluster_source",
        "least.src_pos AS cluster_pos",
        "n_members",
        "n_imdb_ids",
    )


JOBS = (
    title_conflicts,
    release_date_suspects,
    compare_sources,
    fill_provenance,
    language_code_map,
    duplicate_page_differences,
    source_coverage,
    orphan_ratings,
    link_by_title_year,
    film_identity_clusters,
)
