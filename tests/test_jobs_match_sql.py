"""Tests that each job expressible in SQL matches that SQL on typical, edge-case and empty data."""

from __future__ import annotations

import pytest

from tablewash.plans import (
    catalogue,
    catalogue_sql,
    deliveries,
    deliveries_sql,
    history,
    history_sql,
    incremental,
    incremental_sql,
    movies,
    movies_sql,
    quality,
    quality_sql,
    ratings,
    ratings_sql,
    reconciliation,
    reconciliation_sql,
    refresh,
    refresh_sql,
    summaries,
    summaries_sql,
    wiki,
    wiki_profile,
    wiki_profile_sql,
    wiki_sql,
)
from tests.support import assert_matches_sql

SQL = {
    wiki.clean_wiki: wiki_sql.CLEAN_WIKI,
    wiki.screen_film_records: wiki_sql.SCREEN_FILM_RECORDS,
    wiki.merge_synonym_keys: wiki_sql.MERGE_SYNONYM_KEYS,
    wiki.fold_alt_titles: wiki_sql.FOLD_ALT_TITLES,
    wiki.drop_sparse_columns: wiki_sql.DROP_SPARSE_COLUMNS,
    wiki.parse_money: wiki_sql.PARSE_MONEY,
    wiki.parse_release_dates: wiki_sql.PARSE_RELEASE_DATES,
    wiki.parse_running_times: wiki_sql.PARSE_RUNNING_TIMES,
    wiki.strip_budget_citations: wiki_sql.STRIP_BUDGET_CITATIONS,
    wiki_profile.key_census: wiki_profile_sql.KEY_CENSUS,
    wiki_profile.language_value_counts: wiki_profile_sql.LANGUAGE_VALUE_COUNTS,
    wiki_profile.pattern_coverage: wiki_profile_sql.PATTERN_COVERAGE,
    wiki_profile.unmatched_values: wiki_profile_sql.UNMATCHED_VALUES,
    wiki_profile.value_shapes: wiki_profile_sql.VALUE_SHAPES,
    wiki_profile.non_string_cells: wiki_profile_sql.NON_STRING_CELLS,
    wiki_profile.records_with_field: wiki_profile_sql.RECORDS_WITH_FIELD,
    wiki_profile.slice_records: wiki_profile_sql.SLICE_RECORDS,
    wiki_profile.first_hyphenated_amount: wiki_profile_sql.FIRST_HYPHENATED_AMOUNT,
    wiki_profile.key_drift: wiki_profile_sql.KEY_DRIFT,
    catalogue.clean_metadata: catalogue_sql.CLEAN_METADATA,
    catalogue.catalogue_value_counts: catalogue_sql.CATALOGUE_VALUE_COUNTS,
    catalogue.corrupt_catalogue_rows: catalogue_sql.CORRUPT_CATALOGUE_ROWS,
    catalogue.catalogue_cast_failures: catalogue_sql.CATALOGUE_CAST_FAILURES,
    catalogue.catalogue_head_tail: catalogue_sql.CATALOGUE_HEAD_TAIL,
    catalogue.repair_split_records: catalogue_sql.REPAIR_SPLIT_RECORDS,
    catalogue.salvage_catalogue_rows: catalogue_sql.SALVAGE_CATALOGUE_ROWS,
    catalogue.infer_catalogue_types: catalogue_sql.INFER_CATALOGUE_TYPES,
    ratings.convert_rating_times: ratings_sql.CONVERT_RATING_TIMES,
    ratings.describe_ratings: ratings_sql.DESCRIBE_RATINGS,
    ratings.rating_histogram: ratings_sql.RATING_HISTOGRAM,
    ratings.rating_group_counts: ratings_sql.RATING_GROUP_COUNTS,
    ratings.pivot_found_ratings: ratings_sql.PIVOT_FOUND_RATINGS,
    ratings.movie_rating_summary: ratings_sql.MOVIE_RATING_SUMMARY,
    ratings.similar_movies: ratings_sql.SIMILAR_MOVIES,
    ratings.monthly_rating_counts: ratings_sql.MONTHLY_RATING_COUNTS,
    movies.build_movies: movies_sql.BUILD_MOVIES,
    movies.movies_with_ratings: movies_sql.MOVIES_WITH_RATINGS,
    movies.exploration_dataset: movies_sql.EXPLORATION_DATASET,
    movies.match_sources: movies_sql.MATCH_SOURCES,
    reconciliation.title_conflicts: reconciliation_sql.TITLE_CONFLICTS,
    reconciliation.release_date_suspects: reconciliation_sql.RELEASE_DATE_SUSPECTS,
    reconciliation.compare_sources: reconciliation_sql.COMPARE_SOURCES,
    reconciliation.fill_provenance: reconciliation_sql.FILL_PROVENANCE,
    reconciliation.source_coverage: reconciliation_sql.SOURCE_COVERAGE,
    reconciliation.orphan_ratings: reconciliation_sql.ORPHAN_RATINGS,
    reconciliation.link_by_title_year: reconciliation_sql.LINK_BY_TITLE_YEAR,
    reconciliation.film_identity_clusters: reconciliation_sql.FILM_IDENTITY_CLUSTERS,
    reconciliation.language_code_map: reconciliation_sql.LANGUAGE_CODE_MAP,
    reconciliation.duplicate_page_differences: reconciliation_sql.DUPLICATE_PAGE_DIFFERENCES,
    quality.profile_sources: quality_sql.PROFILE_SOURCES,
    quality.stage_counts: quality_sql.STAGE_COUNTS,
    quality.constant_columns: quality_sql.CONSTANT_COLUMNS,
    quality.repeated_keys: quality_sql.REPEATED_KEYS,
    quality.matched_null_profile: quality_sql.MATCHED_NULL_PROFILE,
    summaries.user_rating_profile: summaries_sql.USER_RATING_PROFILE,
    summaries.movie_credits: summaries_sql.MOVIE_CREDITS,
    summaries.director_summary: summaries_sql.DIRECTOR_SUMMARY,
    summaries.genre_year_summary: summaries_sql.GENRE_YEAR_SUMMARY,
    summaries.top_movies_per_year: summaries_sql.TOP_MOVIES_PER_YEAR,
    refresh.refresh_database: refresh_sql.REFRESH_DATABASE,
    refresh.load_movies_relational: refresh_sql.LOAD_MOVIES_RELATIONAL,
    refresh.replace_catalogue_rows: refresh_sql.REPLACE_CATALOGUE_ROWS,
    incremental.append_ratings: incremental_sql.APPEND_RATINGS,
    incremental.upsert_catalogue: incremental_sql.UPSERT_CATALOGUE,
    incremental.merge_latest_ratings: incremental_sql.MERGE_LATEST_RATINGS,
    incremental.update_rating_counts: incremental_sql.UPDATE_RATING_COUNTS,
    incremental.catalogue_field_changes: incremental_sql.CATALOGUE_FIELD_CHANGES,
    incremental.update_movies_with_ratings: incremental_sql.UPDATE_MOVIES_WITH_RATINGS,
    history.catalogue_history: history_sql.CATALOGUE_HISTORY,
    history.ratings_as_of_catalogue: history_sql.RATINGS_AS_OF_CATALOGUE,
}


@pytest.mark.parametrize("job", SQL)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL[job], data_dir)


def test_file_report_matches_sql_and_includes_rejection_details(spark, data_dir):
    report = deliveries.validate_source_files(spark, data_dir)
    assert_matches_sql(report.drop("detail"), deliveries_sql.FILE_STATUSES, data_dir)
    assert all((row.detail is None) == (row.status == "ok") for row in report.collect())
