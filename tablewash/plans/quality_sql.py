"""DuckDB SQL equivalents of the exact (non-approximate) ``quality`` jobs."""

from tablewash.plans.catalogue_sql import CLEAN_METADATA
from tablewash.plans.fields import CATALOGUE_COLUMNS, MOVIE_COLUMNS, RATING_COLUMNS
from tablewash.plans.movies_sql import BUILD_MOVIES, MATCH_SOURCES
from tablewash.plans.wiki_sql import CELLS, SCREEN_FILM_RECORDS

_COLUMN_PROFILES = " UNION ALL ".join(
    f"SELECT '{source}', '{name}', count(*), count({name}), count(DISTINCT {name}) FROM {table}"
    for source, table, columns in (
        ("metadata", "movie_metadata", CATALOGUE_COLUMNS),
        ("ratings", "ratings_without_nan", RATING_COLUMNS),
    )
    for name in columns
)

PROFILE_SOURCES = f"""
WITH ratings_without_nan AS (SELECT * REPLACE (nullif(rating, 'NaN') AS rating) FROM ratings),
counts(source, field, n_rows, n_filled, n_distinct) AS (
    SELECT 'wiki', field, (SELECT count(*) FROM wiki_records), count(*) FILTER (kind <> 'null'),
           count(DISTINCT if(kind = 'number', try_cast(json AS DOUBLE)::VARCHAR, json::VARCHAR))
               FILTER (kind <> 'null')
    FROM ({CELLS}) GROUP BY field
    UNION ALL {_COLUMN_PROFILES}
)
SELECT source, field, n_rows, n_rows - n_filled AS n_null, n_filled, n_distinct,
       n_filled = 0 AS all_null, n_distinct + least(n_null, 1) = 1 AS is_constant
FROM counts
"""

_VALUE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS field, count(*) AS n_values, coalesce(max(n), 0) AS top_count
    FROM (SELECT count(*) AS n FROM movies GROUP BY {name})
    """ for name in MOVIE_COLUMNS)

CONSTANT_COLUMNS = f"""
WITH movies AS MATERIALIZED (
    SELECT * REPLACE (round(runtime, 3) AS runtime, round(budget, 3) AS budget,
                      round(revenue, 3) AS revenue)
    FROM ({BUILD_MOVIES})
)
SELECT *, n_values = 1 AS is_constant FROM ({_VALUE_COUNTS})
"""

MATCHED_NULL_PROFILE = f"""
SELECT field, n_rows, n_rows - n_filled AS n_null, n_filled, n_filled = 0 AS all_null
FROM (UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM ({MATCH_SOURCES}))
      ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME field VALUE n_filled)
"""

STAGE_COUNTS = f"""
WITH screened AS ({SCREEN_FILM_RECORDS}), counts(step, stage, n_rows) AS (
    SELECT 1, 'wiki_raw', count(*) FROM screened
    UNION ALL SELECT 2, 'wiki_linked', count(*) FROM screened WHERE verdict NOT LIKE 'no%'
    UNION ALL SELECT 3, 'wiki_films', count(kept_pos) FROM screened
    UNION ALL SELECT 4, 'wiki_unique', count(*) FROM screened WHERE verdict = 'kept'
    UNION ALL SELECT 5, 'metadata_raw', count(*) FROM movie_metadata
    UNION ALL SELECT 6, 'metadata_not_adult', count(*) FROM movie_metadata WHERE adult = 'False'
    UNION ALL SELECT 7, 'metadata_typed', count(*) FROM ({CLEAN_METADATA})
    UNION ALL SELECT 8, 'matched', count(*) FROM ({MATCH_SOURCES})
    UNION ALL SELECT 9, 'movies', count(*) FROM ({BUILD_MOVIES})
)
SELECT *, if(step IN (5, 8), NULL, lag(n_rows) OVER (ORDER BY step) - n_rows) AS n_removed
FROM counts
"""

_KEY_COLUMNS = {
    "wiki_imdb_id": f"SELECT imdb_id FROM ({SCREEN_FILM_RECORDS}) WHERE kept_pos IS NOT NULL",
    "metadata_imdb_id": "SELECT imdb_id FROM movie_metadata",
    "metadata_id": "SELECT id FROM movie_metadata",
    "ratings_user_movie": "SELECT user_id || ' ' || movie_id FROM ratings",
}

REPEATED_KEYS = " UNION ALL ".join(f"""
    SELECT '{name}' AS key_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
           coalesce(sum(n) FILTER (k IS NULL), 0)::BIGINT AS n_null, count(k) AS n_keys,
           count(k) FILTER (n > 1) AS n_repeated_keys, n_rows - n_null - n_keys AS surplus_rows,
           coalesce(max(n) FILTER (k IS NOT NULL), 0) AS max_rows
    FROM (SELECT k, count(*) AS n FROM ({key_query}) keys(k) GROUP BY k)
    """ for name, key_query in _KEY_COLUMNS.items())
