"""Expected results of the jobs in ``incremental``, computed as full rebuilds in DuckDB SQL."""

from tablewash.plans.catalogue_sql import FIRST_PER_ID, typed_rows_sql
from tablewash.plans.fields import COUNT_COLUMNS
from tablewash.plans.incremental import TRACKED_FIELDS
from tablewash.plans.movies_sql import movie_rows_sql
from tablewash.plans.ratings_sql import IS_COUNTABLE, SCALE_COUNTS

_ALL_RATINGS = """
FROM ratings UNION ALL SELECT user_id, movie_id, rating, rated_at FROM rating_feed
"""

APPEND_RATINGS = f"""
WITH after_feed AS (
    SELECT (SELECT count(*) FROM rating_feed), count(*), count(DISTINCT movie_id)
    FROM ({_ALL_RATINGS})
)
SELECT 1 AS attempt, 'created' AS outcome, count(*) AS offered_rows, count(*) AS stored_rows,
       count(DISTINCT movie_id) AS stored_movies
FROM ratings
UNION ALL SELECT 2, 'appended', * FROM after_feed
UNION ALL SELECT 3, 'refused', * FROM after_feed
"""

UPSERT_CATALOGUE = f"""
WITH initial AS ({FIRST_PER_ID}), latest AS (
    FROM ({typed_rows_sql("metadata_updates")}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, update_id DESC) = 1
)
SELECT * EXCLUDE (update_id, received_at),
       if(id IN (SELECT id FROM initial), 'updated', 'inserted') AS origin, update_id
FROM latest
UNION ALL
SELECT * EXCLUDE (src_pos), 'initial', NULL FROM initial ANTI JOIN latest USING (id)
"""

MERGE_LATEST_RATINGS = f"""
SELECT DISTINCT ON (user_id, movie_id) *
FROM ({_ALL_RATINGS}) WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT isnan(rating)
ORDER BY rated_at DESC NULLS LAST, rating DESC
"""

UPDATE_RATING_COUNTS = f"""
SELECT movie_id, {SCALE_COUNTS} FROM ({_ALL_RATINGS}) WHERE {IS_COUNTABLE} GROUP BY movie_id
"""

UPDATE_MOVIES_WITH_RATINGS = f"""
SELECT m.*, {", ".join(f"coalesce({name}, 0) AS {name}" for name in COUNT_COLUMNS)}
FROM ({movie_rows_sql(catalogue=UPSERT_CATALOGUE)}) m
LEFT JOIN ({UPDATE_RATING_COUNTS}) ON kaggle_id = movie_id
"""

_RAW = f"struct_pack({', '.join(TRACKED_FIELDS)}) AS raw"
_CHANGES = " UNION ALL ".join(f"""
    SELECT b.update_id, '{name}' AS field, b.id, b.received_at, a.raw.{name} AS old_text,
           b.raw.{name} AS new_text
    FROM versions a JOIN versions b ON a.id = b.id AND a.number + 1 = b.number
    WHERE a.{name} IS DISTINCT FROM b.{name}
    """ for name in TRACKED_FIELDS)

CATALOGUE_FIELD_CHANGES = f"""
WITH initial AS (
    FROM ({typed_rows_sql(f"(SELECT *, {_RAW} FROM movie_metadata)")})
    QUALIFY src_pos = min(src_pos) OVER (PARTITION BY id)
), updates AS ({typed_rows_sql(f"(SELECT *, {_RAW} FROM metadata_updates)")}),
versions AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at NULLS FIRST, update_id)
                  AS number
    FROM (FROM initial UNION ALL BY NAME FROM updates)
)
{_CHANGES}
"""
