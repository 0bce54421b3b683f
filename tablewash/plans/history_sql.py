"""DuckDB SQL equivalents of the jobs in ``history``."""

from tablewash.plans.catalogue_sql import FIRST_PER_ID, typed_rows_sql
from tablewash.plans.history import RATED_FILM_COLUMNS, VERSIONED_COLUMNS
from tablewash.plans.ratings_sql import RATED_TIME

_CHANGED = " OR ".join(
    f"{name} IS DISTINCT FROM lag({name}) OVER in_time" for name in VERSIONED_COLUMNS
)

CATALOGUE_HISTORY = f"""
WITH initial AS ({FIRST_PER_ID}), updates AS (
    FROM ({typed_rows_sql("metadata_updates")}) WHERE id IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY id, received_at)
), opening AS (
    FROM (FROM initial UNION ALL BY NAME FROM updates)
    WINDOW in_time AS (PARTITION BY id ORDER BY received_at NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1 OR {_CHANGED}
)
SELECT id, (row_number() OVER by_start)::INT AS version, received_at AS valid_from,
       lead(received_at) OVER by_start AS valid_to, valid_to IS NULL AS is_current, update_id,
       {", ".join(VERSIONED_COLUMNS)}
FROM opening WINDOW by_start AS (PARTITION BY id ORDER BY received_at NULLS FIRST)
"""

RATINGS_AS_OF_CATALOGUE = f"""
WITH history AS ({CATALOGUE_HISTORY}),
feed AS (SELECT *, {RATED_TIME} AS rated_time FROM rating_feed)
SELECT feed_id, user_id, movie_id, rating, rated_time,
       CASE WHEN (movie_id IN (SELECT id FROM history)) IS NOT TRUE THEN 'unknown_movie'
            WHEN rated_time IS NULL THEN 'no_time'
            WHEN version IS NULL THEN 'not_yet_listed' ELSE 'matched' END AS status,
       {", ".join(RATED_FILM_COLUMNS)}
FROM feed LEFT JOIN history
     ON id = movie_id AND rated_time >= coalesce(valid_from, '-infinity')
        AND rated_time < coalesce(valid_to, 'infinity')
"""
