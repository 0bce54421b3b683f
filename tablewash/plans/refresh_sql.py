"""DuckDB SQL for the expected table contents after each ``refresh`` job."""

from tablewash.plans.movies_sql import BUILD_MOVIES

REFRESH_DATABASE = f"""
WITH movies AS ({BUILD_MOVIES})
SELECT 'ratings' AS table_name, count(*) AS expected_rows, count(*) AS stored_rows,
       count(DISTINCT movie_id) AS n_films
FROM ratings
UNION ALL SELECT 'movies', count(*), count(*), count(DISTINCT kaggle_id) FROM movies
UNION ALL SELECT 'movies_with_ratings', count(*), count(*), count(DISTINCT kaggle_id) FROM movies
"""

LOAD_MOVIES_RELATIONAL = f"""
SELECT imdb_id, kaggle_id, title, runtime, budget, revenue, release_date, overview,
       to_json(country)::VARCHAR AS country, to_json(director)::VARCHAR AS director,
       to_json(starring)::VARCHAR AS starring, to_json(writers)::VARCHAR AS writers
FROM ({BUILD_MOVIES})
"""

REPLACE_CATALOGUE_ROWS = (
    "SELECT * EXCLUDE (update_id, received_at) FROM metadata_updates"
)
