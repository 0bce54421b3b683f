"""DuckDB SQL equivalents of the ``summaries`` jobs."""

from tablewash.plans.catalogue_sql import FIRST_PER_ID
from tablewash.plans.movies_sql import BUILD_MOVIES
from tablewash.plans.ratings_sql import RATING_TOTALS
from tablewash.plans.wiki_sql import CLEAN_WIKI, SPACE

_TRIMMED_NAME = f"regexp_replace(name, '^{SPACE}+|{SPACE}+$', '', 'g')"
_POOLED_RATINGS = (
    "coalesce(sum(n), 0)::BIGINT AS n_ratings, sum(stars) / sum(n) AS mean_rating"
)

MOVIE_CREDITS = f"""
WITH billed AS (
    SELECT imdb_id, role, unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM ({CLEAN_WIKI}) UNPIVOT (names FOR role IN (
        director, producers, writers, starring, cinematography, editors, composers))
)
SELECT imdb_id, role, {_TRIMMED_NAME} AS person, min(place)::INT AS billing
FROM billed WHERE imdb_id IS NOT NULL AND person <> '' GROUP BY ALL
"""

DIRECTOR_SUMMARY = f"""
WITH films AS (
    SELECT {_TRIMMED_NAME} AS person, kaggle_id, max(budget) AS budget, max(revenue) AS revenue
    FROM (SELECT *, unnest(director) AS name FROM ({BUILD_MOVIES}))
    WHERE kaggle_id IS NOT NULL AND person <> '' GROUP BY ALL
)
SELECT person AS director, count(*) AS n_films, sum(budget) AS total_budget,
       sum(revenue) AS total_revenue, {_POOLED_RATINGS}
FROM films LEFT JOIN ({RATING_TOTALS}) ON kaggle_id = movie_id GROUP BY person
"""

GENRE_YEAR_SUMMARY = f"""
WITH films AS (
    SELECT *, list_distinct(regexp_extract_all(genres, $$'name': '([^']*)'$$, 1)) AS names
    FROM ({FIRST_PER_ID}) WHERE release_date IS NOT NULL
)
SELECT genre, year(release_date)::INT AS release_year, count(*) AS n_films,
       median(budget::DOUBLE) FILTER (budget > 0) AS median_budget, {_POOLED_RATINGS}
FROM (SELECT *, unnest(if(len(names) > 0, names, ['(none)'])) AS genre FROM films)
LEFT JOIN ({RATING_TOTALS}) ON id = movie_id GROUP BY ALL
"""

TOP_MOVIES_PER_YEAR = f"""
WITH films AS (
    SELECT year(release_date)::INT AS release_year, kaggle_id, min(title) AS title
    FROM ({BUILD_MOVIES}) WHERE release_date IS NOT NULL GROUP BY ALL
)
SELECT release_year,
       row_number() OVER (PARTITION BY release_year ORDER BY stars / n DESC, n DESC, kaggle_id)::INT
           AS place,
       kaggle_id, title, n AS n_ratings, stars / n AS mean_rating
FROM films JOIN ({RATING_TOTALS}) ON kaggle_id = movie_id WHERE n >= 50 QUALIFY place <= 10
"""

USER_RATING_PROFILE = f"""
WITH usable AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, rating) AS times,
           movie_id IN (SELECT kaggle_id FROM ({BUILD_MOVIES})) AS known
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
)
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating, first(rating ORDER BY times DESC, rating DESC) AS usual_rating,
       count(*) FILTER (known) AS n_known
FROM usable GROUP BY user_id
"""
