"""DuckDB SQL equivalents of the jobs in ``movies``."""

from tablewash.plans.catalogue_sql import CLEAN_METADATA
from tablewash.plans.fields import COUNT_COLUMNS, RATING_SCALE
from tablewash.plans.wiki_sql import CLEAN_WIKI, STRIP_BUDGET_CITATIONS

MATCH_SOURCES = f"""
SELECT c.src_pos AS metadata_pos, w.src_pos AS wiki_pos, c.imdb_id, c.id,
       w.title AS title_wiki, c.title AS title_kaggle, w.running_time, c.runtime,
       w.budget AS budget_wiki, c.budget AS budget_kaggle, w.box_office, c.revenue,
       w.release_date AS release_date_wiki, c.release_date AS release_date_kaggle,
       w.language, c.original_language, w.production_companies AS production_companies_wiki,
       c.production_companies AS production_companies_kaggle
FROM ({CLEAN_WIKI}) w JOIN ({CLEAN_METADATA}) c ON w.imdb_id IS NOT DISTINCT FROM c.imdb_id
"""


def movie_rows_sql(films: str = CLEAN_WIKI, catalogue: str = CLEAN_METADATA) -> str:
    """Build the movies query from subqueries for the scraped films and the typed catalogue."""
    return f"""
    SELECT c.imdb_id, c.id AS kaggle_id, c.title, original_title, tagline, belongs_to_collection,
           url AS wikipedia_url, imdb_link, if(c.runtime = 0, running_time, c.runtime) AS runtime,
           if(c.budget = 0, w.budget, c.budget) AS budget,
           if(c.revenue = 0, box_office, c.revenue) AS revenue, c.release_date, popularity,
           vote_average, vote_count, genres, original_language, overview, spoken_languages, country,
           c.production_companies, production_countries, distributor, producers, director, starring,
           cinematography, editors, writers, composers, based_on
    FROM ({films}) w JOIN ({catalogue}) c ON w.imdb_id IS NOT DISTINCT FROM c.imdb_id
    WHERE (w.release_date > DATE '1996-01-01' AND c.release_date < DATE '1965-01-01') IS NOT TRUE
    """


BUILD_MOVIES = movie_rows_sql()

_RATING_COUNT_EXPRS = ", ".join(
    f"(sum((user_id IS NOT NULL)::INT) FILTER (rating = {value}))::BIGINT AS {name}"
    for value, name in RATING_SCALE.items()
)
_RATING_COUNTS = (
    f"SELECT movie_id, {_RATING_COUNT_EXPRS} FROM ratings GROUP BY movie_id"
)

MOVIES_WITH_RATINGS = f"""
SELECT m.*, {", ".join(f"coalesce({name}, 0) AS {name}" for name in COUNT_COLUMNS)}
FROM ({BUILD_MOVIES}) m LEFT JOIN ({_RATING_COUNTS}) ON kaggle_id = movie_id
"""

_FILMS_WITHOUT_CITATIONS = f"""
SELECT f.* REPLACE (budget_after AS budget)
FROM ({CLEAN_WIKI}) f LEFT JOIN ({STRIP_BUDGET_CITATIONS}) USING (src_pos)
"""

EXPLORATION_DATASET = f"""
SELECT * EXCLUDE (movie_id)
FROM ({movie_rows_sql(_FILMS_WITHOUT_CITATIONS)}) LEFT JOIN ({_RATING_COUNTS}) ON kaggle_id = movie_id
"""
