"""DuckDB SQL equivalents of the ``reconciliation`` jobs."""

from tablewash.plans.catalogue_sql import CLEAN_METADATA
from tablewash.plans.fields import WIKI_FIELDS
from tablewash.plans.movies_sql import BUILD_MOVIES, MATCH_SOURCES
from tablewash.plans.wiki_sql import (
    CELLS,
    KEPT_RECORDS,
    PARSE_RELEASE_DATES,
    RECORD_STRINGS,
    SCREEN_FILM_RECORDS,
    SPACE,
    TYPED_RECORDS,
)

_BAD_MATCH = "(release_date_wiki > DATE '1996-01-01' AND release_date_kaggle < DATE '1965-01-01')"

TITLE_CONFLICTS = f"""
SELECT metadata_pos, imdb_id, title_wiki, title_kaggle,
       (title_wiki = title_kaggle) IS NOT TRUE AS differs,
       coalesce(title_kaggle, '') = '' AS kaggle_blank
FROM ({MATCH_SOURCES}) WHERE differs OR kaggle_blank
"""

RELEASE_DATE_SUSPECTS = f"""
SELECT metadata_pos, wiki_pos, imdb_id, title_wiki, title_kaggle, release_date_wiki,
       release_date_kaggle, if(release_date_wiki IS NULL, 'no_wiki_date', 'bad_match') AS reason
FROM ({MATCH_SOURCES}) WHERE release_date_wiki IS NULL OR {_BAD_MATCH}
"""

COMPARE_SOURCES = f"""
WITH pairs AS ({MATCH_SOURCES}), points(comparison, a, b) AS (
    SELECT 'runtime', running_time, runtime FROM pairs
    UNION ALL SELECT 'budget', budget_wiki, budget_kaggle FROM pairs
    UNION ALL SELECT 'revenue', box_office, revenue FROM pairs
    UNION ALL SELECT 'revenue_below_billion', box_office, revenue FROM pairs WHERE box_office < 1e9
    UNION ALL SELECT 'release_date', release_date_wiki - DATE '1970-01-01',
                     release_date_kaggle - DATE '1970-01-01'
              FROM pairs WHERE release_date_wiki IS NOT NULL AND release_date_kaggle IS NOT NULL
), whole AS (
    SELECT comparison, round(coalesce(a, 0))::HUGEINT AS x, round(coalesce(b, 0))::HUGEINT AS y
    FROM points
), spans AS (
    SELECT comparison, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1
    FROM whole GROUP BY ALL
)
SELECT comparison, least(10 * (x - x0) // greatest(x1 - x0, 1), 9)::INT AS x_bin,
       least(10 * (y - y0) // greatest(y1 - y0, 1), 9)::INT AS y_bin, count(*) AS n_pairs,
       x0::DOUBLE AS x_min, x1::DOUBLE AS x_max, y0::DOUBLE AS y_min, y1::DOUBLE AS y_max
FROM whole JOIN spans USING (comparison) GROUP BY ALL
"""

FILL_PROVENANCE = f"""
WITH pairs AS (FROM ({MATCH_SOURCES}) WHERE {_BAD_MATCH} IS NOT TRUE),
measures(metadata_pos, measure, imdb_id, catalogue_value, wiki_value) AS (
    SELECT metadata_pos, 'runtime', imdb_id, runtime, running_time FROM pairs
    UNION ALL SELECT metadata_pos, 'budget', imdb_id, budget_kaggle, budget_wiki FROM pairs
    UNION ALL SELECT metadata_pos, 'revenue', imdb_id, revenue, box_office FROM pairs
)
SELECT *, if(catalogue_value = 0, wiki_value, catalogue_value) AS final_value,
       CASE WHEN catalogue_value IS NULL THEN 'catalogue_null'
            WHEN catalogue_value <> 0 THEN 'catalogue'
            WHEN wiki_value IS NOT NULL THEN 'wiki' ELSE 'unknown' END AS origin
FROM measures
"""

LANGUAGE_CODE_MAP = f"""
WITH votes AS (
    SELECT original_language, regexp_replace(language[1], '^{SPACE}+|{SPACE}+$', '', 'g') AS name,
           count(*) AS n
    FROM ({MATCH_SOURCES})
    WHERE {_BAD_MATCH} IS NOT TRUE AND original_language IS NOT NULL AND name <> '' GROUP BY ALL
)
SELECT original_language, first(name ORDER BY n DESC, name) AS language, sum(n)::BIGINT AS n_pairs,
       max(n) AS n_agreeing
FROM votes GROUP BY original_language
"""


def _matching_columns_sql(predicate: str) -> str:
    name_exprs = ", ".join(
        f"if({predicate.format(name)}, '{name}', NULL)" for name in WIKI_FIELDS
    )
    return f"[name FOR name IN [{name_exprs}] IF name IS NOT NULL]"


DUPLICATE_PAGE_DIFFERENCES = f"""
WITH typed AS MATERIALIZED ({TYPED_RECORDS})
SELECT s.src_pos, kept_pos, imdb_id, {_matching_columns_sql("later.{0} <> kept.{0}")} AS conflicts,
       {_matching_columns_sql("later.{0} IS NOT NULL AND kept.{0} IS NULL")} AS additions
FROM ({SCREEN_FILM_RECORDS}) s
JOIN typed later ON later.src_pos = s.src_pos
JOIN typed kept ON kept.src_pos = kept_pos
WHERE verdict = 'duplicate' AND imdb_id IS NOT NULL AND len(conflicts) + len(additions) > 0
"""

SOURCE_COVERAGE = f"""
WITH films AS ({KEPT_RECORDS}), listed AS ({CLEAN_METADATA}), movies AS ({BUILD_MOVIES})
SELECT imdb_id, EXISTS (FROM films f WHERE f.imdb_id = i.imdb_id) AS in_wiki,
       (SELECT count(*) FROM listed c WHERE c.imdb_id = i.imdb_id) AS n_catalogue_rows,
       (SELECT count(*) FROM movies m WHERE m.imdb_id = i.imdb_id) AS n_movie_rows,
       (SELECT count(*) FROM (SELECT DISTINCT imdb_id, id FROM listed) c
        JOIN ratings ON movie_id = id WHERE c.imdb_id = i.imdb_id) AS n_ratings
FROM (SELECT imdb_id FROM films UNION SELECT imdb_id FROM listed) i WHERE imdb_id IS NOT NULL
"""

ORPHAN_RATINGS = f"""
SELECT movie_id,
       CASE WHEN movie_id IS NULL THEN 'no_id'
            WHEN movie_id IN (SELECT id FROM ({MATCH_SOURCES})) THEN 'bad_match'
            WHEN movie_id IN (SELECT id FROM ({CLEAN_METADATA})) THEN 'no_wiki_match'
            ELSE 'not_in_catalogue' END AS reason,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM ratings ANTI JOIN ({BUILD_MOVIES}) ON movie_id = kaggle_id GROUP BY movie_id
"""

_TITLE_KEY = rf"""
nullif(lower(nfc_normalize(title)).regexp_replace('\([^()]*\){SPACE}*$', '')
       .regexp_replace('[^\p{{L}}\d]', '', 'g'), '')
"""

LINK_BY_TITLE_YEAR = f"""
WITH listed AS (SELECT *, {_TITLE_KEY} AS title_key FROM ({CLEAN_METADATA})), lost AS (
    SELECT src_pos, {_TITLE_KEY} AS title_key, release_date
    FROM ({SCREEN_FILM_RECORDS})
    JOIN ({RECORD_STRINGS}) USING (src_pos)
    JOIN ({PARSE_RELEASE_DATES}) USING (src_pos)
    ANTI JOIN (FROM ({CELLS}) WHERE field = 'No. of episodes') USING (src_pos)
    ANTI JOIN listed USING (imdb_id)
    WHERE verdict <> 'no_director'
), candidates AS (
    SELECT w.src_pos, id, abs(year(w.release_date) - year(c.release_date)) AS gap
    FROM lost w LEFT JOIN listed c ON w.title_key = c.title_key AND id IS NOT NULL
                                  AND abs(year(w.release_date) - year(c.release_date)) <= 1
)
SELECT src_pos, count(DISTINCT id) AS n_candidates, first(id ORDER BY gap, id) AS kaggle_id,
       min(gap)::INT AS year_gap
FROM candidates GROUP BY src_pos
"""

FILM_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE members AS (
    SELECT {{'source': 'wiki', 'pos': src_pos}} AS member, imdb_id, 'url ' || url AS other
    FROM ({SCREEN_FILM_RECORDS}) JOIN ({RECORD_STRINGS}) USING (src_pos)
    WHERE verdict IN ('kept', 'duplicate')
    UNION ALL
    SELECT {{'source': 'metadata', 'pos': src_pos}}, imdb_id, 'id ' || id FROM ({CLEAN_METADATA})
), tags AS (
    SELECT member, unnest(['imdb ' || imdb_id, other]) AS tag FROM members
), reach(start, member) AS (
    SELECT member, member FROM members
    UNION
    SELECT start, b.member FROM reach JOIN tags a USING (member) JOIN tags b USING (tag)
)
SELECT start.source, start.pos AS src_pos, min(member).source AS cluster_source,
       min(member).pos AS cluster_pos, count(*) AS n_members, count(DISTINCT imdb_id) AS n_imdb_ids
FROM reach JOIN members USING (member) GROUP BY start
"""
