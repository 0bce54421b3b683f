"""DuckDB SQL equivalents of the ``wiki`` jobs."""

from tablewash.functions.free_text import MONTHS
from tablewash.plans.fields import ALT_TITLE_KEYS, LIST_FIELDS, SYNONYMS

# Matches Unicode whitespace, which DuckDB's \s does not cover.
SPACE = r"[\s\v\x{85}\p{Z}]"

CELLS = r"""
SELECT src_pos, key AS field, value AS json,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object'
                 WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
       CASE type WHEN 'VARCHAR' THEN [value ->> '$']
                 WHEN 'ARRAY' THEN [e ->> '$' FOR e IN json_extract(value, '$[*]')
                                    IF json_type(e) = 'VARCHAR'] END AS texts,
       array_to_string(texts, ' ') AS text
FROM wiki_records, json_each(if(json_valid(rec) AND regexp_matches(rec, '^\s*[{]'), rec, '{}'))
QUALIFY id = max(id) OVER (PARTITION BY src_pos, key)
"""

_SYNONYM_RULES = ", ".join(
    f"('{synonym}', '{canonical_key}', {priority})"
    for canonical_key, synonyms in SYNONYMS.items()
    for priority, synonym in enumerate(synonyms)
)

MERGED_CELLS = f"""
SELECT src_pos, coalesce(target, c.field) AS field, json, kind, texts, text
FROM ({CELLS}) c LEFT JOIN (VALUES {_SYNONYM_RULES}) r(spelling, target, strength) ON c.field = spelling
QUALIFY row_number() OVER (
    PARTITION BY src_pos, coalesce(target, c.field) ORDER BY strength NULLS LAST) = 1
"""

MERGE_SYNONYM_KEYS = f"SELECT src_pos, field, kind, texts FROM ({MERGED_CELLS})"

FOLD_ALT_TITLES = f"""
SELECT src_pos,
       list({{'field': field, 'texts': texts}} ORDER BY field)
           FILTER (field IN {ALT_TITLE_KEYS}) AS alt_titles,
       count(*) FILTER (field NOT IN {ALT_TITLE_KEYS}) AS n_other_keys
FROM wiki_records LEFT JOIN ({CELLS}) USING (src_pos)
GROUP BY src_pos
"""

SCREEN_FILM_RECORDS = rf"""
WITH tested AS (
    SELECT src_pos,
           nullif(regexp_extract(max(text) FILTER (field = 'imdb_link' AND kind = 'string'),
                                 'tt\d{{7}}'), '') AS imdb_id,
           CASE WHEN count(*) FILTER (field IN ('Director', 'Directed by')) = 0 THEN 'no_director'
                WHEN count(*) FILTER (field = 'imdb_link') = 0 THEN 'no_link'
                WHEN count(*) FILTER (field = 'No. of episodes') > 0 THEN 'series' END AS fault
    FROM wiki_records LEFT JOIN ({CELLS}) USING (src_pos)
    GROUP BY src_pos
), grouped AS (
    SELECT *, if(fault IS NULL, min(src_pos) OVER (PARTITION BY imdb_id, fault), NULL) AS kept_pos
    FROM tested
)
SELECT src_pos, imdb_id, coalesce(fault, if(src_pos = kept_pos, 'kept', 'duplicate')) AS verdict,
       kept_pos
FROM grouped
"""

KEPT_RECORDS = (
    f"SELECT src_pos, imdb_id FROM ({SCREEN_FILM_RECORDS}) WHERE verdict = 'kept'"
)


def mark_amounts_sql(text: str) -> str:
    """Build SQL to mark the space before 'million' or 'billion', as DuckDB has no lookahead."""
    return rf"regexp_replace({text}, '(?i){SPACE}([mb]illion)', chr(1) || '\1', 'g')"


AMOUNT_IN_WORDS_PATTERN = rf"\${SPACE}*\d+\.?\d*{SPACE}*\x01?[mb]illi?on"
AMOUNT_IN_DIGITS_PATTERN = rf"(\${SPACE}*\d{{1,3}}(?:[,.]\d{{3}})+)(?:[^\x01]|$)"


def _parse_dollars_sql(text: str) -> str:
    words, digits = (
        f"regexp_extract({mark_amounts_sql(text)}, '(?i)({AMOUNT_IN_WORDS_PATTERN})|{AMOUNT_IN_DIGITS_PATTERN}', {group})"
        for group in (1, 2)
    )
    return f"""try_cast(regexp_replace({words} || {digits}, '[^0-9.]', '', 'g') AS DOUBLE)
        * CASE WHEN {words} ILIKE '%b%' THEN 1e9 WHEN {words} <> '' THEN 1e6 ELSE 1 END"""


def _range_upper_bound_sql(dashes: str) -> str:
    return rf"regexp_replace(text, '\$.*[{dashes}]([^a-z]|$)', '$\1', 'g')"


def _aggregate_per_record_sql(agg_exprs: str) -> str:
    return f"""
    SELECT src_pos, {agg_exprs}
    FROM wiki_records LEFT JOIN ({MERGED_CELLS}) USING (src_pos)
    GROUP BY src_pos
    """


PARSE_MONEY = _aggregate_per_record_sql(
    f"""max({_parse_dollars_sql(_range_upper_bound_sql("-"))}) FILTER (field = 'Box office') AS box_office,
        max({_parse_dollars_sql(_range_upper_bound_sql("-—–"))}) FILTER (field = 'Budget') AS budget"""
)

STRIP_BUDGET_CITATIONS = rf"""
WITH budgets AS (
    SELECT src_pos, {_range_upper_bound_sql("-—–")} AS upper_end,
           regexp_replace(upper_end, '\[\d+\]{SPACE}*', '', 'g') AS first_pass,
           regexp_replace(first_pass, '\[\d+\]{SPACE}*', '', 'g') AS cleaned
    FROM ({CELLS}) WHERE field = 'Budget' AND texts IS NOT NULL
)
SELECT src_pos, cleaned, {_parse_dollars_sql("upper_end")} AS budget_before,
       {_parse_dollars_sql("cleaned")} AS budget_after
FROM budgets
"""

PARSE_RELEASE_DATES = rf"""
WITH found AS (
    SELECT src_pos, regexp_extract(
        cell,
        '({MONTHS}){SPACE}(?:([123]\d),{SPACE})?(\d{{4}})|(\d{{4}})(?:.([01]\d).([123]\d))?',
        ['name', 'named_day', 'named_year', 'year', 'month', 'day']) AS m
    FROM ({_aggregate_per_record_sql("max(text) FILTER (field = 'Release date') AS cell")})
), parts AS (
    SELECT src_pos, nullif(nullif(m.named_year || m.year, ''), '0000') AS y,
           coalesce(list_position(string_split('{MONTHS}', '|'), m.name)::VARCHAR,
                    nullif(m.month, ''), '1') AS mo,
           coalesce(nullif(m.named_day || m.day, ''), '1') AS d
    FROM found
)
SELECT src_pos, try_cast(y || '-' || mo || '-' || d AS DATE) AS release_date FROM parts
"""

_DURATION_CELL = """
max(coalesce(text, '')) FILTER (field = 'Running time' AND kind <> 'null') AS cell
"""

PARSE_RUNNING_TIMES = rf"""
WITH found AS (
    SELECT src_pos, regexp_extract(
        cell, '(\d+){SPACE}*ho?u?r?s?{SPACE}*(\d*)|(\d+){SPACE}*m', ['h', 'extra', 'alone']) AS m
    FROM ({_aggregate_per_record_sql(_DURATION_CELL)})
)
SELECT src_pos,
       60 * ('0' || m.h)::DOUBLE + ('0' || m.extra)::DOUBLE + ('0' || m.alone)::DOUBLE
           AS running_time
FROM found
"""

_STRINGS = ", ".join(
    f"max(text) FILTER (field = '{key}' AND kind = 'string') AS {key}"
    for key in ("url", "title", "imdb_link")
)
_LISTS = ", ".join(
    f"max(texts) FILTER (field = '{key}') AS {name}"
    for name, key in LIST_FIELDS.items()
)

RECORD_STRINGS = _aggregate_per_record_sql(_STRINGS)

TYPED_RECORDS = f"""
SELECT *
FROM ({RECORD_STRINGS})
JOIN ({PARSE_MONEY}) USING (src_pos)
JOIN ({PARSE_RELEASE_DATES}) USING (src_pos)
JOIN ({PARSE_RUNNING_TIMES}) USING (src_pos)
JOIN ({_aggregate_per_record_sql(_LISTS)}) USING (src_pos)
"""

CLEAN_WIKI = f"SELECT * FROM ({KEPT_RECORDS}) JOIN ({TYPED_RECORDS}) USING (src_pos)"

DROP_SPARSE_COLUMNS = f"""
WITH films AS ({KEPT_RECORDS}), filled AS (
    SELECT if(c.field IN {ALT_TITLE_KEYS}, 'alt_titles', c.field) AS name,
           count(DISTINCT src_pos) FILTER (kind <> 'null' OR c.field IN {ALT_TITLE_KEYS}) AS n
    FROM films JOIN ({MERGED_CELLS}) c USING (src_pos)
    WHERE c.field <> 'imdb_id'
    GROUP BY name
    UNION ALL
    SELECT 'imdb_id', count(imdb_id) FROM films
)
SELECT field, n_rows, n_rows - n AS n_null, 10 * (n_rows - n) < 9 * n_rows AS kept
FROM (SELECT name AS field, n, (SELECT count(*) FROM films) AS n_rows FROM filled)
"""
