"""DuckDB SQL equivalents of the ``wiki_profile`` jobs."""

from tablewash.plans.deliveries_sql import WIKI_FILE_RECORDS
from tablewash.plans.wiki_sql import (
    CELLS,
    AMOUNT_IN_DIGITS_PATTERN,
    AMOUNT_IN_WORDS_PATTERN,
    KEPT_RECORDS,
    MERGED_CELLS,
    RECORD_STRINGS,
    SCREEN_FILM_RECORDS,
    SPACE,
    mark_amounts_sql,
)

_FREE_TEXT_KEYS = "('Box office', 'Budget', 'Release date', 'Running time')"

KEY_CENSUS = f"""
SELECT field, kind, count(*) AS n_records, min(src_pos) AS first_pos FROM ({CELLS}) GROUP BY ALL
"""

KEY_DRIFT = f"""
WITH delivered AS (SELECT row_number() OVER () AS src_pos, rec FROM ({WIKI_FILE_RECORDS})),
keys AS (
    SELECT field, true AS is_old FROM ({CELLS})
    UNION ALL
    SELECT field, false FROM (WITH wiki_records AS (FROM delivered) {CELLS})
), counts AS (
    SELECT field, count(*) FILTER (is_old) AS n_old, count(*) FILTER (NOT is_old) AS n_new
    FROM keys GROUP BY field
)
SELECT *,
       n_old / greatest((SELECT count(*) FROM wiki_records), 1) AS share_old,
       n_new / greatest((SELECT count(*) FROM delivered), 1) AS share_new,
       CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'gone' ELSE 'both' END AS status
FROM counts
"""

LANGUAGE_VALUE_COUNTS = f"""
SELECT coalesce(kind, 'null') AS kind, texts, count(*) AS n_records
FROM wiki_records LEFT JOIN (FROM ({CELLS}) WHERE field = 'Language') USING (src_pos)
GROUP BY ALL
"""

_PATTERN_TESTS = rf"""
SELECT src_pos, field, text, pattern,
       regexp_matches({mark_amounts_sql("text")}, regex, 'i') AS matched
FROM (VALUES ('Box office', 'words', '{AMOUNT_IN_WORDS_PATTERN}'), ('Box office', 'digits', '{AMOUNT_IN_DIGITS_PATTERN}'),
             ('Budget', 'words', '{AMOUNT_IN_WORDS_PATTERN}'), ('Budget', 'digits', '{AMOUNT_IN_DIGITS_PATTERN}'),
             ('Running time', 'plain', '^\d*{SPACE}*minutes$'),
             ('Running time', 'starts', '^\d*{SPACE}*\x01?m'),
             ('Running time', 'contains', '\d*{SPACE}*m')) p(field, pattern, regex)
LEFT JOIN (FROM ({MERGED_CELLS}) WHERE text IS NOT NULL) USING (field)
"""

PATTERN_COVERAGE = f"""
SELECT field, pattern, count(text) AS n_values, count(*) FILTER (matched) AS n_matched
FROM ({_PATTERN_TESTS}) GROUP BY ALL
"""

UNMATCHED_VALUES = f"""
SELECT src_pos, field, text FROM ({_PATTERN_TESTS})
WHERE pattern IN ('words', 'digits', 'starts')
GROUP BY ALL HAVING NOT bool_or(matched)
"""

VALUE_SHAPES = rf"""
SELECT field,
       text.regexp_replace('\d+', '9', 'g').regexp_replace('\p{{L}}+', 'a', 'g')
           .regexp_replace('{SPACE}+', ' ', 'g') AS shape,
       count(*) AS n_values, min(src_pos) AS first_pos, arg_min(text, src_pos) AS example
FROM ({MERGED_CELLS}) WHERE field IN {_FREE_TEXT_KEYS} AND text IS NOT NULL
GROUP BY ALL
"""

NON_STRING_CELLS = f"""
SELECT src_pos, field, kind,
       if(kind = 'list', json_array_length(json)::BIGINT, NULL) AS n_elements, texts
FROM ({MERGED_CELLS}) WHERE field IN {_FREE_TEXT_KEYS} AND kind NOT IN ('string', 'null')
"""

RECORDS_WITH_FIELD = f"""
SELECT src_pos, url, texts
FROM ({SCREEN_FILM_RECORDS}) JOIN ({RECORD_STRINGS}) USING (src_pos) JOIN ({CELLS}) USING (src_pos)
WHERE verdict IN ('kept', 'duplicate') AND field = 'Arabic' AND kind <> 'null'
"""

SLICE_RECORDS = """
SELECT row_number() OVER (ORDER BY src_pos) - 1 AS row_index, src_pos, rec
FROM wiki_records
QUALIFY row_index - count(*) OVER () // 2 BETWEEN 0 AND 4
"""

FIRST_HYPHENATED_AMOUNT = f"""
SELECT src_pos, text FROM ({KEPT_RECORDS}) JOIN ({CELLS}) USING (src_pos)
WHERE field = 'Box office' AND contains(text, '-')
ORDER BY src_pos LIMIT 1
"""
