"""DuckDB SQL equivalents of the file readers in ``deliveries``, run on the archive tables."""

from tablewash.plans.catalogue_sql import try_cast_sql
from tablewash.plans.fields import CATALOGUE_COLUMNS, RATING_COLUMNS
from tablewash.sources.quoted_csv import NULL_TOKENS

_WIKI_FILES = r"""
SELECT *,
       CASE WHEN ends_with(file_name, '.jsonl')
                THEN [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^ \t\r]')]
            WHEN json_valid(body) AND regexp_matches(body, '^\s*\[')
                THEN [e::VARCHAR FOR e IN json_extract(body, '$[*]')]
            ELSE ['no array'] END AS records,
       len(records) AS n,
       CASE WHEN body = '' THEN 'empty'
            WHEN n > len([r FOR r IN records IF json_valid(r) AND regexp_matches(r, '^\s*[{]')])
                THEN 'malformed'
            ELSE 'ok' END AS status
FROM wiki_files
"""

WIKI_FILE_RECORDS = f"""
SELECT file_id, generate_subscripts(records, 1) - 1 AS pos, unnest(records) AS rec
FROM ({_WIKI_FILES}) WHERE status = 'ok'
"""

_METADATA_FILES = rf"""
SELECT *,
       [[if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all(',' || r, ',((?:"[^"]*"|[^",])*)', 1)]
        FOR r IN regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+')] AS records,
       len(records) - 1 AS n,
       CASE WHEN body = '' THEN 'empty'
            WHEN records[1] IS DISTINCT FROM {list(CATALOGUE_COLUMNS)} THEN 'bad_header'
            WHEN len(string_split(body, '"')) % 2 = 0 THEN 'malformed'
            WHEN list_max([len(r) FOR r IN records]) > {len(CATALOGUE_COLUMNS)} THEN 'malformed'
            ELSE 'ok' END AS status
FROM metadata_files
"""

_TEXT_FIELDS = ", ".join(
    f"if(fields[{index}] IN {NULL_TOKENS}, NULL, fields[{index}]) AS {name}"
    for index, name in enumerate(CATALOGUE_COLUMNS, start=1)
)

METADATA_FILE_RECORDS = f"""
SELECT file_id, pos, {_TEXT_FIELDS}
FROM (SELECT file_id, generate_subscripts(records, 1) - 2 AS pos, unnest(records) AS fields
      FROM ({_METADATA_FILES}) WHERE status = 'ok')
WHERE pos >= 0
"""

_NUMERIC_FIELDS = {
    name: (f"fields[{index}]", "double" if name == "rating" else "bigint")
    for index, name in enumerate(RATING_COLUMNS, start=1)
}
_IS_VALID_ROW = " AND ".join(
    f"({expr} = '' OR {try_cast_sql(expr, dtype)} IS NOT NULL)"
    for expr, dtype in _NUMERIC_FIELDS.values()
)

_RATING_FILES = rf"""
SELECT *,
       [string_split(l, ',') FOR l IN regexp_split_to_array(body, '\r?\n') IF l <> ''] AS records,
       len(records) - 1 AS n,
       CASE WHEN body = '' THEN 'empty'
            WHEN records[1] IS DISTINCT FROM ['userId', 'movieId', 'rating', 'timestamp']
                THEN 'bad_header'
            WHEN n > len([1 FOR fields IN records IF len(fields) = 4 AND {_IS_VALID_ROW}])
                THEN 'malformed'
            ELSE 'ok' END AS status
FROM rating_files
"""

RATING_FILE_ROWS = f"""
SELECT file_id, {", ".join(f"{try_cast_sql(*field)} AS {name}" for name, field in _NUMERIC_FIELDS.items())}
FROM (SELECT file_id, unnest(records[2:]) AS fields FROM ({_RATING_FILES}) WHERE status = 'ok')
"""

# The validation report for every file, excluding the free-text error message.
FILE_STATUSES = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, file_id, file_name, status, if(status = 'ok', n, 0) AS n_records,
           strlen(body) AS n_bytes
    FROM ({files_sql})
    """
    for source, files_sql in (
        ("wiki", _WIKI_FILES),
        ("metadata", _METADATA_FILES),
        ("ratings", _RATING_FILES),
    )
)
