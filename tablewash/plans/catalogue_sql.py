"""DuckDB SQL reference implementations of the ``catalogue`` jobs."""

from tablewash.plans.fields import CATALOGUE_COLUMNS, CATALOGUE_TYPES

_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+[.]?\d*|[.]\d+)([eE][+-]?\d+)?",
    "date": r"\d{4}-\d\d-\d\d",
}
_CAST_ERROR_CODES = {
    "bigint": "not_integer",
    "double": "not_number",
    "date": "not_date",
}


def try_cast_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts a string expression to ``data_type``, returning null on failure."""
    value = f"try_cast(trim({expr}) AS {data_type})"
    in_range = {
        "bigint": "true",
        "double": f"isfinite({value})",
        "date": f"year({value}) >= 1",
    }
    well_formed = f"regexp_full_match({expr}, ' *{_TYPE_PATTERNS[data_type]} *')"
    return f"if({well_formed} AND {in_range[data_type]}, {value}, NULL)"


def _cast_fails_sql(name: str) -> str:
    cast_is_null = f"{try_cast_sql(name, CATALOGUE_TYPES[name])} IS NULL"
    return (
        cast_is_null if name == "budget" else f"({name} IS NOT NULL AND {cast_is_null})"
    )


_ANY_CAST_FAILS = " OR ".join(map(_cast_fails_sql, CATALOGUE_TYPES))
_CASTS = ", ".join(
    f"{try_cast_sql(name, dtype)} AS {name}" for name, dtype in CATALOGUE_TYPES.items()
)
_TYPED_COLUMNS = (
    f"* EXCLUDE (adult) REPLACE ({_CASTS}, video IS NOT DISTINCT FROM 'True' AS video)"
)


def typed_rows_sql(source: str) -> str:
    """Build a query for the typed, non-adult rows of a relation with the catalogue schema."""
    return f"SELECT {_TYPED_COLUMNS} FROM (FROM {source} WHERE adult = 'False' AND NOT ({_ANY_CAST_FAILS}))"


CLEAN_METADATA = typed_rows_sql("movie_metadata")

FIRST_PER_ID = f"""
FROM ({CLEAN_METADATA}) WHERE id IS NOT NULL QUALIFY src_pos = min(src_pos) OVER (PARTITION BY id)
"""

CATALOGUE_CAST_FAILURES = " UNION ALL ".join(f"""
    SELECT src_pos, '{name}' AS field, {name} AS value,
           if({name} IS NULL, 'missing', '{_CAST_ERROR_CODES[data_type]}') AS problem
    FROM movie_metadata WHERE adult = 'False' AND {_cast_fails_sql(name)}
    """ for name, data_type in CATALOGUE_TYPES.items())

CORRUPT_CATALOGUE_ROWS = """
SELECT * FROM movie_metadata WHERE adult IS NULL OR adult NOT IN ('True', 'False')
"""

_SPLIT_COLUMN_INDEX = CATALOGUE_COLUMNS.index("overview")
_BEFORE = CATALOGUE_COLUMNS[:_SPLIT_COLUMN_INDEX]
_AFTER = CATALOGUE_COLUMNS[_SPLIT_COLUMN_INDEX + 1 :]

REPAIR_SPLIT_RECORDS = f"""
SELECT a.src_pos, b.src_pos AS second_pos, {", ".join(f"a.{name}" for name in _BEFORE)},
       concat_ws(chr(10), a.overview, b.adult) AS overview,
       {", ".join(f"b.{src_col} AS {name}" for src_col, name in zip(CATALOGUE_COLUMNS[1:], _AFTER))}
FROM movie_metadata b ASOF JOIN movie_metadata a ON b.src_pos > a.src_pos
WHERE a.adult IN ('True', 'False') AND coalesce(b.adult, '') NOT IN ('True', 'False')
  AND coalesce({", ".join(f"a.{name}" for name in _AFTER)}) IS NULL
  AND coalesce({", ".join(f"b.{name}" for name in CATALOGUE_COLUMNS[-_SPLIT_COLUMN_INDEX:])}) IS NULL
"""

_FAILED_FIELD_EXPRS = ", ".join(
    f"if({_cast_fails_sql(name)}, '{name}', NULL)" for name in CATALOGUE_TYPES
)

SALVAGE_CATALOGUE_ROWS = f"""
SELECT {_TYPED_COLUMNS}
FROM (SELECT *, [name FOR name IN [{_FAILED_FIELD_EXPRS}] IF name IS NOT NULL] AS failed_columns
      FROM movie_metadata WHERE adult = 'False' AND ({_ANY_CAST_FAILS}))
"""

INFER_CATALOGUE_TYPES = f"""
SELECT field, count(text) AS n_filled,
       {", ".join(f"count({try_cast_sql('text', dtype)}) AS n_{dtype}" for dtype in _TYPE_PATTERNS)},
       CASE {" ".join(f"WHEN n_{dtype} >= greatest(0.95 * n_filled, 1) THEN '{dtype}'" for dtype in _TYPE_PATTERNS)}
            ELSE 'string' END AS likely_type
FROM movie_metadata UNPIVOT INCLUDE NULLS (text FOR field IN ({", ".join(CATALOGUE_COLUMNS)}))
GROUP BY field
"""

CATALOGUE_VALUE_COUNTS = """
SELECT field,
       row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value NULLS LAST) AS place,
       value, count(*) AS n_rows
FROM movie_metadata UNPIVOT INCLUDE NULLS (value FOR field IN (adult, video, original_language))
GROUP BY field, value
"""

CATALOGUE_HEAD_TAIL = """
SELECT side, row_number() OVER (PARTITION BY side ORDER BY src_pos)::INT AS place, * EXCLUDE (side)
FROM ((SELECT 'head' AS side, * FROM movie_metadata ORDER BY src_pos LIMIT 5)
      UNION ALL
      (SELECT 'tail', * FROM movie_metadata ORDER BY src_pos DESC LIMIT 5))
"""
