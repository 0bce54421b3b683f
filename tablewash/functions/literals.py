"""Parse Python list-of-dict literals, such as ``[{'id': 7, 'name': "Bo's, Ltd."}]``.

The syntax is JSON, except that strings may be single-quoted, ``\\'`` and ``\\xHH`` are valid
escapes, and ``None`` means null. The text is converted to JSON for Spark's built-in parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    forall,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from tablewash.functions import cells
from tablewash.functions.basics import evaluate_once

# Matches a single- or double-quoted string, or the text between strings.
_TOKEN_PATTERN = r"""(?s:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|[^"']++)"""

# Applied in order within a string. Escaped backslashes go first, so any that remain start an escape.
_ESCAPE_REPLACEMENTS = (
    ("\\\\", "\\u005c"),
    ("\\'", "'"),
    ('\\"', '"'),
    ('"', '\\"'),
    ("\\x", "\\u00"),
)


def parse_object_list(text: Column) -> Column:
    """Parse exactly one list of objects into a map of cells per object; otherwise return null."""

    def null_unless_all_objects(elements: Column) -> Column:
        return when(forall(elements, lambda element: element.isNotNull()), elements)

    return evaluate_once(
        evaluate_once(_literal_to_json(text), cells.parse_objects),
        null_unless_all_objects,
    )


def _literal_to_json(text: Column) -> Column:
    """Convert quotes, escapes and ``None`` to JSON syntax; return null for an unterminated string."""

    def convert_token(token: Column) -> Column:
        content = token.substr(lit(2), length(token) - 2)
        for old, new in _ESCAPE_REPLACEMENTS:
            content = replace(content, lit(old), lit(new))
        is_string = token.startswith("'") | token.startswith('"')
        non_string_token = replace(token, lit("None"), lit("null"))
        return when(is_string, concat(lit('"'), content, lit('"'))).otherwise(
            non_string_token
        )

    tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    return when(
        text.rlike(rf"\A{_TOKEN_PATTERN}*+\z"),
        array_join(transform(tokens, convert_token), ""),
    )
