"""Parse schemaless JSON records and extract their values.

A cell is a variant value. It distinguishes a string from a list, and a JSON null (the key exists
with a null value) from SQL null (the key is missing). Numbers are exact up to 38 digits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    greatest,
    is_variant_null,
    left,
    length,
    lit,
    map_from_arrays,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    schema_of_variant,
    size,
    split,
    substr,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    when,
    xxhash64,
)

from tablewash.functions.basics import evaluate_once

RECORD_TYPE = "map<string,variant>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps the prefix of Spark's variant type name to the JSON type, for all types except numbers.
_JSON_TYPES_BY_PREFIX = {
    "STR": "string",
    "ARR": "list",
    "OBJ": "object",
    "BOO": "boolean",
    "VOI": "null",
}

# One token of Spark-serialised JSON: a string, a number, or the text between them.
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[-\d][-\d.E]*+|[^-"\d]++'

# Detects a number serialised as a double: it has an exponent or ends in ".0".
_DOUBLE_NOTATION_PATTERN = r"\dE|\.0(?!\d)"


def parse_object(text: Column) -> Column:
    """Parse exactly one JSON object into a map of cells; return null for any other input.

    For duplicate keys the last value is kept, provided the session allows duplicate keys.
    """

    def deduplicate_keys(record: Column) -> Column:
        has_unique_keys = size(array_distinct(map_keys(record))) == size(record)
        return when(has_unique_keys, record).otherwise(
            try_parse_json(text).try_cast(RECORD_TYPE)
        )

    return _parse_json_strict(text, RECORD_TYPE, ('{"0":', "}"), deduplicate_keys)


def parse_objects(text: Column) -> Column:
    """Parse exactly one JSON array into a map of cells per element; return null for other input.

    Elements that are not objects become null.
    """

    def cast_to_records(elements: Column) -> Column:
        return transform(elements, lambda element: element.try_cast(RECORD_TYPE))

    return _parse_json_strict(text, "array<variant>", ("[", "]"), cast_to_records)


def first_present(record: Column, keys: Sequence[str]) -> Column:
    """Return the cell for the first of ``keys`` present in the record, even if it is JSON null."""
    candidates = [record[key] for key in keys]
    return coalesce(*candidates) if len(candidates) > 1 else candidates[0]


def kind(cell: Column) -> Column:
    """Return the type: 'string', 'list', 'number', 'boolean', 'object' or 'null' (also if missing)."""
    type_map = map_from_arrays(
        lit(list(_JSON_TYPES_BY_PREFIX)), lit(list(_JSON_TYPES_BY_PREFIX.values()))
    )
    json_type = try_element_at(type_map, substring(schema_of_variant(cell), 1, 3))
    return when(cell.isNull(), "null").otherwise(coalesce(json_type, lit("number")))


def is_non_null(cell: Column) -> Column:
    """Return true unless the cell is missing or JSON null. Empty strings and lists are non-null."""
    return cell.isNotNull() & ~is_variant_null(cell)


def string(cell: Column) -> Column:
    """Return the cell's value if it is a string, otherwise null."""
    # Any JSON value can be cast to string, but only a JSON string can be cast to binary.
    return cell.try_cast("binary").cast("string")


def as_integer(cell: Column) -> Column:
    """Return the cell's value if it is an integer literal that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(cell) == "BIGINT", cell.try_cast("bigint"))


def number(cell: Column) -> Column:
    """Return the cell's value as a double if it is numeric, otherwise null."""
    return when(kind(cell) == "number", cell.try_cast("double"))


def texts(cell: Column) -> Column:
    """Return a string as a one-element array, or a list's strings in order; otherwise null."""
    singleton_array = split(string(cell), " ", limit=1)
    string_elements = array_compact(cell.try_cast("array<binary>")).cast(
        "array<string>"
    )
    return coalesce(singleton_array, string_elements)


def text(cell: Column) -> Column:
    """Return a string as is, or a list's strings joined by single spaces; otherwise null."""
    return array_join(texts(cell), " ")


def json_text(cell: Column) -> Column:
    """Serialise a cell to compact JSON with sorted keys; return null if missing or JSON null."""
    return when(~is_variant_null(cell), to_json(cell))


def canonical_json(cell: Column) -> Column:
    """Serialise a non-null cell to canonical JSON for grouping, since variants cannot be grouped.

    Escapes, whitespace and key order are normalised. So is number notation, at any nesting
    depth: 1000, 1000.0 and 1e3 produce the same output.
    """

    def normalise_token(token: Column) -> Column:
        is_double = ~token.startswith('"') & token.rlike(_DOUBLE_NOTATION_PATTERN)
        return when(is_double, _to_plain_notation(token)).otherwise(token)

    def normalise_numbers(json: Column) -> Column:
        tokens = transform(
            regexp_extract_all(json, lit(_JSON_TOKEN_PATTERN), 0), normalise_token
        )
        return when(
            json.rlike(_DOUBLE_NOTATION_PATTERN), array_join(tokens, "")
        ).otherwise(json)

    return evaluate_once(json_text(cell), normalise_numbers)


def _to_plain_notation(double_text: Column) -> Column:
    """Reformat a double without an exponent or trailing zeros, as Spark serialises decimals."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(double_text, r"(-?)(\d+)\.(\d+)E?(-?\d*)", group)
        for group in range(1, 5)
    )
    shift = coalesce(exponent.try_cast("int"), lit(0))
    digits = concat(
        repeat(lit("0"), -shift), integer_part, fraction, repeat(lit("0"), shift)
    )
    point_pos = length(integer_part) + greatest(shift, lit(0))
    decimal_text = concat(
        sign, left(digits, point_pos), lit("."), substr(digits, point_pos + 1)
    )
    return regexp_replace(decimal_text, r"\A-(?=[0.]*+\z)|\.0*+\z|0++\z", "")


def _parse_json_strict(
    text: Column,
    data_type: str,
    brackets: tuple[str, str],
    func: Callable[[Column], Column],
) -> Column:
    """Parse the text as ``data_type`` and apply ``func``; return null if there is trailing content.

    Spark's parser ignores anything after the first value. To detect this, the text is wrapped in an
    array with its checksum as a sentinel element, which is read only if nothing follows the value.
    """
    checksum = xxhash64(text)
    opening, closing = brackets
    wrapped = concat(lit("["), text, lit(f",{opening}"), checksum, lit(f"{closing}]"))

    def validate_and_apply(pair: Column) -> Column:
        sentinel = get(pair, 1)
        sentinel = get(sentinel, 0) if opening == "[" else sentinel["0"]
        return when(sentinel.try_cast("bigint") == checksum, func(pair[0]))

    return evaluate_once(
        from_json(wrapped, f"array<{data_type}>", _STRICT_JSON_OPTIONS),
        validate_and_apply,
    )
