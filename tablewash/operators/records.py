"""Operators for semi-structured records stored in a ``map<string, variant>`` column.

Unlike column names, map keys are preserved exactly. This matters because scraped keys vary in
case, whitespace and punctuation, and follow no fixed schema.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    create_map,
    explode,
    expr,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    map_keys,
    size,
    to_variant_object,
    transform_values,
    when,
)

from tablewash.errors import TooManyColumnsError
from tablewash.functions import cells
from tablewash.functions.basics import all_true, any_true, column, quoted
from tablewash.operators.columns import with_pushdown_barrier

RECORD = "rec"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to keep the last value of a duplicate JSON key instead of failing.

    Spark only exposes this option as a session setting.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_records(df: DataFrame, col: str = RECORD) -> DataFrame:
    """Parse a JSON string column. Anything but a single JSON object becomes an empty record."""
    allow_duplicate_json_keys(df.sparkSession)
    empty_map = expr(f"CAST(map() AS {cells.RECORD_TYPE})")
    return with_pushdown_barrier(
        df, col, coalesce(cells.parse_object(column(col)), empty_map)
    )


def has_keys(
    record: Column,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> Column:
    """Check a record for the presence or absence of keys. A JSON null counts as present."""
    conditions = [any_true(record[key].isNotNull() for key in any_of)] if any_of else []
    conditions += [record[key].isNotNull() for key in all_of]
    conditions += [record[key].isNull() for key in none_of]
    return all_true(conditions)


def filter_by_keys(
    df: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
    col: str = RECORD,
) -> DataFrame:
    """Keep records with at least one of ``any_of``, all of ``all_of`` and none of ``none_of``."""
    return df.filter(has_keys(column(col), any_of, all_of, none_of))


def merge_synonym_keys(
    df: DataFrame, synonyms: Mapping[str, Sequence[str]], col: str = RECORD
) -> DataFrame:
    """Rename keys using ``synonyms``, a map of canonical names to aliases in priority order.

    If a record has several aliases, the first listed is used, even if its value is null. The
    canonical name itself has the lowest priority.
    """
    record = column(col)
    candidates = {target: [*aliases, target] for target, aliases in synonyms.items()}
    resolved = map_from_arrays(
        lit(list(candidates)),
        array(*(cells.first_present(record, keys) for keys in candidates.values())),
    )
    merged = map_filter(resolved, lambda _, cell: cell.isNotNull())
    other_entries = _without_keys(
        record, [key for keys in candidates.values() for key in keys]
    )
    return df.withColumn(col, map_concat(other_entries, merged))


def move_keys_to_map(
    df: DataFrame, keys: Sequence[str], into: str, col: str = RECORD
) -> DataFrame:
    """Move ``keys`` from each record to the map column ``into`` (null if none are present)."""
    record = column(col)
    extracted = map_filter(record, lambda key, _: key.isin(*keys))
    return df.withColumns(
        {into: when(size(extracted) > 0, extracted), col: _without_keys(record, keys)}
    )


def nest_column(df: DataFrame, name: str, col: str = RECORD) -> DataFrame:
    """Move a map column into the record as a nested object under ``name``, skipping null maps."""
    record, nested = column(col), column(name)
    entry = create_map(lit(name), to_variant_object(nested))
    extended = map_concat(_without_keys(record, [name]), entry)
    return df.withColumn(col, when(nested.isNull(), record).otherwise(extended)).drop(
        name
    )


def explode_records(df: DataFrame, col: str = RECORD) -> DataFrame:
    """Explode each record into one (``field``, ``cell``) row per key, keeping the other columns."""
    return df.select("*", explode(column(col)).alias("field", "cell")).drop(col)


def discover_keys(
    df: DataFrame, col: str = RECORD, max_keys: int | None = None
) -> list[str]:
    """Return the sorted distinct record keys, raising an error if ``max_keys`` is exceeded."""
    keys_df = df.select(explode(map_keys(column(col)))).distinct()
    key_rows = keys_df.collect() if max_keys is None else keys_df.take(max_keys + 1)
    if max_keys is not None and len(key_rows) > max_keys:
        raise TooManyColumnsError(
            f"the records have over {max_keys} keys; use record_cells"
        )
    return sorted(key for (key,) in key_rows)


def build_column_names(
    keys: Iterable[str], taken: Iterable[str] = ()
) -> dict[str, str]:
    """Map each key to a unique, sanitised lowercase column name that is not in ``taken``."""
    used_names = {name.lower() for name in taken}
    names = {}
    for key in keys:
        base_name = re.sub(r"[^a-z0-9]+", "_", key.lower()).strip("_") or "field"
        name, suffix = base_name, 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name)
        names[key] = name
    return names


def records_to_columns(
    df: DataFrame, names: Mapping[str, str] | None = None, col: str = RECORD
) -> DataFrame:
    """Flatten the record into one column per key; ``names`` maps keys to column names.

    Defaults to the union of all keys. Values are stored as JSON strings, which every target
    supports and which distinguish strings from lists. Missing keys and JSON nulls become null.
    """
    other_cols = [name for name in df.columns if name != col]
    if names is None:
        names = build_column_names(discover_keys(df, col), taken=other_cols)
    keys = lit(list(names)).cast("array<string>")
    json_values = transform_values(column(col), lambda _, cell: cells.json_text(cell))
    return df.withColumns({"_keys": keys, "_texts": json_values}).selectExpr(
        *map(quoted, other_cols),
        *(
            f"_texts[_keys[{index}]] AS {quoted(name)}"
            for index, name in enumerate(names.values())
        ),
    )


def _without_keys(record: Column, keys: Sequence[str]) -> Column:
    return map_filter(record, lambda key, _: ~key.isin(*keys))
