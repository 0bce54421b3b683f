"""Give text columns their types, and account for the cells that have none.

``types`` maps column names to 'bigint', 'double' or 'date'. A null converts to null, except in a
``required`` column, where it is a failure.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    count_if,
    greatest,
    inline,
    lit,
    size,
    struct,
    when,
)

from tablewash.errors import ConversionError
from tablewash.functions.basics import all_true, column
from tablewash.functions.casts import TYPE_PATTERNS, cast_or_null, is_castable

_CAST_ERROR_CODES = {
    "bigint": "not_integer",
    "double": "not_number",
    "date": "not_date",
}


def cast_lenient(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert columns; a cell that does not convert becomes null."""
    return df.withColumns(
        {name: cast_or_null(column(name), to) for name, to in types.items()}
    )


def cast_convertible(
    df: DataFrame, types: Mapping[str, str], required: Collection[str] = ()
) -> DataFrame:
    """Convert columns; a row with a failing cell is left out. See ``rows_inconvertible``."""
    sound = df.filter(
        all_true(_is_valid_cell(name, to, required) for name, to in types.items())
    )
    return sound.withColumns(
        {name: column(name).try_cast(to) for name, to in types.items()}
    )


def cast_strict(
    df: DataFrame, types: Mapping[str, str], required: Collection[str] = ()
) -> DataFrame:
    """Convert columns; a failing cell raises ``ConversionError``.

    The check runs at once, so that it neither comes after a write nor is optimised away.
    """
    failure = cast_failures(df, types, required).first()
    if failure:
        raise ConversionError(
            f"column {failure.field}: {failure.value!r} ({failure.problem})"
        )
    return cast_lenient(df, types)


def cast_dates(df: DataFrame, col: str) -> DataFrame:
    """Convert ``yyyy-MM-dd`` text to dates; null stays null and other text is an error."""
    return cast_strict(df, {col: "date"})


def cast_failures(
    df: DataFrame,
    types: Mapping[str, str],
    required: Collection[str] = (),
    keys: Sequence[str] = (),
) -> DataFrame:
    """One row per failing cell: ``keys``, ``field``, its ``value`` and the ``problem``."""
    return df.select(*keys, inline(_build_failure_array(types, required)))


def find_uncastable_rows(
    df: DataFrame, types: Mapping[str, str], required: Collection[str] = ()
) -> DataFrame:
    """The rows that ``cast_convertible`` leaves out, unchanged, with their ``failed_columns``."""
    named = df.withColumn(
        "failed_columns", _build_failure_array(types, required)["field"]
    )
    return named.filter(size("failed_columns") > 0)


def infer_types(df: DataFrame, min_share: float = 0.95) -> DataFrame:
    """Per text column (``field``): how many filled cells convert to each type, and the likely one.

    That is the narrowest type to which ``min_share`` of them convert, or else 'string'. A few
    corrupt rows therefore do not make a numeric column text, as they do in schema inference.
    """
    texts = df.unpivot([], None, "field", "text")
    counts = texts.groupBy("field").agg(
        count("text").alias("n_filled"),
        *(
            count_if(is_castable(F.col("text"), to)).alias(f"n_{to}")
            for to in TYPE_PATTERNS
        ),
    )
    enough = greatest(F.col("n_filled") * min_share, lit(1))
    fitting = (when(F.col(f"n_{to}") >= enough, to) for to in TYPE_PATTERNS)
    return counts.withColumn("likely_type", coalesce(*fitting, lit("string")))


def _is_valid_cell(name: str, data_type: str, required: Collection[str]) -> Column:
    text = column(name)
    return when(text.isNull(), name not in required).otherwise(
        is_castable(text, data_type)
    )


def _build_failure_array(types: Mapping[str, str], required: Collection[str]) -> Column:
    def failure(name: str, data_type: str) -> Column:
        text = column(name)
        problem = when(text.isNull(), "missing").otherwise(_CAST_ERROR_CODES[data_type])
        entry = struct(
            lit(name).alias("field"), text.alias("value"), problem.alias("problem")
        )
        return when(~_is_valid_cell(name, data_type, required), entry)

    return array_compact(array(*(failure(name, to) for name, to in types.items())))
