"""Select, rename and fill columns.

Column names are matched exactly. Spark's ``drop`` and ``select`` are case-insensitive and treat a
dot as nested field access, which loses data when a table has both ``Budget`` and ``budget``, or a
column such as ``rating_0.5``.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, to_json, when
from pyspark.sql.types import ArrayType, MapType, NumericType, StructType, VariantType

from tablewash.functions.basics import column, quoted


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select columns by exact name, in the given order."""
    _require_columns(df, cols)
    positions = {name: index for index, name in enumerate(df.columns)}
    positional_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    return positional_df.selectExpr(
        *(f"c{positions[name]} AS {quoted(name)}" for name in cols)
    )


def drop_columns(df: DataFrame, cols: Collection[str]) -> DataFrame:
    """Drop columns by exact name."""
    _require_columns(df, cols)
    return select_columns(df, [name for name in df.columns if name not in cols])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in a single step, so that two names can be swapped."""
    _require_columns(df, mapping)
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column and block predicate pushdown so downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the expression once per reference.
    It does not push one below a generator, so the value goes through a single-element ``explode``.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(column(name))))


def fill_nulls(
    df: DataFrame, cols: Sequence[str] | None = None, value: float = 0
) -> DataFrame:
    """Replace nulls with ``value`` in ``cols``, which defaults to all numeric columns."""
    if cols is None:
        cols = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    return df.fillna(value, [quoted(name) for name in cols])


def fill_zero_from(df: DataFrame, fallbacks: Mapping[str, str]) -> DataFrame:
    """Replace placeholder zeros with values from fallback columns, then drop the fallbacks.

    Unlike ``coalesce``, a null stays null, and a 0 whose fallback is null becomes null.
    """
    fill_exprs = {
        name: when(column(name) == 0, column(fallback)).otherwise(column(name))
        for name, fallback in fallbacks.items()
    }
    return drop_columns(df.withColumns(fill_exprs), list(fallbacks.values()))


def nested_to_json(df: DataFrame) -> DataFrame:
    """Serialize array, map, struct and variant columns to compact JSON, preserving nulls."""
    nested_types = (ArrayType, MapType, StructType, VariantType)
    nested_cols = [
        field.name for field in df.schema if isinstance(field.dataType, nested_types)
    ]
    return df.withColumns({name: to_json(column(name)) for name in nested_cols})


def _require_columns(df: DataFrame, cols: Iterable[str]) -> None:
    missing_cols = sorted(set(cols) - set(df.columns))
    if missing_cols:
        raise KeyError(f"no such columns: {missing_cols}")
