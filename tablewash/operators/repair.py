"""Repair CSV records split across two rows by an unquoted line break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, when

from tablewash.functions.basics import all_true, column, holds
from tablewash.operators.windows import with_lag


def rejoin_split_rows(
    df: DataFrame,
    cols: Sequence[str],
    split_col: str,
    order: str,
    is_record_start: Column,
) -> DataFrame:
    """Return repaired records: the first half's ``order``, ``second_pos`` and the string ``cols``.

    A first half satisfies ``is_record_start`` and has only nulls after ``split_col``. Its second
    half is the next row, which does not start a record and has the remaining fields shifted left.
    The line break is restored between the two parts of ``split_col``.
    """
    split_idx = cols.index(split_col)
    shifted_cols = cols[: len(cols) - split_idx]
    is_start = holds(is_record_start)
    is_first = is_start & all_true(
        column(name).isNull() for name in cols[split_idx + 1 :]
    )
    is_second = ~is_start & all_true(
        column(name).isNull() for name in cols[len(shifted_cols) :]
    )

    # Sort only the row positions, then join back to fetch the few split rows.
    position = column(order)
    markers = df.select(
        position.alias("second_pos"), when(is_first, position).alias("_at")
    )
    adjacent_positions = with_lag(markers, [], ["second_pos"], "_at", out=order)
    second_halves = df.filter(is_second).select(
        position.alias("second_pos"), array(*map(column, shifted_cols)).alias("_rest")
    )
    remaining = col("_rest")
    return (
        adjacent_positions.join(df.filter(is_first), order)
        .join(second_halves, "second_pos")
        .select(
            order,
            "second_pos",
            *map(column, cols[:split_idx]),
            concat_ws("\n", column(split_col), remaining[0]).alias(split_col),
            *(
                remaining[i].alias(name)
                for i, name in enumerate(cols[split_idx + 1 :], start=1)
            ),
        )
    )
