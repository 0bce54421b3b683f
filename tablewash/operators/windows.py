"""Skew-tolerant window functions for groups of any size.

A plain window sends each group to a single task. These functions check group sizes first. If a
group is too large, the table is range-partitioned into slices and the window runs per slice. A
summary with one row per group and slice then propagates results across slice boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from tablewash.operators.joins import join_null_safe
from tablewash.workspace import materialize, materialize_and_release

GROUP_LIMIT_SETTING = "spark.tablewash.window.maxGroupRows"
DEFAULT_GROUP_LIMIT = 250_000


class _SlicedRows(NamedTuple):
    """Materialized rows with a ``_slice`` ID, which is always 0 when ``was_cut`` is false."""

    rows: DataFrame
    was_cut: bool


def group_limit(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows from one group that a task processes."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    out: str,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``out``, the cumulative sum of ``value`` within each group, including the current row.

    Each entry of ``totals`` adds a column with that expression's sum over the whole group.
    """
    totals = totals or {}
    rows, is_sliced = _slice(df, group_cols, order)
    keys = [*group_cols, "_slice"]
    slice_window = Window.partitionBy(*keys)
    cumsum = F.sum(value).over(
        slice_window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    )
    if not is_sliced:
        group_totals = {
            name: F.sum(expr).over(slice_window) for name, expr in totals.items()
        }
        return rows.withColumns({**group_totals, out: cumsum}).drop("_slice")

    group_window = Window.partitionBy(*group_cols)
    summary = rows.groupBy(*keys).agg(
        F.sum(value).alias("_carried"),
        *(F.sum(expr).alias(name) for name, expr in totals.items()),
    )
    offset = F.sum("_carried").over(group_window.orderBy("_slice")) - F.col("_carried")
    summary = summary.withColumns(
        {
            "_carried": offset,
            **{name: F.sum(name).over(group_window) for name in totals},
        }
    )
    joined = join_null_safe(rows, summary, keys)
    return joined.withColumn(out, F.col("_carried") + cumsum).drop("_slice", "_carried")


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], out: str
) -> DataFrame:
    """Add ``out``, the 1-based row number within each group."""
    return running_total(df, group_cols, order, lit(1), out)


def with_lag(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], col: str, out: str
) -> DataFrame:
    """Add ``out``, the value of ``col`` in the group's previous row (null for the first row)."""
    rows, is_sliced = _slice(df, group_cols, order)
    keys = [*group_cols, "_slice"]
    slice_window = Window.partitionBy(*keys).orderBy(*order)
    lag_value = lag(col).over(slice_window)
    if is_sliced:
        last_values = rows.groupBy(*keys).agg(
            max_by(col, struct(*order)).alias("_carried")
        )
        prev_slice_value = lag("_carried").over(
            Window.partitionBy(*group_cols).orderBy("_slice")
        )
        rows = join_null_safe(
            rows, last_values.withColumn("_carried", prev_slice_value), keys
        )
        is_first_in_slice = F.row_number().over(slice_window) == 1
        lag_value = when(is_first_in_slice, F.col("_carried")).otherwise(lag_value)
    return rows.withColumn(out, lag_value).drop("_slice", "_carried")


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    out: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``out``.

    No slicing is needed: Spark applies the limit in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(out, row_number).filter(F.col(out) <= n)


def _slice(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> _SlicedRows:
    rows = materialize(df.withColumn("_slice", lit(0)))
    limit = group_limit(df.sparkSession)
    sizes = rows.groupBy(*group_cols).agg(count("*").alias("_n"))
    max_group_size, n_rows = sizes.agg(F.max("_n"), F.sum("_n")).first()
    if (max_group_size or 0) <= limit:
        return _SlicedRows(rows, was_cut=False)
    # Range boundaries come from a sample, so materialize the slices before anything reads them.
    repartitioned = rows.repartitionByRange(
        math.ceil(n_rows / limit), *group_cols, *order
    )
    return _SlicedRows(
        materialize_and_release(
            rows, repartitioned.withColumn("_slice", spark_partition_id())
        ),
        True,
    )
