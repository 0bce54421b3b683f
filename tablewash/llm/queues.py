"""Seeded ordering and skew-resistant running totals, using only DataFrame operations."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tablewash.operators.joins import join_null_safe

_ROWS_PER_SLICE = 250_000
_MIN_SLICES = 1024


def hash_to_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / 2.0**53


def with_preceding_weight(
    df: DataFrame,
    row_count: int,
    group_cols: Sequence[str],
    order_col: str,
    tiebreakers: Sequence[Column | str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``weight`` within each group.

    Rows are ordered by ``order_col``, then ``tiebreakers``. ``order_col`` must be uniformly
    distributed over [0, 1), so that equal-width ranges split even very large groups into small
    slices. Each slice is summed independently, then offset by the totals of the preceding slices.
    ``df`` is read twice.
    """
    n_slices = max(_MIN_SLICES, math.ceil(row_count / _ROWS_PER_SLICE))
    df = df.withColumn("slice", floor(col(order_col) * n_slices))
    keys = [*group_cols, "slice"]

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(preceding_rows), lit(0))

    slice_totals = df.groupBy(*keys).agg(F.sum(weight).alias("carried"))
    slice_offset = sum_preceding(
        col("carried"), Window.partitionBy(*group_cols).orderBy("slice")
    )
    local_sum = sum_preceding(
        weight, Window.partitionBy(*keys).orderBy(order_col, *tiebreakers)
    )
    joined = join_null_safe(df, slice_totals.withColumn("carried", slice_offset), keys)
    return joined.withColumn(output_col, col("carried") + local_sum).drop(
        "slice", "carried"
    )
