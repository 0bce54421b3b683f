"""Exact statistics and histograms of numeric columns. Nulls, NaNs and infinities are excluded."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    count,
    expr,
    floor,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tablewash.functions.basics import column, is_finite
from tablewash.operators.windows import running_total
from tablewash.workspace import materialize, create_small_dataframe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def describe_numeric(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, ``min``, quartiles and ``max`` per group.

    Values are pre-aggregated into counts before the shuffle, and quartiles are interpolated using
    the cumulative counts, so no task has to hold all of a group's values.
    """
    value = F.col("_value")
    frequency = F.col("_rows")
    n = F.col("_n")
    counts = (
        _select_finite_values(df, col, by)
        .groupBy(*by, "_value")
        .agg(count("*").alias("_rows"))
    )
    totals = {"_n": frequency, "_sum": frequency * value}
    cumulative = running_total(counts, by, ["_value"], frequency, "_through", totals)

    def value_at(position: Column) -> Column:
        return F.min(when(F.col("_through") > position, value))

    def quantile(probability: float) -> Column:
        position = (n - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    mean = F.col("_sum") / n
    sum_of_squares = F.sum(frequency * (value - mean) * (value - mean))
    return cumulative.groupBy(*by).agg(
        coalesce(F.sum(frequency), lit(0)).alias("n"),
        F.max(mean).alias("mean"),
        sqrt(try_divide(sum_of_squares, F.sum(frequency) - 1)).alias("std"),
        F.min(value).alias("min"),
        *(quantile(probability).alias(name) for name, probability in QUARTILES.items()),
        F.max(value).alias("max"),
    )


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram: ``bin``, ``lower_edge``, ``upper_edge``, ``n_rows``.

    Bins include their lower edge, and the last bin also includes the maximum. If all values are
    equal, the range is widened by 0.5 on each side. The result is empty if there are no values.
    """
    values = _select_finite_values(df, col)
    low, high = values.agg(F.min("_value"), F.max("_value")).first()
    if low is None:
        edges = []
    else:
        margin = Fraction(1, 2) if low == high else 0
        edges = _bin_edges(Fraction(low) - margin, Fraction(high) + margin, bins)

    bins_df = create_small_dataframe(
        df.sparkSession,
        [
            (bin_index, float(edges[bin_index]), float(edge))
            for bin_index, edge in enumerate(edges[1:])
        ],
        "bin int, lower_edge double, upper_edge double",
    )
    bin_index = _assign_bin(
        F.col("_value"), [lit(threshold) for threshold in _bin_thresholds(edges)]
    )
    counts = values.groupBy(bin_index.alias("bin")).agg(count("*").alias("n_rows"))
    return bins_df.join(counts, "bin", "left").fillna(0, ["n_rows"])


def compare_sources(
    df: DataFrame, comparisons: Mapping[str, tuple[Column, Column]], bins: int = 10
) -> DataFrame:
    """Compute a ``bins`` by ``bins`` 2D histogram for each named (x, y) pair.

    Each axis spans its own minimum and maximum, which are returned with every non-empty cell.
    On a constant axis all values fall in bin 0. Sources that agree fall on the diagonal.
    """
    point_type = "struct<comparison: string, x: double, y: double>"
    pairs = [
        struct(lit(name), x, y).cast(point_type) for name, (x, y) in comparisons.items()
    ]
    points = df.select(inline(array(*pairs)))
    points = materialize(points.filter(is_finite(F.col("x")) & is_finite(F.col("y"))))
    ranges = points.groupBy("comparison").agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    )

    def get_thresholds(low: float, high: float) -> list[float]:
        if low == high:
            return [math.inf] * (bins - 1)
        return _bin_thresholds(_bin_edges(Fraction(low), Fraction(high), bins))

    # Safe to collect: there is only one row per comparison.
    grids = create_small_dataframe(
        df.sparkSession,
        [
            (*row, get_thresholds(*row[1:3]), get_thresholds(*row[3:5]))
            for row in ranges.collect()
        ],
        "comparison string, x_min double, x_max double, y_min double, y_max double, "
        "x_thresholds array<double>, y_thresholds array<double>",
    )
    x_bin, y_bin = (
        _assign_bin(
            F.col(axis),
            [expr(f"{axis}_thresholds[{index}]") for index in range(bins - 1)],
        )
        for axis in "xy"
    )
    return (
        points.join(broadcast(grids), "comparison")
        .groupBy("comparison", x_bin.alias("x_bin"), y_bin.alias("y_bin"))
        .agg(
            count("*").alias("n_pairs"),
            *(
                F.max(bound).alias(bound)
                for bound in ("x_min", "x_max", "y_min", "y_max")
            ),
        )
    )


def _select_finite_values(
    df: DataFrame, col: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    value = column(col).cast("double")
    return df.filter(is_finite(value)).select(*extra_cols, value.alias("_value"))


def _bin_edges(low: Fraction, high: Fraction, bins: int) -> list[Fraction]:
    return [low + (high - low) * step / bins for step in range(bins + 1)]


def _bin_thresholds(edges: Sequence[Fraction]) -> list[float]:
    """Return the smallest double greater than or equal to each inner edge.

    Comparing with these is exact, whereas dividing by the bin width misplaces values on an edge.
    """
    rounded_edges = [(float(edge), edge) for edge in edges[1:-1]]
    return [
        approx if approx >= edge else math.nextafter(approx, math.inf)
        for approx, edge in rounded_edges
    ]


def _assign_bin(value: Column, thresholds: Sequence[Column]) -> Column:
    return sum(((value >= threshold).cast("int") for threshold in thresholds), lit(0))
