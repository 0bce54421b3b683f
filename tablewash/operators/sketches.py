"""Approximate profiling with fixed-size sketches, in one scan and without shuffling raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from tablewash.functions import cells
from tablewash.functions.basics import column, is_finite, quoted
from tablewash.operators.distributions import QUARTILES
from tablewash.operators.profiling import nan_to_null_exprs
from tablewash.operators.records import RECORD, explode_records

# 2^14 HyperLogLog registers give a 0.8% standard error, and near-exact counts at low cardinality.
_REGISTER_BITS = 14


def distinct_sketch(col: Column) -> Column:
    """Aggregate a column of integers or hashes into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(col, _REGISTER_BITS)


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Compute the exact ``n_filled`` and estimated ``approx_distinct`` per column (``field``)."""
    hashes = df.selectExpr(*map(_hash_expr, nan_to_null_exprs(df))).toDF(*df.columns)
    aggs = [
        struct(lit(name).alias("field"), *_cardinality_aggs(name))
        for name in df.columns
    ]
    return _aggregate_to_rows(hashes, aggs)


def approx_record_cardinality(df: DataFrame, col: str = RECORD) -> DataFrame:
    """Compute ``approx_cardinality`` for each key of semi-structured records."""
    values = explode_records(df.select(col), col).withColumn(
        "cell", cells.canonical_json(F.col("cell"))
    )
    hashes = values.withColumn("cell", expr(_hash_expr("cell")))
    return hashes.groupBy("field").agg(*_cardinality_aggs("cell"))


def approx_quartiles(
    df: DataFrame, cols: Sequence[str], rank_error: float = 0.0002
) -> DataFrame:
    """Estimate quartiles of each column's finite values, with exact ``n``, ``min`` and ``max``.

    A quartile's rank is off by at most ``rank_error`` times ``n``.
    """

    def finite_or_null(name: str) -> Column:
        value = column(name).cast("double")
        return when(is_finite(value), value).alias(name)

    def build_stats(name: str) -> Column:
        value = column(name)
        estimates = percentile_approx(
            value, list(QUARTILES.values()), math.ceil(1 / rank_error)
        )
        return struct(
            lit(name).alias("field"),
            count(value).alias("n"),
            F.min(value).alias("min"),
            *(
                estimates[index].alias(quartile)
                for index, quartile in enumerate(QUARTILES)
            ),
            F.max(value).alias("max"),
        )

    return _aggregate_to_rows(
        df.select(*map(finite_or_null, cols)), [build_stats(c) for c in cols]
    )


def find_heavy_hitters(df: DataFrame, cols: Sequence[str], share: float) -> DataFrame:
    """Find the frequent values in each column. All columns must have the same type.

    Returns every value that makes up at least ``share`` of the non-null rows, and none below half
    that threshold. The error in ``approx_count`` is less than ``0.1 * share * n_total``.
    """
    threshold = 0.75 * share
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(30 / share)
    aggs = [
        struct(
            lit(name).alias("field"),
            count(column(name)).alias("n_total"),
            expr(
                f"approx_top_k({quoted(name)}, {top_k}, {max_items_tracked}) "
                f"FILTER (WHERE {quoted(name)} IS NOT NULL) AS top"
            ),
        )
        for name in cols
    ]
    return (
        _aggregate_to_rows(df, aggs)
        .select("field", inline("top").alias("key_value", "approx_count"), "n_total")
        .filter(F.col("approx_count") >= threshold * F.col("n_total"))
    )


def _hash_expr(value: str) -> str:
    # Hash in a projection to benefit from codegen; sketch arguments are only interpreted.
    return f"if({value} IS NULL, NULL, xxhash64({value}))"


def _cardinality_aggs(name: str) -> list[Column]:
    value = column(name)
    estimate = hll_sketch_estimate(distinct_sketch(value))
    return [count(value).alias("n_filled"), estimate.alias("approx_distinct")]


def _aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    return df.agg(array(*agg_structs).alias("lines")).select(inline("lines"))
