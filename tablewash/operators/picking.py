"""Preview, slice and sample large tables. Results do not depend on physical data layout."""

from __future__ import annotations

import random
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    lit,
    percentile_approx,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tablewash.functions.basics import column
from tablewash.operators.unions import labelled_union
from tablewash.operators.windows import number_rows, running_total
from tablewash.workspace import create_small_dataframe

# Each pass reduces the candidate rows by about 1000x, until few enough remain to sort.
_FEW_ROWS = 10_000
_BITS_PER_PASS = 10
_HASH_BITS = 60
_QUANTILE_ERROR = 1e-4


def head_tail(df: DataFrame, n: int, order: str) -> DataFrame:
    """Return the first and last ``n`` rows by a unique column, with ``side`` and ``place``."""
    key = column(order)
    subsets = {
        side: _fetch_rows_by_keys(
            df, df.select(key).orderBy(sort_order).limit(n), order, n, "place"
        )
        for side, sort_order in (("head", key.asc()), ("tail", key.desc()))
    }
    return labelled_union(subsets, "side")


def preview(df: DataFrame, order: Sequence[str], n: int, seed: int) -> DataFrame:
    """Return up to ``n`` rows for each ``side``: 'head', 'tail' and a uniform 'sample'.

    The ``order`` columns must form a unique key. ``place`` is the 1-based position within a side
    in that order, ``row_index`` is the 0-based table position of head and tail rows, and
    ``n_records`` is the total row count. Each task emits only its top ``n`` candidates per side.
    """
    keys = [column(name) for name in order]
    row_count = df.count()
    subset_specs = {
        "head": (keys, 0),
        "tail": ([key.desc() for key in keys], max(row_count - n, 0)),
        "sample": ([xxhash64(lit(seed), *keys), *keys], None),
    }
    # An unpartitioned window is safe here because it receives at most n rows.
    row_number = F.row_number().over(Window.orderBy(*keys))
    subsets = {
        side: df.orderBy(*sort_order)
        .limit(n)
        .select(
            row_number.alias("place"),
            (lit(first_index).cast("bigint") + row_number - 1).alias("row_index"),
            lit(row_count).cast("bigint").alias("n_records"),
            "*",
        )
        for side, (sort_order, first_index) in subset_specs.items()
    }
    return labelled_union(subsets, "side")


def slice_rows(df: DataFrame, start: int, stop: int, order: str) -> DataFrame:
    """Return rows ``start`` to ``stop - 1``, ordered by a unique column, with ``row_index``."""
    keys, offset = _find_rank_bounds(df.select(column(order)), start, stop)
    numbered = number_rows(keys, [], [column(order)], "_place")
    slice_keys = numbered.filter((F.col("_place") + offset).between(start + 1, stop))
    rows = _fetch_rows_by_keys(df, slice_keys, order, max(stop - start, 0), "row_index")
    return rows.withColumn("row_index", F.col("row_index").cast("bigint") + (start - 1))


def first_match(df: DataFrame, col: str, text: str, order: str) -> DataFrame:
    """Return the first row by ``order`` where ``col`` contains ``text``, or an empty DataFrame."""
    return df.filter(column(col).contains(text)).orderBy(column(order)).limit(1)


def sample_n(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or all rows if there are fewer.

    Rows are ordered by a content hash, so the same seed gives the same sample regardless of
    partitioning. Each pass counts the rows per bucket of a longer hash prefix and keeps only the
    buckets that contain a sampled position, until those are small enough to sort.
    """
    cols = [column(name) for name in df.columns]
    candidates = df.withColumn(
        "_hash", shiftrightunsigned(xxhash64(*cols), 64 - _HASH_BITS)
    )
    positions = None
    for shift_bits in range(_HASH_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        candidates = candidates.withColumn("_bucket", shiftright("_hash", shift_bits))
        is_splittable = (F.min("_hash") < F.max("_hash")).alias("is_mixed")
        buckets = sorted(
            candidates.groupBy("_bucket")
            .agg(F.count("*").alias("n"), is_splittable)
            .collect()
        )
        starts = [0, *accumulate(bucket.n for bucket in buckets)]
        if positions is None:
            positions = random.Random(seed).sample(
                range(starts[-1]), min(n, starts[-1])
            )

        bucket_idx = [bisect_right(starts, position) - 1 for position in positions]
        samples = [
            (buckets[i]["_bucket"], pos - starts[i] + 1)
            for i, pos in zip(bucket_idx, positions)
        ]
        selected = [buckets[index] for index in sorted(set(bucket_idx))]
        offsets = dict(
            zip(
                (row["_bucket"] for row in selected),
                accumulate([0, *(b.n for b in selected)]),
            )
        )
        candidates = candidates.filter(F.col("_bucket").isin(list(offsets)))
        if not any(bucket.is_mixed and bucket.n > _FEW_ROWS for bucket in selected):
            break
        positions = [offsets[bucket] + rank - 1 for bucket, rank in samples]

    row_counts = candidates.groupBy("_bucket", *cols).agg(F.count("*").alias("_copies"))
    cumulative = running_total(
        row_counts, ["_bucket"], cols, F.col("_copies"), "_through"
    )
    samples_df = create_small_dataframe(
        df.sparkSession, samples, "_bucket bigint, _place bigint"
    )
    is_sampled = F.col("_place").between(
        F.col("_through") - F.col("_copies") + 1, F.col("_through")
    )
    return cumulative.join(samples_df, "_bucket").filter(is_sampled).select(*cols)


def _find_rank_bounds(keys: DataFrame, start: int, stop: int) -> tuple[DataFrame, int]:
    """Return a narrow range of keys covering the requested ranks, and the row count below it.

    The range is estimated with approximate quantiles and verified with exact counts. Quantiles
    require a numeric column, so other key types are returned unfiltered.
    """
    key, offset, count = column(keys.columns[0]), 0, keys.count()
    start, stop = min(start, count), min(max(start, stop), count)
    while count > _FEW_ROWS + stop - start and isinstance(
        keys.schema[0].dataType, NumericType
    ):
        quantiles = [
            min(1.0, max(0.0, (rank - offset) / count + margin))
            for rank, margin in (
                (start, -2 * _QUANTILE_ERROR),
                (stop + 1, 2 * _QUANTILE_ERROR),
            )
        ]
        low, high = keys.agg(
            percentile_approx(key, quantiles, round(1 / _QUANTILE_ERROR))
        ).first()[0]
        in_range = key.between(low, high)
        n_below, n_in_range = keys.agg(count_if(key < low), count_if(in_range)).first()
        if not (
            offset + n_below <= start
            and stop <= offset + n_below + n_in_range
            and n_in_range < count
        ):
            break
        keys, offset, count = keys.filter(in_range), offset + n_below, n_in_range
    return keys, offset


def _fetch_rows_by_keys(
    df: DataFrame, keys: DataFrame, order: str, n: int, out: str
) -> DataFrame:
    """Fetch the rows for up to ``n`` consecutive keys, prepending a 1-based row number ``out``.

    The keys come from scanning only the key column; a range filter skips the rest of the table.
    """
    key = column(order)
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    rows = df.filter(key.between(min_key, max_key)).orderBy(key).limit(n)
    # An unpartitioned window is safe here because it receives at most n rows.
    return rows.select(F.row_number().over(Window.orderBy(key)).alias(out), "*")
