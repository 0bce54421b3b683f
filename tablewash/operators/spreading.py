"""Memory-bounded aggregation on high-cardinality keys.

A plain aggregation holds all of a task's keys in memory, both before and after the shuffle, and
the task count does not scale with the data. These operators first repartition by key, with a
partition count based on the row count, so memory per task stays constant as the table grows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, xxhash64

from tablewash.functions.basics import column

TASK_ROWS_SETTING = "spark.tablewash.aggregate.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

# Below this row count, a separate task is not worth the overhead.
_MIN_TASK_ROWS = 50_000

# Rows sampled per task's worth of input, used to estimate the row count and detect hot keys.
_SAMPLES_PER_TASK = 200


def task_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows per aggregation or sort task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def task_count(spark: SparkSession, n_rows: float, max_rows: int | None = None) -> int:
    """Return a task count that keeps the cores busy and limits each task to about ``max_rows``."""
    min_tasks = min(
        spark.sparkContext.defaultParallelism, int(n_rows // _MIN_TASK_ROWS) + 1
    )
    return max(min_tasks, math.ceil(n_rows / (max_rows or task_rows(spark))))


def summarise_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    measured_on: DataFrame | None = None,
    scale_factor: float = 1.0,
) -> DataFrame:
    """Compute ``agg_fn(df)`` with bounded task sizes. Each key must be aggregated independently.

    Hot keys that could fill a task skip repartitioning: there are few, so map-side aggregation
    handles them. They are detected by sampling, which affects the plan but never the result.
    Pass ``measured_on`` to sample a cheaper DataFrame instead; each of its keys should occur
    about ``scale_factor`` times as often in ``df``.
    """
    spark, types = df.sparkSession, dict(df.dtypes)
    # Spark can group by map columns but cannot hash them.
    hash_cols = [column(key) for key in keys if "map<" not in types[key]]
    if not hash_cols:
        return agg_fn(df)
    key_hash = xxhash64(*hash_cols)
    fraction = min(1 / scale_factor, _SAMPLES_PER_TASK / task_rows(spark))
    sample = (df if measured_on is None else measured_on).sample(
        fraction * scale_factor, seed=0
    )
    counts = sample.groupBy(key_hash.alias("digest")).count()
    is_hot_key = col("count") > fraction * task_rows(spark) / 2
    n_sampled, hot_key_hashes = counts.agg(
        F.sum("count"), collect_list(when(is_hot_key, col("digest")))
    ).first()

    n_partitions = task_count(spark, (n_sampled or 0) / fraction)
    if not hot_key_hashes:
        return agg_fn(df.repartition(n_partitions, *hash_cols))
    repartitioned = df.filter(~key_hash.isin(hot_key_hashes)).repartition(
        n_partitions, *hash_cols
    )
    return agg_fn(repartitioned).unionByName(
        agg_fn(df.filter(key_hash.isin(hot_key_hashes)))
    )


def distinct_rows(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    agg_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate a large table of mostly unique rows, equivalent to ``df.distinct()``.

    Pass ``keys`` and ``agg_fn`` to aggregate the distinct rows in the same shuffle. See
    ``summarise_by_key`` for the arguments.
    """
    keys = keys or df.columns
    return summarise_by_key(df, keys, lambda rows: agg_fn(rows.distinct()), measured_on)
