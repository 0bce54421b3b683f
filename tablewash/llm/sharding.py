"""Stratified sharding that preserves the corpus's source mixture by proportional interleaving.

Rows are ranked within each source in seeded random order. Dividing the rank by the source's row
count spreads the rows evenly over [0, 1), so any contiguous range in that order contains every
source in proportion. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct, to_json, xxhash64

from tablewash.functions.basics import column
from tablewash.llm.execution import store
from tablewash.llm.queues import hash_to_uniform, with_preceding_weight
from tablewash.operators.joins import join_null_safe


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, a consecutive zero-based index within the shard.

    Shard sizes differ by at most one row, and each source's count in a shard is within a few rows
    of its proportional share. The result depends on the seed but not on the partitioning.

    Null is treated as a separate source. ``key_col`` determines the random order, so it should be
    unique. Rows with a null or duplicate key still get their own slot; they are ranked
    consecutively within their source, with a hash of the row as the tiebreaker. Existing ``shard``
    and ``slot`` columns are replaced, and all others are preserved. Empty input produces an empty
    result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    data_cols = [
        column(name) for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    row_hash = xxhash64(to_json(struct(*data_cols)))
    keyed = df.select(
        struct(*data_cols).alias("row"),
        column(source_col).alias("source"),
        hash_to_uniform(seed, column(key_col)).alias("draw"),
        row_hash.alias("content"),
    )
    n_rows = df.count()
    ranked = with_preceding_weight(
        keyed, n_rows, ["source"], "draw", ["content"], lit(1), "rank"
    )
    sizes = keyed.groupBy("source").agg(count("*").alias("size"))

    # Give each source a random offset so that single-row sources don't cluster at the midpoint.
    fraction = (col("rank") + hash_to_uniform(seed, "source")) / col("size")
    normalized = join_null_safe(ranked, store(sizes), ["source"]).withColumn(
        "fraction", fraction
    )
    normalized = store(normalized.select("row", "source", "rank", "fraction"))
    indexed = with_preceding_weight(
        normalized, n_rows, [], "fraction", ["source", "rank"], lit(1), "place"
    )

    shard = f"place * {n_shards} DIV {max(n_rows, 1)}"
    shard_start = f"(({shard}) * {n_rows} + {n_shards - 1}) DIV {n_shards}"
    return indexed.selectExpr(
        "row.*", f"int({shard}) AS shard", f"place - {shard_start} AS slot"
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet dataset partitioned by ``shard``.

    A shard may span several files; reading them in part-number order yields its rows by slot.
    """
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
