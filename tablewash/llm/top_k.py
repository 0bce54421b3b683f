"""Exact top-k maximum inner product search over vectors partitioned by L2 norm.

Vectors are range-partitioned into bands by descending norm, and queries are hashed into blocks.
Each search covers one block and one band, both of bounded size. The band with the largest norms is
searched first. Its scores give each query a lower bound, which is used to prune the other bands.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    forall,
    from_json,
    lit,
    pmod,
    posexplode,
    size,
    spark_partition_id,
    transform,
    when,
)

from tablewash.functions.basics import holds, is_finite
from tablewash.llm.execution import store
from tablewash.llm.norm_buckets import (
    LOWEST,
    PRUNING_TOLERANCE,
    as_vectors,
    find_top_k_matches,
)
from tablewash.operators.windows import top_per_group
from tablewash.workspace import release

_MATCH_COLUMNS = ("query_id", "vec_id", "score")


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any is null or non-finite."""
    all_finite = forall(vector, lambda x: holds(is_finite(x.cast("double"))))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_same_id: bool = True,
    block_components: int = 2_000_000,
) -> DataFrame:
    """Return each query's top ``k`` vectors as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector``, an integer array; other columns are ignored. The
    score is the exact inner product, clamped to the range of a long. Ranks start at 1, and ties are
    broken by ascending ``vec_id``. A query with fewer than ``k`` candidates returns all of them.
    Each band or block holds about ``block_components`` vector components.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, valid_vectors = store(_usable(queries)), store(_usable(vectors))
    (n_queries, query_dim), (n_vectors, vector_dim) = (
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (queries, valid_vectors)
    )
    dim = max(query_dim or 1, vector_dim or 1)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_bands = max(parallelism, math.ceil(n_vectors * dim / block_components))
    n_blocks = max(1, math.ceil(n_queries * dim / block_components))

    # Range boundaries are sampled, so materialize the bands to keep them stable across reads.
    bands = valid_vectors.repartitionByRange(n_bands, desc("length"), "id")
    bands = store(bands.withColumn("band", spark_partition_id()))
    release(valid_vectors)
    queries = queries.withColumn("block", pmod(F.hash("id"), n_blocks))

    def search_tile(query_table: pa.Table, band: pa.Table) -> pa.Table:
        if not len(query_table) or not len(band):
            return pa.table([pa.array([], pa.int64())] * 3, _MATCH_COLUMNS)
        block = as_vectors(query_table, dim)
        floors = query_table["floor"].to_numpy()
        matches = find_top_k_matches(
            block, floors, as_vectors(band, dim), k, skip_same_id
        )
        return pa.table(
            [block.ids[matches.queries], matches.ids, matches.scores], _MATCH_COLUMNS
        )

    def search_bands(routed_queries: DataFrame) -> DataFrame:
        tiles = store(routed_queries.select("band", "block").distinct())
        query_df, vector_df = (
            df.repartition(min(n_bands * n_blocks, 8 * parallelism), *tiles.columns)
            for df in (routed_queries, bands.join(tiles, "band"))
        )
        cogrouped = query_df.groupBy(*tiles.columns).cogroup(
            vector_df.groupBy(*tiles.columns)
        )
        return cogrouped.applyInArrow(
            search_tile, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
        )

    initial_matches = store(
        search_bands(queries.withColumns({"band": lit(0), "floor": lit(LOWEST)}))
    )
    later_matches = search_bands(
        _route_to_later_bands(queries, initial_matches, bands, k)
    )
    top_k = top_per_group(
        initial_matches.union(later_matches),
        ["query_id"],
        [desc("score"), "vec_id"],
        k,
        "rank",
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _usable(df: DataFrame) -> DataFrame:
    df = df.selectExpr("bigint(vec_id) AS id", "CAST(vector AS array<long>) AS vector")
    df = df.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    return (
        df.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("length", norm)
    )


def _route_to_later_bands(
    queries: DataFrame, initial_matches: DataFrame, bands: DataFrame, k: int
) -> DataFrame:
    """Replicate each query to every later band that could reach its minimum score, ``floor``."""
    floors = initial_matches.groupBy(col("query_id").alias("id")).agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    queries = queries.join(floors, "id", "left")
    queries = queries.withColumn("floor", coalesce("floor", lit(LOWEST)))
    # Safe to collect: there is only one value per band, i.e. per range partition.
    max_norms = dict(bands.groupBy("band").agg(F.max("length")).collect())
    bounds = [
        max_norms.get(band, 0.0) * (1 + PRUNING_TOLERANCE)
        for band in range(max(max_norms, default=0) + 1)
    ]
    bounds_array = from_json(lit(str(bounds)), "array<double>")
    routed_queries = queries.select(
        "*", posexplode(bounds_array).alias("band", "longest")
    )
    return routed_queries.filter("band > 0 AND length * longest >= floor").drop(
        "longest"
    )
