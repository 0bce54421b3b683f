"""Cluster rows that are transitively linked by shared key values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    count,
    explode,
    lit,
    struct,
    to_json,
)

from tablewash.errors import NotConvergedError
from tablewash.functions.basics import column
from tablewash.operators.joins import left_enrich
from tablewash.workspace import materialize, materialize_and_release


def cluster_by_shared_keys(
    df: DataFrame, keys: Sequence[str], row_id: Sequence[str], out: str = "cluster"
) -> DataFrame:
    """Add a cluster label ``out`` that identifies rows transitively linked by ``keys``.

    Two rows are linked if they have the same non-null value in the same key column. Graph nodes
    are key values rather than rows, so a hot key is a single node and generates no row pairs.
    ``df`` is scanned twice. List the most populated key first.
    """
    prefixed_keys = [
        concat(lit(f"{index}:"), column(key).cast("string"))
        for index, key in enumerate(keys)
    ]
    with_nodes = df.withColumn(
        "node", coalesce(*prefixed_keys, to_json(struct(*row_id)))
    )

    # Most secondary key values belong to a single node, so they add no edges to iterate over.
    node_keys = with_nodes.select(
        "node", explode(array_compact(array(*prefixed_keys))).alias("value")
    )
    node_keys = node_keys.distinct()
    min_nodes = node_keys.groupBy("value").agg(F.min("node").alias("least"))
    components = connected_components(
        left_enrich(node_keys, min_nodes, ["value"]).select("node", "least")
    )

    labelled = left_enrich(with_nodes, components, ["node"])
    return labelled.withColumn(out, coalesce("component", "node")).drop(
        "node", "component"
    )


def connected_components(edges: DataFrame, max_steps: int = 100) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the minimum node of its ``component``.

    The minimum nodes themselves are omitted. Uses the alternating large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
    never grows, and in practice the number of iterations is logarithmic in the graph diameter.
    """
    edges = edges.toDF("a", "b").filter("a <> b")
    edges = materialize(
        edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    for _ in range(max_steps):
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = materialize_and_release(edges, _small_star(_large_star(edges)))
    raise NotConvergedError(f"components are still merging after {max_steps} steps")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    new_edges = left_enrich(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low"
    )
    return new_edges.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = left_enrich(edges, min_neighbours, ["high"])
    return (
        joined.selectExpr("if(low = least, high, low)", "least")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf attached to exactly one root."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, hangs)")
    nodes = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), count("*").alias("degree")
    )
    return nodes.filter("hangs AND degree > 1").isEmpty()
