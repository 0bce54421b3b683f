"""Near-duplicate detection: a Jaccard self-join on word shingles using a MinHash LSH forest.

Based on Bawa, Condie and Ganesan, "LSH Forest" (2005). Each distinct text has a path of MinHash
labels in each of several tries. The search starts with full paths and verifies the candidates
exactly. It estimates recall from the similarities of the links (near-duplicate pairs) found so
far, and shortens the prefixes until the estimate reaches the target.

Exact duplicates are collapsed into one text. Each subtree emits one row per text, with its link
count and component label within that subtree. Subtrees too large for a task are compared exactly
by the ``crowds`` module.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    min_by,
    posexplode,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from tablewash.functions.basics import column
from tablewash.llm.arrays import (
    label_components,
    lengths_to_offsets,
    matrix_to_list_array,
)
from tablewash.llm.crowds import find_dense_group_links
from tablewash.llm.execution import (
    segments_to_binary,
    sanitize_text,
    store,
    iter_text_chunks,
)
from tablewash.llm.lsh_forest import LINK_SCHEMA, SUBTREE, ForestConfig, ForestPass
from tablewash.llm.minhash import (
    LEVELS,
    Shingles,
    compute_fingerprints,
    forest_paths,
    collision_probability,
    word_shingles,
)
from tablewash.operators.clusters import connected_components
from tablewash.operators.joins import join_null_safe, left_enrich
from tablewash.workspace import release

_EDGES_PER_TASK = 1_000_000


def near_duplicate_classes(
    docs: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``n_rows``, with one row per document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the
    threshold. ``n_links`` counts the linked documents, including exact duplicates, and
    ``class_id`` is the minimum id in the connected component. Words are lower-cased and split on
    whitespace.

    A text shorter than a shingle yields one shingle. A null text, or one without words, has no
    links. The ``n_rows`` rows that share an id count as one document; if their texts differ, the
    one with the lowest checksum is used. Rows with a null id and other columns are ignored.
    """
    min_depth = forest.shortest_prefix()
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), xxhash64("text").alias("checksum"), "text"
    )
    signatures_df = store(_compute_signatures(texts, forest))
    distinct_df = store(
        signatures_df.dropna()
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("doc_id"),
            min_by("checksum", "doc_id").alias("checksum"),
            count("*").alias("copies"),
            first("size").alias("size"),
            first("paths").alias("paths"),
        )
    )
    collisions_df = store(_find_colliding_texts(distinct_df, forest, min_depth))
    candidate_signatures_df = distinct_df.join(
        _with_dense_group_id(collisions_df), "doc_id"
    )
    candidates_df = store(_with_shingles(candidate_signatures_df, texts, forest))
    link_dfs = _search_forest(candidates_df, forest, min_depth)
    dense_df = candidates_df.filter("crowd IS NOT NULL")
    if not dense_df.isEmpty():
        link_dfs.append(
            find_dense_group_links(dense_df, forest.threshold, forest.block_shingles)
        )

    links_df = reduce(
        DataFrame.union, (df.select("doc_id", "label", "links") for df in link_dfs)
    )
    components_df = _find_components(links_df.select("doc_id", "label")).toDF(
        "doc_id", "component"
    )
    degrees_df = links_df.groupBy("doc_id").agg(F.sum("links").alias("links"))
    groups_df = distinct_df.join(degrees_df, "doc_id", "left").join(
        components_df, "doc_id", "left"
    )
    groups_df = groups_df.selectExpr(
        "fingerprint",
        "coalesce(component, doc_id) AS class_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    ).filter("n_links > 0")
    classes_df = store(
        signatures_df.join(groups_df, "fingerprint", "left").selectExpr(
            "doc_id",
            "coalesce(class_id, doc_id) AS class_id",
            "coalesce(n_links, 0) AS n_links",
            "n_rows",
        )
    )
    release(signatures_df, distinct_df, collisions_df, candidates_df, *link_dfs)
    return classes_df


def drop_near_duplicates(
    docs: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Keep one row per class, the one with the lowest ``doc_id``, plus all rows with a null id."""
    classes_df = near_duplicate_classes(docs, forest)
    duplicates_df = store(
        classes_df.filter("doc_id <> class_id OR n_rows > 1").select("doc_id")
    )
    unique_df = docs.join(
        duplicates_df, docs["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )
    repeated_ids_df = classes_df.filter("doc_id = class_id AND n_rows > 1").select(
        "doc_id"
    )
    if repeated_ids_df.isEmpty():
        return unique_df
    row = struct(*map(column, docs.columns))
    first_row = min_by(row, struct(xxhash64("text"), to_json(row))).alias("row")
    deduped_df = (
        docs.join(repeated_ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
    )
    return unique_df.union(deduped_df.select("row.*"))


def _compute_signatures(texts: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return ``checksum``, ``size`` and, if the text has words, ``fingerprint`` and ``paths`` per id."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                rows = batch[chunk]
                hashes, offsets = word_shingles(rows["text"], forest.shingle_words)
                has_words = np.diff(offsets) > 0
                shingles = Shingles(hashes, np.unique(offsets))
                fingerprints = compute_fingerprints(shingles)
                fingerprints = segments_to_binary(
                    fingerprints.ravel(), np.arange(0, fingerprints.size + 1, 2)
                )
                paths = matrix_to_list_array(
                    forest_paths(shingles, forest.trees, forest.seed)
                )
                indices = pa.array(np.cumsum(has_words) - 1, mask=~has_words)
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "checksum": rows["checksum"],
                        "size": np.diff(offsets),
                        "fingerprint": fingerprints.take(indices),
                        "paths": paths.take(indices),
                    }
                )

    schema = (
        "doc_id long, checksum long, size long, fingerprint binary, paths array<long>"
    )
    signature = expr(
        "min_by(struct(checksum, size, fingerprint, paths), checksum) AS least"
    )
    grouped = (
        texts.withColumn("text", sanitize_text())
        .mapInArrow(hash_partition, schema)
        .groupBy("doc_id")
    )
    return grouped.agg(signature, count("*").alias("n_rows")).select(
        "doc_id", "n_rows", "least.*"
    )


def _path_prefix(depth: int) -> Column:
    return shiftrightunsigned("path", 8 * (LEVELS - depth))


def _find_colliding_texts(
    distinct_df: DataFrame, forest: ForestConfig, depth: int
) -> DataFrame:
    """Return texts that share a subtree at ``depth`` with another; only these can be candidates.

    ``trees`` lists the trees where that subtree is small; ``heads`` holds the minimum id of each
    dense subtree.
    """
    leaves_df = distinct_df.select(
        "doc_id", "size", posexplode("paths").alias("tree", "path")
    )
    leaves_df = leaves_df.withColumn("prefix", _path_prefix(depth))
    is_dense = (count("*") > forest.crowd_texts) | (
        F.sum("size") > forest.block_shingles
    )
    subtrees_df = leaves_df.groupBy(*SUBTREE).agg(
        count("*").alias("texts"), when(is_dense, F.min("doc_id")).alias("head")
    )
    return (
        join_null_safe(
            leaves_df, subtrees_df.filter("texts > 1").hint("shuffle_hash"), SUBTREE
        )
        .groupBy("doc_id")
        .agg(
            expr("collect_list(tree) FILTER (WHERE head IS NULL) AS trees"),
            collect_set("head").alias("heads"),
        )
    )


def _with_dense_group_id(collisions_df: DataFrame) -> DataFrame:
    """Add ``crowd``, a group id shared by overlapping dense subtrees and null for other texts."""
    texts = collisions_df.withColumn("node", array_min("heads"))
    components_df = _find_components(texts.select("node", explode("heads")))
    group_id_expr = "coalesce(component, node) AS crowd"
    return left_enrich(texts, components_df, ["node"]).selectExpr(
        "doc_id", "trees", group_id_expr
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Find connected components, first contracting edges per partition to reduce iterations."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if pairs := [np.column_stack(batch.columns) for batch in batches]:
            nodes, endpoints = np.unique(np.concatenate(pairs), return_inverse=True)
            roots = label_components(len(nodes), *endpoints.reshape(-1, 2).T)
            yield pa.record_batch({"node": nodes, "least": nodes[roots]})

    coalesced_df = edges.coalesce(edges.count() // _EDGES_PER_TASK + 1)
    return connected_components(
        coalesced_df.mapInArrow(contract_edges, "node long, least long")
    )


def _with_shingles(
    distinct_df: DataFrame, texts: DataFrame, forest: ForestConfig
) -> DataFrame:
    def add_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                hashes, offsets = word_shingles(
                    batch["text"][chunk], forest.shingle_words
                )
                sets = [np.sort(values) for values in np.split(hashes, offsets[1:-1])]
                sets = [
                    values[np.append(True, values[1:] != values[:-1])]
                    for values in sets
                ]
                sizes = np.array([len(values) for values in sets])
                rows = (
                    batch[chunk]
                    .drop_columns("text")
                    .append_column("size", pa.array(sizes))
                )
                packed = segments_to_binary(
                    np.concatenate(sets), lengths_to_offsets(sizes)
                )
                yield rows.append_column("shingles", packed)

    join_keys = ["doc_id", "checksum"]
    df = texts.join(distinct_df.hint("shuffle_hash"), join_keys).dropDuplicates(
        join_keys
    )
    df = df.select(
        "doc_id", "copies", "paths", "trees", "crowd", sanitize_text().alias("text")
    )
    schema = (
        f"{df.drop('text').schema.toNullable().toDDL()}, size long, shingles binary"
    )
    return df.mapInArrow(add_shingle_sets, schema)


def _search_forest(
    contenders: DataFrame, forest: ForestConfig, floor: int
) -> list[DataFrame]:
    """Return each pass's stored links, shortening the prefix until the target recall is met."""
    link_dfs = []
    step = ForestPass(forest, LEVELS, None)
    # Assume one link at the threshold as a prior, so a small sample does not overstate recall.
    n_found = 0
    n_missed = 1 - collision_probability(
        forest.threshold, np.arange(1, LEVELS + 1), forest.trees
    )
    agg_exprs = [
        F.sum("partners") / 2,
        *(F.sum(col("missed")[level]) for level in range(LEVELS)),
    ]
    while True:
        link_dfs.append(store(_verified_links(contenders, step)))
        totals = [total or 0 for total in link_dfs[-1].agg(*agg_exprs).first()]
        n_found = n_found + totals[0]
        n_missed = n_missed + totals[1:]
        meets_recall = n_found >= forest.recall * (n_found + n_missed)
        depth = max(floor, int(meets_recall[: step.depth].sum()))
        if depth == step.depth:
            return link_dfs
        step = ForestPass(forest, depth, step.depth)


def _verified_links(contenders: DataFrame, step: ForestPass) -> DataFrame:
    """Return one pass's verified links, prefiltering on paths to shuffle only the needed shingles."""
    leaves_df = contenders.select(
        "doc_id", "crowd", "paths", explode("trees").alias("tree")
    )

    def partition_and_sort(df: DataFrame) -> DataFrame:
        df = df.withColumn("path", expr("paths[tree]"))
        df = df.withColumn("prefix", _path_prefix(step.depth)).repartition(*SUBTREE)
        return df.sortWithinPartitions(*SUBTREE, "path")

    screened_df = partition_and_sort(leaves_df).mapInArrow(
        step.screen, "doc_id long, tree int"
    )
    shingles_df = contenders.drop("trees").join(
        screened_df.hint("shuffle_hash"), "doc_id"
    )
    return partition_and_sort(shingles_df).mapInArrow(step.verify, LINK_SCHEMA)
