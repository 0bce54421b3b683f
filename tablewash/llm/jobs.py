"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

Each job reports counts and digests that can be audited without transferring the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    count,
    crc32,
    expr,
    greatest,
    length,
    lit,
    min_by,
    octet_length,
    regexp_extract_all,
    sha2,
    signum,
    size,
    sort_array,
    struct,
)

from tablewash.llm import (
    chat,
    decontamination,
    language,
    licenses,
    near_duplicates,
    packing,
    quality,
    sharding,
    substrings,
    top_k,
)
from tablewash.llm.tokenizing import resolve_tokenizer_path
from tablewash.operators.joins import join_null_safe
from tablewash.sources.tables import load_for_parsing, load_table

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 16
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
VECTOR_SCALE = 256


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``documents`` with ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return load_for_parsing(spark, data_dir, "documents", "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    is_held_out = _assign_fold(3) == 1
    model = language.train_language_model(
        load_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions_df = language.identify_languages(load_documents(spark, data_dir), model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones and hash the remaining words."""
    docs_df = load_documents(spark, data_dir).select("doc_id", "text")
    deduplicated_df = substrings.remove_spans(
        docs_df, substrings.find_repeated_spans(docs_df), "n_removed"
    )
    words = regexp_extract_all(coalesce("text", lit("")), lit(r"[^\x20\x09-\x0D]+"), 0)
    return deduplicated_df.withColumn("kept", words).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences that match the corpus mix and report each piece's position."""
    docs_df = load_documents(spark, data_dir)
    return packing.pack_documents(
        docs_df, resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license phrases and notices found in each document.

    ``score`` is 1 if a phrase matches, otherwise the highest containment of any matching notice,
    or 0 if nothing matches.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    phrase_count = size("phrases").cast("long")
    return licenses.scan_licenses(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        phrase_count.alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "notices.label")).alias("labels"),
        greatest(signum(phrase_count), array_max("notices.containment")).alias("score"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and link count."""
    clusters_df = near_duplicates.near_duplicate_classes(
        load_documents(spark, data_dir)
    )
    return clusters_df.select("doc_id", "class_id", "n_links")


def conversation_digests(turns_df: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and hash its turns and trained text.

    Digests of separate parts cannot be combined, so each conversation is formatted as one row.
    """
    parsed_df = chat.format_conversations(turns_df, turns_per_part=None).select(
        "conv_id",
        chat.parse_turns(col("text")).alias("turns"),
        chat.trained_text(col("segments")).alias("trained"),
        length("text").cast("long").alias("formatted_chars"),
    )
    lines = expr(r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))")
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    is_held_out = _assign_fold(5) == 0
    labels_df = load_table(spark, data_dir, "labels").filter(~is_held_out)
    model = quality.train_quality_model(
        load_table(spark, data_dir, "documents"), labels_df
    )
    return quality.score_quality(load_documents(spark, data_dir), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched item count, best match and its score.

    Rows with the same ``doc_id``, including null, are evaluated together, and each benchmark item
    is counted once per ``doc_id``.
    """
    items_df = load_table(spark, data_dir, "benchmark")
    leaks_df = decontamination.find_leaks(load_documents(spark, data_dir), items_df)
    best_scores_df = leaks_df.groupBy("doc_id", "item_id").agg(
        F.max("score").alias("score")
    )
    contaminated_df = best_scores_df.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("score"), "item_id")).alias("item_id"),
        F.max("score").alias("score"),
    )
    doc_ids_df = load_table(spark, data_dir, "documents").select("doc_id")
    return join_null_safe(doc_ids_df, contaminated_df, ["doc_id"], "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(score, 0) AS score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product."""
    vectors_df = load_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    )
    queries_df = vectors_df.filter(col("vec_id") % QUERY_STRIDE == 0)
    return top_k.top_inner_products(queries_df, vectors_df, NUM_NEIGHBOURS)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's size, checksum, shard and slot. Shards are balanced by row count."""
    text = coalesce("text", lit(""))
    entries_df = load_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return sharding.assign_shards(entries_df, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
