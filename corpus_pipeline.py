"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. Handling of nulls, duplicate rows and empty
tables is defined by each stage's operator.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tablewash.llm import (
    decontamination,
    jobs,
    language,
    near_duplicates,
    packing,
    substrings,
)
from tablewash.llm.execution import store
from tablewash.llm.tokenizing import resolve_tokenizer_path
from tablewash.session import build_session
from tablewash.sources.tables import load_table
from tablewash.workspace import release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on labelled documents and drop documents it cannot identify."""
    return language.drop_unidentified(docs, language.train_language_model(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id per cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans seen in an earlier document, drop blank documents and update ``n_chars``."""
    deduplicated_df = substrings.remove_spans(
        docs, substrings.find_repeated_spans(docs)
    )
    non_blank_df = deduplicated_df.filter(col("text").rlike(r"[^\x20\x09-\x0D]"))
    return non_blank_df.withColumn("n_chars", length("text").cast("long"))


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, load_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split token ids into chunks that pack into full sequences, and add a checksum per chunk."""
    chunks_df = packing.pack_documents(
        docs, resolve_tokenizer_path(jobs.TOKENIZER), jobs.END_OF_DOCUMENT_ID
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, storing each result in the shared directory."""
    docs = jobs.load_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a Parquet folder that does not exist yet")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.tables)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
