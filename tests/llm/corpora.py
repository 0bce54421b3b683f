"""Small synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewash.workspace import create_small_dataframe

# The operators' internal and output column names, which could collide with input columns.
CONFLICTING_COLUMNS = (
    "row",
    "spans",
    "score",
    "start",
    "size",
    "slice",
    "draw",
    "rank",
    "label",
    "paths",
    "ids",
    "verdict",
    "scan",
    "part",
    "turns",
    "tags",
    "band",
    "length",
    "checksum",
    "class_id",
    "a.b",
)


def random_words(
    rng: random.Random, count: int, vocabulary: int = 100_000
) -> list[str]:
    """Generate random words of varying length."""
    return [
        f"w{word_id}" + "é" * (word_id % 9)
        for word_id in rng.choices(range(vocabulary), k=count)
    ]


def random_text(rng: random.Random, count: int) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(random_words(rng, count))


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with those the operators use."""
    return create_small_dataframe(spark, rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )
