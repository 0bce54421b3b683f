"""Downsample labelled rows and long texts for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    create_map,
    desc,
    length,
    lit,
    substring,
    when,
)

from tablewash.llm.execution import sanitize_text
from tablewash.llm.queues import hash_to_uniform

_EXCERPT_PIECES = 8


def balanced_sample(
    df: DataFrame, label_col: str, max_rows: int, seed: int
) -> tuple[DataFrame, dict[object, float]]:
    """Return a class-balanced sample of at most ``max_rows`` rows and each label's sampling rate.

    Rows are selected by a hash of ``doc_id``, so the sample is independent of partitioning. Rare
    labels keep all their rows. Only the sampled rows are shuffled.
    """
    df = df.filter(col(label_col).isNotNull())
    counts = (
        df.groupBy(label_col)
        .count()
        .orderBy(desc("count"), label_col)
        .limit(max_rows)
        .collect()
    )
    if not counts:
        return df.limit(0), {}
    rates = {value: min(1.0, max_rows / len(counts) / count) for value, count in counts}
    rate = create_map(*(lit(item) for pair in rates.items() for item in pair))[
        col(label_col)
    ]
    uniform = hash_to_uniform(seed, "doc_id")
    return (
        df.filter(uniform < rate).orderBy(uniform / rate, label_col).limit(max_rows),
        rates,
    )


def sample_excerpt(max_chars: int) -> Column:
    """Return ``text``, or evenly spaced excerpts of it if it is longer than ``max_chars``."""
    text = sanitize_text()
    piece_length = max_chars // _EXCERPT_PIECES
    stride = (length(text) - piece_length) / (_EXCERPT_PIECES - 1)
    pieces = [
        substring(text, (stride * i).cast("int") + 1, piece_length)
        for i in range(_EXCERPT_PIECES)
    ]
    excerpt = when(length(text) > max_chars, concat_ws(" ", *pieces)).otherwise(text)
    return excerpt.alias("text")
