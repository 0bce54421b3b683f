"""Pack documents into training sequences that each follow a target source mixture.

Each source is a token queue holding its documents in seeded random order. Queues are scheduled
with deficit round-robin (Shreedhar and Varghese, 1996). In each cycle, a queue is credited its
quantum (its share of a sequence), emits as many whole tokens as its credit covers, and carries the
remainder over as its deficit. The resulting token stream is split into sequences without padding.

Because documents can be split at any token, a queue's cumulative credit after ``k`` cycles is
always ``k`` quanta. Each task can therefore compute the deficits for its own documents
independently, and the result is identical to a single sequential pass over the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from tablewash.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from tablewash.llm.execution import segments_to_binary, store, iter_text_chunks
from tablewash.llm.queues import hash_to_uniform, with_preceding_weight
from tablewash.llm.tokenizing import TOKEN_TYPE, token_ids
from tablewash.llm.words import text_bytes

PIECE_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)

# Credit is fixed-point, in units of 1/65,536 token, which allows 1.4e14 tokens per queue.
CREDIT_PER_TOKEN = 1 << 16

_ID_BYTES_PER_STEP = 2 * 1024 * 1024


class Schedule(NamedTuple):
    """Deficit round-robin schedule: each queue's token count and credit per cycle."""

    tokens: np.ndarray
    quanta: np.ndarray

    def cycle_of(self, queue: np.ndarray | int, token_idx: np.ndarray) -> np.ndarray:
        """Return the zero-based cycle in which a queue emits the token at ``token_idx``."""
        return ((token_idx + 1) * CREDIT_PER_TOKEN - 1) // self.quanta[queue]

    def served(self, queue: np.ndarray | int, cycles: np.ndarray) -> np.ndarray:
        """Return a queue's emitted token count after ``cycles`` cycles (credit minus deficit)."""
        cycles_to_drain = self.cycle_of(queue, self.tokens[queue] - 1) + 1
        credit = np.minimum(cycles, cycles_to_drain) * self.quanta[queue]
        return np.minimum(credit // CREDIT_PER_TOKEN, self.tokens[queue])

    def position(
        self, queues: np.ndarray, cycles: np.ndarray, token_idx: np.ndarray
    ) -> np.ndarray:
        """Convert per-queue token indices to positions in the interleaved token stream."""
        positions = token_idx.copy()
        for other in range(len(self.tokens)):
            positions += np.where(
                queues == other, 0, self.served(other, cycles + (other < queues))
            )
        return positions


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = 2048,
    mixture: Mapping[str, float] | None = None,
    min_share: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill fixed-length sequences.

    Each piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and
    is placed at ``offset`` in sequence ``sequence_id``. ``ids`` holds the token ids as
    little-endian 32-bit integers. Every token belongs to exactly one piece, and only the last
    sequence can be incomplete.

    ``mixture`` maps sources to their target share of each sequence; unlisted sources split the
    remaining share in proportion to their size. By default, every sequence follows the corpus
    distribution. When a source is exhausted, the others continue in their relative proportions, so
    no tokens are dropped or duplicated. Unlisted sources with less than ``min_share`` of all tokens
    share one queue with the null source, which bounds the number of queues and keeps their
    documents from being fragmented into single-token pieces.

    Null text is treated as empty and produces only ``end_id``. Every row is packed, including rows
    with a null or duplicate ``doc_id``. Other columns are ignored. Empty input produces no pieces.
    """
    if sequence_tokens < 1 or min(min_share, 1, *(mixture or {}).values()) <= 0:
        raise ValueError("the sequence length and all shares must be positive")
    tokenized = docs.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        token_ids(docs.sparkSession, tokenizer_path, end_id).alias("ids"),
    ).withColumns(
        {
            "doc_tokens": expr(f"octet_length(ids) DIV {TOKEN_TYPE.itemsize}"),
            "draw": hash_to_uniform(seed, "doc_id", "source", "ids"),
            "row": monotonically_increasing_id(),
        }
    )
    tokenized = store(tokenized, "zstd")
    queue, schedule = _plan_schedule(
        tokenized, sequence_tokens, mixture or {}, min_share
    )

    lengths = tokenized.select("row", "doc_tokens", "draw", queue.alias("queue"))
    offsets = with_preceding_weight(
        lengths,
        tokenized.count(),
        ["queue"],
        "draw",
        ["row"],
        col("doc_tokens"),
        "ahead",
    )
    # Use a shuffle hash join, building on the narrow side, to avoid sorting the token ids.
    joined = tokenized.join(
        offsets.select("row", "queue", "ahead").hint("shuffle_hash"), "row"
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["ids"], _ID_BYTES_PER_STEP):
                yield _split_into_pieces(batch[chunk], schedule, sequence_tokens)

    return joined.mapInArrow(split_batches, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` and ``piece_offsets``.

    The offsets mark the document boundaries that attention must not cross.
    """
    padding = lit(np.array(pad_id, TOKEN_TYPE).tobytes())
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        rpad(ids, sequence_tokens * TOKEN_TYPE.itemsize, padding).alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
    )


def _plan_schedule(
    tokenized: DataFrame,
    sequence_tokens: int,
    mixture: Mapping[str, float],
    min_share: float,
) -> tuple[Column, Schedule]:
    """Return a queue index column and the schedule. The last queue is the shared one."""
    sizes = (
        tokenized.groupBy("source").agg(F.sum("doc_tokens").alias("tokens")).dropna()
    )
    total_tokens = tokenized.agg(F.sum("doc_tokens")).first()[0] or 0
    is_dedicated = col("source").isin(*mixture) | (
        col("tokens") >= min_share * total_tokens
    )
    dedicated = dict(
        sorted(
            sizes.filter(is_dedicated).collect(),
            key=lambda row: (-row.tokens, row.source),
        )
    )
    tokens = np.array(
        [*dedicated.values(), total_tokens - sum(dedicated.values())], np.int64
    )

    explicit_shares = np.array(
        [mixture.get(source, 0.0) for source in (*dedicated, None)]
    )
    unlisted = np.where(explicit_shares > 0, 0, tokens)
    shares = explicit_shares + max(0.0, 1 - explicit_shares.sum()) * unlisted / max(
        unlisted.sum(), 1
    )
    credit = sequence_tokens * CREDIT_PER_TOKEN / (shares.sum() or 1)
    quanta = np.array([max(1, math.ceil(share * credit)) for share in shares], np.int64)

    position = array_position(lit(list(dedicated)).cast("array<string>"), col("source"))
    return when(position > 0, position - 1).otherwise(len(dedicated)), Schedule(
        tokens, quanta
    )


def _split_into_pieces(
    docs: pa.RecordBatch, schedule: Schedule, sequence_tokens: int
) -> pa.RecordBatch:
    """Split documents at round-robin turn boundaries, then at sequence boundaries."""
    queues, offsets, sizes = (
        docs[name].to_numpy() for name in ("queue", "ahead", "doc_tokens")
    )
    first_cycle = schedule.cycle_of(queues, offsets)
    n_turns = schedule.cycle_of(queues, offsets + sizes - 1) - first_cycle + 1

    # A queue whose quantum is below one token emits single tokens, with idle cycles in between.
    is_sparse = schedule.quanta[queues] < CREDIT_PER_TOKEN
    n_turns = np.where(is_sparse, sizes, n_turns)
    doc = lengths_to_segment_ids(n_turns)
    step = concat_ranges(0, n_turns)
    queue = queues[doc]
    cycle = np.where(
        is_sparse[doc],
        schedule.cycle_of(queue, offsets[doc] + step),
        first_cycle[doc] + step,
    )
    turn_start = np.maximum(schedule.served(queue, cycle), offsets[doc])
    length = (
        np.minimum(schedule.served(queue, cycle + 1), (offsets + sizes)[doc])
        - turn_start
    )
    position = schedule.position(queue, cycle, turn_start)

    n_pieces = (
        (position + length - 1) // sequence_tokens - position // sequence_tokens + 1
    )
    turn = lengths_to_segment_ids(n_pieces)
    sequence = concat_ranges(position // sequence_tokens, n_pieces)
    piece_start = np.maximum(position[turn], sequence * sequence_tokens)
    piece_end = np.minimum((position + length)[turn], (sequence + 1) * sequence_tokens)
    ids = np.frombuffer(text_bytes(docs["ids"])[0], TOKEN_TYPE)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc[turn]),
            "source": docs["source"].take(doc[turn]),
            "start": (turn_start - offsets[doc] - position)[turn] + piece_start,
            "length": piece_end - piece_start,
            "doc_tokens": sizes[doc[turn]],
            "sequence_id": sequence,
            "offset": piece_start - sequence * sequence_tokens,
            "ids": segments_to_binary(ids, lengths_to_offsets(piece_end - piece_start)),
        }
    )
