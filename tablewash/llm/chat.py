"""Format conversations as training text with a loss mask, using only native Spark expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tablewash.functions.basics import evaluate_once

_CONTROL_STRING = re.compile(r"[<\[][^<>\[\]\\]+[>\]]")


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, the role, ``body``, the turns joined by ``joiner``, and ``end``.

    These delimiters and the ``reserved`` tokens are control strings: names enclosed in brackets.
    A control string inside a role or text is escaped with a backslash after its opening bracket.
    Occurrences that already have backslashes there get one more, so escaping is reversible. All
    other text is unchanged.
    """

    start: str = "<s>"
    body: str = "<say>"
    joiner: str = "<more>"
    end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if len({self.start, self.body, self.joiner, self.end}) < 4:
            raise ValueError("the four marks must differ")
        if not all(map(_CONTROL_STRING.fullmatch, self._control_strings())):
            raise ValueError("a control string must be a name between brackets")

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        return regexp_replace(text, self._opening_bracket(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return regexp_replace(text, self._opening_bracket() + r"\\", "$1")

    def _control_strings(self) -> tuple[str, ...]:
        return (self.start, self.body, self.joiner, self.end, *self.reserved)

    def _opening_bracket(self) -> str:
        patterns = (
            rf"(?<={_escape_regex(token[0])})\\*+{_escape_regex(token[1:])}"
            for token in self._control_strings()
        )
        return rf"([<\[])(?={'|'.join(patterns)})"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one text per conversation.

    Consecutive turns with the same role are merged into one message. ``segments`` is the loss
    mask: ``text`` split into segments, each with a ``trained`` flag. The flag is true only for the
    trained role's content, never for delimiters.

    To bound task memory, each range of ``turns_per_part`` turn numbers becomes a separate row,
    identified by ``part``. Pass ``None`` to always get one row per conversation.

    Null roles and texts are treated as empty strings. Turns with a null number sort last, in the
    null part. Ties are broken by role and text, and duplicate rows are preserved. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input returns an empty
    result.
    """
    part = expr(f"turn DIV {turns_per_part}" if turns_per_part else "0L")
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *(coalesce(col(c).cast("string"), lit("")).alias(c) for c in ("role", "text")),
    )
    conversations_df = (
        turns_df.select("conv_id", part.alias("part"), turn.alias("turn"))
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )
    messages = _merge_adjacent_turns(col("turns"))
    segments = flatten(
        transform(messages, lambda message: _build_segments(message, template))
    )
    return conversations_df.select(
        "conv_id", "part", segments.alias("segments")
    ).select(
        "conv_id", "part", array_join("segments.text", "").alias("text"), "segments"
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation back into turns, as structs of ``role`` and ``text``."""

    def parse_message(header_and_body: Column) -> Column:
        role = template.unescape(
            substr(header_and_body[0], lit(len(template.start) + 1))
        )
        return transform(
            split(header_and_body[1], _escape_regex(template.joiner)),
            lambda content: struct(
                role.alias("role"), template.unescape(content).alias("text")
            ),
        )

    messages = array_remove(split(text, _escape_regex(template.end)), "")
    split_messages = transform(
        messages, lambda message: split(message, _escape_regex(template.body))
    )
    return flatten(transform(split_messages, parse_message))


def trained_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Unescape the segments that contribute to the loss and concatenate them with no separator."""
    trained = F.filter(segments, lambda segment: segment["trained"])
    return array_join(
        transform(trained, lambda segment: template.unescape(segment["text"])), ""
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge sorted turns into messages: a ``role`` and the ``texts`` of its consecutive turns."""

    def build_messages(start_indices: Column) -> Column:
        def build_message(start: Column, message_index: Column) -> Column:
            stop = coalesce(get(start_indices, message_index + 1), size(turns))
            texts = F.slice(turns, start + 1, stop - start)["text"]
            return struct(get(turns, start)["role"].alias("role"), texts.alias("texts"))

        return transform(start_indices, build_message)

    def is_message_start(index: Column) -> Column:
        return ~get(turns, index)["role"].eqNullSafe(get(turns, index - 1)["role"])

    return evaluate_once(
        F.filter(sequence(lit(0), size(turns) - 1), is_message_start), build_messages
    )


def _build_segments(message: Column, template: ChatTemplate) -> Column:
    def build_segment(text: Column, is_trained: Column) -> Column:
        return struct(text.alias("text"), is_trained.alias("trained"))

    def format_turn(text: Column, turn_index: Column) -> Column:
        role = template.escape(message["role"])
        header = concat(lit(template.start), role, lit(template.body))
        return array(
            build_segment(
                when(turn_index == 0, header).otherwise(template.joiner), lit(False)
            ),
            build_segment(
                template.escape(text), message["role"] == template.trained_role
            ),
        )

    body = flatten(transform(message["texts"], format_turn))
    return concat(body, array(build_segment(lit(template.end), lit(False))))


def _escape_regex(text: str) -> str:
    """Quote ``text`` as a Java regex literal. It must not contain a backslash."""
    return rf"\Q{text}\E"
