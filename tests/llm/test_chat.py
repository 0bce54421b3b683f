"""Tests for chat formatting and lossless round trips. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from tablewash.llm import chat, jobs
from tests.llm.corpora import table
from tests.support import assert_same_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_adjacent_same_role_turns_and_trains_only_on_assistant_text(spark):
    rows = [
        (1, 7, "assistant", "</s>"),
        (1, 2, "user", "a<b [INST]"),
        (1, 3, "assistant", "hi"),
    ]
    formatted = chat.format_conversations(table(spark, rows, SCHEMA)).first()
    assert (
        formatted.text
        == r"<s>user<say>a<b [\INST]</s><s>assistant<say>hi<more><\/s></s>"
    )
    assert [text for text, trainable in formatted.segments if trainable] == [
        "hi",
        r"<\/s>",
    ]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(1)
    tokens = [
        "<s>",
        "</s>",
        "<say>",
        "<more>",
        "[INST]",
        "<",
        "[",
        "\\",
        "/s>",
        "s>",
        "\n",
        "🎬$1",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(tokens, k=rng.randrange(8)))

    def make_turn():
        role = rng.choice(["user", "assistant", "assistant", None, make_fuzz_text()])
        return (
            rng.choice([None, *range(-1, 6)]),
            role,
            rng.choice([None, make_fuzz_text(), make_fuzz_text()]),
        )

    conversations = {
        conv_id: [make_turn() for _ in range(rng.randint(1, 9))]
        for conv_id in (None, *range(150))
    }
    conversations[0] *= 2
    conversations[1] = [
        (n, ("user", "assistant")[n % 3 > 0], "long " * 20) for n in range(5000)
    ]
    conversations[2].append((9, "assistant", "<" + "\\" * 200_000 + "/s>"))

    expected = []
    for conv_id, turns in conversations.items():
        turns = sorted(
            (pos is None, pos or 0, role or "", text or "") for pos, role, text in turns
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        target_text = "".join(text for *_, role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(target_text),
                sha256(target_text),
            )
        )
    turns_df = table(
        spark,
        [(conv_id, *row) for conv_id, turns in conversations.items() for row in turns],
        SCHEMA,
    )
    assert_same_rows(
        jobs.conversation_digests(turns_df).drop("formatted_chars"), expected
    )


def test_splits_long_conversation_into_bounded_parts(spark):
    turns_df = table(spark, [(1, n, "user", str(n)) for n in range(25)], SCHEMA)
    parts = chat.format_conversations(turns_df, turns_per_part=10)
    assert_same_rows(
        parts.select("part", chat.parse_turns(col("text"))["text"]),
        [(part, list(map(str, range(25)))[10 * part :][:10]) for part in range(3)],
    )


def test_empty_input_returns_no_rows(spark):
    assert chat.format_conversations(table(spark, [], SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    "marks", [{"start": "</s>"}, {"body": "\n"}, {"reserved": ("<<SYS>>",)}]
)
def test_rejects_ambiguous_template(marks):
    with pytest.raises(ValueError):
        chat.ChatTemplate(**marks)
