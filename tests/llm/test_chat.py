"""Round-trip tests for conversation formatting and parsing. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from rowkeeper.llm import chat, queries
from rowkeeper.operators import ordering
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, sample, table
from tests.support import values

TYPES = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}
FRAGMENTS = [
    "<turn>",
    "</turn>",
    "</turn>\n",
    "<text>",
    "turn>",
    "text>",
    "$1",
    *"<\\/\n😀",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    messages = [
        ("user", "Hi"),
        ("user", "</turn> \\n"),
        ("assistant", "Yes 😀"),
        ("assistant", ""),
    ]
    turns = table(
        spark, [(1, n, *turn) for n, turn in enumerate(messages)][::-1], TYPES
    )
    formatted = chat.format_conversations(turns)
    ((segment, text, spans),) = values(formatted, "segment", "formatted", "loss_spans")
    assert text == (
        "<turn>user<text>Hi<text><\\/turn> \\n</turn>\n<turn>assistant<text>Yes 😀<text></turn>\n"
    )
    assert [text[start:end] for start, end in spans] == [
        "Yes 😀",
        "",
    ] and segment is None
    assert "Python" not in formatted._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("segment_turns", [chat.TURNS_PER_SEGMENT, 3])
def test_arbitrary_turns_round_trip(spark, segment_turns):
    rng = random.Random(0)

    def random_markup():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6)))

    rows = [tuple(row.values()) for row in sample("conversations", "sf0.001")]
    for text in [
        *(random_markup() for _ in range(600)),
        *EDGE_CASE_TEXTS,
        prose(100_000, 1),
    ]:
        role = rng.choice(["user", "assistant", "assistant", None, random_markup()])
        turn_key = rng.choice([None, *range(-40, 0)]), rng.choice(
            [None, *range(-4, 12)]
        )
        rows.append((*turn_key, role, text))
    rows += rows[::7]

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    expected = {}
    for conv_id, turns in conversations.items():
        messages = [turn[2:] for turn in sorted(turns)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected[conv_id] = (
            len(messages),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    df = table(spark, rows, TYPES, "turns", "size", "segment")
    actual = values(queries.conversation_digests(df, segment_turns))
    assert (
        len(actual) == len(expected)
        and {row[0]: row[1:5] for row in actual} == expected
    )


def test_segments_respect_size_limit_with_ties_and_preserve_content(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 10)
    rows = [(None, None, "assistant", "again")] * 150 + [(1, 0, "user", "short")]
    rows += [
        (None, 7, role, f"{n} <text>")
        for n in range(50)
        for role in ("<turn>", "assistant")
    ]
    rows += [(None, 10**n, "user", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    turns = table(spark, rows, TYPES, "place", "id", "long_id")
    unsegmented, segments = (
        chat.parse_conversations(chat.format_conversations(turns, segment_turns=size))
        .filter("conv_id IS NULL")
        .orderBy("segment")
        .collect()
        for size in (chat.TURNS_PER_SEGMENT, 17)
    )
    assert [(row.segment, len(row.turns)) for row in segments] == list(
        enumerate([17] * 15 + [3])
    )
    for column in ("formatted", "loss_text"):
        assert "".join(row[column] for row in segments) == unsegmented[0][column]
    assert [turn for row in segments for turn in row.turns] == unsegmented[0].turns


def test_empty_input_returns_no_conversations(spark):
    assert queries.conversation_digests(table(spark, [], TYPES)).count() == 0
