"""Test conversation deduplication and rendering against brute-force prefix comparison."""

import random
from collections import defaultdict

import pytest

from riskfold.llm.chat import TURNS_PER_PART, ChatTemplate, format_conversations
from tests.llm.corpus import create_partitioned_df

# All turns in this module are synthetic test data.
MESSAGES = [("user", "hi"), ("assistant", "hi"), ("assistant", "héllo 🙂")]


def turns(spark, rows):
    return create_partitioned_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


@pytest.mark.parametrize("turns_per_part", [TURNS_PER_PART, 3])
def test_drops_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(1)
    conversations = [
        tuple(rng.choices(MESSAGES, k=rng.randint(1, 5))) for _ in range(120)
    ]
    longest = tuple(rng.choices(MESSAGES, k=200))
    conversations += [longest[:199], longest, longest, longest[::-1]]
    rows = [
        (conv_id, conv_id % 4 + position * (1 + conv_id % 3), *message)
        for conv_id, conv in enumerate(conversations)
        for position, message in enumerate(conv)
    ]
    maximal = {
        conv
        for conv in conversations
        if not any(o != conv and o[: len(conv)] == conv for o in conversations)
    }

    result_df = format_conversations(turns(spark, rows), turns_per_part=turns_per_part)
    parts_by_conv = defaultdict(list)
    for row in sorted(result_df.collect()):
        parts_by_conv[row.conv_id].append(row)
    assert set(parts_by_conv) == {conversations.index(conv) for conv in maximal}
    for conv_id, parts in parts_by_conv.items():
        conv = conversations[conv_id]
        expected_text = "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in conv
        )
        assert "".join(part.text for part in parts) == expected_text
        assert sum(part.n_turns for part in parts) == len(conv)
        assert all(part.n_turns <= turns_per_part for part in parts)
        assert {part.copies for part in parts} == {conversations.count(conv)}
        loss_texts = [
            part.text[start:end] for part in parts for start, end in part.loss_spans
        ]
        assert loss_texts == [
            f"{text}<|im_end|>\n" for role, text in conv if role == "assistant"
        ]


def test_handles_nulls_ties_duplicate_rows_and_long_turns(spark):
    long_text = "long " * 500_000
    rows = [
        *[
            (1, 0, "user", "a"),
            (1, 0, "user", "a"),
            (1, 1, None, None),
            (1, None, "system", "s"),
        ],
        *[
            (2, 5, "user", "x"),
            (2, 5, "user", "y"),
            (3, -1, "user", "y"),
            (3, -1, "user", "x"),
        ],
        *[
            (4, 0, "user", long_text),
            (5, 0, "user", long_text + "!"),
            (6, 0, "use", "r" + long_text),
        ],
        (None, 0, "user", "lost"),
    ]
    actual = format_conversations(
        turns(spark, rows), ChatTemplate("[", ":", "]")
    ).collect()
    texts = {row.conv_id: row.text for row in actual}
    assert sorted(texts) == [1, 2, 4, 5, 6] and len(actual) == 5
    assert (
        texts[1] == "[system:s][user:a][unknown:]"
        and texts[5] == f"[user:{long_text}!]"
    )
    assert texts[2] in ("[user:x][user:y]", "[user:y][user:x]")


def test_part_size_is_bounded_with_duplicate_turn_numbers(spark):
    rows = [
        (conv_id, [None, 0, 1][i % 3], "user", str(i))
        for conv_id in (1, 2)
        for i in range(600)
    ]
    rows += [(3, *row[1:]) for row in rows if row[:2] == (1, None)]
    (unsplit,) = format_conversations(turns(spark, rows)).collect()
    parts = sorted(
        format_conversations(turns(spark, rows), turns_per_part=20).collect()
    )
    assert [part[:2] for part in parts] == [(1, i) for i in range(len(parts))]
    assert max(part.n_turns for part in parts) <= 20
    assert "".join(part.text for part in parts) == unsplit.text


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(turns(spark, [])).isEmpty()
