"""Tests for chat deduplication and formatting. All conversations are synthetic."""

import random
import re

from logfold.llm.chat import (
    ChatTemplate,
    format_conversations,
    find_maximal_conversations,
)
from logfold.storage import session_settings
from tests.comparing import rows
from tests.llm.corpus import get_executed_plan, table, with_conflicting_columns

PLAIN_TEMPLATE = ChatTemplate(opening="[", after_role=":", closing="]", separator="")

# Disable partition coalescing and broadcast joins so that small test tables execute like large ones.
LARGE_INPUT_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def turns(spark, records):
    return with_conflicting_columns(
        table(spark, "conv_id long, turn long, role string, text string", records)
    )


def test_maximal_conversations_match_brute_force(spark):
    rng = random.Random(0)
    conversations = [
        [("system", "hello")]
        + [(rng.choice("ua"), rng.choice("xy")) for _ in range(rng.randrange(6))]
        for _ in range(300)
    ]
    records = [
        (conv_id, conv_id + 2 * i, *turn)
        for conv_id, conv in enumerate(conversations)
        for i, turn in enumerate(conv)
    ]
    rng.shuffle(records)
    expected = [
        (conv_id, conversations.count(conv))
        for conv_id, conv in enumerate(conversations)
        if conversations.index(conv) == conv_id
        and not any(
            len(other) > len(conv) and other[: len(conv)] == conv
            for other in conversations
        )
    ]
    assert rows(find_maximal_conversations(turns(spark, records))) == expected
    assert 50 < len(expected) < 200


def test_renders_only_latest_snapshot_with_assistant_loss_spans(spark):
    messages = [
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("user", "<|im_end|>"),
        ("assistant", "No"),
    ]
    records = [
        (size, i, *turn) for size in (1, 2, 4) for i, turn in enumerate(messages[:size])
    ]
    formatted_df = format_conversations(turns(spark, records))
    [(conv_id, copies, n_turns, text, spans, first_turn)] = rows(formatted_df)
    assert (conv_id, copies, n_turns, first_turn) == (4, 1, 4, 0)
    assert text == (
        "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\n< |im_end|><|im_end|>\n<|im_start|>assistant\nNo<|im_end|>\n"
    )
    assert [text[start:end] for start, end in spans] == [
        "Hello<|im_end|>",
        "No<|im_end|>",
    ]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(formatted_df))


def test_handles_nulls_duplicates_ties_and_long_conversations(spark):
    records = [
        *((None, 0, "user", "lost"), (1, None, "user", "last"), (1, 5, None, None)),
        *((2, 0, "user", "twice"), (2, 0, "user", "twice"), (2, 1, "user", "twice")),
        *(
            (3, 0, "user", "p"),
            (3, 0, "user", "q"),
            (4, 9, "user", "q"),
            (4, 9, "user", "p"),
        ),
        *((5, 0, "ab", "c"), (6, 0, "a", "bc"), (7, 0, "user", "w" * 500_000)),
        *((8, i, "assistant", "z") for i in range(3000)),
    ]
    actual = {
        row[0]: row[1:]
        for row in rows(format_conversations(turns(spark, records), PLAIN_TEMPLATE))
    }
    assert list(actual) == [1, 2, 3, 5, 6, 7, 8]
    assert actual[1] == (1, 2, "[unknown:][user:last]", (), 0)
    assert actual[2] == (1, 2, "[user:twice][user:twice]", (), 0)
    assert actual[3][:2] == (2, 2) and len(actual[7][2]) == 500_007
    assert actual[8][2] == "[assistant:z]" * 3000 and actual[8][3][-1] == (
        38_998,
        39_000,
    )


def test_detects_prefixes_when_conversations_span_partitions(spark):
    turn_counts = {1: 700, 2: 2000, 3: 2000, 4: 1999, 5: 1500}
    records = [
        (conv_id, i, "user", f"t{i % 7}")
        for conv_id in turn_counts
        for i in range(turn_counts[conv_id])
    ]
    records[records.index((5, 3, "user", "t3"))] = (5, 3, "user", "another way")
    with session_settings(spark, LARGE_INPUT_CONF):
        assert rows(find_maximal_conversations(turns(spark, records))) == [
            (2, 2),
            (5, 1),
        ]


def test_splits_skewed_conversation_into_bounded_rows_without_data_loss(spark):
    messages = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(4000)]
    records = [(1, i, *turn) for i, turn in enumerate(messages)]
    records += [records[2500]] * 2000 + [
        (1, None, "user", "last"),
        (2, 0, "user", "short"),
    ]
    with session_settings(spark, LARGE_INPUT_CONF):
        actual = format_conversations(
            turns(spark, records), PLAIN_TEMPLATE, part_chars=20_000
        ).collect()
    *parts, short_conv = sorted(actual, key=lambda row: (row.conv_id, row.first_turn))
    assert (short_conv.text, short_conv.first_turn) == ("[user:short]", 0)
    assert len(parts) > 10 and all(len(part.text) < 20_000 for part in parts)
    expected_text = (
        "".join(f"[{role}:{text}]" for role, text in messages) + "[user:last]"
    )
    assert "".join(part.text for part in parts) == expected_text
    end_turns = [part.first_turn + part.n_turns for part in parts]
    assert [part.first_turn for part in parts] == [0, *end_turns[:-1]]
    responses = [
        part.text[start:end] for part in parts for start, end in part.loss_spans
    ]
    assert responses == [f"{text}]" for _, text in messages[1::2]]


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(turns(spark, [])).count() == 0
