"""Tests for resolving chat events into messages and for chat template round trips. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest

from linkloom.errors import InputError
from linkloom.llm.chat import (
    ChatTemplate,
    compute_chat_digests,
    resolve_messages,
    format_chats,
)
from tests.llm.corpus import assert_no_python_udfs, create_documents_df, generate_text
from tests.support import (
    collect_as_dict,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    table,
)

EVENT_SCHEMA = "conv_id long, turn long, message_id int, seq long, kind string, role string, text string"
OTHER_TEMPLATE = ChatTemplate(
    "<|im_start|>", "<|im_sep|>", "<|im_end|>", reserved=("###", "$1")
)


def make_start_events(turns):
    """Build one start event for each (conv_id, turn, role, text) tuple."""
    return [
        (conv_id, turn, 0, 0, "start", role, text)
        for conv_id, turn, role, text in turns
    ]


def test_formats_example_conversation(spark):
    events = [
        (1, 0, 0, 1, "start", "user", "Helo"),
        (1, 1, 0, 2, "start", "assistant", None),
        (1, 1, 0, 3, "delta", None, "Eh?"),
        (1, 0, 0, 4, "edit", None, "Hello </s> 😀"),
        (1, 1, 0, 5, "regenerate", None, ""),
        (1, 1, 0, 7, "delta", None, " [INST]"),
        (1, 1, 0, 6, "delta", None, "Hi"),
        (1, 1, 0, 6, "delta", None, "Hi"),
        (1, 1, 0, 8, "rating", None, "good"),
        (1, 2, 0, 9, "start", "user", "Never mind"),
        (1, 2, 0, 10, "delete", None, None),
    ]
    formatted_df = format_chats(table(spark, events, EVENT_SCHEMA))
    assert get_physical_plan(formatted_df).count("Exchange") == 1
    text = r"<s>user[TEXT]Hello <\/s> 😀</s><s>assistant[TEXT]Hi [\INST]</s>"
    assert collect_rows(formatted_df) == [
        (1, 0, 2, text, [{"start": text.index("Hi"), "size": 10}])
    ]
    assert_no_python_udfs(formatted_df)


def test_resolved_messages_match_sequential_replay(spark):
    rng, events, messages = random.Random(0), [], {}
    for seq in range(1_500):
        message_key = (
            rng.choice([1, 2, None]),
            rng.randrange(30),
            rng.choice([0, 1, None]),
        )
        kind = rng.choices(
            ["start", "delta", "edit", "regenerate", "delete"], [1, 8, 1, 1, 1]
        )[0]
        role, text = rng.choice([None, None, "user", "assistant"]), rng.choice(
            [None, "", generate_text(seq, 2)]
        )
        events += [(*message_key, seq, kind, role, text)] * rng.choice([1, 1, 2])
        old_role, old_text, deleted = messages.get(message_key, ("", "", False))
        state = (
            (old_text + (text or ""), deleted)
            if kind == "delta"
            else (text or "", kind == "delete")
        )
        messages[message_key] = (role or old_role, *state)
    rng.shuffle(events)
    expected = [
        (*message_key, role, text)
        for message_key, (role, text, deleted) in messages.items()
        if not deleted
    ]
    assert_same_rows(
        collect_rows(
            resolve_messages(create_documents_df(spark, events, EVENT_SCHEMA), 7).drop(
                "part"
            )
        ),
        expected,
    )


def test_ties_and_nulls_are_ordered_deterministically(spark):
    events = [
        (1, None, 0, seq, "delta", "user", text)
        for seq, text in [(1, "c"), (1, "b"), (None, "lost"), (2, "d")]
    ]
    events += [
        (1, None, 0, 1, "start", None, "a"),
        (1, 5, 0, 0, "start", None, "first"),
        (1, 6, 0, 0, None, "x", "x"),
    ]
    parts = sorted(
        collect_rows(
            format_chats(create_documents_df(spark, events, EVENT_SCHEMA)).select(
                "part", "formatted"
            )
        )
    )
    assert [text for _, text in parts] == [
        "<s>[TEXT]first</s>",
        "<s>user[TEXT]abcd</s>",
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), OTHER_TEMPLATE])
def test_adversarial_text_round_trips(spark, template):
    rng = random.Random(0)
    markers = [
        template.turn_start,
        template.role_end,
        template.turn_end,
        *template.reserved,
    ]
    fragments = [
        *markers,
        *(m[:2] for m in markers),
        *(m[2:] for m in markers),
        "\\",
        "\\\\",
        "\n",
        "\r",
        "😀",
        "\x00",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns = [
        (
            c,
            t,
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for c in range(200)
        for t in range(4)
    ]
    parts_df = format_chats(
        create_documents_df(spark, make_start_events(turns), EVENT_SCHEMA), template
    )
    parsed_columns = [
        template.read_turns("formatted"),
        template.read_masked("formatted", "loss_spans"),
    ]
    actual = collect_as_dict(parts_df.select("conv_id", "formatted", *parsed_columns))
    for conv_id in range(200):
        (text, parsed_turns, masked), expected = actual[conv_id], [
            turn[2:] for turn in turns[4 * conv_id : 4 * conv_id + 4]
        ]
        assert [(turn["role"], turn["text"]) for turn in parsed_turns] == expected
        assert masked == "".join(
            content for role, content in expected if role == "assistant"
        )
        assert [text.count(marker) for marker in markers] == [4, 4, 4] + [0] * len(
            template.reserved
        )


def test_splitting_long_conversation_preserves_content(spark):
    turns = [
        (1, turn, ["user", "assistant"][turn % 2], generate_text(turn, 3))
        for turn in range(-5, 2_000)
    ]
    turns.append((1, 2_001, "assistant", generate_text("long", 50_000)))
    parts_df = format_chats(
        create_documents_df(spark, make_start_events(turns), EVENT_SCHEMA),
        turns_per_part=100,
    )
    assert max(collect_rows(parts_df.select("n_turns"))) == (105,)
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
    masked = "".join(text for *_, role, text in turns if role == "assistant")
    transcript_hash, masked_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, masked)
    )
    assert collect_rows(compute_chat_digests(parts_df)) == [
        (
            1,
            len(turns),
            transcript_hash,
            len(masked),
            masked_hash,
            len(transcript) + 11 * len(turns),
        )
    ]


def test_digests_do_not_depend_on_which_conversations_are_split(spark, cramped_spark):
    turn_ranges = {
        1: range(3),
        2: range(30),
        3: range(8, 11),
        4: range(-9, 2),
        None: range(6),
    }
    turns = [
        (c, t, ["user", "assistant"][t % 2], generate_text(t, 3))
        for c, span in turn_ranges.items()
        for t in span
    ]
    unsplit_df = compute_chat_digests(
        format_chats(create_documents_df(spark, make_start_events(turns), EVENT_SCHEMA))
    )
    split_df = compute_chat_digests(
        format_chats(
            create_documents_df(cramped_spark, make_start_events(turns), EVENT_SCHEMA),
            turns_per_part=4,
        )
    )
    assert collect_as_dict(split_df) == collect_as_dict(unsplit_df)


def test_empty_log(spark):
    assert (
        collect_rows(
            compute_chat_digests(
                format_chats(create_documents_df(spark, [], EVENT_SCHEMA))
            )
        )
        == []
    )


@pytest.mark.parametrize("marker", ["\n", "a\\b", "<s>", "##", ">>x", "x<s>y"])
def test_rejects_ambiguous_templates(marker):
    with pytest.raises(InputError):
        ChatTemplate(role_end=marker)
