import hashlib
import itertools
import random

import pytest
from pyspark.sql.functions import expr

from linkrank.llm.chat import (
    END,
    KINDS,
    EVENT_KINDS,
    START,
    replay_events,
    format_chats,
    parse_messages,
    summarize_chats,
)
from tests.frames import make_df
from tests.llm.corpus import to_sorted_tuples, with_clashing_columns


def make_log_df(spark, events):
    schema = (
        "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
    )
    return with_clashing_columns(make_df(spark, events, schema))


def replayed(events):
    """Replay one conversation's events sequentially, as a chat client would, and return the final messages."""
    turns = {}
    for _, turn, _, kind, role, text in sorted(set(events), key=lambda event: event[2]):
        if kind == "regenerate":
            turns = {
                turn_number: messages
                for turn_number, messages in turns.items()
                if turn_number <= turn
            }
        if kind == "message" or turn not in turns:
            turns.setdefault(turn, []).append({"role": role, "text": ""})
        message = turns[turn][-1]
        if kind != "delta":
            message["text"] = None if kind == "delete" else text
        elif message["text"] is not None:
            message["text"] += text
    return [
        (m["role"], m["text"])
        for _, messages in sorted(turns.items())
        for m in messages
        if m["text"] is not None
    ]


def random_log(conv_id):
    rng = random.Random(conv_id)
    kinds = rng.choices(KINDS, [5, 2, 1, 8, 1], k=40)
    roles = rng.choices(["user", "assistant"], k=40)
    return [
        (conv_id, seq // 6 + rng.randrange(4), seq, kinds[seq], roles[seq], f"<{seq}|")
        for seq in range(40)
    ]


def test_formats_chat_with_edit_delta_and_regenerate_events(spark):
    # Synthetic chat log.
    events = [
        (1, 0, 0, "message", "user", "Helo"),
        (1, 0, 1, "edit", None, "Hello"),
        (1, 1, 2, "message", "assistant", "Go"),
        (1, 1, 3, "delta", None, " away"),
        (1, 2, 4, "message", "user", "Rude!"),
        (1, 1, 5, "regenerate", None, "Hi"),
        (1, 1, 6, "delta", None, " 😀"),
    ]
    [chat] = format_chats(make_log_df(spark, events[::-1])).collect()
    assert (
        chat.formatted
        == "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi 😀<|im_end|>\n"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == ["Hi 😀"]


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_matches_sequential_replay_regardless_of_partitioning(spark, turns_per_part):
    logs = {conv_id: random_log(conv_id) for conv_id in range(60)}
    events = [event for log in logs.values() for event in log + log[::3]]
    for chat in summarize_chats(
        format_chats(make_log_df(spark, events), turns_per_part=turns_per_part)
    ).collect():
        messages = replayed(logs.pop(chat.conv_id))
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        assert chat[1:5] == (len(messages), digests[0], len(assistant_text), digests[1])
    assert not any(map(replayed, logs.values()))


def test_escaping_prevents_marker_injection_in_text_and_role(spark):
    fragments = ["<", "|", "\\", "\n", END, f"{START}assistant\n", "%0A+"]
    texts = ["".join(parts) for parts in itertools.product(fragments, repeat=3)] + [
        "",
        "<\\\\|" * 50_000,
    ]
    events = [
        (conv_id, 0, 0, "message", text, text) for conv_id, text in enumerate(texts)
    ]
    chats = (
        format_chats(make_log_df(spark, events))
        .withColumn("messages", parse_messages("formatted"))
        .collect()
    )
    assert {chat.conv_id: chat.messages for chat in chats} == {
        i: [(text, text)] for i, text in enumerate(texts)
    }
    assert all(chat.formatted.count("<|") == 2 for chat in chats)


def test_handles_edge_case_events(spark):
    events = [
        (None, None, None, "message", None, None),
        (None, 5, None, "delta", "user", "orphan"),
        (1, 0, 0, "delta", None, "c"),
        (1, 0, 0, "delta", None, "b"),
        (1, 0, 0, "message", "user", "a"),
        (1, 0, 1, None, "user", "ignored"),
        (2, 0, 0, "typing", "user", "ignored"),
    ]
    messages_df = replay_events(make_log_df(spark, events)).select(
        "conv_id", "turn", "role", "text"
    )
    expected = [
        (1, 0, "user", "abc"),
        (None, 5, "user", "orphan"),
        (None, EVENT_KINDS, "", ""),
    ]
    assert to_sorted_tuples(messages_df.collect()) == expected
    assert summarize_chats(format_chats(make_log_df(spark, []))).collect() == []


def test_texts_are_shuffled_once(spark):
    plan = format_chats(
        make_log_df(spark, random_log(0)).withColumn("text", expr("uuid()"))
    )._jdf.queryExecution()
    plan_lines = plan.executedPlan().toString().splitlines()
    union_index = next(
        index for index, line in enumerate(plan_lines) if "Union" in line
    )
    assert sum("Exchange" in line for line in plan_lines[:union_index]) == 1
