"""Tests for formatting and decoding conversations. All turns, including injection attempts, are synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgelens.llm import chat, queries
from lodgelens.llm.chat import ChatCodec, ChatTemplate
from lodgelens.llm.settings import load_byte_ranks
from tests.llm.corpus import EDGE_CASE_TEXTS, sha256, with_clashing_columns
from tests.support.frames import assert_same_rows, read_stored_rows, table

TEMPLATE = ChatTemplate()
CONTROLS = [*TEMPLATE.markers, *TEMPLATE.foreign]
TEXTS = st.lists(
    st.sampled_from([*CONTROLS, "\\", "<", "/s>", "s>", "\n", " ", "é", "😀"]),
    max_size=8,
).map("".join)
TURN_COLUMNS = "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture(scope="module")
def codec():
    return ChatCodec(load_byte_ranks())


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        formatted = "".join(
            f"<|role|>{TEMPLATE.escape(role)}<|text|>{TEMPLATE.escape(text)}</s>"
            for role, text in turns
        )
        turns_digest = sha256("".join(f"{role}\n{text}\n" for role, text in turns))
        yield conv_id, len(turns), turns_digest, len(assistant_text), sha256(
            assistant_text
        ), len("<s>" + formatted)


@settings(deadline=None)
@given(
    turns=st.lists(
        st.fixed_dictionaries({"role": st.just("assistant") | TEXTS, "text": TEXTS}),
        min_size=1,
    )
)
def test_any_text_round_trips_without_injecting_special_tokens(codec, turns):
    ids, mask, formatted = codec.assemble(turns, begins=True)
    marker_counts = [1, *[len(turns)] * 3]
    assert [formatted.count(control) for control in CONTROLS] == marker_counts + [
        0
    ] * len(TEMPLATE.foreign)
    assert [
        np.count_nonzero(ids == reserved_id) for reserved_id in codec.reserved
    ] == marker_counts
    assert not mask[ids >= codec.reserved[0]].any()
    assert codec.read(ids, mask) == (
        turns,
        "".join(turn["text"] for turn in turns if turn["role"] == "assistant"),
    )


def test_loss_mask_can_include_assistant_end_token():
    codec = ChatCodec(load_byte_ranks(), ChatTemplate(trains_end=True))
    ids, mask, _ = codec.assemble(
        [{"role": "user", "text": "hi"}, {"role": "assistant", "text": ""}], begins=True
    )
    assert ids[mask].tolist() == [codec.reserved[3]] and mask[-1]


def test_splits_long_conversations_and_handles_edge_case_rows(
    spark, codec, either_size
):
    rows = [
        (1, turn // 3, ("user", "assistant")[turn % 2], f"turn {turn % 50} </s>")
        for turn in range(150)
    ]
    rows += [(2, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (5, 0, "user", "same")
    ] * 40
    rows += [
        (3, None, "assistant", "last"),
        (3, 7, None, "first"),
        (None, None, None, None),
        (None, 0, "tool", "x"),
    ]
    sequences = chat.format_conversations(
        with_clashing_columns(table(spark, TURN_COLUMNS, rows[::-1])), codec, 500
    )
    parts = chat.decode_conversations(sequences, codec)
    assert parts.selectExpr("max(size(turns))").first()[0] <= 13
    assert_same_rows(chat.compute_conversation_digests(parts), expected_digests(rows))


def test_empty_input_returns_no_rows(spark):
    assert (
        queries.round_trip_conversations(table(spark, TURN_COLUMNS, [])).collect() == []
    )


def test_stored_conversations_round_trip(spark, data_dir):
    rows = [tuple(row.values()) for row in read_stored_rows(data_dir, "conversations")]
    assert_same_rows(queries.chat_round_trip(spark, data_dir), expected_digests(rows))
