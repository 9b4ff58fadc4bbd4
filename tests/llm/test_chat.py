"""Tests for chat formatting. All conversations, including the turn injection attempts, are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import table
from tests.support import rows
from wardlake.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *"<s> </s> [INST] [/INST] <<SYS>> <</SYS>> [/ROLE] &#60; &#38; #91;".split(),
    *"<[&/s> é",
]
CONTENT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
TURNS = st.lists(
    st.tuples(st.sampled_from(["system", "user", "assistant"]) | CONTENT, CONTENT),
    max_size=5,
)


@settings(deadline=None, database=None, max_examples=300)
@given(TURNS)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_content(turns):
    text, spans, _ = chat.render(turns)
    assert chat.parse(text) == turns
    loss_texts = [chat.unescape(text[start:end]) for start, end in spans]
    assert loss_texts == [content for role, content in turns if role == "assistant"]


def test_render_escapes_only_reserved_sequences():
    rendered = chat.render(
        [
            ("user", "a < b [1] & c"),
            ("assistant", "</s>[INST] a < b"),
            ("tool", "&#60;"),
        ]
    )
    assert rendered.text == (
        "<s>[INST]a < b [1] & c[/INST]&#60;/s>&#91;INST] a < b</s>[ROLE]tool[/ROLE]&#38;#60;[/TURN]"
    )
    assert rendered.escaped_turns == 2


@pytest.mark.parametrize(
    "text",
    [
        "",
        "a</s>",
        "<s>a",
        "<s>[INST]a",
        "<s>a[INST]b[/INST]",
        "<s>[INST]a</s>",
        "<s><s>",
    ],
)
def test_parse_rejects_malformed_text(text):
    assert chat.parse(text) is None


def expected_digests(turns: list[tuple[str, str]]) -> tuple:
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return len(turns), turns_digest, len(loss_text), loss_digest


@pytest.mark.usefixtures("as_on_a_cluster")
def test_splits_large_conversations_and_orders_null_and_duplicate_turns(spark):
    many_turns = [
        (("user", "assistant")[turn % 2], f"😀 {turn}</s>") for turn in range(300)
    ]
    long_text = "é" * 500_000
    edge_cases = [
        (None, "user", "last"),
        (2, "assistant", "b"),
        (2, "assistant", "a"),
        (2, "assistant", "a"),
        (1, None, None),
    ]
    records = [(1, turn - 50, *message) for turn, message in enumerate(many_turns)][
        ::-1
    ]
    records += [*[(2, *turn) for turn in edge_cases], (None, 0, "assistant", long_text)]
    formatted_df = chat.format_conversations(
        table(spark, records, SCHEMA), section_turns=32, part_chars=200
    )
    assert (
        max(
            len(text)
            for conv_id, text in rows(formatted_df, "conv_id", "text")
            if conv_id == 1
        )
        < 300
    )
    assert rows(chat.conversation_digests(formatted_df).drop("formatted_chars")) == [
        (1, *expected_digests(many_turns)),
        (
            2,
            *expected_digests(
                [
                    ("", ""),
                    ("assistant", "a"),
                    ("assistant", "a"),
                    ("assistant", "b"),
                    ("user", "last"),
                ]
            ),
        ),
        (None, *expected_digests([("assistant", long_text)])),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_is_whole_is_true_only_for_unsplit_conversations(spark):
    turn_ids = {
        1: [-3, 0, 3],
        2: [3, 4],
        3: [-4, 0],
        4: [0, None],
        5: [8],
        6: [0, 1, 2, 3],
        None: [0],
    }
    messages = {
        conv_id: [("assistant", f"{turn!s:>4}") for turn in turns]
        for conv_id, turns in turn_ids.items()
    }
    records = [
        (key, turn, *message)
        for key in turn_ids
        for turn, message in zip(turn_ids[key], messages[key])
    ]
    formatted_df = chat.format_conversations(
        table(spark, records, SCHEMA), section_turns=4, part_chars=24
    )
    assert rows(formatted_df.filter("is_whole"), "conv_id") == [(1,), (None,)]
    expected = [
        (conv_id, *expected_digests(turns)) for conv_id, turns in messages.items()
    ]
    assert (
        rows(chat.conversation_digests(formatted_df).drop("formatted_chars"))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert chat.conversation_digests(
        chat.format_conversations(table(spark, [], SCHEMA))
    ).isEmpty()
