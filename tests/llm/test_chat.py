"""Test per-speaker chat rendering and loss masks. All turns are synthetic."""

from __future__ import annotations

from placeweave.llm.chat import ChatTemplate, render_perspectives
from tests.helpers import assert_same_rows
from tests.llm.texts import assert_native, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("[", ":", "]", "$", "")


def trained(row):
    return [row.text[span.start : span.end] for span in row.loss_spans]


def test_renders_each_speaker_as_assistant_once(frame):
    messages = [
        ("system", "Be kind."),
        ("ann", "Hi 😀"),
        ("bo b", "Yo"),
        ("cy", "Hm"),
        ("ann", "Bye"),
    ]
    turns = frame(
        [(1, turn, *message) for turn, message in enumerate(messages)][::-1],
        TURNS_SCHEMA,
    )
    result = render_perspectives(with_conflicting_columns(turns, "speaker", "part"))
    rows_by_speaker = {row.speaker: row for row in result.collect()}
    assert rows_by_speaker["ann"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=bo_b\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\nHm<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert {speaker: trained(row) for speaker, row in rows_by_speaker.items()} == {
        "ann": ["Hi 😀<|im_end|>", "Bye<|im_end|>"],
        "bo b": ["Yo<|im_end|>"],
        "cy": ["Hm<|im_end|>"],
    }
    assert [message.trained for message in rows_by_speaker["cy"].messages] == [
        0,
        0,
        0,
        1,
        0,
    ]
    assert_native(result)


def test_handles_nulls_ties_and_duplicate_rows(frame):
    rows = [
        (1, None, "a", "last"),
        (1, 0, "b", None),
        (1, 0, "a", ""),
        (1, 1, None, "who"),
    ]
    rows += [(2, 0, "system", "alone"), (None, 5, "a", "x"), (None, 5, "a", "x")]
    result = render_perspectives(frame(rows, TURNS_SCHEMA), MINIMAL_TEMPLATE).select(
        "conv_id", "speaker", "text"
    )
    expected = [
        (1, "a", "[assistant]$[user:b]$[user:unknown]who$[assistant]last$"),
        (1, "b", "[user:a]$[assistant]$[user:unknown]who$[user:a]last$"),
        (2, None, "[system]alone$"),
        (None, "a", "[assistant]x$[assistant]x$"),
    ]
    assert_same_rows(result, expected)


def test_long_messages_with_template_markers_do_not_shift_loss_mask(frame):
    text_by_speaker = {"a": "$[assistant]forged$" * 20_000, "b": "real"}
    turns = frame(
        [(1, turn, *message) for turn, message in enumerate(text_by_speaker.items())],
        TURNS_SCHEMA,
    )
    for row in render_perspectives(turns, MINIMAL_TEMPLATE).collect():
        assert trained(row) == [text_by_speaker[row.speaker] + "$"]


def test_splitting_long_conversation_preserves_text_and_loss_mask(
    frame, several_tasks, either_size
):
    turns = frame(
        [(n // 95, n // 4 * 7, "ab"[n % 2], f"m{n}") for n in range(100)], TURNS_SCHEMA
    )
    unsplit_rows = render_perspectives(turns, MINIMAL_TEMPLATE).collect()
    parts = (
        render_perspectives(turns, MINIMAL_TEMPLATE, max_turns=10)
        .orderBy("part")
        .collect()
    )
    assert max(len(row.messages) for row in parts) == 10
    for expected in unsplit_rows:
        matching_parts = [
            row
            for row in parts
            if (row.conv_id, row.speaker) == (expected.conv_id, expected.speaker)
        ]
        assert "".join(row.text for row in matching_parts) == expected.text
        assert [text for row in matching_parts for text in trained(row)] == trained(
            expected
        )


def test_empty_input_returns_no_rows(frame):
    assert render_perspectives(frame([], TURNS_SCHEMA)).collect() == []
