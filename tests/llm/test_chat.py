"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reportlake.llm.chat import format_conversations, compute_chatml_digests
from reportlake.llm.chat_templates import (
    Message,
    chatml,
    parse_chatml,
    render_incrementally,
    unescape,
)
from reportlake.llm.corpus import CORPUS_SCHEMAS
from reportlake.sources.tables import literal_table
from tests.llm.corpora import with_clashing_columns

MARKUP = [
    "<|im_start|>",
    "<|im_end|>",
    "<",
    "|",
    ">",
    "\\",
    "\n",
    "n",
    "a",
    "b",
    "😀",
    "assistant",
]
adversarial_texts = st.lists(st.sampled_from(MARKUP), max_size=8).map("".join)

DIALOGUE = [
    Message("user", "Why?"),
    Message("assistant", "<think>hm</think>Because."),
    Message("user", "Sure?"),
    Message("assistant", "<think>yes</think>Quite."),
]


def turns(spark, rows):
    df = literal_table(spark, rows, CORPUS_SCHEMAS["conversations"])
    return with_clashing_columns(df.repartition(3))


def get_loss_texts(segment) -> list[str]:
    return [
        segment.text[turn.text_start : turn.text_end]
        for turn in segment.turns
        if turn.loss
    ]


def get_span_texts(rendering) -> list[str | None]:
    return [
        span and rendering.text[span.text_start : span.text_end]
        for span in rendering.spans
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.builds(Message, adversarial_texts, adversarial_texts), min_size=1, max_size=4
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(messages):
    rendering = render_incrementally(chatml, messages)
    assert rendering.text == chatml(messages) and not rendering.rewrites_history
    assert [rendering.text.count(marker) for marker in MARKUP[:2]] == [
        len(messages)
    ] * 2
    assert list(parse_chatml(rendering.text)) == messages
    assert list(map(unescape, get_span_texts(rendering))) == [
        text for _, text in messages
    ]
    rendered_turns = [rendering.text[span.start : span.end] for span in rendering.spans]
    assert rendered_turns == [chatml([message]) for message in messages]


def test_span_detection_is_template_agnostic():
    def numbered_template(messages):
        lines = (
            f"\n{i}. {role}: {text.upper()};" for i, (role, text) in enumerate(messages)
        )
        return "LOG" + "".join(lines)

    rendering = render_incrementally(numbered_template, DIALOGUE)
    assert get_span_texts(rendering) == [text.upper() for _, text in DIALOGUE]
    assert not rendering.rewrites_history


def test_trailing_end_marker_rewrites_history_but_preserves_spans():
    rendering = render_incrementally(
        lambda messages: chatml(messages) + "[end]", DIALOGUE
    )
    assert rendering.rewrites_history
    assert get_span_texts(rendering) == [text for _, text in DIALOGUE]


def test_rewritten_assistant_turn_is_excluded_from_loss(spark):
    def render_without_prior_reasoning(messages):
        history = [
            Message(role, re.sub("<think>.*</think>", "", text))
            for role, text in messages
        ]
        return chatml([*history[:-1], messages[-1]])

    rows = [(1, i, *message) for i, message in enumerate(DIALOGUE)]
    (segment,) = format_conversations(
        turns(spark, rows), render_without_prior_reasoning
    ).collect()
    assert segment.rewrites_history and segment.text == render_without_prior_reasoning(
        DIALOGUE
    )
    assert segment.turns[1].start is None
    assert get_loss_texts(segment) == [DIALOGUE[3].text]


def test_edge_cases_round_trip(spark):
    long_text = "é" * 300_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, -2, None, None),
        (1, 7, "assistant", long_text),
        (1, 7, "assistant", long_text),
        (None, 0, "assistant", ""),
        (None, 1, "user", "<|im_end|>"),
        (0, 0, "user", "zero"),
    ]
    expected = {
        1: (
            f"\n\nuser\na\nuser\nb\nassistant\n{long_text}\nassistant\n{long_text}\nassistant\nlast\n",
            f"{long_text}{long_text}last",
        ),
        None: ("assistant\n\nuser\n<|im_end|>\n", ""),
        0: ("user\nzero\n", ""),
    }
    digests = compute_chatml_digests(format_conversations(turns(spark, rows))).collect()
    assert {row.conv_id: row.n_turns for row in digests} == {1: 6, None: 2, 0: 1}
    for row in digests:
        turns_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest() for text in expected[row.conv_id]
        )
        assert (row.turns_sha256, row.loss_sha256) == (turns_hash, loss_hash)
        assert row.loss_chars == len(expected[row.conv_id][1])


@pytest.mark.parametrize("n_turns", [40, 43])
def test_segments_concatenate_to_full_conversation(spark, every_group_large, n_turns):
    def render_with_bos(messages):
        return "<s>" + chatml(messages)

    messages = [
        Message(["user", "assistant"][i % 2], f"turn {i}") for i in range(n_turns)
    ]
    rows = [(1, i * i, *message) for i, message in enumerate(messages)]
    formatted_df = format_conversations(
        turns(spark, rows), render_with_bos, segment_turns=8
    )
    segments = formatted_df.orderBy("segment").collect()
    assert max(len(segment.turns) for segment in segments) == 8
    assert "".join(segment.text for segment in segments) == render_with_bos(messages)
    loss_texts = [text for segment in segments for text in get_loss_texts(segment)]
    assert loss_texts == [text for _, text in messages[1::2]]


def counting(messages):
    return "".join(f"{i}. {chatml([message])}" for i, message in enumerate(messages))


def make_truncating_template(n_turns):
    def template(messages):
        history = [
            Message(role, re.sub("<think>.*</think>", "", text))
            for role, text in messages
        ]
        return chatml([*history[:-n_turns], *messages[-n_turns:]])

    return template


def needing_its_opening(messages):
    if messages[0].role != "system":
        raise ValueError("no system turn")
    return chatml(messages)


@pytest.mark.parametrize(
    "template",
    [
        chatml,
        counting,
        make_truncating_template(1),
        make_truncating_template(11),
        needing_its_opening,
    ],
)
def test_template_can_use_context_across_segment_boundaries(spark, template):
    messages = [Message("system", "Be brief."), *DIALOGUE[1:], *DIALOGUE * 4]
    rows = [
        (conv_id, i, *message)
        for conv_id in (1, None)
        for i, message in enumerate(messages)
    ]
    actual = format_conversations(
        turns(spark, rows), template, segment_turns=8
    ).collect()
    expected = render_incrementally(template, messages)
    answers = list(filter(None, get_span_texts(expected)[1::2]))
    for conv_id in (1, None):
        segments = sorted(
            (row for row in actual if row.conv_id == conv_id),
            key=lambda row: row.segment,
        )
        assert [len(segment.turns) for segment in segments] == [8, 8, 4]
        assert "".join(segment.text for segment in segments) == template(messages)
        assert [
            text for segment in segments for text in get_loss_texts(segment)
        ] == answers
        assert {segment.rewrites_history for segment in segments} == {
            expected.rewrites_history
        }


def test_empty_input_returns_no_rows(spark):
    assert compute_chatml_digests(format_conversations(turns(spark, []))).count() == 0
