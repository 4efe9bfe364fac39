"""Render black-box chat templates and locate each turn in their output.

A template is any function from a list of messages to a string. Nothing is assumed about its
markup. The conversation is re-rendered after each turn, and the newly appended output is that
turn's span. If the earlier output changed too, the template *rewrites history*, for example by
dropping the reasoning from earlier responses.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple


class Message(NamedTuple):
    """One turn of a conversation."""

    role: str
    text: str


Template = Callable[[Sequence[Message]], str]


class Span(NamedTuple):
    """End-exclusive code point offsets of a turn and its text in the rendered output."""

    start: int
    end: int
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    """Rendered output with a span for each turn, or ``None`` if the turn was rewritten."""

    text: str
    spans: list[Span | None]
    rewrites_history: bool


_CHATML_TURN_PATTERN = re.compile(
    r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)")


def escape(text: str) -> str:
    r"""Escape ``\`` as ``\\`` and ``<|`` as ``<\|`` so that text cannot contain special tokens."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Reverse :func:`escape` and the escaping of newlines in roles."""
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def chatml(messages: Sequence[Message]) -> str:
    """Render messages as ChatML, escaping roles and texts."""
    turns = (
        (escape(role).replace("\n", "\\n"), escape(text)) for role, text in messages
    )
    return "".join([f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns])


def parse_chatml(rendered: str) -> Iterator[Message]:
    """Parse the output of :func:`chatml` back into messages."""
    return (
        Message(*map(unescape, match.groups()))
        for match in _CHATML_TURN_PATTERN.finditer(rendered)
    )


def _common_prefix_length(left: str, right: str) -> int:
    if right.startswith(left):
        return len(left)
    return bisect_left(
        range(len(left)), True, key=lambda i: not right.startswith(left[: i + 1])
    )


def _locate_text(
    template: Template, messages: Sequence[Message], output: str, start: int
) -> Span:
    """Locate the last turn's text by substituting two probe strings and diffing the outputs.

    A template may transform the text, but if it also changes the surrounding markup or omits the
    text, the text span is empty.
    """
    *history, (role, _) = messages
    output_a, output_b = (
        template([*history, Message(role, probe)])[start:] for probe in "ab"
    )
    prefix = output_a[: _common_prefix_length(output_a, output_b)]
    suffix = output_a[
        len(output_a) - _common_prefix_length(output_a[::-1], output_b[::-1]) :
    ]
    text_start = start + len(prefix)
    text_end = len(output) - len(suffix)
    markup_matches = (
        output.startswith(prefix, start)
        and output.endswith(suffix)
        and text_start <= text_end
    )
    if output_a == output_b or not markup_matches:
        text_start = text_end = len(output)
    return Span(start, len(output), text_start, text_end)


def _truncate_span(span: Span | None, max_end: int) -> Span | None:
    """Truncate a span at ``max_end``, or return ``None`` if that would cut off any of its text."""
    if span is None or span.end <= max_end:
        return span
    return span._replace(end=max_end) if span.text_end <= max_end else None


def render_incrementally(
    template: Template, messages: Sequence[Message], context: Sequence[Message] = ()
) -> Rendering:
    """Render each prefix of ``messages`` and diff consecutive outputs to find the turn spans.

    Returns the final rendering. If other turns precede ``messages``, pass the most recent ones as
    ``context``; their part of the output is excluded.
    """
    output = template(context) if context else ""
    context_length, spans, rewrites_history = len(output), [], False
    for count in range(1, len(messages) + 1):
        prefix = [*context, *messages[:count]]
        previous, output = output, template(prefix)
        common_length = _common_prefix_length(previous, output)
        if common_length < len(previous):
            rewrites_history, context_length = True, min(context_length, common_length)
            spans = [_truncate_span(span, common_length) for span in spans]
        spans.append(_locate_text(template, prefix, output, common_length))
    spans = [
        span and Span(*(position - context_length for position in span))
        for span in spans
    ]
    return Rendering(output[context_length:], spans, rewrites_history)
