"""Format conversations for fine-tuning and compute the spans for the loss mask.

Rendering every prefix takes quadratic time, and conversation length is unbounded. Long
conversations are therefore split into segments that are rendered independently, each with the last
turns of the previous segment as context. This is exact for ChatML, which renders each turn in
isolation. For any other template, the segments are validated against one rendering of the whole
conversation. If they differ, or history was rewritten, rendering falls back to the full prefixes.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from contextlib import suppress
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reportlake.llm.chat_templates import (
    Message,
    Rendering,
    Span,
    Template,
    chatml,
    parse_chatml,
    render_incrementally,
    unescape,
)
from reportlake.llm.corpus import sanitize_text
from reportlake.operators.ordered import BAND, look_back, with_range_bands
from reportlake.operators.skew import apply_by_group_size

_ROWS_PER_BATCH = 256
_REWRITTEN_TURN_FIELDS = {"loss": False}
_SEGMENTS_SCHEMA = (
    "conv_id long, segment long, text string, rewrites_history boolean, "
    "turns array<struct<turn: long, role: string, loss: boolean, "
    "start: long, end: long, text_start: long, text_end: long>>"
)
_DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, rewrites_history boolean"
)


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _to_record_batches(
    records: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while rows := list(islice(records, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _group_into_segments(
    turns_df: DataFrame, segment_turns: int, context_turns: int
) -> DataFrame:
    """Collect the ordered ``turns`` of each segment, starting with its context turns."""
    group_keys = ["lacks_id", "id"]
    order_cols = ["lacks_turn", "turn", "role", "text"]
    conv_id = F.col("conv_id").cast("long")
    turn = F.col("turn").cast("long")
    normalized_df = turns_df.select(
        conv_id.isNull().alias("lacks_id"),
        F.zeroifnull(conv_id).alias("id"),
        turn.isNull().alias("lacks_turn"),
        turn.alias("turn"),
        sanitize_text("role"),
        sanitize_text(),
    )

    def add_position(df: DataFrame, is_large: bool) -> DataFrame:
        banded_df = with_range_bands(df, group_keys, order_cols) if is_large else df
        return look_back(
            banded_df, group_keys, order_cols, sums={"position": F.lit(1)}
        ).drop(BAND)

    own_segment = F.expr(f"position DIV {segment_turns}")
    last_segment = F.expr(f"(position + {context_turns}) DIV {segment_turns}")
    turn_struct = F.struct(
        "position",
        (F.col("segment") == own_segment).alias("own"),
        "turn",
        "role",
        "text",
    )
    return (
        apply_by_group_size(normalized_df, group_keys, add_position)
        .withColumn("segment", F.explode(F.sequence(own_segment, last_segment)))
        .groupBy(*group_keys, "segment")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .where(F.array_contains("turns.own", True))
        .select(
            F.when(~F.col("lacks_id"), F.col("id")).alias("conv_id"), "segment", "turns"
        )
    )


def _get_messages(segment: dict, own: bool = True) -> list[Message]:
    return [
        Message(turn["role"], turn["text"])
        for turn in segment["turns"]
        if turn["own"] == own
    ]


def _render_segment(template: Template, segment: dict) -> Rendering:
    return render_incrementally(
        template, _get_messages(segment), _get_messages(segment, own=False)
    )


def _split_rendering(rendering: Rendering, segment_turns: int) -> Iterator[Rendering]:
    """Split a rendering into segments, each starting at its first turn that still has a span."""
    turn_offsets = range(0, len(rendering.spans), segment_turns)
    boundaries = [
        next(filter(None, rendering.spans[offset:])).start
        for offset in turn_offsets[1:]
    ]
    for offset, (start, end) in zip(
        turn_offsets, pairwise([0, *boundaries, len(rendering.text)])
    ):
        absolute_spans = rendering.spans[offset : offset + segment_turns]
        spans = [
            span and Span(*(position - start for position in span))
            for span in absolute_spans
        ]
        yield Rendering(rendering.text[start:end], spans, rendering.rewrites_history)


def _render_checked(template: Template, segments: list[dict]) -> list[Rendering]:
    """Render a conversation's segments, ensuring that they concatenate to its full rendering."""
    if len(segments) == 1:
        return [_render_segment(template, segments[0])]
    messages = [message for segment in segments for message in _get_messages(segment)]
    # A template may reject a segment without the opening turns. Other errors recur in the fallback.
    with suppress(Exception):
        renderings = [_render_segment(template, segment) for segment in segments]
        matches_full = "".join(rendering.text for rendering in renderings) == template(
            messages
        )
        if matches_full and not any(
            rendering.rewrites_history for rendering in renderings
        ):
            return renderings
    return list(
        _split_rendering(
            render_incrementally(template, messages), len(segments[0]["turns"])
        )
    )


def _attach_turn_spans(
    segment: dict, rendering: Rendering, loss_roles: Collection[str]
) -> dict:
    text, spans, rewrites_history = rendering
    turns_with_spans = [
        turn
        | (
            span._asdict() | {"loss": turn["role"] in loss_roles}
            if span
            else _REWRITTEN_TURN_FIELDS
        )
        for turn, span in zip(filter(itemgetter("own"), segment["turns"]), spans)
    ]
    return segment | {
        "text": text,
        "rewrites_history": rewrites_history,
        "turns": turns_with_spans,
    }


def format_conversations(
    turns_df: DataFrame,
    template: Template = chatml,
    *,
    loss_roles: Collection[str] = ("assistant",),
    segment_turns: int = 256,
    context_turns: int = 2,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with any chat template.

    Returns one row per ``conv_id`` and zero-based ``segment`` of up to ``segment_turns`` turns,
    with the rendered ``text``, a ``rewrites_history`` flag and the ``turns``. Each turn has its
    full span, its text span and a ``loss`` flag. A turn whose text was later rewritten has null
    spans and is excluded from the loss. The segments concatenate to the rendering of the whole
    conversation. With a template other than ChatML, a conversation must fit in one task, and takes
    quadratic time if the template rewrites history or looks back more than ``context_turns`` turns.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are
    all rendered, a null role or text is treated as empty, and texts may be of any length. Rows with
    a null ``conv_id`` form one conversation. Other columns are ignored, and empty input produces
    empty output.
    """
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENTS_SCHEMA))
    segments_df = _group_into_segments(turns_df, segment_turns, context_turns)
    is_chatml = template is chatml
    if not is_chatml:
        segments_df = segments_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "segment"
        )

    def render_records(records: Iterator[dict]) -> Iterator[dict]:
        if is_chatml:
            groups = ([segment] for segment in records)
        else:
            groups = (
                list(group) for _, group in groupby(records, itemgetter("conv_id"))
            )
        for group in groups:
            for segment, rendering in zip(
                group, _render_checked(template, group), strict=True
            ):
                yield _attach_turn_spans(segment, rendering, loss_roles)

    def render_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(render_records(_iter_records(batches)), schema)

    return segments_df.mapInArrow(render_partition, _SEGMENTS_SCHEMA)


def _digest_conversation(conv_id: int | None, segments: Iterable[dict]) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for segment in segments:
        totals["formatted_chars"] += len(segment["text"])
        totals["rewrites_history"] |= segment["rewrites_history"]
        for role, text in parse_chatml(segment["text"]):
            turns_hasher.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for turn in filter(itemgetter("loss"), segment["turns"]):
            loss_text = unescape(segment["text"][turn["text_start"] : turn["text_end"]])
            loss_hasher.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
    digests = {
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
    }
    return {"conv_id": conv_id} | totals | digests


def compute_chatml_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse and hash ChatML segments to verify that no turn was lost and the loss mask is correct.

    Returns one row per conversation with ``n_turns``, the SHA-256 of all turns (each as role,
    newline, text, newline), the length and SHA-256 of the unescaped text included in the loss, and
    ``formatted_chars``. SHA-256 is sequential, so each conversation streams through one task, a few
    segments at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(_DIGESTS_SCHEMA))

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_iter_records(batches), itemgetter("conv_id"))
        return _to_record_batches(
            (_digest_conversation(*conversation) for conversation in conversations),
            schema,
        )

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_df.mapInArrow(digest_partition, _DIGESTS_SCHEMA)
