"""Passage deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends after every word whose hash is the
minimum in some window of ``max_chunk_words`` words. Chunk boundaries depend only on nearby words,
so an insertion only shifts boundaries locally, and two copies of a passage are chunked identically
except at their edges. Unlike splitting where the hash matches a mask, this also bounds the chunk
size, which guarantees that long passages are detected.

A chunk is a duplicate if its digest occurs earlier in the corpus. Short chunks repeat by chance, so
only long runs of duplicates are removed. The first occurrence of a chunk is always kept.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reportlake.llm.arrays import hash_spans, find_run_starts, slice_text_batches
from reportlake.llm.corpus import (
    DOCUMENT_KEY,
    doc_id,
    join_documents,
    with_document_key,
    text_key,
    sanitize_text,
)
from reportlake.llm.words import VERBATIM, Words, split_words
from reportlake.storage.scratch import materialize

_GEAR_BITS = 16
_GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(2 * 256), "<u2")
_MAX_CACHED_CHUNKS = 65_536
_MAX_DOC_ID = np.iinfo(np.int64).max
_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_CHUNKS_SCHEMA = "doc_id long, text_key long, start int, words int, digest long"
_EDITED_SCHEMA = "text string, removed array<struct<start: long, end: long>>"


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at each byte; only the last 16 bytes affect it."""
    hashes, span = _GEAR_TABLE.take(data), 1
    while span < _GEAR_BITS:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    return hashes


def find_chunk_offsets(words: Words, window_size: int) -> np.ndarray:
    """Return the word offset of each chunk, plus the final end offset. No chunk spans two texts."""
    (data, word_offsets), text_offsets = words
    text_indices = np.repeat(np.arange(len(text_offsets) - 1), np.diff(text_offsets))
    # Pad between texts with zeros so that no hash depends on the previous text.
    pad_positions = np.repeat(word_offsets[text_offsets[:-1]], _GEAR_BITS)
    last_bytes = word_offsets[1:] - 2 + (text_indices + 1) * _GEAR_BITS
    hashes = compute_gear_hashes(np.insert(data, pad_positions, 0))[last_bytes]

    n_windows = max(0, len(hashes) - window_size + 1)
    sort_keys = hashes.astype(np.int64) << 32 | np.arange(len(hashes))
    window_minima = reduce(
        np.minimum, (sort_keys[i : i + n_windows] for i in range(window_size))
    )
    inside_one_text = text_indices[:n_windows] == text_indices[window_size - 1 :]
    is_boundary = np.zeros(len(hashes) + 1, bool)
    is_boundary[(window_minima[inside_one_text] & 0xFFFFFFFF) + 1] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class FrequentChunkCache:
    """A per-task cache of the most frequent chunks and the smallest document id of each.

    Frequency ties favor chunks from the latest batch. The cache only keeps hot keys out of the
    shuffle, which still finds every duplicate of an evicted chunk.
    """

    def __init__(self, capacity: int = _MAX_CACHED_CHUNKS):
        self._capacity = capacity
        self._digests = self._first_ids = self._counts = np.zeros(0, np.int64)

    def repeats(self, digests: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Add a batch of chunks, ordered earliest first, and return a mask of known duplicates."""
        unique_digests, first_indices, inverse = np.unique(
            np.append(digests, self._digests), return_index=True, return_inverse=True
        )
        batch_codes, cached_codes = np.split(inverse, [len(digests)])
        first_ids = np.full(len(unique_digests), _MAX_DOC_ID)
        first_ids[cached_codes] = self._first_ids
        is_duplicate = (first_ids[batch_codes] < doc_ids) | (
            first_indices[batch_codes] < np.arange(len(batch_codes))
        )

        np.minimum.at(first_ids, batch_codes, doc_ids)
        counts = np.bincount(batch_codes, minlength=len(unique_digests))
        counts[cached_codes] += self._counts
        top_codes = np.argsort(first_indices - (counts << 32))[: self._capacity]
        self._digests, self._first_ids, self._counts = (
            unique_digests[top_codes],
            first_ids[top_codes],
            counts[top_codes],
        )
        return is_duplicate


def _build_chunk_rows(
    batch: pa.RecordBatch, window_size: int, cache: FrequentChunkCache
) -> pa.RecordBatch:
    """Split each distinct document into chunks. Known duplicate chunks get a null digest."""
    batch = batch.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
    key_columns = (
        batch["doc_id"].is_null(),
        batch["doc_id"].fill_null(0),
        batch["text_key"],
    )
    batch = batch.take(
        find_run_starts(
            *(column.to_numpy(zero_copy_only=False) for column in key_columns)
        )
    )

    words = split_words(batch["text"], VERBATIM)
    chunk_offsets = find_chunk_offsets(words, window_size)
    byte_offsets = words.spelled.offsets[chunk_offsets]
    digests = hash_spans(words.spelled.values, byte_offsets[:-1], byte_offsets[1:])
    text_indices = np.searchsorted(words.offsets, chunk_offsets[:-1], side="right") - 1
    is_duplicate = cache.repeats(
        digests, batch["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[text_indices]
    )
    return pa.record_batch(
        {
            **{name: batch[name].take(text_indices) for name in DOCUMENT_KEY},
            "start": (chunk_offsets[:-1] - words.offsets[text_indices]).astype(
                np.int32
            ),
            "words": np.diff(chunk_offsets).astype(np.int32),
            "digest": pa.array(digests, mask=is_duplicate),
        }
    )


def find_repeated_chunks(docs: DataFrame, max_chunk_words: int) -> DataFrame:
    """Return each duplicate chunk's document key, word offset (``start``) and size in ``words``."""

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = FrequentChunkCache()
        return (
            _build_chunk_rows(batch, max_chunk_words, cache)
            for batch in slice_text_batches(batches)
        )

    chunks = docs.select(doc_id(), text_key(), sanitize_text()).mapInArrow(
        chunk_batches, _CHUNKS_SCHEMA
    )
    # A frequent chunk is a candidate first occurrence only if its task has seen no earlier copy.
    # Its other occurrences are known duplicates, so partition them by document to avoid skew.
    partition_key = F.coalesce("digest", F.xxhash64(*DOCUMENT_KEY))
    corpus_order = F.asc_nulls_last("doc_id"), "text_key", "start"
    occurrence_window = Window.partitionBy("contest").orderBy(*corpus_order)
    return (
        chunks.withColumns({"contest": partition_key, "known": F.isnull("digest")})
        .withColumn("repeats", F.col("known") | (F.rank().over(occurrence_window) > 1))
        .where("repeats")
        .select(*DOCUMENT_KEY, "start", "words")
    )


def find_repeated_spans(
    docs: DataFrame, min_words: int, max_chunk_words: int
) -> DataFrame:
    """Return each affected document's ``passages``: runs of duplicate chunks, measured in words."""
    chunks = (
        find_repeated_chunks(docs, max_chunk_words)
        .repartition(*DOCUMENT_KEY)
        .distinct()
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    )
    return (
        chunks.withColumn("run", F.col("start") + F.col("words") - cumulative_words)
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(F.min("start").alias("start"), F.sum("words").alias("words"))
        .where(F.col("words") >= min_words)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "words"))).alias("passages"))
    )


def _remove_passages(text: str, passages: list[dict]) -> dict:
    """Remove each passage and its leading whitespace (trailing, if it starts the text)."""
    spans = [word.span() for word in _WORD_PATTERN.finditer(text)] + [
        (len(text), len(text))
    ]
    segments, removed_spans, position = [], [], 0
    for passage in passages:
        start_word = passage["start"]
        end_word = passage["start"] + passage["words"]
        start, end = (
            (spans[start_word - 1][1], spans[end_word - 1][1])
            if start_word
            else (0, spans[end_word][0])
        )
        segments.append(text[position:start])
        removed_spans.append({"start": start, "end": end})
        position = end
    return {"text": "".join([*segments, text[position:]]), "removed": removed_spans}


def _deduplicate_passages(
    docs: DataFrame, min_words: int, max_chunk_words: int
) -> DataFrame:
    """Return each input ``row``, its new ``text`` and the spans ``removed`` from the original."""
    edited_type = StructType.fromDDL(_EDITED_SCHEMA)
    arrow_type = to_arrow_type(edited_type)

    @F.arrow_udf(edited_type)
    def remove_passages_udf(texts: pa.Array, passages: pa.Array) -> pa.Array:
        edits = (
            (
                _remove_passages(text.as_py(), doc_passages.as_py())
                if doc_passages.is_valid
                else None
            )
            for text, doc_passages in zip(texts, passages)
        )
        return pa.array(edits, arrow_type)

    passages = materialize(
        find_repeated_spans(docs, min_words, max_chunk_words), "passages"
    )
    affected_text = F.when(F.col("passages").isNotNull(), sanitize_text("row.text"))
    return (
        join_documents(with_document_key(docs), passages, "left")
        .withColumn("edit", remove_passages_udf(affected_text, "passages"))
        .select(
            "row",
            F.coalesce("edit.text", "row.text").alias("text"),
            F.coalesce("edit.removed", F.array()).alias("removed"),
        )
    )


def _total_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def find_repeated_passages(
    docs: DataFrame, *, min_words: int = 24, max_chunk_words: int = 10
) -> DataFrame:
    """Remove runs of duplicate chunks of at least ``min_words`` words from each full ``text``.

    Words are compared exactly, ignoring the whitespace between them. Every later copy of a passage
    longer than ``min_words + 2 * max_chunk_words + 6`` words (50 by default) is detected, within or
    across documents. Up to one chunk plus the rolling hash window may remain at either edge.

    Returns, for every row, ``doc_id``, the remaining ``text``, the spans ``removed`` from the
    original (in code points, end-exclusive) and their total length, ``removed_chars``.

    Occurrences are ordered by ``doc_id`` (nulls last), then text hash, then position. Rows with
    the same id and text count as one document and get the same edits. Null and empty texts are
    unchanged, other columns are ignored, and empty input produces empty output.
    """
    return _deduplicate_passages(
        docs.select(doc_id(), "text"), min_words, max_chunk_words
    ).select(
        "row.doc_id",
        "text",
        _total_length(F.col("removed")).alias("removed_chars"),
        "removed",
    )


def drop_repeated_passages(
    docs: DataFrame, *, min_words: int = 24, max_chunk_words: int = 10
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`find_repeated_passages`, keeping all rows and columns."""
    edited = _deduplicate_passages(docs, min_words, max_chunk_words)
    return edited.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
