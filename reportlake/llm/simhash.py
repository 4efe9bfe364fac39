"""Near-duplicate detection using SimHash fingerprints of word shingles.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched
(:mod:`reportlake.llm.vantage_points`) and grouped into connected components.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlake.llm.arrays import (
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from reportlake.llm.corpus import (
    DOCUMENT_KEY,
    doc_id,
    filter_selected_documents,
    text_key,
    sanitize_text,
)
from reportlake.llm.vantage_points import link_fingerprints
from reportlake.llm.words import LOWER_CASE, split_words
from reportlake.operators.graph import connected_components
from reportlake.operators.grouping import attach, with_group_aggregates
from reportlake.storage.scratch import materialize

_SEED = 42


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    (data, word_offsets), text_offsets = split_words(texts, LOWER_CASE)
    n_words = np.diff(text_offsets)
    shingle_sizes = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - shingle_sizes + 1, 0)
    first_words = concat_ranges(text_offsets[:-1], n_shingles)
    end_offsets = word_offsets[first_words + np.repeat(shingle_sizes, n_shingles)] - 1
    hashes = hash_spans(data, word_offsets[first_words], end_offsets, _SEED)

    has_words = n_shingles > 0
    starts = lengths_to_offsets(n_shingles)[:-1][has_words]
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for byte, values in enumerate(
        np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    ):
        for bit in range(8):
            bit_counts[has_words, 8 * byte + bit] = np.add.reduceat(
                values >> bit & 1, starts, dtype="u4"
            )
    majority_bits = 2 * bit_counts > n_shingles[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view(np.int64).ravel()


def fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return the document key and signed 64-bit ``fingerprint`` of every row."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            fingerprints = pa.array(compute_simhashes(batch["text"], shingle_words))
            yield batch.select(DOCUMENT_KEY).append_column("fingerprint", fingerprints)

    texts = docs.select(doc_id(), text_key(), sanitize_text())
    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, text_key long, fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 65_536,
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance ``max_distance``.

    Words are split on ASCII whitespace, with A-Z lowercased. Every shingle of ``shingle_words``
    words in the full text contributes, including repeated ones; a shorter text is one shingle.
    Tied bits are 0. A text that is null or has no words gets fingerprint zero, which is matched
    like any other.

    Returns, for every row, ``doc_id``, ``fingerprint`` (16 hex digits), the smallest id in its
    group (``component_id``, null only if all the group's ids are null), whether it is the group's
    ``representative``, and ``text_key``. Ties on id are broken by ``text_key``, and duplicate rows
    get the same result. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        fingerprint_documents(docs, shingle_words), "fingerprints"
    )
    distinct_fingerprints = materialize(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance, shard_size)
    )
    joined = attach(
        fingerprints,
        components.toDF("fingerprint", "component"),
        ["fingerprint"],
        "left",
    )
    grouped = joined.withColumn("component", F.coalesce("component", "fingerprint"))

    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY)
    return with_group_aggregates(
        grouped, ["component"], {"first": F.min(sort_key)}
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        F.col("first").eqNullSafe(sort_key).alias("representative"),
        "text_key",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row, with all its columns, per group found by :func:`find_near_duplicates`."""
    return filter_selected_documents(
        docs, find_near_duplicates(docs, **options), "representative"
    )
