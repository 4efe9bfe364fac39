"""Exact BM25 top-k search over an inverted index sharded by document.

Shards are built within the input partitions, which avoids shuffling text and skew from frequent
terms. All shards score with the same global statistics, so merging the per-shard top ``k`` gives
the exact result. Queries are broadcast to the shards in blocks of bounded size.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlake.llm.arrays import (
    SLICE_BYTES,
    Ragged,
    lengths_to_offsets,
    find_run_starts,
    slice_text_batches,
)
from reportlake.llm.block_max import BlockMaxShard, Bm25, Postings, TopHits
from reportlake.llm.corpus import doc_id, sanitize_text
from reportlake.llm.words import LETTERS_AND_DIGITS, split_words
from reportlake.operators.grouping import attach, top_per_group, union_all
from reportlake.operators.ordered import look_back, with_number_bands
from reportlake.storage.scratch import materialize

_SHARDS_SCHEMA = (
    "doc_ids array<long>, doc_lengths array<long>, terms array<long>, list_lengths array<long>, "
    "docs binary, frequencies binary"
)
_HITS_SCHEMA = "query_row long, query_id long, doc_id long, score double"


class InvertedIndex(NamedTuple):
    """A materialized table with one row per shard, plus corpus-wide statistics."""

    shards: DataFrame
    n_docs: int
    mean_length: float


class _TermFrequencies(NamedTuple):
    """Token counts per text and frequencies per (text, term) pair, ordered by text."""

    lengths: np.ndarray
    texts: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray


def _count_terms(texts: pa.Array) -> _TermFrequencies:
    tokens = split_words(pc.utf8_lower(texts), LETTERS_AND_DIGITS).hashes()
    codes, terms = pd.factorize(tokens.values)
    pairs, frequencies = np.unique(tokens.owners << 32 | codes, return_counts=True)
    text_indices = (pairs >> 32).astype(np.int32)
    return _TermFrequencies(
        tokens.lengths,
        text_indices,
        terms[pairs & 0xFFFFFFFF],
        frequencies.astype(np.int32),
    )


def _build_shard(
    doc_ids: list[pa.Array], term_counts: list[_TermFrequencies]
) -> pa.RecordBatch:
    """Merge the term frequencies of several batches into one shard."""
    batch_offsets = lengths_to_offsets(
        [len(counts.lengths) for counts in term_counts]
    ).tolist()
    doc_indices = np.concatenate(
        [counts.texts + offset for counts, offset in zip(term_counts, batch_offsets)]
    )
    terms = np.concatenate([counts.terms for counts in term_counts])
    frequencies = np.concatenate([counts.frequencies for counts in term_counts])
    term_order = np.argsort(terms, kind="stable")
    terms = terms[term_order]
    starts = find_run_starts(terms)
    return pa.record_batch(
        {
            "doc_ids": [pa.concat_arrays(doc_ids).to_numpy()],
            "doc_lengths": [np.concatenate([counts.lengths for counts in term_counts])],
            "terms": [terms[starts]],
            "list_lengths": [np.diff(starts, append=len(terms))],
            "docs": [doc_indices[term_order].tobytes()],
            "frequencies": [frequencies[term_order].tobytes()],
        }
    )


def _postings(batches: Iterable[pa.RecordBatch]) -> Iterator[Postings]:
    for batch in batches:
        for *list_fields, doc_indices, frequencies in zip(*batch.columns):
            decoded = (
                np.frombuffer(field.as_buffer(), np.int32)
                for field in (doc_indices, frequencies)
            )
            yield Postings(
                *(field.values.to_numpy() for field in list_fields), *decoded
            )


def build_index(docs: DataFrame, *, shard_postings: int = 2_000_000) -> InvertedIndex:
    """Index the full ``text`` of each document, in shards of about ``shard_postings`` postings.

    Terms are lowercased, split on non-alphanumeric ASCII characters, and stored as 64-bit hashes.
    A null or empty text is a document with no terms, and duplicate rows are separate documents.
    Rows with a null ``doc_id`` are dropped because a hit could not identify them. Other columns
    are ignored.
    """

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, term_counts = [], []
        for batch in slice_text_batches(batches, min(SLICE_BYTES, 2 * shard_postings)):
            doc_ids.append(pa.array(batch["doc_id"].to_numpy().copy()))
            term_counts.append(_count_terms(batch["text"]))
            if (
                sum(len(counts.terms) + len(counts.lengths) for counts in term_counts)
                >= shard_postings
            ):
                yield _build_shard(doc_ids, term_counts)
                doc_ids, term_counts = [], []
        if term_counts:
            yield _build_shard(doc_ids, term_counts)

    texts = docs.select(doc_id(), sanitize_text()).where(F.col("doc_id").isNotNull())
    shards = materialize(
        texts.mapInArrow(build_shards, _SHARDS_SCHEMA), "inverted-index"
    )
    lengths = shards.select(F.explode("doc_lengths").alias("length"))
    n_docs, n_tokens = lengths.agg(F.count("*"), F.sum("length")).first()
    return InvertedIndex(shards, n_docs, n_tokens / n_docs if n_tokens else 1.0)


def _compute_query_weights(index: InvertedIndex, queries: DataFrame) -> DataFrame:
    """Return each query's distinct indexed ``terms`` and their inverse document frequencies."""

    def extract_distinct_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            counts = _count_terms(batch["text"])
            terms = Ragged(
                counts.terms,
                lengths_to_offsets(np.bincount(counts.texts, minlength=len(batch))),
            )
            yield pa.record_batch(
                {"query_id": batch["query_id"], "terms": terms.to_lists()}
            )

    texts = queries.select(
        F.col("query_id").cast("long").alias("query_id"), sanitize_text()
    )
    query_terms = texts.mapInArrow(
        extract_distinct_terms, "query_id long, terms array<long>"
    )
    query_terms = materialize(
        query_terms.withColumn("query_row", F.monotonically_increasing_id()), "queries"
    )
    doc_frequency = F.sum("list_lengths")
    idf_weights = (
        index.shards.select(F.inline(F.arrays_zip("terms", "list_lengths")))
        .groupBy(F.col("terms").alias("term"))
        .agg(
            F.log1p((index.n_docs - doc_frequency + 0.5) / (doc_frequency + 0.5)).alias(
                "weight"
            )
        )
    )
    return (
        attach(
            query_terms.withColumn("term", F.explode("terms")).drop("terms"),
            idf_weights,
            ["term"],
        )
        .groupBy("query_row", "query_id")
        .agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("weighted"))
        .selectExpr(
            "query_row",
            "query_id",
            "weighted.term AS terms",
            "weighted.weight AS weights",
        )
    )


def _search_block(
    index: InvertedIndex, block: DataFrame, model: Bm25, k: int
) -> DataFrame:
    """Materialize the hits for a query block. Each task reuses score thresholds across shards."""
    queries_bc = block.sparkSession.sparkContext.broadcast(block.toArrow())

    def search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = queries_bc.value
        terms, weights = (queries[name].to_numpy() for name in ("terms", "weights"))
        top_hits = [TopHits(k) for _ in terms]
        for postings in _postings(batches):
            if len(postings.terms):
                shard = BlockMaxShard(postings, model)
                for query in zip(terms, weights, top_hits):
                    shard.search(*query)
        if top_hits:
            query = np.repeat(
                np.arange(len(top_hits)), [len(hits.scores) for hits in top_hits]
            )
            yield from pa.table(
                {
                    "query_row": queries["query_row"].take(query),
                    "query_id": queries["query_id"].take(query),
                    "doc_id": np.concatenate([hits.doc_ids for hits in top_hits]),
                    "score": np.concatenate([hits.scores for hits in top_hits]),
                }
            ).to_batches()

    candidates = index.shards.mapInArrow(search_shards, _HITS_SCHEMA)
    hits = materialize(
        top_per_group(candidates, ["query_row"], [F.desc("score"), "doc_id"], k), "hits"
    )
    queries_bc.unpersist()
    return hits


def search(
    index: InvertedIndex,
    queries: DataFrame,
    *,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 2_000_000,
) -> DataFrame:
    """Find the top ``k`` documents for each query (a ``query_id`` and a ``text`` of any length).

    Returns ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Each distinct query term
    counts once, weighted by ``ln(1 + (N - df + 0.5) / (df + 0.5))``. Scores are rounded to six
    decimals, and ties are broken by ascending ``doc_id``. Only documents that share a term with the
    query match, so a null or empty query, or an empty index, returns no hits. Null ids and
    duplicate queries are processed normally, and other columns are ignored.

    A query block holds up to ``block_terms`` terms, at 16 bytes each, and may exceed that limit by
    the terms of one query.
    """
    weighted_queries = materialize(
        _compute_query_weights(index, queries), "weighted-queries"
    )
    query_sizes = {"before": F.array_size("terms").cast("long")}
    with_offsets = look_back(
        with_number_bands(weighted_queries, "query_row"),
        [],
        ["query_row"],
        sums=query_sizes,
    )
    blocks = with_offsets.withColumn("block", F.floor(F.col("before") / block_terms))
    blocks = materialize(blocks, "query-blocks")
    n_blocks = 1 + (blocks.agg(F.max("block")).first()[0] or 0)
    model = Bm25(k1, b, index.mean_length)
    hits = union_all(
        _search_block(index, blocks.where(F.col("block") == block), model, k)
        for block in range(n_blocks)
    )
    return hits.select("query_id", F.col("place").alias("rank"), "doc_id", "score")
