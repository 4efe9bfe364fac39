import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from reportlake.llm import queries
from reportlake.llm.block_max import BlockMaxShard, Bm25, Postings, TopHits
from reportlake.llm.duckdb_sql import BEST_BM25_MATCHES
from reportlake.llm.search import build_index, search
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    fetch_sql_rows,
    with_clashing_columns,
)
from tests.support import to_multiset


def terms(text: str | None) -> Counter:
    return Counter(re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower()))


def brute_force_search(rows, query_rows, k) -> Counter:
    docs = [(doc_id, terms(text)) for doc_id, text in rows if doc_id is not None]
    mean_length = sum(term_counts.total() for _, term_counts in docs) / len(docs)
    doc_freqs = Counter(term for _, term_counts in docs for term in term_counts)

    def compute_bm25(query, doc) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * doc.total() / mean_length)
        idfs = {
            term: math.log((len(docs) + 1) / (doc_freqs[term] + 0.5))
            for term in query & doc
        }
        return sum(
            idf * doc[term] * 2.2 / (doc[term] + length_norm)
            for term, idf in idfs.items()
        )

    hits = Counter()
    for query_id, text in query_rows:
        query = terms(text)
        ranked = sorted(
            (-round(compute_bm25(query, doc), 6), doc_id) for doc_id, doc in docs
        )[:k]
        matches = ((doc_id, -neg_score) for neg_score, doc_id in ranked if neg_score)
        hits.update((query_id, rank, *match) for rank, match in enumerate(matches, 1))
    return hits


def make_queries_df(spark, rows):
    return with_clashing_columns(
        make_documents_df(spark, rows).withColumnRenamed("doc_id", "query_id")
    )


def test_query_matches_duckdb(spark, small_tables):
    expected = Counter(fetch_sql_rows(BEST_BM25_MATCHES, small_tables))
    assert to_multiset(queries.similar_documents(spark, small_tables)) == expected


@pytest.mark.parametrize(
    ("shard_postings", "block_terms"), [(2_000_000, 2_000_000), (900, 4_000)]
)
def test_edge_cases_and_ties_match_brute_force(spark, shard_postings, block_terms):
    rows = edge_case_rows() + [
        (900 - i, generate_text(i % 150, 5 + i % 30)) for i in range(600)
    ]
    query_rows = edge_case_rows() + [
        (30, generate_text(7, 12)),
        (31, "sk OR, ald"),
        (32, "unheard-of"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    index = build_index(docs_df, shard_postings=shard_postings)
    hits_df = search(
        index, make_queries_df(spark, query_rows), k=3, block_terms=block_terms
    )
    assert to_multiset(hits_df) == brute_force_search(rows, query_rows, 3)


def test_pruning_scores_few_documents_and_returns_exact_top_k():
    rng = np.random.default_rng(0)
    n_docs = 20_000
    n_terms = 60
    term_freqs = rng.poisson(
        2 / np.arange(1, n_terms + 1)[:, None] ** 1.5, (n_terms, n_docs)
    )
    term_idx, doc_idx = np.nonzero(term_freqs)
    lengths = term_freqs.sum(axis=0) + 20
    doc_freqs = np.bincount(term_idx)
    doc_ids = np.arange(n_docs)
    all_terms = np.arange(n_terms)
    postings = Postings(
        doc_ids, lengths, all_terms, doc_freqs, doc_idx, term_freqs[term_idx, doc_idx]
    )
    model = Bm25(1.2, 0.75, lengths.mean())
    shard = BlockMaxShard(postings, model)
    weights = np.log(1 + n_docs / doc_freqs)

    n_pivots = 0
    for seed in range(20):
        query = np.array(sorted({0, *random.Random(seed).sample(range(n_terms), 4)}))
        hits = TopHits(10)
        n_pivots += shard.search(query, weights[query], hits)
        scores = np.bincount(
            doc_idx,
            model.impacts(postings) * weights[term_idx] * np.isin(term_idx, query),
        )
        assert (
            hits.doc_ids.tolist()
            == np.argsort(-scores.round(6), kind="stable")[:10].tolist()
        )
    assert n_pivots < 0.05 * 20 * n_docs


def test_handles_empty_tables(spark):
    rows = [(1, "word")]
    assert (
        search(
            build_index(make_documents_df(spark, [])), make_queries_df(spark, rows)
        ).count()
        == 0
    )
    assert (
        search(
            build_index(make_documents_df(spark, rows)), make_queries_df(spark, [])
        ).count()
        == 0
    )
