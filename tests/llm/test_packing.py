import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reportlake.llm import queries
from reportlake.llm.packing import assemble_sequences, pack_documents
from reportlake.llm.packing_plan import (
    ComplementIndex,
    find_best_fit_patterns,
    find_exact_fit_patterns,
    plan_sequences,
)
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import to_multiset

histograms = st.dictionaries(st.integers(1, 30), st.integers(1, 9))


def expected_chunks(rows, tokenizer, capacity) -> Counter:
    chunks = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            chunks[
                doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end])
            ] += 1
    return chunks


def sequence_lengths(chunks) -> list[int]:
    """Return the length of each sequence, asserting that its chunks have no gaps or overlaps."""
    lengths = defaultdict(int)
    for row in sorted(chunks, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


def test_query_packs_all_chunks_with_low_padding(spark, small_tables, tokenizer):
    chunks = queries.packed_pieces(spark, small_tables).collect()
    rows = read_stored_rows(small_tables, "doc_id", "text")
    assert Counter(row[:5] for row in chunks) == expected_chunks(rows, tokenizer, 1024)
    lengths = sequence_lengths(chunks)
    assert max(lengths) == 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)


def test_edge_cases_are_packed_and_assembled(
    spark, vocabulary, tokenizer, every_group_large
):
    rows = edge_case_rows() + [
        (20 + n_words, " a" * n_words) for n_words in (62, 63, 64, 127, 128)
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    packed_df = pack_documents(
        docs_df, vocabulary, end_id=2, capacity=64, with_ids=True
    )
    chunks = packed_df.collect()
    assert Counter(row[:5] for row in chunks) == expected_chunks(rows, tokenizer, 64)
    assert max(sequence_lengths(chunks)) == 64
    ids = {row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()}
    assert all(
        ids[row.sequence_id][row.offset : row.offset + row.length] == row.ids
        for row in chunks
    )


def test_tie_breaking_is_independent_of_row_order_and_partitioning(spark, vocabulary):
    rows = [(i, " a" * (i % 5)) for i in range(200)]
    baseline, reordered = (
        to_multiset(
            pack_documents(
                make_documents_df(spark, input_rows, partitions),
                vocabulary,
                end_id=2,
                capacity=16,
            )
        )
        for input_rows, partitions in [(rows, 1), (rows[::-1], 4)]
    )
    assert baseline == reordered


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        pack_documents(make_documents_df(spark, []), vocabulary, end_id=2).count() == 0
    )


def test_exact_fit_fills_gaps_with_up_to_three_chunks():
    counts = {
        100: 1,
        90: 2,
        10: 2,
        70: 1,
        17: 1,
        13: 1,
        61: 1,
        4: 1,
        15: 1,
        20: 1,
        33: 1,
    }
    patterns, remaining_counts = find_exact_fit_patterns(counts, 100)
    actual = {tuple(sorted(lengths)): n_sequences for lengths, n_sequences in patterns}
    assert actual == {(100,): 1, (10, 90): 2, (13, 17, 70): 1, (4, 15, 20, 61): 1}
    assert remaining_counts == {33: 1}


def test_plan_uses_fewer_sequences_when_best_fit_leaves_gaps():
    counts = {40: 6_000_000_000, 30: 12_000_000_000}
    assert (
        sum(n_sequences for _, n_sequences in plan_sequences(counts, 100))
        == 6_000_000_000
    )
    assert (
        sum(n_sequences for _, n_sequences in find_best_fit_patterns(counts, 100))
        == 7_000_000_000
    )


@settings(deadline=None, database=None)
@given(histograms)
def test_plan_assigns_each_chunk_exactly_once(counts):
    assigned_counts = Counter()
    for lengths, n_sequences in plan_sequences(counts, 30):
        assert sum(lengths) <= 30 and n_sequences > 0
        assigned_counts.update(lengths * n_sequences)
    assert assigned_counts == counts


@settings(deadline=None, database=None)
@given(histograms)
def test_histogram_best_fit_matches_per_chunk_best_fit(counts):
    gaps = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        gap = min((gap for gap in gaps if gap >= length), default=30)
        if gap < 30:
            gaps.remove(gap)
        gaps.append(gap - length)
    patterns = find_best_fit_patterns(counts, 30)
    actual = [
        30 - sum(lengths)
        for lengths, n_sequences in patterns
        for _ in range(n_sequences)
    ]
    assert sorted(actual) == sorted(gaps)


def test_index_matches_rebuilt_index_after_lengths_are_exhausted():
    lengths = random.Random(0).sample(range(1, 41), 25)
    index = ComplementIndex(dict.fromkeys(lengths, 3), 40)
    while lengths:
        index.take((lengths.pop(),))
        rebuilt_index = ComplementIndex(dict.fromkeys(lengths, 3), 40)
        for gap in range(41):
            for size in (1, 2, 3):
                assert index.complete((), gap, size) == rebuilt_index.complete(
                    (), gap, size
                )
