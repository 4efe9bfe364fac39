import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reportlake.llm import queries
from reportlake.llm.substring_dedup import (
    FrequentChunkCache,
    find_chunk_offsets,
    drop_repeated_passages,
    find_repeated_passages,
    compute_gear_hashes,
)
from reportlake.llm.words import VERBATIM, split_words
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import session_settings

GEAR_TABLE = [
    int(compute_gear_hashes(np.array([byte], np.uint8))[0]) for byte in range(256)
]


def reference_chunks(text: str) -> list[tuple[bytes, ...]]:
    words = text.encode().split()
    hashes = []
    rolling_hash = 0
    for byte in bytes(16) + b"".join(word + b" " for word in words):
        if byte == ord(" "):
            hashes.append(rolling_hash)
        rolling_hash = (2 * rolling_hash + GEAR_TABLE[byte]) % 2**16
    ends = {
        1 + min(range(i, i + 10), key=hashes.__getitem__) for i in range(len(words) - 9)
    }
    boundaries = sorted(ends | {0, len(words)})
    return [tuple(words[start:end]) for start, end in zip(boundaries, boundaries[1:])]


def brute_force_dedup(rows) -> dict[int, list[bytes]]:
    seen, words_by_doc = set(), {}
    for doc_id, text in sorted(rows):
        retained_words, duplicate_run = [], []
        for chunk in reference_chunks(text):
            if chunk in seen:
                duplicate_run += chunk
            else:
                retained_words += [
                    *duplicate_run[: len(duplicate_run) * (len(duplicate_run) < 24)],
                    *chunk,
                ]
                duplicate_run = []
            seen.add(chunk)
        words_by_doc[doc_id] = retained_words + (
            duplicate_run if len(duplicate_run) < 24 else []
        )
    return words_by_doc


def test_query_matches_brute_force(spark, small_tables):
    texts = dict(read_stored_rows(small_tables, "doc_id", "text"))
    rows = queries.texts_without_repeats(spark, small_tables).collect()
    assert {row.doc_id: row.text.encode().split() for row in rows} == brute_force_dedup(
        texts.items()
    )
    for row in rows:
        remaining = texts[row.doc_id]
        for start, end in reversed(row.removed):
            remaining = remaining[:start] + remaining[end:]
        assert (remaining, len(texts[row.doc_id]) - len(remaining)) == (
            row.text,
            row.removed_chars,
        )


def test_removes_later_duplicates_of_long_passages_and_preserves_other_texts(spark):
    rng, rows, passages = random.Random(3), [], {}
    for i in range(150):
        one_letter_words = " ".join(rng.choices("bcdefghijklnopqrstuvwxyz", k=51))
        passage = generate_text(-i - 1_000_000, 51) if i % 2 else one_letter_words
        for doc_id in (i, 1_000 + i):
            surrounding_texts = (
                generate_text(rng.random(), rng.randint(0, 90)) for _ in range(2)
            )
            rows.append((doc_id, f" {passage} ".join(surrounding_texts)))
            passages[doc_id] = passage
    rows += [
        (5_000 + j, f"{generate_text(j + 0.5, 200)} {generate_text(0, 20)}")
        for j in range(50)
    ]
    deduped_df = find_repeated_passages(make_documents_df(spark, rows, 5))
    actual = dict(deduped_df.select("doc_id", "text").collect())
    for doc_id, text in rows:
        if 1_000 <= doc_id < 5_000:
            assert passages[doc_id] not in actual[doc_id]
            assert len(text.split()) - len(actual[doc_id].split()) >= 24
        else:
            assert actual[doc_id] == text


def test_insertion_affects_only_nearby_chunk_boundaries():
    text = generate_text(1, 500)
    before, after = (
        find_chunk_offsets(split_words(pa.array([variant]), VERBATIM), 10)
        for variant in (text, f"one two {text}")
    )
    assert np.diff(before).max() <= 10
    assert (before[before > 20] + 2).tolist() == after[after > 22].tolist()


def test_hot_chunk_yields_one_candidate_per_task_across_batches():
    cache = FrequentChunkCache(capacity=16)
    hot_digest = -1
    n_candidates = 0
    for batch in range(200):
        digests = np.append(np.arange(10) + 10 * batch, hot_digest)
        is_duplicate = cache.repeats(digests, np.full(len(digests), batch))
        n_candidates += np.count_nonzero(~is_duplicate[digests == hot_digest])
    assert n_candidates == 1


@pytest.mark.parametrize("capacity", [0, 3, 1_000])
def test_earliest_chunk_is_not_marked_duplicate_regardless_of_batch_order(capacity):
    rng = np.random.default_rng(capacity)
    cache = FrequentChunkCache(capacity)
    chunks = []
    for size in [0, *rng.integers(0, 30, 60)]:
        digests = rng.integers(0, 20, size)
        doc_ids = np.sort(rng.integers(-50, 50, size))
        chunks += zip(digests, doc_ids, cache.repeats(digests, doc_ids))
    for digest in range(20):
        _, _, is_duplicate = min(chunk for chunk in chunks if chunk[0] == digest)
        assert not is_duplicate


def test_shared_passages_match_brute_force_across_unordered_batches(spark):
    passages = [generate_text(-1 - i, 70) for i in range(3)]
    rows = [
        (doc_id, f"{generate_text(doc_id + 0.25, doc_id % 40)} {passages[doc_id % 3]}")
        for doc_id in range(300)
    ]
    random.Random(1).shuffle(rows)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = find_repeated_passages(
            make_documents_df(spark, rows + rows[:100], 2)
        ).collect()
    expected = brute_force_dedup(rows)
    assert len(actual) == 400
    assert all(row.text.encode().split() == expected[row.doc_id] for row in actual)


def test_handles_edge_cases(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, edge_case_rows() + [(12, "echo " * 5_000)])
    )
    deduped_df = drop_repeated_passages(docs_df)
    assert deduped_df.columns == docs_df.columns
    rows = Counter((row.doc_id, row.text) for row in deduped_df.collect())
    assert rows.total() == len(edge_case_rows()) + 1
    duplicates = [
        (None, generate_text(1, 80)),
        (2**63 - 1, generate_text(5, 30) + "\n"),
    ]
    assert Counter(edge_case_rows()) - rows == Counter(duplicates)
    expected_text = b" ".join(brute_force_dedup([(12, "echo " * 5_000)])[12]).decode()
    assert len(expected_text.split()) < 20
    assert rows - Counter(edge_case_rows()) == Counter(
        [(None, ""), (2**63 - 1, ""), (12, f"{expected_text} ")]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(make_documents_df(spark, [])).count() == 0
