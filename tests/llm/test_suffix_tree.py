import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reportlake.llm import branches, queries, suffix_tree
from reportlake.llm.suffix_tree import score_texts, train_suffix_tree
from reportlake.storage import scratch
from tests import support
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    read_stored_rows,
    with_clashing_columns,
)

END = b" "


def tokens(text: str | None) -> tuple[bytes, ...]:
    return (END, *(text or "").encode().lower().split(), END)


class ReferenceSuffixTree:
    """Pure-Python reference model that backs off from the longest retained context suffix."""

    def __init__(self, texts, max_depth=3, min_count=1):
        self.max_depth = max_depth
        self.counts = Counter(
            sequence[end - n : end]
            for sequence in map(tokens, texts)
            for end in range(2, len(sequence) + 1)
            for n in range(1, min(end, max_depth + 1) + 1)
        )
        self.words = [gram[0] for gram in self.counts if len(gram) == 1]
        self.n_tokens = sum(self.counts[(word,)] for word in self.words)
        self.followers = defaultdict(dict)
        for gram, count in self.counts.items():
            if len(gram) > 1 and count >= min_count:
                self.followers[gram[:-1]][gram[-1]] = count
        self.spare = {}
        for context, next_counts in self.followers.items():
            self.spare[context] = [
                1 - sum(self.p(state, word) for word in next_counts)
                for state in (context, context[1:])
            ]
        diverging = filter(self.diverges, self.followers)
        self.retained = {
            context[i:] for context in diverging for i in range(len(context))
        }

    def p(self, context, word) -> float:
        if not context:
            return (self.counts[(word,)] + 1) / (self.n_tokens + len(self.words) + 1)
        if word in self.followers[context]:
            return (self.followers[context][word] - 0.75) / self.counts[context]
        backoff_mass, parent_mass = self.spare[context]
        return backoff_mass / parent_mass * self.p(context[1:], word)

    def diverges(self, context) -> bool:
        total = self.counts[context]
        next_counts = self.followers[context]
        cells = [
            (count, self.p(context[1:], word)) for word, count in next_counts.items()
        ]
        cells.append((total - sum(next_counts.values()), self.spare[context][1]))
        log_likelihood_ratio = sum(
            count * math.log(count / total / q) for count, q in cells if count
        )
        return 2 * log_likelihood_ratio > len(next_counts) * math.log(total)

    def score(self, text) -> tuple[int, int, float, float]:
        sequence = tokens(text)
        base_score = 0.0
        score = 0.0
        for i in range(1, len(sequence)):
            state = sequence[max(0, i - self.max_depth) : i]
            while state and state not in self.retained:
                state = state[1:]
            base_score += math.log10(self.p((), sequence[i]))
            score += math.log10(self.p(state, sequence[i]))
        return (
            len(sequence) - 1,
            sum((word,) in self.counts for word in sequence[1:]),
            base_score,
            score,
        )


def generate_patterned_text(seed: int) -> str:
    """Generate synthetic text in which "a b" is always followed by "c", and "x b" by "d"."""
    phrases = ["A b c", "x b d", "p", "q", "r", f"rare{seed % 40}"]
    return " ".join(random.Random(seed).choices(phrases, [3, 3, 5, 5, 5, 1], k=30))


def training_rows() -> list[tuple]:
    return [
        (100 + i, generate_patterned_text(i)) for i in range(150)
    ] + edge_case_rows()


@pytest.fixture(scope="module")
def trained(spark):
    rows = training_rows()
    tree = train_suffix_tree(with_clashing_columns(make_documents_df(spark, rows)))
    return tree, ReferenceSuffixTree([text for _, text in rows])


def test_query_matches_reference_and_beats_unigram_baseline(spark, small_tables):
    texts = dict(read_stored_rows(small_tables, "doc_id", "text"))
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    reference = ReferenceSuffixTree(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    rows = queries.language_model_scores(spark, small_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            reference.n_tokens,
        )
        actual = (row.n_tokens, row.n_known, row.base_score, row.score)
        assert actual == pytest.approx(reference.score(texts[row.doc_id]), rel=1e-9)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize("broadcast_grams", [0, 50, 1_000_000])
def test_edge_case_scores_match_for_broadcast_and_join(spark, trained, broadcast_grams):
    tree, reference = trained
    rows = edge_case_rows() + [
        (50, generate_patterned_text(1_000)),
        (51, "never seen a b q"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    scored_df = score_texts(docs_df, tree, broadcast_grams=broadcast_grams)
    actual = sorted(
        scored_df.collect(), key=lambda row: (str(row.doc_id), row.n_tokens)
    )
    expected = sorted((str(doc_id), *reference.score(text)) for doc_id, text in rows)
    for row, expected_row in zip(actual, expected, strict=True):
        assert str(row.doc_id) == expected_row[0] and row[1:] == pytest.approx(
            expected_row[1:], rel=1e-9
        )


@pytest.mark.parametrize(("min_count", "broadcast_grams"), [(1, 12), (3, 1_000)])
def test_sharded_tree_with_deep_trunk_matches_reference(
    spark, every_group_large, min_count, broadcast_grams
):
    # Each synthetic bit is the XOR of the previous two, so predicting it takes a two-token context.
    bits = [" ".join(("011" * 12)[i % 3 :] if i % 4 else "0" * 35) for i in range(24)]
    texts = [generate_patterned_text(i) for i in range(15)] + bits + ["", None]
    rows = list(
        enumerate([*texts, generate_patterned_text(1_000), "never seen 0 1 a b q"])
    )
    settings = {
        "min_count": min_count,
        "shard_tokens": 100,
        "broadcast_grams": broadcast_grams,
    }
    docs_df = make_documents_df(spark, rows)
    tree = train_suffix_tree(docs_df, where=docs_df.doc_id < len(texts), **settings)
    reference = ReferenceSuffixTree(texts, min_count=min_count)
    scored_df = score_texts(docs_df, tree, broadcast_grams=broadcast_grams)
    for row, (_, text) in zip(sorted(scored_df.collect()), rows, strict=True):
        assert row[1:] == pytest.approx(reference.score(text), rel=1e-9)


def test_large_tree_is_not_stored_as_one_row_per_node(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_scratch_root", lambda _: str(tmp_path))
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(random.Random(i).choices(words, k=500)) for i in range(20)]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    reference = ReferenceSuffixTree(texts)
    scored_rows = sorted(
        score_texts(
            docs_df, train_suffix_tree(docs_df), broadcast_grams=1_000
        ).collect()
    )
    expected = [reference.score(text)[-1] for text in texts]
    assert [row.score for row in scored_rows] == pytest.approx(expected, rel=1e-9)
    assert support.count_rows_per_file(tmp_path).total() < reference.n_tokens / 10


def test_singleton_words_are_routed_to_branches_without_join(spark):
    texts = [" ".join(f"a b only{i}x{n}" for n in range(20)) for i in range(10)]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    reference = ReferenceSuffixTree(texts)
    tree = train_suffix_tree(docs_df, broadcast_grams=10)
    assert tree.branches.inherited is None
    scores = [
        row.score
        for row in sorted(score_texts(docs_df, tree, broadcast_grams=10).collect())
    ]
    assert scores == pytest.approx(
        [reference.score(text)[-1] for text in texts], rel=1e-9
    )


def test_broadcast_split_breaks_count_ties(spark):
    grams_df = spark.range(1_000).selectExpr("xxhash64(id) AS gram", "1 AS count")
    n_frequent, n_remaining = (
        df.count() for df in suffix_tree._split_by_count(grams_df, 900)
    )
    assert 800 < n_frequent <= 900 and n_frequent + n_remaining == 1_000


@pytest.mark.parametrize(("n_single", "n_repeated"), [(1, 0), (0, 1), (50, 5)])
def test_dictionary_encoding_stores_repeated_sums_once(n_single, n_repeated):
    rng = np.random.default_rng(0)
    sums = rng.permutation(
        [*rng.normal(size=n_single), *[*rng.random(n_repeated)] * 200]
    )
    codes, packed = branches._dictionary_encode(sums)
    assert branches._dictionary_decode(codes, packed).tolist() == sums.tolist()
    assert len(packed) < 8 * (n_single + n_repeated) + 20


def test_traversal_stops_at_first_lookup_miss(trained, monkeypatch):
    tree, misses = trained[0], []

    def always_miss(_, grams):
        misses.append(len(grams))
        return np.zeros(len(grams), bool)

    monkeypatch.setattr(suffix_tree, "may_hold", always_miss)
    texts = pa.array([" ".join(f"unseen{i}" for i in range(100))])
    suffix_tree._compute_partial_scores(
        texts, tree.max_depth, suffix_tree._collect_table(tree.grams), None
    )
    # One miss per unseen word, plus one for the bigram of the last word and the end token.
    assert sum(misses) == 101


def test_pruning_retains_only_informative_contexts():
    reference = ReferenceSuffixTree([text for _, text in training_rows()], min_count=8)
    assert {(b"a", b"b"), (b"x", b"b"), (b"b",)} <= reference.retained
    assert not {(b"p", b"a", b"b"), (b"q", b"p")} & reference.retained


def test_pruning_identifies_informative_contexts_despite_rare_ngrams():
    reference = ReferenceSuffixTree([text for _, text in training_rows()])
    assert {(b"a", b"b"), (b"x", b"b"), (b"b",)} <= reference.retained
    assert (b"p", b"a", b"b") not in reference.retained
    # This context is retained, but only as the suffix of a rare context that diverges by chance.
    assert not reference.diverges((b"q", b"p"))


@pytest.mark.parametrize("n_documents", [1, 2])
def test_learns_phrase_with_low_document_frequency(spark, n_documents):
    texts = [generate_patterned_text(i) for i in range(20)] + [
        "amber heron wades upstream"
    ] * n_documents
    tree = train_suffix_tree(make_documents_df(spark, list(enumerate(texts))))
    actual = score_texts(make_documents_df(spark, [(1, texts[-1])]), tree).first()
    assert actual.score == pytest.approx(
        ReferenceSuffixTree(texts).score(texts[-1])[-1], rel=1e-9
    )
    assert actual.score > actual.base_score + 5


def test_probabilities_sum_to_one_per_state(trained):
    _, reference = trained
    for state in [(), (END,), (b"b",), (b"a", b"b")]:
        assert sum(
            reference.p(state, word) for word in [*reference.words, b"?"]
        ) == pytest.approx(1)


def test_empty_tables(spark, trained):
    assert score_texts(make_documents_df(spark, []), trained[0]).count() == 0
    untrained = train_suffix_tree(make_documents_df(spark, []), max_depth=1)
    assert tuple(
        score_texts(make_documents_df(spark, [(1, "a b")]), untrained).first()
    ) == (1, 3, 0, 0, 0)
