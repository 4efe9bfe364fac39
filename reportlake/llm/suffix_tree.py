"""Text scoring with a word-level probabilistic suffix tree.

Each node is a context, and its parent is that context without its first word (Ron, Singer and
Tishby, "The Power of Amnesia", 1996). The root predicts every training word, with add-one
smoothing. Every other node stores discounted frequencies for its observed successors (all of them
by default) and distributes the remaining probability mass by backing off to its parent. A context
is retained if its successor distribution diverges significantly from its parent's, or if it is a
suffix of a longer retained context. A token is predicted by the longest retained suffix of the
preceding tokens.

Each n-gram stores a step: the change in log probability from parent to child. Traversing to the
longest suffix therefore amounts to summing steps. The trunk (the root and the few very frequent
contexts) is stored as a table. A bounded number of its most frequent n-grams are broadcast. The
rest contain no hot keys and are looked up with a join. All other contexts are handled in
:mod:`reportlake.llm.branches`.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reportlake.execution import use_small_batches
from reportlake.llm.arrays import Ragged, lengths_to_offsets, slice_text_batches
from reportlake.llm.branches import (
    MAX_CODED_WORDS,
    DISCOUNT,
    Branches,
    BranchBuilder,
    TrunkProbabilities,
    Routes,
    find_required_trunk_grams,
)
from reportlake.llm.corpus import doc_id, sanitize_text
from reportlake.llm.ngrams import (
    GramTable,
    tokenize_with_boundaries,
    count_grams,
    extend_column,
    build_bloom_filter,
    grams_by_order,
    may_hold,
)
from reportlake.operators.grouping import union_all
from reportlake.operators.skew import safe_window_size, shuffle_partitions
from reportlake.sources.tables import literal_table
from reportlake.storage.scratch import materialize

_MAX_BROADCAST_GRAMS = 4_000_000
_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, known long, log_count double, step double, rest array<long>"


class SuffixTree(NamedTuple):
    """A trained probabilistic suffix tree.

    ``trunk`` has a ``count`` and a ``value`` for each ``gram`` key. The value of an n-gram is its
    step. Root entries (``at_root``) are keyed by the bitwise complement of each word's hash, and
    their values are log10(count + 1). The training set is ``corpus`` filtered by ``trains``.
    """

    trunk: DataFrame
    branches: Branches
    max_depth: int
    n_tokens: int
    n_words: int
    corpus: DataFrame
    trains: Column

    @property
    def grams(self) -> DataFrame:
        """The full tree in the schema of ``trunk``, with up to ``max_depth`` rows per token."""
        steps = self.branches.steps().withColumn("at_root", F.lit(False))
        return _sum_steps_by_gram(self.trunk.unionByName(steps))


def _sum_steps_by_gram(steps: DataFrame) -> DataFrame:
    """Aggregate to one row per n-gram, since an n-gram can be both a successor and a context."""
    aggregates = F.max("count").alias("count"), F.sum("value").alias("value")
    return steps.groupBy("gram", "at_root").agg(*aggregates).select(*steps.columns)


def _grow(
    texts: DataFrame,
    parent_level: DataFrame,
    frequent: DataFrame,
    order: int,
    min_count: int,
) -> DataFrame:
    """Return successors of ``frequent`` contexts, with probability ``p`` (``q`` at the parent)."""
    bloom_filter_bc = texts.sparkSession.sparkContext.broadcast(
        build_bloom_filter(frequent)
    )
    contexts = frequent.select("gram", "suffix", "count").toDF(
        "context", "parent", "seen"
    )
    level = count_grams(texts, order, bloom_filter_bc, min_count).join(
        F.broadcast(contexts), "context"
    )
    keys = {
        "gram": extend_column("context", "word"),
        "suffix": extend_column("parent", "word"),
    }
    parents = parent_level.select("gram", "p").toDF("above", "q")
    level = level.join(parents, keys["suffix"] == F.col("above")).drop("gram", "above")
    materialized = materialize(level, "tree-level")
    bloom_filter_bc.unpersist()
    return materialized.withColumns(
        {**keys, "p": (F.col("count") - DISCOUNT) / F.col("seen")}
    )


def _test_contexts(level: DataFrame, penalty: float) -> DataFrame:
    """Compute each context's ``backoff`` weight and whether it ``diverges`` from its parent.

    The test uses the G statistic: twice the context count times the Kullback-Leibler divergence of
    its successor distribution, with unlisted successors pooled. As in the Bayesian information
    criterion, each listed successor is penalized by the logarithm of that count.
    """
    count = F.col("count")
    context_count = F.col("seen")
    contexts = level.groupBy("context", "parent", "seen").agg(
        F.count("*").alias("followers"),
        F.sum(count * F.ln(count / (context_count * F.col("q")))).alias("evidence"),
        (context_count - F.sum(count)).alias("unlisted"),
        (1 - F.sum("p")).alias("spare"),
        (1 - F.sum("q")).alias("parent_spare"),
    )
    n_unlisted = F.col("unlisted")
    parent_residual = F.col("parent_spare")
    log_ratio = F.col("evidence") + F.zeroifnull(
        n_unlisted * F.ln(n_unlisted / (context_count * parent_residual))
    )
    return contexts.select(
        "context",
        "parent",
        "seen",
        F.log10(F.col("spare") / parent_residual).alias("backoff"),
        (2 * log_ratio > penalty * F.col("followers") * F.ln(context_count)).alias(
            "diverges"
        ),
    )


def _prune_contexts(contexts: list[Row], branches: Branches) -> list[Row]:
    """Prune the tested trunk contexts. There is at most one per shard and depth."""
    parents = {row.context: row.parent for row in contexts}

    def include_ancestors(retained: set[int]) -> set[int]:
        while (
            missing_parents := {parents[context] for context in retained}
            & parents.keys() - retained
        ):
            retained = retained | missing_parents
        return retained

    retained = include_ancestors({row.context for row in contexts if row.diverges})
    retained = include_ancestors(retained | branches.needing(parents.keys() - retained))
    return [row for row in contexts if row.context in retained]


def _compute_steps(successors: DataFrame, retained: list[Row]) -> DataFrame:
    """Compute the log-probability steps for each retained trunk context and its successors."""
    rows = [(row.context, row.seen, row.backoff) for row in retained]
    schema = "context long, seen long, backoff double"
    contexts = literal_table(successors.sparkSession, rows, schema)
    step = F.log10(F.col("p") / F.col("q")) - F.col("backoff")
    retained_successors = successors.join(F.broadcast(contexts.drop("seen")), "context")
    steps = retained_successors.select("gram", "count", step.alias("value")).union(
        contexts
    )
    steps = steps.withColumn("at_root", F.lit(False))
    # Only the few context n-grams can have two rows, so avoid shuffling the other successors.
    context_keys = F.broadcast(contexts.select(F.col("context").alias("gram")))
    merged = _sum_steps_by_gram(steps.join(context_keys, "gram", "left_semi"))
    return steps.join(context_keys, "gram", "left_anti").unionByName(merged)


def _compute_singleton_probabilities(contexts: list[Row], root_total: int) -> GramTable:
    """Compute the probability of a singleton successor at the root and at each context.

    About half of all successors occur only once.
    """
    keys = [0, *(row.context for row in contexts)]
    probabilities = [2 / root_total, *((1 - DISCOUNT) / row.seen for row in contexts)]
    return GramTable.of(np.array(keys, np.int64), np.array(probabilities))


def train_suffix_tree(
    docs: DataFrame,
    *,
    where: Column | None = None,
    max_depth: int = 3,
    min_count: int = 1,
    penalty: float = 1.0,
    shard_tokens: int = 600_000,
    broadcast_grams: int = _MAX_BROADCAST_GRAMS,
) -> SuffixTree:
    """Train a tree with contexts of up to ``max_depth`` tokens on each document's full ``text``.

    Tokens are words split on ASCII whitespace, with A-Z lowercased, plus one end token per text;
    null is treated as empty. A successor is stored if it occurs at least ``min_count`` times, and a
    higher ``penalty`` retains fewer contexts. Duplicate rows are each counted. Words are identified
    by a 64-bit hash, which is collision-free in practice up to roughly a billion distinct words.

    ``where`` filters the training rows. Scoring the same ``docs`` object then shuffles half as much
    as it would with a tree trained on ``docs.where(...)``.

    Each task builds the branches for about ``shard_tokens`` tokens, and ``broadcast_grams`` limits
    the broadcast size; neither affects the result. Branches are rebuilt from ``docs`` whenever the
    tree is used, so ``docs`` must return the same rows on every evaluation.
    """
    use_small_batches(docs.sparkSession)
    train_filter = F.lit(True) if where is None else where.eqNullSafe(True)
    texts = docs.filter(train_filter).select(sanitize_text())
    words = materialize(
        count_grams(texts, 1, None, 1).select("gram", "count"), "tree-root"
    )
    n_words, n_tokens = words.agg(F.count("*"), F.zeroifnull(F.sum("count"))).first()
    smoothed_probability = (F.col("count") + 1) / (n_tokens + n_words + 1)
    levels = [
        words.withColumns({"suffix": F.lit(0).cast("long"), "p": smoothed_probability})
    ]
    n_shards = max(shuffle_partitions(texts), math.ceil(n_tokens / shard_tokens))
    hot_key_threshold = max(
        2 * n_tokens // n_shards, safe_window_size(texts), min_count
    )
    for depth in range(1, max_depth + 1):
        frequent = levels[-1].filter(F.col("count") >= hot_key_threshold)
        if frequent.isEmpty():
            break
        levels.append(_grow(texts, levels[-1], frequent, depth + 1, min_count))
    contexts = [
        row for level in levels[1:] for row in _test_contexts(level, penalty).collect()
    ]

    broadcast = docs.sparkSession.sparkContext.broadcast
    top_words, _ = _split_by_count(words, min(MAX_CODED_WORDS, broadcast_grams))
    top_words = (
        top_words.toArrow().sort_by([("count", "descending")])["gram"].to_numpy()
    )
    routes_bc = broadcast(
        Routes.of(max_depth, n_shards, (row.context for row in contexts), top_words)
    )
    successors = union_all(level.select("gram", "count", "p") for level in levels)
    frequent, infrequent = _split_by_count(
        successors.filter(F.col("count") > 1), broadcast_grams
    )
    singletons = _compute_singleton_probabilities(contexts, n_tokens + n_words + 1)
    probabilities_bc = broadcast(
        TrunkProbabilities(_collect_table(frequent, "p"), singletons)
    )
    inherited = None
    if not infrequent.isEmpty():
        required_grams = find_required_trunk_grams(texts, routes_bc, probabilities_bc)
        inherited = materialize(
            required_grams.join(infrequent.drop("count"), "gram"), "tree-inherited"
        )
    builder = BranchBuilder(routes_bc, probabilities_bc, min_count, penalty)
    branches = Branches(texts, inherited, builder, n_shards)

    trunk = words.select(
        F.bitwise_not("gram").alias("gram"),
        "count",
        F.log10(F.col("count") + 1).alias("value"),
        F.lit(True).alias("at_root"),
    )
    if contexts:
        steps = _compute_steps(
            union_all(levels[1:]), _prune_contexts(contexts, branches)
        )
        trunk = trunk.unionByName(materialize(steps, "suffix-tree"))
    return SuffixTree(trunk, branches, max_depth, n_tokens, n_words, docs, train_filter)


def _split_by_count(grams: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Split n-grams into the most frequent (at most ``limit``) and the remainder."""
    # Millions of n-grams share each low count, so use a few hash bits to break ties.
    bucket = 32 * F.floor(8 * F.log2("count")) + F.shiftright("gram", 24).bitwiseAND(31)
    total, min_bucket = 0, math.inf
    for bucket_id, size in sorted(
        grams.groupBy(bucket).count().collect(), reverse=True
    ):
        if (total := total + size) > limit:
            break
        min_bucket = bucket_id
    return grams.filter(bucket >= min_bucket), grams.filter(bucket < min_bucket)


def _collect_table(grams: DataFrame, value_col: str = "value") -> GramTable:
    collected = grams.select("gram", value_col).toArrow()
    return GramTable.of(collected["gram"].to_numpy(), collected[value_col].to_numpy())


def _compute_partial_scores(
    texts: pa.Array,
    max_depth: int,
    table: GramTable,
    bloom_filter: np.ndarray,
    tokens: Ragged | None = None,
) -> dict:
    """Sum each text's matches in ``table``; return misses that pass ``bloom_filter`` as ``rest``.

    The tree contains the suffixes of all its n-grams, so a token's traversal stops at the first
    n-gram found in neither. Pass precomputed ``tokens`` to avoid tokenizing the texts again.
    """
    tokens = tokens or tokenize_with_boundaries(texts)
    text_indices = tokens.owners
    deferred_grams = []
    deferred_rows = []

    def look_up(
        grams: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text match counts and value sums, and the token positions still active."""
        grams = grams[positions]
        row_indices = text_indices[positions]
        is_active, values = table.find(grams)
        found = np.flatnonzero(is_active)
        missing = np.flatnonzero(~is_active)
        missing = missing[may_hold(bloom_filter, grams[missing])]
        is_active[missing] = True
        deferred_grams.append(grams[missing])
        deferred_rows.append(row_indices[missing])
        sums = np.bincount(row_indices[found], values, len(texts)).astype(float)
        return (
            np.bincount(row_indices[found], minlength=len(texts)),
            sums,
            positions[is_active],
        )

    target_positions = np.delete(np.arange(len(text_indices)), tokens.offsets[:-1])
    n_known, log_count, active_positions = look_up(~tokens.values, target_positions)
    # A word can be a successor without being a context, so a miss here does not stop traversal.
    _, step, _ = look_up(tokens.values, active_positions)
    for grams, in_bounds in islice(grams_by_order(tokens), 1, max_depth + 1):
        _, level_step, active_positions = look_up(
            grams, active_positions[in_bounds[active_positions]]
        )
        step += level_step
    row_indices = np.concatenate(deferred_rows)
    grams_by_text = np.concatenate(deferred_grams)[
        np.argsort(row_indices, kind="stable")
    ]
    return {
        "n_tokens": tokens.lengths - 1,
        "known": n_known,
        "log_count": log_count,
        "step": step,
        "rest": Ragged(
            grams_by_text,
            lengths_to_offsets(np.bincount(row_indices, minlength=len(texts))),
        ).to_lists(),
    }


def score_texts(
    docs: DataFrame, tree: SuffixTree, *, broadcast_grams: int = _MAX_BROADCAST_GRAMS
) -> DataFrame:
    """Score each full ``text``, of any length. A null or empty text has only its end token.

    Returns, for every row, ``doc_id``, ``n_tokens``, how many of them were seen in training
    (``n_known``), and the text's log10 probability under the root alone (``base_score``) and under
    the full tree (``score``). Both scores are 0 if the training set was empty. Null ids and
    duplicate rows are scored normally, other columns are ignored, and empty input produces empty
    output. ``broadcast_grams`` limits the number of broadcast n-grams, at 16 bytes each, and does
    not affect the result.
    """
    # Broadcast the full tree when it is guaranteed to fit, to avoid shuffling tokens.
    fits_in_broadcast = (
        tree.max_depth * tree.n_tokens + 2 * tree.n_words <= broadcast_grams
    )
    grams = materialize(tree.grams, "whole-tree") if fits_in_broadcast else tree.trunk
    frequent, infrequent = _split_by_count(grams, broadcast_grams)
    sc = docs.sparkSession.sparkContext
    table_bc = sc.broadcast(_collect_table(frequent))
    bloom_filter_bc = sc.broadcast(build_bloom_filter(infrequent))
    max_depth = tree.max_depth

    def score_batch(
        batch: pa.RecordBatch, tokens: Ragged | None = None
    ) -> pa.RecordBatch:
        scores = _compute_partial_scores(
            batch["text"], max_depth, table_bc.value, bloom_filter_bc.value, tokens
        )
        return pa.record_batch({"doc_id": batch["doc_id"], **scores})

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(score_batch, slice_text_batches(batches))

    if fits_in_broadcast:
        partial_scores = docs.select(doc_id(), sanitize_text()).mapInArrow(
            score_batches, _PARTIAL_SCORES_SCHEMA
        )
    else:
        is_training_corpus = docs is tree.corpus
        train_filter = tree.trains if is_training_corpus else F.lit(False)
        texts = docs.select(doc_id(), sanitize_text(), train_filter.alias("trains"))
        partial_scores = tree.branches.walk_on(
            texts, score_batch, _PARTIAL_SCORES_SCHEMA, own=is_training_corpus
        )
    partial_scores = materialize(
        partial_scores.withColumn("row_id", F.monotonically_increasing_id()), "walks"
    )
    at_root, value = F.col("at_root"), F.col("value")
    aggregates = {
        "known": F.count_if(at_root),
        "log_count": F.sum(F.when(at_root, value)),
        "step": F.sum(F.when(~at_root, value)),
    }
    deferred_scores = (
        partial_scores.select("row_id", F.explode("rest").alias("gram"))
        .join(infrequent, "gram")
        .groupBy("row_id")
        .agg(*(total.alias(f"more_{name}") for name, total in aggregates.items()))
    )
    n_known, log_count, step = (
        F.col(name) + F.zeroifnull(f"more_{name}") for name in aggregates
    )
    base_score = log_count - F.col("n_tokens") * math.log10(
        tree.n_tokens + tree.n_words + 1
    )
    return partial_scores.join(deferred_scores, "row_id", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        base_score.alias("base_score"),
        (base_score + step).alias("score"),
    )
