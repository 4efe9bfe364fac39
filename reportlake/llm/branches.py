"""Build and score the branches of a suffix tree, which hold nearly all of its nodes.

The *trunk* is the root and the few contexts that are too frequent for one task. Every other child
of a trunk context starts a *branch*: that context and all longer ones that end with it. Nearly
every token adds nodes to a branch, so one row per node would be tens of times the corpus size.
Instead, each token is shuffled once, with its preceding words, to the shard of its branch. Each
shard counts, tests and prunes its nodes, then scores tokens against them.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reportlake.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    find_run_starts,
    slice_text_batches,
)
from reportlake.llm.ngrams import (
    BOUNDARY,
    GramTable,
    tokenize_with_boundaries,
    extend,
    batch_by_size,
)

DISCOUNT = 0.75
MAX_CODED_WORDS = 1 << 20

_BLOCK_TOKENS = 3_000_000
_SCORING_BATCH_SIZE = 100_000
_CODE_BYTES = 3
# Quantize log scores to multiples of this so that values and sums match despite rounding errors.
_QUANTIZATION_STEP = 2.0**-44

# Row kinds, in the order that a shard must process them. All tokens of the tree's own corpus are
# scored, and those flagged for training are first used to fit the branches.
_INHERITED, _TRAINING, _OWN, _SCORED, _WALKS = range(5)
_PAYLOAD_SCHEMA = "shard int, kind int, block long, size int, parts array<binary>"
_PAYLOAD_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "kind": pa.int32(),
        "block": pa.int64(),
        "size": pa.int32(),
        "parts": pa.list_(pa.binary()),
    }
)


class Routes(NamedTuple):
    """Token-to-shard routing tables. A frequent word is encoded as its index in ``words``."""

    max_depth: int
    n_shards: int
    trunk: GramTable
    codes: GramTable
    words: np.ndarray

    @classmethod
    def of(
        cls, max_depth: int, n_shards: int, trunk: Iterable[int], words: np.ndarray
    ) -> "Routes":
        """Build from trunk contexts and words by descending frequency. Other words get code 0."""
        codes = GramTable.of(words, np.arange(1, len(words) + 1, dtype=np.int32))
        return cls(
            max_depth, n_shards, GramTable.of_set(trunk), codes, np.insert(words, 0, 0)
        )

    def follow(self, tokens: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's shard (-1 if it stays in the trunk) and longest trunk context."""
        words = tokens.values
        shard_ids = np.full(len(words), -1, np.int32)
        trunk_contexts = np.zeros_like(words)
        idx = np.delete(np.arange(len(words)), tokens.offsets[:-1])
        for depth in range(1, self.max_depth + 1):
            context = reduce(
                extend, (words.take(idx - lag) for lag in range(depth, 0, -1))
            )
            in_trunk = np.flatnonzero(self.trunk.find(context)[0])
            shard_ids[idx] = (context >> 8 & 0xFFFFFFFF) * self.n_shards >> 32
            idx = idx[in_trunk]
            shard_ids[idx], trunk_contexts[idx] = -1, context[in_trunk]
            idx = idx[words[idx - depth] != BOUNDARY]
        return shard_ids, trunk_contexts


class TrunkProbabilities(NamedTuple):
    """Probabilities of the most common trunk n-grams and, per context, of a word seen ``once``."""

    common: GramTable
    once: GramTable

    def presumed(self, trunk_contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Estimate training tokens' trunk probabilities; exact for common and singleton n-grams."""
        probs = self.common.get(extend(trunk_contexts, words))
        rare_idx = np.flatnonzero(probs == 0)
        probs[rare_idx] = self.once.get(trunk_contexts[rare_idx])
        return probs


class _ShardTrunkView(NamedTuple):
    """The trunk probabilities available to a shard: those broadcast and those it inherits."""

    probabilities: TrunkProbabilities
    inherited: GramTable | None = None


class _RoutedTokens(NamedTuple):
    """A batch of tokenized texts, with a shard ID per token and a training flag per text."""

    tokens: Ragged
    shard: np.ndarray
    trains: np.ndarray
    walked: pa.RecordBatch | None = None


class _ContextLevel(NamedTuple):
    """A shard's contexts of one length, with backoff weights and next-word score deltas."""

    contexts: GramTable
    seen: np.ndarray
    followers: GramTable
    counts: np.ndarray


class _FittedBranches(NamedTuple):
    """Retained nodes, the trunk contexts they descend from, and a score per training token.

    A score is the token's estimated log probability plus its score deltas. Deltas are nearly all
    distinct, but scores mostly derive from a few ratios of small counts, so they compress well.
    """

    levels: list[_ContextLevel]
    forks: np.ndarray
    scores: np.ndarray


def _serialize_payload(
    shard_id: int, kind: int, block_id: int, matrix: np.ndarray, trailer: bytes
) -> dict:
    """Serialize a small-integer matrix and trailing bytes, compressing each row by byte plane."""
    codec = pa.Codec("zstd", 1)
    byte_view = matrix.astype("<u4")[..., None].view(np.uint8)
    planes = byte_view[..., :_CODE_BYTES].transpose(0, 2, 1).copy()
    parts = [
        codec.compress(plane, asbytes=True) if is_nonzero else b""
        for row, nonzero_mask in zip(planes, planes.any(axis=2))
        for plane, is_nonzero in zip(row, nonzero_mask)
    ]
    return dict(
        zip(
            _PAYLOAD_ARROW_SCHEMA.names,
            (shard_id, kind, block_id, matrix.shape[1], [*parts, trailer]),
        )
    )


def _deserialize_payload(payload: dict) -> tuple[np.ndarray, bytes]:
    """Return the matrix and trailing bytes written by :func:`_serialize_payload`."""
    codec, size, (*parts, trailer) = pa.Codec("zstd"), payload["size"], payload["parts"]
    matrix_bytes = np.zeros((len(parts) // _CODE_BYTES, size, 4), np.uint8)
    for i, part in enumerate(parts):
        if part:
            row, byte_idx = divmod(i, _CODE_BYTES)
            matrix_bytes[row, :, byte_idx] = np.frombuffer(
                codec.decompress(part, size), np.uint8
            )
    return matrix_bytes.view("<i4")[..., 0], trailer


def _group_into_blocks(
    batches: Iterable[_RoutedTokens],
) -> Iterator[list[_RoutedTokens]]:
    return batch_by_size(batches, lambda routed: len(routed.shard), _BLOCK_TOKENS)


def _partition_block(
    block: list[_RoutedTokens], routes: Routes, kind: int, block_id: int = 0
) -> list[dict]:
    """Partition a block's tokens into one payload per non-empty shard."""
    words = np.concatenate([routed.tokens.values for routed in block])
    codes = np.concatenate([routes.codes.get(routed.tokens.values) for routed in block])
    train_mask = np.concatenate([routed.trains for routed in block])
    labels = (2 * np.arange(len(train_mask)) + train_mask).astype(np.int32)
    labels = np.repeat(
        labels, np.concatenate([routed.tokens.lengths for routed in block])
    )
    shard_keys = np.concatenate([routed.shard + 1 for routed in block])
    order = np.argsort(
        shard_keys.astype(np.min_scalar_type(routes.n_shards)), kind="stable"
    )
    lags = np.arange(routes.max_depth + 1)[:, None]
    payloads = []
    for shard_id, (start, end) in enumerate(
        pairwise(lengths_to_offsets(np.bincount(shard_keys))[1:])
    ):
        if len(token_idx := order[start:end]):
            window_idx = np.maximum(token_idx - lags, 0)
            matrix = codes.take(window_idx)
            rare_words = words[window_idx[matrix == 0]]
            if kind != _TRAINING:
                matrix = np.vstack(
                    [matrix, np.diff(labels[token_idx], prepend=np.int32(0))]
                )
            payloads.append(
                _serialize_payload(
                    shard_id, kind, block_id, matrix, rare_words.tobytes()
                )
            )
    return payloads


def _build_token_windows(
    payloads: list[dict], routes: Routes
) -> tuple[np.ndarray, np.ndarray]:
    """Decode payloads into token windows (row ``k`` holds the words at lag ``k``) and labels.

    A token's label is twice its text's index in the block, plus one if that is a training text.
    """
    width = routes.max_depth + 1
    offsets = lengths_to_offsets([payload["size"] for payload in payloads])
    windows = np.empty((width, offsets[-1]), np.int64)
    labels = np.ones(offsets[-1], np.int32)
    for payload, (start, end) in zip(payloads, pairwise(offsets)):
        matrix, rare_word_bytes = _deserialize_payload(payload)
        words = routes.words.take(matrix[:width])
        words[matrix[:width] == 0] = np.frombuffer(rare_word_bytes, np.int64)
        windows[:, start:end] = words
        if payload["kind"] != _TRAINING:
            labels[start:end] = np.cumsum(matrix[width])
    return windows, labels


def _iter_contexts(windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth, yield every token's context and whether it lies within the token's text."""
    in_bounds = np.ones(windows.shape[1], bool)
    for depth in range(1, len(windows)):
        yield reduce(extend, windows[depth:0:-1]), in_bounds
        in_bounds = in_bounds & (windows[depth] != BOUNDARY)


def _count_distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an index and a count per distinct key, in key order, and each key's dense rank."""
    order = np.argsort(keys)
    run_starts = find_run_starts(keys[order])
    counts = np.diff(run_starts, append=len(keys)).astype(np.int32)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.repeat(np.arange(len(run_starts), dtype=np.int32), counts)
    return order[run_starts], counts, ranks


def _test_divergence(
    context_counts: np.ndarray,
    context_ids: np.ndarray,
    gram_counts: np.ndarray,
    parent_probs: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each context's backoff weight and divergence flag, and each n-gram's score delta."""

    def sum_by_context(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(context_ids, values, len(context_counts))

    probs = (gram_counts - DISCOUNT) / context_counts[context_ids]
    n_successors = sum_by_context(None)
    rare_counts = context_counts - sum_by_context(gram_counts)
    parent_residual = 1 - sum_by_context(parent_probs)
    log_likelihood_ratio = rare_counts * np.log(
        np.maximum(rare_counts, 1) / (context_counts * parent_residual)
    )
    log_likelihood_ratio += sum_by_context(
        gram_counts * np.log(gram_counts / (context_counts[context_ids] * parent_probs))
    )
    diverges = (n_successors > 0) & (
        2 * log_likelihood_ratio > penalty * n_successors * np.log(context_counts)
    )
    backoff = np.log10((1 - sum_by_context(probs)) / parent_residual)
    return backoff, diverges, np.log10(probs / parent_probs) - backoff[context_ids]


def _grow(
    windows: np.ndarray,
    trunk: GramTable,
    trunk_view: _ShardTrunkView,
    min_count: int,
    penalty: float,
) -> _FittedBranches:
    """Fit complete branches: count n-grams, test contexts for divergence and prune."""
    words = windows[0]
    unpruned = []
    scores = np.zeros(windows.shape[1])
    parent = np.zeros_like(words)
    parent_probs = np.zeros(len(words))
    in_branch = np.zeros(len(words), bool)
    for context, in_bounds in _iter_contexts(windows):
        idx = np.flatnonzero(in_bounds & ~trunk.find(context)[0])
        new_idx = idx[~in_branch[idx]]
        in_branch[new_idx] = True
        parent_probs[new_idx] = estimated_probs = trunk_view.probabilities.presumed(
            parent[new_idx], words[new_idx]
        )
        scores[new_idx] = np.log10(estimated_probs)
        if trunk_view.inherited:
            found, exact_probs = trunk_view.inherited.find(
                extend(parent[new_idx], words[new_idx])
            )
            parent_probs[new_idx[found]] = exact_probs
        grams = extend(context[idx], words[idx])
        unique_context_idx, context_counts, context_ids = _count_distinct_keys(
            context[idx]
        )
        unique_gram_idx, gram_counts, gram_ids = _count_distinct_keys(grams)
        probs = (gram_counts - DISCOUNT) / context_counts[context_ids[unique_gram_idx]]
        gram_mask = gram_counts >= min_count
        unique_context_idx = idx[unique_context_idx]
        unique_gram_idx = unique_gram_idx[gram_mask]
        gram_counts = gram_counts[gram_mask]
        deltas = np.zeros(len(gram_mask))
        gram_context_ids = context_ids[unique_gram_idx]
        backoff, diverges, deltas[gram_mask] = _test_divergence(
            context_counts,
            gram_context_ids,
            gram_counts,
            parent_probs[idx[unique_gram_idx]],
            penalty,
        )
        contexts = (
            context[unique_context_idx],
            parent[unique_context_idx],
            context_counts,
            backoff,
            diverges,
        )
        token_stats = (
            idx.astype(np.int32),
            context_ids,
            backoff[context_ids] + deltas[gram_ids],
        )
        unpruned.append(
            (
                contexts,
                (
                    grams[unique_gram_idx],
                    gram_context_ids,
                    gram_counts,
                    deltas[gram_mask],
                ),
                token_stats,
            )
        )
        parent, parent_probs[idx] = context, probs[gram_ids]

    levels = []
    trunk_contexts = []
    has_retained_child = np.zeros(len(words), bool)
    while unpruned:
        (
            contexts,
            (grams, gram_context_ids, gram_counts, deltas),
            (idx, context_ids, token_deltas),
        ) = unpruned.pop()
        context, parent, context_counts, backoff, retained = contexts
        retained[context_ids[has_retained_child[idx]]] = True
        has_retained_child[idx] = token_mask = retained[context_ids]
        scores[idx] += token_deltas * token_mask
        retained_parents = parent[retained]
        gram_mask = retained[gram_context_ids]
        trunk_contexts.append(
            np.unique(retained_parents[trunk.find(retained_parents)[0]])
        )
        contexts = GramTable.of_sorted(context[retained], backoff[retained])
        successors = GramTable.of_sorted(grams[gram_mask], deltas[gram_mask])
        levels.insert(
            0,
            _ContextLevel(
                contexts, context_counts[retained], successors, gram_counts[gram_mask]
            ),
        )
    return _FittedBranches(levels, np.concatenate(trunk_contexts), scores)


def _sum_token_steps(windows: np.ndarray, levels: list[_ContextLevel]) -> np.ndarray:
    """Sum each token's score deltas across all context levels."""
    totals = np.zeros(windows.shape[1])
    for level, (context, in_bounds) in zip(levels, _iter_contexts(windows)):
        idx = np.flatnonzero(in_bounds)
        found, backoff = level.contexts.find(context[idx])
        idx = idx[found]
        totals[idx] += backoff + level.followers.get(
            extend(context[idx], windows[0, idx])
        )
    return totals


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Return a code per value (0 for singletons), and the compressed dictionary and singletons."""
    unique_idx, counts, ranks = _count_distinct_keys(values)
    is_repeated = counts > 1
    codes = (np.cumsum(is_repeated) * is_repeated)[ranks]
    distinct_values = np.concatenate(
        [values[unique_idx[is_repeated]], values[codes == 0]]
    )
    planes = distinct_values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return codes, pa.Codec("zstd", 1).compress(planes, asbytes=True)


def _dictionary_decode(codes: np.ndarray, compressed: bytes) -> np.ndarray:
    """Restore the values encoded by :func:`_dictionary_encode`."""
    is_singleton = codes == 0
    n_repeated = int(codes.max())
    planes = pa.Codec("zstd").decompress(
        compressed, 8 * (n_repeated + int(is_singleton.sum()))
    )
    distinct_values = (
        np.frombuffer(planes, np.uint8).reshape(8, -1).T.flatten().view(float)
    )
    return distinct_values[
        np.where(is_singleton, n_repeated + np.cumsum(is_singleton), codes) - 1
    ]


def _sum_scores_by_text(
    payloads: list[dict], labels: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    """Aggregate each payload of scored tokens into a payload of partial sums per text.

    The number of partial sums grows with the shard count, so they are dictionary-encoded.
    """
    offsets = lengths_to_offsets([payload["size"] for payload in payloads])
    sum_payloads = []
    scores = np.rint(scores / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
    for payload, (start, end) in zip(payloads, pairwise(offsets)):
        run_starts = find_run_starts(text_ids := labels[start:end] >> 1)
        codes, compressed_sums = _dictionary_encode(
            np.add.reduceat(scores[start:end], run_starts)
        )
        matrix = np.stack([np.diff(text_ids[run_starts], prepend=0), codes])
        sum_payloads.append(
            _serialize_payload(
                payload["shard"], _SCORED, payload["block"], matrix, compressed_sums
            )
        )
    return pa.RecordBatch.from_pylist(sum_payloads, _PAYLOAD_ARROW_SCHEMA)


def _group_sorted_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group the rows of sorted batches by ``shard`` and ``kind``."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = find_run_starts(
                batch["shard"].to_numpy(), batch["kind"].to_numpy()
            ).tolist()
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    return groupby(
        iter_slices(),
        lambda batch: (batch["shard"][0].as_py(), batch["kind"][0].as_py()),
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


class BranchBuilder(NamedTuple):
    """Fits branches on executors from broadcast :class:`Routes` and :class:`TrunkProbabilities`."""

    routes: Broadcast
    probabilities: Broadcast
    min_count: int
    penalty: float

    def _shards(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each group's shard ID, kind, unconsumed batches and trunk probabilities."""
        for shard_id, groups in groupby(
            _group_sorted_batches(batches), lambda group: group[0][0]
        ):
            trunk_view = _ShardTrunkView(self.probabilities.value)
            for (_, kind), group in groups:
                if kind == _INHERITED:
                    table = pa.Table.from_batches(group)
                    inherited = GramTable.of(
                        table["gram"].to_numpy(), table["p"].to_numpy()
                    )
                    trunk_view = trunk_view._replace(inherited=inherited)
                else:
                    yield shard_id, kind, group, trunk_view

    def _grow(
        self, windows: np.ndarray, trunk_view: _ShardTrunkView
    ) -> _FittedBranches:
        return _grow(
            windows, self.routes.value.trunk, trunk_view, self.min_count, self.penalty
        )

    def grown(self, batches: Iterable[pa.RecordBatch]) -> Iterator[_FittedBranches]:
        """Yield the fitted branches of each shard."""
        for _, _, group, trunk_view in self._shards(batches):
            yield self._grow(
                _build_token_windows(list(_rows(group)), self.routes.value)[0],
                trunk_view,
            )

    def scored(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score token payloads and yield partial sums. ``_WALKS`` payloads pass through."""
        for _, groups in groupby(self._shards(batches), lambda group: group[0]):
            levels = []
            for _, kind, group, trunk_view in groups:
                if kind == _WALKS:
                    yield from (
                        batch.select(_PAYLOAD_ARROW_SCHEMA.names).cast(
                            _PAYLOAD_ARROW_SCHEMA
                        )
                        for batch in group
                    )
                    continue
                batch_size = _SCORING_BATCH_SIZE if kind == _SCORED else math.inf
                for payloads in batch_by_size(
                    _rows(group), lambda payload: payload["size"], batch_size
                ):
                    windows, labels = _build_token_windows(payloads, self.routes.value)
                    train_mask = (labels & 1).astype(bool)
                    scores = np.zeros(len(labels))
                    windows, eval_windows = windows.compress(
                        train_mask, 1
                    ), windows.compress(~train_mask, 1)
                    if kind != _SCORED:
                        levels, _, scores[train_mask] = self._grow(windows, trunk_view)
                    if kind != _TRAINING:
                        scores[~train_mask] = _sum_token_steps(eval_windows, levels)
                        yield _sum_scores_by_text(payloads, labels, scores)


def find_required_trunk_grams(
    texts_df: DataFrame, routes: Broadcast, known_probs: Broadcast
) -> DataFrame:
    """Return each trunk ``gram`` whose probability a ``shard`` needs and ``known_probs`` lacks."""

    def find_missing_grams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokens = tokenize_with_boundaries(batch["text"])
            shard_ids, trunk_contexts = routes.value.follow(tokens)
            grams = extend(trunk_contexts, tokens.values)
            is_missing = (shard_ids >= 0) & ~known_probs.value.common.find(grams)[0]
            yield pa.record_batch(
                {"shard": shard_ids[is_missing], "gram": grams[is_missing]}
            )

    return texts_df.mapInArrow(find_missing_grams, "shard int, gram long")


class Branches(NamedTuple):
    """All branches of a tree, fitted from ``texts`` on demand rather than stored.

    ``inherited`` holds any probabilities ``p`` that differ from the broadcast estimates, keyed by
    ``gram`` and by the ``shard`` that needs them.
    """

    texts: DataFrame
    inherited: DataFrame | None
    growth: BranchBuilder
    n_shards: int

    def _training(self, context_filter: GramTable | None = None) -> DataFrame:
        """Build training token payloads, optionally restricted to the given trunk contexts."""
        routes = self.growth.routes

        def route_batch(batch: pa.RecordBatch) -> _RoutedTokens:
            tokens = tokenize_with_boundaries(batch["text"])
            shard_ids, trunk_contexts = routes.value.follow(tokens)
            if context_filter is not None:
                shard_ids[~context_filter.find(trunk_contexts)[0]] = -1
            return _RoutedTokens(tokens, shard_ids, np.ones(len(batch), bool))

        def build_payloads(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _group_into_blocks(
                map(route_batch, slice_text_batches(batches))
            ):
                yield pa.RecordBatch.from_pylist(
                    _partition_block(block, routes.value, _TRAINING),
                    _PAYLOAD_ARROW_SCHEMA,
                )

        return self.texts.mapInArrow(build_payloads, _PAYLOAD_SCHEMA)

    def _sharded(self, payloads_df: DataFrame) -> DataFrame:
        if self.inherited is not None:
            inherited_df = self.inherited.withColumn("kind", F.lit(_INHERITED))
            payloads_df = payloads_df.unionByName(
                inherited_df, allowMissingColumns=True
            )
        payloads_df = payloads_df.repartitionById(self.n_shards, F.col("shard"))
        return payloads_df.sortWithinPartitions("shard", "kind")

    def needing(self, contexts: set[int]) -> set[int]:
        """Return the subset of trunk ``contexts`` that have a retained branch."""
        if not contexts:
            return set()
        builder = self.growth

        def find_branch_parents(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"fork": fitted.forks})
                for fitted in builder.grown(batches)
            )

        sharded_df = self._sharded(self._training(GramTable.of_set(contexts)))
        return {
            row.fork
            for row in sharded_df.mapInArrow(find_branch_parents, "fork long")
            .distinct()
            .collect()
        }

    def steps(self) -> DataFrame:
        """Return ``gram``, ``count`` and ``value`` for each retained context and its successors."""
        builder = self.growth

        def flatten_branches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for fitted in builder.grown(batches):
                for contexts, context_counts, successors, gram_counts in fitted.levels:
                    for table, counts in (
                        (contexts, context_counts),
                        (successors, gram_counts),
                    ):
                        columns = [
                            table.keys[:-1],
                            counts.astype(np.int64),
                            table.values,
                        ]
                        yield pa.record_batch(columns, ["gram", "count", "value"])

        sharded_df = self._sharded(self._training())
        return sharded_df.mapInArrow(
            flatten_branches, "gram long, count long, value double"
        )

    def walk_on(
        self, texts_df: DataFrame, score_trunk: Callable, schema: str, *, own: bool
    ) -> DataFrame:
        """Apply ``score_trunk`` to texts and their tokens, then add the branch scores to ``step``.

        Each block of result rows is shuffled alongside its tokens, so a token only needs its row's
        index in the block. If ``texts_df`` is the tree's ``own`` corpus, the ``trains`` column
        flags the training texts, and training and scoring share one shuffle; otherwise that column
        is false.
        """
        routes = self.growth.routes
        kind = _OWN if own else _SCORED
        probabilities = self.growth.probabilities
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        step_col_idx = arrow_schema.get_field_index("step")

        def route_batch(batch: pa.RecordBatch) -> _RoutedTokens:
            tokens = tokenize_with_boundaries(batch["text"])
            train_mask = batch["trains"].to_numpy(zero_copy_only=False)
            trunk_results = score_trunk(batch, tokens).cast(arrow_schema)
            (shard_ids, trunk_contexts), text_ids = (
                routes.value.follow(tokens),
                tokens.owners,
            )
            # Subtract the estimates that shards add to training token scores; see _FittedBranches.
            idx = np.flatnonzero((shard_ids >= 0) & train_mask[text_ids])
            estimated_log_probs = np.log10(
                probabilities.value.presumed(trunk_contexts[idx], tokens.values[idx])
            )
            scores = trunk_results["step"].to_numpy() - np.bincount(
                text_ids[idx], estimated_log_probs, len(batch)
            )
            trunk_results = trunk_results.set_column(
                step_col_idx, "step", pa.array(scores)
            )
            return _RoutedTokens(tokens, shard_ids, train_mask, trunk_results)

        def build_payloads(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Block IDs are content hashes, so a block rebuilt with other rows gets no stale sums.
            hasher = xxhash.xxh64(seed=TaskContext.get().partitionId())
            for block in _group_into_blocks(
                map(route_batch, slice_text_batches(batches))
            ):
                for routed in block:
                    hasher.update(routed.tokens.values)
                block_id = hasher.intdigest() >> 1
                trunk_bytes = (
                    pa.concat_batches([routed.walked for routed in block])
                    .serialize()
                    .to_pybytes()
                )
                passthrough_shard = block_id % routes.value.n_shards
                trunk_payload = _serialize_payload(
                    passthrough_shard, _WALKS, block_id, np.zeros((0, 0)), trunk_bytes
                )
                payloads = [
                    trunk_payload,
                    *_partition_block(block, routes.value, kind, block_id),
                ]
                yield pa.RecordBatch.from_pylist(payloads, _PAYLOAD_ARROW_SCHEMA)

        def merge_partial_sums(block: pa.Table) -> pa.Table:
            payloads = block.sort_by("shard").to_pylist()
            (trunk_bytes,) = (
                payload["parts"][-1]
                for payload in payloads
                if payload["kind"] == _WALKS
            )
            table = pa.table(
                pa.ipc.read_record_batch(pa.py_buffer(trunk_bytes), arrow_schema)
            )
            scores = table["step"].to_numpy().copy()
            for (text_id_deltas, codes), compressed_sums in (
                _deserialize_payload(payload)
                for payload in payloads
                if payload["kind"] == _SCORED
            ):
                scores[np.cumsum(text_id_deltas)] += _dictionary_decode(
                    codes, compressed_sums
                )
            return table.set_column(step_col_idx, "step", pa.array(scores))

        payloads_df = texts_df.mapInArrow(build_payloads, _PAYLOAD_SCHEMA)
        sharded_df = self._sharded(
            payloads_df if own else payloads_df.union(self._training())
        )
        scored_df = sharded_df.mapInArrow(self.growth.scored, _PAYLOAD_SCHEMA)
        return scored_df.groupBy("block").applyInArrow(merge_partial_sums, schema)
